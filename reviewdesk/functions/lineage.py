"""Cutting lineage.

``materialize`` writes a DataFrame once, as Parquet, to a new folder under the
session's shared checkpoint folder and returns a DataFrame that reads it back.

* Intermediates used by several later steps are computed once instead of
  re-scanning the source tables for every consumer.
* A plan that must not be recomputed (row numbers, sampled range bounds) is
  frozen: a lost executor re-reads files instead of recomputing.
* Unlike ``DataFrame.checkpoint``, which runs its input once to count it and
  again to save it, the write computes the input exactly once.

``settle`` does the same for a step that writes such tables on its way, and removes those afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from reviewdesk.session import remove_folder, work_path

#: The folders written since the innermost ``settle`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    spark = df.sparkSession
    path = work_path(spark, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(build: Callable[[], DataFrame], name: str = "stage") -> DataFrame:
    """Write what ``build`` returns, then remove all that it had materialized to get there.

    Nothing else may read those tables: the result is the only DataFrame of ``build`` that stays usable.
    """
    outer, written = _written.get(), []
    _written.set(written)
    try:
        result = materialize(build(), name)
    finally:
        _written.set(outer)
    *scratch, kept = written
    for path in scratch:
        remove_folder(result.sparkSession, path)
    if outer is not None:
        outer.append(kept)
    return result
