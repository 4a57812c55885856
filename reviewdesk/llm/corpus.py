"""Reading corpus tables, and the definition of a word that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: the space and tab to carriage return.
GAP = r"[\x20\x09-\x0D]"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; any file system Spark reads will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, ``row``: their names then meet no others."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def whole_text(text: str = "text") -> Column:
    """The text of a document; a missing one counts as empty."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, GAP + "+"), "")


def slices(texts: pa.Array, chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """The texts in lists of about ``chars`` characters, each with the place of its first."""
    begin, size, held = 0, 0, []
    for i, text in enumerate(texts):
        held.append(text.as_py())
        size += len(held[-1])
        if size >= chars:
            yield begin, held
            begin, size, held = i + 1, 0, []
    if held:
        yield begin, held
