"""Running totals over groups of any size.

A window over a group puts all of its rows into one task.  Here rows are sorted into slices by range, so that a large
group spans many; totals run within each slice, and what a group had in earlier slices is added from a small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize

_SLICE_BITS = 33


def in_slices(rows: DataFrame, by: str, ranges: list[Column], order: list[Column], keep: list[str]) -> DataFrame:
    """``by`` and the columns ``keep`` of ``rows``, with slice and at, the place within all rows.

    Rows are dealt to slices by ``by`` and ``ranges`` and sorted by ``by`` and ``order``, which refines ``ranges``.  The
    result is written, so that a task that runs again can't change it.
    """
    dealt = rows.repartitionByRange(F.col(by), *ranges).sortWithinPartitions(F.col(by), *order)
    dealt = dealt.withColumn("at", F.monotonically_increasing_id())
    return materialize(dealt.select(by, *keep, "at", F.shiftright("at", _SLICE_BITS).alias("slice")), "slices")


def running(sliced: DataFrame, by: str, totals: dict[str, tuple[Callable, Callable, Column]]) -> DataFrame:
    """``sliced`` with running totals: {name: (aggregate, how it joins two results, value)}; zero leaves a result as it is."""
    so_far = Window.partitionBy(by, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    parts = sliced.groupBy(by, "slice").agg(*[total(value).alias(name) for name, (total, _, value) in totals.items()])
    before = parts.select(by, "slice", *[F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name, (total, _, _) in totals.items()])
    within = sliced.select("*", *[total(value).over(so_far).alias(name) for name, (total, _, value) in totals.items()])
    whole = {name: joined(F.col(name), F.col(f"before_{name}")) for name, (_, joined, _) in totals.items()}
    return within.join(before, [by, "slice"]).withColumns(whole).drop(*before.columns[2:])
