"""Row numbering that stays distributed when one group is huge.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task,
and a window with no partition sends the whole table there.  The review queue
numbers rows per worker-day and over whole lanes, and any of those groups may
hold a large share of the data.  ``number_rows`` therefore numbers rows with a
range-partitioned sort instead:

1. ``repartitionByRange`` on (group, order) samples the keys and cuts the data
   into balanced, ordered slices - a hot group spans many slices;
2. inside each slice rows are sorted, and ``monotonically_increasing_id``
   gives (slice, position) for every row; the result is written once to the
   shared checkpoint folder, so that a retried task can never renumber rows;
3. a small table of (slice, group) -> (first position, row count) gets, by a
   window over its few rows per group, the number of rows each group has in
   earlier slices;
4. joining it back gives ``num = position - first + 1 + earlier rows``.

The order must be total within a group (end it with unique columns) for the
numbers to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize

_SLICE_BITS = 33
_POS_MASK = (1 << _SLICE_BITS) - 1


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "num",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in ``order`` (NULL groups included)."""
    group_cols = list(group_cols)
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    tagged = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_seq", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_seq", _SLICE_BITS))
        .withColumn("_pos", F.col("_seq").bitwiseAND(F.lit(_POS_MASK)))
        .drop("_seq"),
        "numbering",
    )
    seg = tagged.groupBy("_slice", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seg = seg.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop(
        "_rows"
    )
    seg = seg.select(
        F.col("_slice").alias("_s_slice"),
        *[F.col(c).alias(f"_s_{c}") for c in group_cols],
        "_first",
        "_before",
    )
    cond = tagged["_slice"] == seg["_s_slice"]
    for c in group_cols:
        cond = cond & tagged[c].eqNullSafe(seg[f"_s_{c}"])
    joined = tagged.join(seg, cond, "inner")
    out = joined.withColumn(
        name, (F.col("_pos") - F.col("_first") + F.lit(1) + F.col("_before")).cast("long")
    )
    return out.drop("_slice", "_pos", "_s_slice", "_first", "_before", *[f"_s_{c}" for c in group_cols])
