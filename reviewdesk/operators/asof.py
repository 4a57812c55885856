"""The latest row at or before a moment, for groups of any size.

A range join would pair every event with all earlier rows of its key, and a window would put a whole key into one task.
Here both sides are sorted together into slices by range, so that a key with many rows spans several; the
latest row is carried forward within each slice, and from slice to slice in a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize


def latest_before(events: DataFrame, rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``events`` (key, at) with ``value`` and ``value_at`` of the latest of ``rows`` (key, at, value) at or before them.

    Of rows at one moment the least value counts, NULL last.  NULL keys and moments match nothing.
    """
    picked = rows.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).groupBy(key, at).agg(F.min(value).alias(value))
    known = picked.select(key, at, F.lit(0).alias("is_event"), F.struct(F.col(at).alias("value_at"), value).alias("latest"))
    asked = events.select(key, at, F.lit(1).alias("is_event"), F.lit(None).cast(known.schema["latest"].dataType).alias("latest"))
    order = [key, at, "is_event"]
    sliced = known.unionByName(asked).repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    sliced = materialize(sliced, "as-of")
    so_far = Window.partitionBy(key, "slice").orderBy(at, "is_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(key, "slice").agg(F.max("latest").alias("last"))
    carried = carried.select(F.col(key).alias("of"), F.col("slice").alias("in"), F.max("last").over(earlier).alias("carried"))
    found = sliced.withColumn("latest", F.max("latest").over(so_far)).filter("is_event = 1")
    found = found.join(carried, F.col(key).eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
    # Later moments are greater, so what a slice found itself wins over what was carried into it.
    latest = F.when(F.col(at).isNotNull(), F.coalesce("latest", "carried"))
    return found.select(key, at, latest[value].alias(value), latest["value_at"].alias("value_at"))
