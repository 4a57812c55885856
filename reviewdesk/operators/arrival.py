"""Status changes that arrived long after they happened.

For each late row the report tells how long it was under way, and how far its time lies behind the latest
time that had been received before it: the gap that a streaming watermark must tolerate to
still count it.

The latest time so far is a running maximum over all rows in order of receipt.  It is taken in three
steps, over the instants of a minute, the minutes of an hour and the hours of the log, so that a task
holds one minute's instants, 60 minutes or one row for each hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.days import ntz_micros
from reviewdesk.functions.lineage import materialize


def _before(value: str, order: str, *within: str) -> Column:
    """The greatest ``value`` of earlier rows."""
    rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.max(value).over(rows)


def latest_before(arrivals: DataFrame) -> DataFrame:
    """(received_at, seen): for each instant of receipt the greatest created_at received strictly earlier."""
    instants = arrivals.groupBy("received_at").agg(F.max("created_at").alias("latest"))
    instants = materialize(
        instants.select("*", F.date_trunc("hour", "received_at").alias("hour"), F.date_trunc("minute", "received_at").alias("minute")),
        "arrival-instants",
    )
    minutes = instants.groupBy("hour", "minute").agg(F.max("latest").alias("latest"))
    hours = minutes.groupBy("hour").agg(F.max("latest").alias("latest"))
    hours = hours.select("hour", _before("latest", "hour").alias("before_hour"))
    minutes = minutes.select("hour", "minute", _before("latest", "minute", "hour").alias("before_minute"))
    before = instants.withColumn("before", _before("latest", "received_at", "hour", "minute"))
    joined = before.join(minutes, ["hour", "minute"]).join(hours, "hour")
    return joined.select("received_at", F.greatest("before", "before_minute", "before_hour").alias("seen"))


def late_status_rows(arrivals: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Rows received more than ``threshold_seconds`` after they happened, with their delay and how far they lay behind."""
    known = arrivals.filter(F.col("created_at").isNotNull() & F.col("received_at").isNotNull())
    seconds = lambda later, earlier: (ntz_micros(later) - ntz_micros(earlier)) / F.lit(1e6)
    late = known.filter(seconds("received_at", "created_at") > threshold_seconds)
    return late.join(latest_before(known), "received_at").select(
        *arrivals.columns,
        seconds("received_at", "created_at").alias("delay_seconds"),
        seconds("seen", "created_at").alias("behind_seconds"),
    )
