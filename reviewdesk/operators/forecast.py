"""Forecast of answered questions per day and role, for staffing.

The daily series (distinct answered questions per work day and role) is small
whatever the log size: one row per day and role.  The forecast for each of the
next ``horizon`` days is the mean of the same weekday over the last ``weeks``
weeks of history, scaled by the ratio of the last week's volume to that
period's weekly mean (a seasonal-naive forecast with a level correction).
History rows are returned with their actual counts alongside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.days import work_day
from reviewdesk.policy import DEFAULT_POLICY


def daily_answer_volume(statuses: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    rows = statuses.filter(
        (F.col("status") == "answered") & F.col("assignee_role").isin("methodist", "operator")
        & F.col("question_uuid").isNotNull() & F.col("created_at").isNotNull()
    )
    return rows.groupBy(work_day("created_at", policy.day_offset_hours).alias("day"), "assignee_role").agg(
        F.count_distinct("question_uuid").alias("answered")
    )


def daily_answer_volume_forecast(statuses: DataFrame, horizon: int = 14, weeks: int = 4, policy=DEFAULT_POLICY):
    """Columns: day, assignee_role, kind ('actual' or 'forecast'), answered, forecast."""
    # The last work day is still running when the log ends, so it is forecast and not learned from.
    running = statuses.agg(F.max(work_day("created_at", policy.day_offset_hours)).alias("_running"))
    daily = daily_answer_volume(statuses, policy).join(running, F.col("day") < F.col("_running")).drop("_running")
    roles = daily.groupBy("assignee_role").agg(F.max("day").alias("_last"))
    # Complete calendar per role so that days without answers count as zero.
    span = daily.groupBy("assignee_role").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("assignee_role", F.explode(F.sequence("_first", "_last")).alias("day"))
    hist = calendar.join(daily, ["assignee_role", "day"], "left").join(roles, "assignee_role").select(
        "assignee_role", "day", F.coalesce("answered", F.lit(0)).cast("long").alias("answered"), "_last"
    )
    recent = hist.filter(F.col("day") > F.date_sub("_last", 7 * weeks))
    by_weekday = recent.groupBy("assignee_role", F.dayofweek("day").alias("_dow")).agg(F.avg("answered").alias("_mean"))
    level = recent.groupBy("assignee_role").agg(
        F.try_divide(
            F.avg(F.when(F.col("day") > F.date_sub("_last", 7), F.col("answered"))), F.avg("answered")
        ).alias("_level")
    )
    future = roles.select(
        "assignee_role", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("day")
    )
    fc = (
        future.withColumn("_dow", F.dayofweek("day"))
        .join(by_weekday, ["assignee_role", "_dow"], "left")
        .join(level, "assignee_role", "left")
        .select(
            "day",
            "assignee_role",
            F.lit("forecast").alias("kind"),
            F.lit(None).cast("long").alias("answered"),
            (F.coalesce("_mean", F.lit(0.0)) * F.coalesce("_level", F.lit(1.0))).alias("forecast"),
        )
    )
    actual = hist.select(
        "day", "assignee_role", F.lit("actual").alias("kind"), "answered", F.lit(None).cast("double").alias("forecast")
    )
    return actual.unionByName(fc)
