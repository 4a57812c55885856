"""Review-queue lanes: rank what is not covered yet and cut each group at its quota.

Every lane has the columns ``assignee, uuid, num, priority, percent_assessed``.
Ranks come from :func:`reviewdesk.operators.numbering.number_rows`, so a busy
worker-day or a lane of millions of popular questions is numbered by many
tasks, never by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.days import ntz_micros
from reviewdesk.operators.numbering import number_rows

LANE_COLUMNS = ["assignee", "uuid", "num", "priority", "percent_assessed"]
_LONG_MIN = -(2**63)


def popularity_key() -> Column:
    """Sort key for popularity descending with NULLs first, as an ascending long."""
    return F.when(F.col("popularity").isNull(), F.lit(_LONG_MIN).cast("long")).otherwise(
        -F.col("popularity").cast("long")
    )


def time_key(column: str, descending: bool) -> Column:
    """Sort key for a timestamp, ascending (NULLs last) or descending (NULLs first)."""
    micros = ntz_micros(column)
    if descending:
        return F.when(F.col(column).isNull(), F.lit(_LONG_MIN).cast("long")).otherwise(-micros)
    return F.coalesce(micros, F.lit(2**63 - 1).cast("long"))


def rank_unreviewed(
    tasks: DataFrame, covered: DataFrame, keys=("assignee", "day"), with_role: bool = False
) -> DataFrame:
    """Drop covered questions, then number each group's rows by popularity.

    Order: popularity descending with NULLs first, then question id, then
    (for regular work) role.
    """
    cand = tasks.join(covered.select("question_uuid"), "question_uuid", "left_anti")
    order = [popularity_key().asc(), F.col("question_uuid").asc()]
    if with_role:
        order.append(F.col("assignee_role").asc_nulls_first())
    return number_rows(cand, list(keys), order)


def fill_quota(ranked: DataFrame, quota: DataFrame, keys=("assignee", "day"), quota_cols=()) -> DataFrame:
    """Keep ranked rows with ``num <= need_check - assessed`` where that gap is positive."""
    gap = F.col("need_check") - F.col("assessed")
    q = quota.filter(gap > 0).select(*keys, gap.alias("_gap"), "percent_assessed", *quota_cols)
    return ranked.join(q, list(keys), "inner").filter(F.col("num") <= F.col("_gap")).drop("_gap")


def as_lane(df: DataFrame, assignee: Column, priority: Column, percent: Column) -> DataFrame:
    return df.select(
        assignee.cast("string").alias("assignee"),
        F.col("question_uuid").alias("uuid"),
        F.col("num").cast("long").alias("num"),
        priority.cast("date").alias("priority"),
        percent.cast("double").alias("percent_assessed"),
    )


def quota_lane(ranked: DataFrame, quota: DataFrame, priority: dt.date | None = None) -> DataFrame:
    """A quota lane; ``priority`` is a constant date, or the work day when ``None``."""
    kept = fill_quota(ranked, quota)
    prio = F.lit(priority) if priority is not None else F.col("day")
    return as_lane(kept, F.col("assignee"), prio, F.col("percent_assessed"))


def globally_numbered_lane(
    df: DataFrame, time_column: str, descending: bool, name: str, priority: dt.date
) -> DataFrame:
    """Number a whole lane by time (then question id) and add the constant columns."""
    numbered = number_rows(
        df, [], [time_key(time_column, descending).asc(), F.col("question_uuid").asc()]
    )
    return as_lane(numbered, F.lit(name), F.lit(priority), F.lit(0.0))


def negative_feedback_lane(latest: DataFrame, covered: DataFrame, priority: dt.date) -> DataFrame:
    """Latest complaints not covered by a review, oldest first."""
    df = latest.select(F.col("uuid").alias("question_uuid"), "created_at").join(
        covered.select("question_uuid"), "question_uuid", "left_anti"
    )
    return globally_numbered_lane(df, "created_at", False, "negative feedback", priority)


def popular_candidates(questions: DataFrame, covered: DataFrame) -> DataFrame:
    return (
        questions.filter(
            (F.col("popularity") > 0)
            & F.col("correctness_score").isNull()
            & F.col("design_score").isNull()
        )
        .select(F.col("uuid").alias("question_uuid"), "created_at")
        .join(covered.select("question_uuid"), "question_uuid", "left_anti")
    )


def popular_lane(questions: DataFrame, covered: DataFrame, priority: dt.date) -> DataFrame:
    """Popular questions without scores or cover, newest first (NULL times first)."""
    return globally_numbered_lane(
        popular_candidates(questions, covered), "created_at", True, "popular question", priority
    )


QUEUE_ORDER = ["priority", "percent_assessed", "num", "assignee", "uuid"]


def union_lanes(*lanes: DataFrame) -> DataFrame:
    """Concatenate lanes without de-duplication."""
    out = lanes[0].select(*LANE_COLUMNS)
    for lane in lanes[1:]:
        out = out.unionByName(lane.select(*LANE_COLUMNS))
    return out


def order_queue(rows: DataFrame) -> DataFrame:
    """Queue order: priority, percent_assessed, num, then assignee and uuid."""
    return rows.orderBy(*QUEUE_ORDER)


def merge_lanes(*lanes: DataFrame) -> DataFrame:
    """Concatenate lanes (no de-duplication) in queue order."""
    return order_queue(union_lanes(*lanes))


def queue_changes(current: DataFrame, previous: DataFrame, covered: DataFrame) -> DataFrame:
    """Entries (assignee, uuid, priority) that only one of two queues has: 'appeared' or 'disappeared'.

    ``covered`` (uuid) has the questions that need no review now: it tells reviewed work from entries that left for other reasons.
    """
    entry = ["assignee", "uuid", "priority"]
    both = current.select(*entry, F.lit(1).alias("now")).unionByName(previous.select(*entry, F.lit(-1).alias("now")))
    sides = both.groupBy(*entry).agg(F.min("now").alias("least"), F.max("now").alias("most")).filter("least = most")
    known = covered.select("uuid").distinct().withColumn("covered", F.lit(True))
    return sides.join(known, "uuid", "left").select(
        *entry, F.when(F.col("most") == 1, "appeared").otherwise("disappeared").alias("change"), F.coalesce("covered", F.lit(False)).alias("covered")
    )
