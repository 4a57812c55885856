"""End-user activity: channels, heavy users and per-user rating behaviour.

One end user (a test account) can own a large share of the questions, so all
per-user results are grouped aggregations with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.days import work_day
from reviewdesk.operators.feedback import question_feedback_flags
from reviewdesk.policy import DEFAULT_POLICY


def channel_daily_volume(questions: DataFrame, statuses: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    """Per work day and channel: questions, distinct end users and answered questions."""
    answered = statuses.filter(F.col("status") == "answered").select(
        F.col("question_uuid").alias("uuid"), F.lit(True).alias("_answered")
    ).distinct()
    q = questions.select("uuid", "created_at", "user_type_external", "user_id_external").join(answered, "uuid", "left")
    return q.groupBy(work_day("created_at", policy.day_offset_hours).alias("day"), "user_type_external").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_distinct("user_id_external").alias("end_users"),
        F.count(F.when(F.col("_answered"), True)).alias("answered"),
    )


def end_user_activity(questions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per end user: questions, first and last time, channels, rated questions, negative ratings."""
    flags = question_feedback_flags(feedback).withColumnRenamed("question_uuid", "uuid")
    q = questions.filter(F.col("user_id_external").isNotNull()).select(
        "uuid", "user_id_external", "created_at", "user_type_external"
    ).join(flags, "uuid", "left")
    return q.groupBy("user_id_external").agg(
        F.count(F.lit(1)).alias("questions"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_distinct("user_type_external").alias("channels"),
        F.count(F.when(F.col("_any"), True)).alias("rated_questions"),
        F.coalesce(F.sum("_negative_rows"), F.lit(0)).cast("long").alias("negative_ratings"),
    )


def top_end_users(questions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` end users with the most questions (ties by id); a top-k report."""
    counts = (
        questions.filter(F.col("user_id_external").isNotNull())
        .groupBy("user_id_external")
        .agg(F.count(F.lit(1)).alias("questions"))
    )
    top = counts.orderBy(F.col("questions").desc(), F.col("user_id_external").asc()).limit(k)
    w = Window.orderBy(F.col("questions").desc(), F.col("user_id_external").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id_external", "questions")
