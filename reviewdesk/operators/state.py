"""Each question's current assignee and status, from its status log.

The latest row wins: greatest ``created_at``; at the same instant the status
ranked highest (answered > failed > canceled > in_progress > anything else),
then the smallest assignee (NULLs last).  The choice is a minimum over a sort
key, so it is associative and idempotent: merging new rows into a state in
any order, or twice, gives the same state.  That is what lets the streaming
job upsert it batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.days import ntz_micros

STATUS_RANK = {"answered": 4, "failed": 3, "canceled": 2, "in_progress": 1}
_LONG_MAX = 2**63 - 1


def status_rank(col: str = "status") -> Column:
    expr = F.lit(0)
    for name, rank in STATUS_RANK.items():
        expr = F.when(F.col(col) == name, F.lit(rank)).otherwise(expr)
    return expr


def sort_key_columns() -> list[Column]:
    """Columns whose ascending order puts the winning row first."""
    return [
        F.coalesce(-ntz_micros("created_at"), F.lit(_LONG_MAX)).alias("_k_time"),
        (-status_rank()).alias("_k_rank"),
        F.col("assignee").isNull().alias("_k_null"),
        F.col("assignee").alias("_k_assignee"),
        F.col("status").alias("_k_status"),
    ]


def keyed_status_rows(statuses: DataFrame) -> DataFrame:
    """Status rows of known question ids with their sort key, one column per key part."""
    return statuses.filter(F.col("question_uuid").isNotNull()).select(
        F.col("question_uuid").alias("uuid"), *sort_key_columns(), "assignee", "status", F.col("created_at").alias("status_at")
    )


KEY = ["_k_time", "_k_rank", "_k_null", "_k_assignee", "_k_status"]
PAYLOAD = ["assignee", "status", "status_at"]


def best_per_question(keyed: DataFrame) -> DataFrame:
    """Reduce keyed rows (or earlier states) to the winning row per question."""
    best = keyed.groupBy("uuid").agg(F.min(F.struct(*KEY, *PAYLOAD)).alias("_b"))
    return best.select("uuid", *[F.col(f"_b.{c}").alias(c) for c in KEY + PAYLOAD])


def with_questions(questions: DataFrame, state: DataFrame) -> DataFrame:
    """The state table for every question; questions without status rows keep their own values."""
    s = state.select("uuid", F.col("assignee").alias("_s_assignee"), F.col("status").alias("_s_status"), "status_at", F.lit(True).alias("_has"))
    joined = questions.select("uuid", "assignee", "status").join(s, "uuid", "left")
    has = F.col("_has").isNotNull()
    return joined.select(
        "uuid",
        F.when(has, F.col("_s_assignee")).otherwise(F.col("assignee")).alias("assignee"),
        F.when(has, F.col("_s_status")).otherwise(F.col("status")).alias("status"),
        "status_at",
    )


def question_current_state(questions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Batch form: the current state of every question from the whole status log."""
    return with_questions(questions, best_per_question(keyed_status_rows(statuses)))
