"""Data-quality checks that label every input row with its first problem.

Each check keeps every input row (repeats included) and adds ``problem``: the
first rule that fails, or NULL for a clean row.  Lookups against other tables
are joins with de-duplicated keys.  Exact repeats are found with the
distributed row numbering, so a group of thousands of identical copies is
spread over many tasks: the first copy stays clean, the others are ``repeat``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.operators.numbering import number_rows
from reviewdesk.policy import NO_ATTEMPT

STATUS_VALUES = ("in_progress", "answered", "failed", "canceled")
ROLE_VALUES = ("methodist", "operator")
# Far-future end for accounts without deleted_at when checking lifetimes.
NEVER = "9999-12-31 23:59:59"


def _copy_numbers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number identical rows 1..n within each group of copies."""
    tagged = df.withColumn("_row_id", F.monotonically_increasing_id())
    return number_rows(tagged, cols, [F.col("_row_id").asc()], "_copy").drop("_row_id")


def _marker(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.filter(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def first_problem(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def status_log_validation(statuses: DataFrame, questions: DataFrame, users: DataFrame) -> DataFrame:
    cols = ["question_uuid", "assignee", "assignee_role", "status", "status_reason", "created_at"]
    rows = _copy_numbers(statuses.select(*cols), cols)
    known_q = _marker(questions.withColumnRenamed("uuid", "question_uuid"), "question_uuid", "_known_q")
    accounts = (
        users.select(
            F.col("name").alias("_name"),
            F.col("created_at").alias("_from"),
            F.coalesce(F.col("deleted_at"), F.lit(NEVER).cast("timestamp_ntz")).alias("_to"),
        )
    )
    names = accounts.select(F.col("_name").alias("assignee")).distinct().withColumn("_known_name", F.lit(True))
    # Lifetime test per distinct (assignee, created_at), then attached to every row.
    stamps = rows.select("assignee", "created_at").distinct()
    alive = (
        stamps.join(accounts, (stamps["assignee"] == accounts["_name"]) & stamps["created_at"].between(accounts["_from"], accounts["_to"]))
        .select("assignee", "created_at")
        .distinct()
        .withColumn("_alive", F.lit(True))
    )
    labeled = (
        rows.join(known_q, "question_uuid", "left")
        .join(names, "assignee", "left")
        .join(alive, ["assignee", "created_at"], "left")
    )
    problem = first_problem(
        [
            ("null_question", F.col("question_uuid").isNull()),
            ("unknown_question", F.col("_known_q").isNull()),
            ("bad_status", F.col("status").isNull() | ~F.col("status").isin(*STATUS_VALUES)),
            ("bad_role", F.col("assignee_role").isNull() | ~F.col("assignee_role").isin(*ROLE_VALUES)),
            ("unknown_assignee", F.col("_known_name").isNull()),
            ("outside_account", F.col("_alive").isNull()),
            ("repeat", F.col("_copy") > 1),
        ]
    )
    return labeled.select(*cols, problem.alias("problem"))


def feedback_validation(feedback: DataFrame, questions: DataFrame) -> DataFrame:
    cols = ["cms_question_uuid", "attempt_uuid", "score", "comment_group", "created_at", "user_input", "score_description"]
    rows = _copy_numbers(feedback.select(*cols), cols)
    known_q = _marker(questions.withColumnRenamed("uuid", "cms_question_uuid"), "cms_question_uuid", "_known_q")
    known_a = _marker(questions, "attempt_uuid", "_known_a")
    labeled = rows.join(known_q, "cms_question_uuid", "left").join(known_a, "attempt_uuid", "left")
    problem = first_problem(
        [
            ("null_question", F.col("cms_question_uuid").isNull()),
            ("unknown_question", F.col("_known_q").isNull()),
            ("null_attempt", F.col("attempt_uuid").isNull()),
            ("no_attempt", F.col("attempt_uuid") == F.lit(NO_ATTEMPT)),
            ("unknown_attempt", F.col("_known_a").isNull()),
            ("null_score", F.col("score").isNull()),
            ("repeat", F.col("_copy") > 1),
        ]
    )
    return labeled.select(*cols, problem.alias("problem"))


def review_record_validation(reviews: DataFrame, questions: DataFrame, users: DataFrame) -> DataFrame:
    cols = ["question_uuid", "assessor_status", "author_uuid"]
    rows = _copy_numbers(reviews.select(*cols), cols)
    known_q = _marker(questions.withColumnRenamed("uuid", "question_uuid"), "question_uuid", "_known_q")
    known_u = _marker(users.withColumnRenamed("uuid", "author_uuid"), "author_uuid", "_known_u")
    labeled = rows.join(known_q, "question_uuid", "left").join(known_u, "author_uuid", "left")
    problem = first_problem(
        [
            ("null_question", F.col("question_uuid").isNull()),
            ("unknown_question", F.col("_known_q").isNull()),
            ("null_author", F.col("author_uuid").isNull()),
            ("unknown_author", F.col("_known_u").isNull()),
            ("repeat", F.col("_copy") > 1),
        ]
    )
    return labeled.select(*cols, problem.alias("problem"))


def staff_account_gaps(statuses: DataFrame, users: DataFrame) -> DataFrame:
    """Worker names without an account, or with rows outside every account lifetime."""
    accounts = (
        users.select(
            F.col("name").alias("_name"),
            F.col("created_at").alias("_from"),
            F.coalesce(F.col("deleted_at"), F.lit(NEVER).cast("timestamp_ntz")).alias("_to"),
        )
    )
    names = accounts.select(F.col("_name").alias("assignee")).distinct().withColumn("_known_name", F.lit(True))
    stamps = statuses.groupBy("assignee", "created_at").agg(F.count(F.lit(1)).alias("_rows"))
    alive = (
        stamps.join(accounts, (stamps["assignee"] == accounts["_name"]) & stamps["created_at"].between(accounts["_from"], accounts["_to"]))
        .select("assignee", "created_at")
        .distinct()
        .withColumn("_alive", F.lit(True))
    )
    marked = stamps.join(names, "assignee", "left").join(alive, ["assignee", "created_at"], "left")
    reason = F.when(F.col("_known_name").isNull(), "no_account").when(F.col("_alive").isNull(), "outside_lifetime")
    return (
        marked.select("assignee", "created_at", "_rows", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("assignee", "reason")
        .agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
