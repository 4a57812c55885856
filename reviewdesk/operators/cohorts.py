"""Who did what, and when: worker activity, tenure and the task sets.

A *task row* is a distinct (question, worker, work day) with the question's
attempt and popularity.  Status rows are reduced to distinct keys before they
meet ``cms_question``, so the large join carries one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.days import day_on_or_after, work_day
from reviewdesk.functions.text import not_identical_reason
from reviewdesk.policy import DEFAULT_POLICY, QueuePolicy

METHODIST = "methodist"
OPERATOR = "operator"


def account_lifetimes(users: DataFrame, role: str | None, policy: QueuePolicy = DEFAULT_POLICY):
    """Accounts as (name, live_from, live_to); an open end becomes the policy date."""
    u = users if role is None else users.filter(F.col("role") == role)
    return u.select(
        F.col("name").alias("_acct_name"),
        F.col("created_at").alias("_live_from"),
        F.coalesce(F.col("deleted_at"), F.lit(policy.open_account_end).cast("timestamp_ntz")).alias(
            "_live_to"
        ),
    )


def worker_daily_activity(
    statuses: DataFrame, users: DataFrame, role: str = METHODIST, policy: QueuePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Status rows in ``role`` per worker-day, counted once per live account of that role."""
    accounts = account_lifetimes(users, role, policy)
    rows = statuses.filter(F.col("assignee_role") == role).select("assignee", "created_at")
    paired = rows.join(
        accounts,
        (rows["assignee"] == accounts["_acct_name"])
        & rows["created_at"].between(accounts["_live_from"], accounts["_live_to"]),
        "inner",
    )
    return paired.groupBy(
        "assignee", work_day("created_at", policy.day_offset_hours).alias("day")
    ).agg(F.count(F.lit(1)).alias("qty"))


def worker_tenure_days(activity: DataFrame, newcomer_days: int = 3) -> DataFrame:
    """Number each worker's active days; the first ``newcomer_days`` are newcomer days.

    The window holds one row per active day of one worker, so it is bounded by
    the calendar, not by the data volume.
    """
    w = Window.partitionBy("assignee").orderBy("day")
    return activity.select(
        "assignee",
        "day",
        F.row_number().over(w).cast("long").alias("num"),
    ).withColumn("newcomer", F.col("num") <= newcomer_days)


def newcomer_days(tenure: DataFrame) -> DataFrame:
    return tenure.filter(F.col("newcomer")).select("assignee", "day")


ANSWERED, FAILED, CANCELED = "answered", "failed", "canceled"


def work_rows(
    statuses: DataFrame,
    questions: DataFrame,
    tenure: DataFrame,
    policy: QueuePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Every status row any review lane can use, reduced to task keys and joined once.

    Columns: kind (answered, failed, canceled), question_uuid, assignee,
    assignee_role, day, attempt_uuid, popularity, correctness_score,
    design_score and newcomer (the worker-day is a newcomer day).  Rows are
    distinct per (kind, question, worker, role, day).  Answered rows are the
    non-identical answers of methodists and operators since
    ``answered_since``; failed and canceled rows are methodists' since their
    own start dates.  The task sets below are filters of this one table, so
    the status log and ``cms_question`` are scanned and joined once.
    """
    hours = policy.day_offset_hours
    status, role = F.col("status"), F.col("assignee_role")
    kind = (
        F.when(
            (status == ANSWERED) & role.isin(METHODIST, OPERATOR) & not_identical_reason()
            & day_on_or_after("created_at", policy.answered_since, hours),
            F.lit(ANSWERED),
        )
        .when(
            (status == FAILED) & (role == METHODIST) & day_on_or_after("created_at", policy.failed_since, hours),
            F.lit(FAILED),
        )
        .when(
            (status == CANCELED) & (role == METHODIST) & day_on_or_after("created_at", policy.canceled_since, hours),
            F.lit(CANCELED),
        )
    )
    earliest = min(policy.answered_since, policy.failed_since, policy.canceled_since)
    keys = (
        statuses.filter(
            status.isin(ANSWERED, FAILED, CANCELED)
            & role.isin(METHODIST, OPERATOR)
            & day_on_or_after("created_at", earliest, hours)
        )
        .select(
            kind.alias("kind"),
            "question_uuid",
            "assignee",
            "assignee_role",
            work_day("created_at", hours).alias("day"),
        )
        .filter(F.col("kind").isNotNull())
        .distinct()
    )
    q = questions.select(
        F.col("uuid").alias("question_uuid"), "attempt_uuid", "popularity", "correctness_score", "design_score"
    )
    marks = newcomer_days(tenure).withColumn("newcomer", F.lit(True))
    return (
        keys.join(q, "question_uuid", "inner")
        .join(marks, ["assignee", "day"], "left")
        .withColumn("newcomer", F.coalesce(F.col("newcomer"), F.lit(False)))
    )


TASK_COLUMNS = ["question_uuid", "assignee", "attempt_uuid", "popularity", "day"]


def newcomer_tasks_from(work: DataFrame) -> DataFrame:
    return (
        work.filter((F.col("kind") == ANSWERED) & (F.col("assignee_role") == METHODIST) & F.col("newcomer"))
        .select(*TASK_COLUMNS)
        .distinct()
    )


def regular_tasks_from(work: DataFrame) -> DataFrame:
    return work.filter((F.col("kind") == ANSWERED) & ~F.col("newcomer")).select(
        "question_uuid",
        "assignee",
        "assignee_role",
        "attempt_uuid",
        "popularity",
        "day",
        "correctness_score",
        "design_score",
        F.when(F.col("correctness_score").isNotNull(), 1).otherwise(0).alias("flg_checked"),
    )


def status_tasks_from(work: DataFrame, kind: str) -> DataFrame:
    return work.filter(F.col("kind") == kind).select(*TASK_COLUMNS).distinct()
