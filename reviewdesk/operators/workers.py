"""Worker monitoring: daily scorecards, role splits, copy behaviour, weekly
rollups, error trends and work sessions.

All of these are grouped aggregations (combined map-side) over the status log,
joined to per-question facts that are reduced to one row per question first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.days import ntz_micros, week_start, work_day
from reviewdesk.functions.text import IDENTICAL_REASON
from reviewdesk.policy import DEFAULT_POLICY, QueuePolicy

STATUSES = ("answered", "failed", "canceled", "in_progress")


def worker_daily_scorecard(statuses: DataFrame, questions: DataFrame, reviewed: DataFrame, policy=DEFAULT_POLICY):
    """Per worker-day: questions per status, reviewed answers and their mean correctness."""
    day = work_day("created_at", policy.day_offset_hours)
    rows = statuses.select("assignee", day.alias("day"), "question_uuid", "status")
    groups = rows.select("assignee", "day").distinct()
    keyed = rows.filter(F.col("question_uuid").isNotNull() & F.col("status").isin(*STATUSES)).distinct()
    facts = questions.select(F.col("uuid").alias("question_uuid"), "correctness_score").join(
        reviewed.select("question_uuid", F.lit(True).alias("_reviewed")), "question_uuid", "full"
    )
    marked = keyed.join(facts, "question_uuid", "left")
    answered = F.col("status") == "answered"
    counts = marked.groupBy("assignee", "day").agg(
        *[F.count(F.when(F.col("status") == s, True)).alias(s) for s in STATUSES],
        F.count(F.when(answered & F.col("_reviewed"), True)).alias("reviewed"),
        F.avg(F.when(answered, F.col("correctness_score"))).alias("avg_correctness"),
    )
    zero = F.lit(0).cast("long")
    return groups.join(counts, [groups.assignee.eqNullSafe(counts.assignee), groups.day.eqNullSafe(counts.day)], "left").select(
        groups.assignee,
        groups.day,
        *[F.coalesce(counts[s], zero).alias(s) for s in STATUSES],
        F.coalesce(counts.reviewed, zero).alias("reviewed"),
        counts.avg_correctness,
    )


def worker_daily_role_split(statuses: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    """Worker-days with answers in both roles, and how many questions fall in each."""
    day = work_day("created_at", policy.day_offset_hours)
    rows = statuses.filter(
        (F.col("status") == "answered") & F.col("assignee_role").isin("methodist", "operator")
    ).select("assignee", day.alias("day"), "assignee_role", "question_uuid")
    per_q = rows.groupBy("assignee", "day", "question_uuid").agg(
        F.bool_or(F.col("assignee_role") == "methodist").alias("_m"),
        F.bool_or(F.col("assignee_role") == "operator").alias("_o"),
    )
    out = per_q.groupBy("assignee", "day").agg(
        F.bool_or("_m").alias("_any_m"),
        F.bool_or("_o").alias("_any_o"),
        F.count(F.when(F.col("_m") & F.col("question_uuid").isNotNull(), True)).alias("methodist_questions"),
        F.count(F.when(F.col("_o") & F.col("question_uuid").isNotNull(), True)).alias("operator_questions"),
        F.count(F.when(F.col("_m") & F.col("_o") & F.col("question_uuid").isNotNull(), True)).alias("both_roles"),
    )
    return out.filter(F.col("_any_m") & F.col("_any_o")).drop("_any_m", "_any_o")


def identical_answer_share(statuses: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    """Per worker-day: answered questions, those marked identical (untrimmed), and the share."""
    day = work_day("created_at", policy.day_offset_hours)
    rows = statuses.filter(F.col("status") == "answered").select(
        "assignee", day.alias("day"), "question_uuid",
        (F.lower(F.col("status_reason")) == F.lit(IDENTICAL_REASON)).alias("_identical"),
    )
    per_q = rows.groupBy("assignee", "day", "question_uuid").agg(
        F.coalesce(F.bool_or("_identical"), F.lit(False)).alias("_identical")
    )
    out = per_q.groupBy("assignee", "day").agg(
        F.count("question_uuid").alias("answered"),
        F.count(F.when(F.col("_identical") & F.col("question_uuid").isNotNull(), True)).alias("identical"),
    )
    return out.withColumn("share", F.try_divide(F.col("identical").cast("double"), F.col("answered")))


def worker_weekly_rollup(statuses: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    """Distinct answered questions per worker-week, per worker, and in total (one rollup)."""
    day = work_day("created_at", policy.day_offset_hours)
    rows = statuses.filter((F.col("status") == "answered") & F.col("question_uuid").isNotNull()).select(
        "assignee", week_start(day).alias("week"), "question_uuid"
    )
    out = rows.rollup("assignee", "week").agg(
        F.grouping_id().alias("_level"), F.count_distinct("question_uuid").alias("answered")
    )
    level = F.when(F.col("_level") == 0, "worker_week").when(F.col("_level") == 1, "worker").otherwise("total")
    return out.select(level.alias("level"), "assignee", "week", "answered")


def checked_regular(regular: DataFrame) -> DataFrame:
    return regular.filter(F.col("flg_checked") == 1)


def worker_mistake_trend(regular: DataFrame, policy: QueuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Weekly reviewed error level per worker on regular work (rows averaged)."""
    out = checked_regular(regular).groupBy("assignee", week_start("day").alias("week")).agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.avg("correctness_score").alias("avg_correctness"),
        F.avg("design_score").alias("avg_design"),
    )
    mistake = F.lit(100.0) - (
        F.lit(policy.correctness_weight) * F.col("avg_correctness") + F.lit(policy.design_weight) * F.col("avg_design")
    )
    return out.withColumn("mistake", mistake)


def score_distribution(regular: DataFrame) -> DataFrame:
    """Ten-point histogram of reviewed correctness scores by role."""
    bucket = (F.floor(F.col("correctness_score") / 10) * 10).cast("int")
    return checked_regular(regular).groupBy("assignee_role", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("question_uuid").alias("questions")
    )


def newcomer_cohorts(tenure: DataFrame, newcomer_tasks: DataFrame, reviewed: DataFrame, newcomer_days: int = 3):
    """Per methodist: first day, newcomer days, and newcomer answers reviewed."""
    days = tenure.groupBy("assignee").agg(
        F.min("day").alias("first_day"),
        F.array_sort(F.collect_list(F.when(F.col("num") <= newcomer_days, F.col("day")))).alias("newcomer_days"),
    )
    work = newcomer_tasks.select("assignee", "question_uuid").distinct().join(
        reviewed.select("question_uuid", F.lit(True).alias("_r")), "question_uuid", "left"
    ).groupBy("assignee").agg(
        F.count(F.lit(1)).alias("newcomer_answered"), F.count("_r").alias("newcomer_reviewed")
    )
    zero = F.lit(0).cast("long")
    return days.join(work, "assignee", "left").select(
        "assignee",
        "first_day",
        "newcomer_days",
        F.coalesce("newcomer_answered", zero).alias("newcomer_answered"),
        F.coalesce("newcomer_reviewed", zero).alias("newcomer_reviewed"),
    )


def worker_work_sessions(statuses: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each worker's activity into sessions separated by breaks longer than ``gap``.

    Time is cut into cells as wide as the gap.  Two rows in one cell are less
    than a gap apart, so a break can only fall between consecutive non-empty
    cells of a worker.  The window that finds breaks therefore runs over at
    most one row per cell (bounded by the calendar, 48 a day for 30 minutes),
    never over a busy worker's rows.
    """
    gap = gap_minutes * 60 * 1_000_000
    micros = ntz_micros("created_at")
    rows = statuses.filter(F.col("created_at").isNotNull()).select(
        "assignee", "question_uuid", "created_at", F.floor(micros / F.lit(gap)).alias("_cell"), micros.alias("_us")
    )
    cells = rows.groupBy("assignee", "_cell").agg(
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"),
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), F.count(F.lit(1)).alias("_rows"),
    )
    w = Window.partitionBy("assignee").orderBy("_cell")
    prev_hi = F.lag("_hi").over(w)
    cells = cells.withColumn("_new", F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi > F.lit(gap)), 1).otherwise(0))
    cells = cells.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = cells.groupBy("assignee", "_sid").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_rows").alias("rows")
    )
    cell_sid = cells.select(F.col("assignee").alias("_a"), F.col("_cell").alias("_c"), "_sid")
    qs = (
        rows.filter(F.col("question_uuid").isNotNull())
        .select("assignee", "_cell", "question_uuid")
        .distinct()
        .join(cell_sid, F.col("assignee").eqNullSafe(F.col("_a")) & (F.col("_cell") == F.col("_c")))
        .groupBy(F.col("_a").alias("_qa"), F.col("_sid").alias("_qs"))
        .agg(F.count_distinct("question_uuid").alias("questions"))
    )
    out = sessions.join(
        qs, F.col("assignee").eqNullSafe(F.col("_qa")) & (F.col("_sid") == F.col("_qs")), "left"
    ).select(
        "assignee",
        "session_start",
        "session_end",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(F.col("questions"), F.lit(0).cast("long")).alias("questions"),
    )
    return out


def repeated_status_rows(statuses: DataFrame) -> DataFrame:
    """Groups of identical status rows (NULLs equal) with more than one copy."""
    cols = ["question_uuid", "assignee", "assignee_role", "status", "status_reason", "created_at"]
    return statuses.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def status_transition_counts(statuses: DataFrame) -> DataFrame:
    """Counts of (previous status, next status) over each question's de-duplicated log.

    The window runs per question: one question's status log is a handful of
    workflow steps, not a share of the table.
    """
    cols = ["question_uuid", "assignee", "assignee_role", "status", "status_reason", "created_at"]
    rows = statuses.filter(F.col("question_uuid").isNotNull()).select(*cols).distinct()
    w = Window.partitionBy("question_uuid").orderBy(
        F.col("created_at").asc_nulls_last(), F.col("status").asc_nulls_last(), F.col("assignee").asc_nulls_last(),
        F.col("assignee_role").asc_nulls_last(), F.col("status_reason").asc_nulls_last(),
    )
    first = F.row_number().over(w) == 1
    prev = F.lag("status").over(w)
    trans = rows.select(F.when(first, F.lit("start")).otherwise(prev).alias("from_status"), F.col("status").alias("to_status"))
    return trans.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


FINAL_RANK = {"answered": 1, "failed": 2, "canceled": 3}


def time_to_first_status(questions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Minutes from question creation to its first final status (ties: answered, failed, canceled)."""
    rank = F.when(F.col("status") == "answered", 1).when(F.col("status") == "failed", 2).otherwise(3)
    first = (
        statuses.filter(F.col("status").isin(*FINAL_RANK) & F.col("question_uuid").isNotNull())
        .groupBy(F.col("question_uuid").alias("uuid"))
        .agg(
            F.min(
                F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at"), rank.alias("r"), F.col("status"))
            ).alias("_f")
        )
    )
    q = questions.select("uuid", F.col("created_at").alias("_q_at"))
    return first.join(q, "uuid", "inner").select(
        "uuid",
        F.col("_f.status").alias("first_status"),
        F.col("_f.created_at").alias("first_at"),
        ((ntz_micros(F.col("_f.created_at")) - ntz_micros("_q_at")) / F.lit(60_000_000.0)).alias("minutes"),
    )


def review_agreement_by_worker(statuses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per worker: answered questions reviewed twice or more, and how many of those reviews agree.

    Shows whose work reviewers disagree on, to calibrate reviewers against a
    worker's record.  Reviews are reduced to one row per question first.
    """
    done = reviews.filter(F.col("question_uuid").isNotNull() & F.col("assessor_status").isNotNull())
    per_q = done.groupBy("question_uuid").agg(
        F.count(F.lit(1)).alias("_records"), F.count_distinct("assessor_status").alias("_statuses")
    ).filter(F.col("_records") >= 2)
    answered = statuses.filter((F.col("status") == "answered") & F.col("question_uuid").isNotNull()).select(
        "assignee", "question_uuid"
    ).distinct()
    out = answered.join(per_q, "question_uuid").groupBy("assignee").agg(
        F.count(F.lit(1)).alias("multi_reviewed"),
        F.count(F.when(F.col("_statuses") == 1, True)).alias("agreeing"),
    )
    return out.withColumn("agreement_share", F.col("agreeing").cast("double") / F.col("multi_reviewed"))
