"""Runnable jobs: each takes a session and the folder holding the six tables.

These are the entry points a scheduler calls.  Each one reads the tables with
their declared schemas, applies the operators with the default policy and
returns the result as a DataFrame (jobs that must persist their result write
it under the session's shared checkpoint folder first and return the written
table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.operators import coverage, feedback, lanes, messages
from reviewdesk.operators import (
    approx,
    arrival,
    assignment,
    copied,
    endusers,
    forecast,
    graph,
    models,
    sampling,
    shifts,
    similarity,
    status_paths,
    strictness,
    validation,
    waiting,
    workers,
)
from reviewdesk.operators import feedback as feedback_ops
from reviewdesk.session import fresh_work_path
from reviewdesk.sources import work_day_log
from reviewdesk.sources.schemas import SCHEMAS
from reviewdesk.sources.tables import table_path
from reviewdesk.streaming import jobs as streams
from reviewdesk.streaming import unanswered
from reviewdesk.plans import history, sinks
from reviewdesk.plans.queue import ReviewQueue
from reviewdesk.sources.tables import load_tables, read_table


def default_output(spark: SparkSession, name: str) -> str:
    """A folder of its own for each run, so that results of earlier runs stay readable."""
    return fresh_work_path(spark, name)


def _queue(spark: SparkSession, folder: str, freeze: bool = False) -> ReviewQueue:
    """Queue steps over the tables.

    Single reports keep plain lineage (their consumers share identical
    subplans, so Spark reuses the exchanges); jobs that build several lanes
    freeze the shared work table and review state once.
    """
    return ReviewQueue(load_tables(spark, folder), freeze=freeze)


# Review state ---------------------------------------------------------------
def reviewed_questions(spark, folder):
    return _queue(spark, folder).reviewed


def confirmed_duplicate_pairs(spark, folder):
    return _queue(spark, folder).confirmed_pairs


def review_covered_questions(spark, folder):
    return _queue(spark, folder).covered


def duplicate_pair_summary(spark, folder):
    return coverage.duplicate_pair_summary(load_tables(spark, folder).duplicates)


# Cohorts and tasks ----------------------------------------------------------
def worker_daily_activity(spark, folder):
    return _queue(spark, folder).activity


def worker_tenure_days(spark, folder):
    return _queue(spark, folder).tenure


def newcomer_tasks(spark, folder):
    return _queue(spark, folder).newcomer_tasks


def regular_tasks(spark, folder):
    return _queue(spark, folder).regular_tasks


def failed_tasks(spark, folder):
    return _queue(spark, folder).failed_tasks


def canceled_tasks(spark, folder):
    return _queue(spark, folder).canceled_tasks


# Quotas ---------------------------------------------------------------------
def regular_review_coverage(spark, folder):
    return _queue(spark, folder).regular_coverage


def newcomer_quota(spark, folder):
    return _queue(spark, folder).newcomer_quota


def failed_quota(spark, folder):
    return _queue(spark, folder).failed_quota


def canceled_quota(spark, folder):
    return _queue(spark, folder).canceled_quota


def trailing_error_rate(spark, folder):
    return _queue(spark, folder).trailing_errors


def expected_defect_rate(spark, folder):
    return _queue(spark, folder).defect_rates


def sample_fraction(spark, folder):
    return _queue(spark, folder).sample_fractions


def regular_quota(spark, folder):
    return _queue(spark, folder).regular_quota


def regular_candidates_ranked(spark, folder):
    return _queue(spark, folder).regular_candidates_ranked


def latest_negative_feedback(spark, folder):
    return _queue(spark, folder).latest_negative


# Lanes and the queue --------------------------------------------------------
def newcomer_lane(spark, folder):
    return _queue(spark, folder).lane("newcomer")


def negative_feedback_lane(spark, folder):
    return _queue(spark, folder).lane("complaint")


def regular_lane(spark, folder):
    return _queue(spark, folder).lane("regular")


def failed_lane(spark, folder):
    return _queue(spark, folder).lane("failed")


def canceled_lane(spark, folder):
    return _queue(spark, folder).lane("canceled")


def popular_lane(spark, folder):
    return _queue(spark, folder).lane("popular")


def review_queue(spark, folder, output: str | None = None):
    """Build the queue, replace the table at ``output`` with it and return it in order."""
    queue = _queue(spark, folder, freeze=True).queue
    path = output or default_output(spark, "review_queue")
    sinks.write_table(queue, path)
    return lanes.order_queue(spark.read.schema(queue.schema).parquet(path))


def review_queue_changes(spark, folder, output: str | None = None, previous: str | None = None):
    """What changed since the queue of the run before, kept at ``previous`` (by default the table ``review_queue_previous``).

    The current queue is kept at ``output``, for the next run to name as its ``previous``.  A run that is repeated
    after a stop compares with the same queue and gives the same changes.
    """
    current = review_queue(spark, folder, output)
    names = SCHEMAS["review_queue_previous"]
    previous = spark.read.schema(names).parquet(previous) if previous else read_table(spark, folder, "review_queue_previous")
    return lanes.queue_changes(current, previous, _queue(spark, folder).covered.withColumnRenamed("question_uuid", "uuid"))


def review_assignment(spark, folder):
    queue = _queue(spark, folder, freeze=True)
    t = load_tables(spark, folder)
    return assignment.review_assignment(queue.queue_rows, t.statuses, t.users)


def frequent_status_paths(spark, folder, min_share: float = 0.01, longest: int = 4):
    return status_paths.frequent_status_paths(load_tables(spark, folder).statuses, min_share, longest)


def complaint_response_time(spark, folder):
    t = load_tables(spark, folder)
    return feedback_ops.complaint_response_time(t.feedback, t.questions, read_table(spark, folder, "cms_review_event"))


def complaint_answerer(spark, folder):
    t = load_tables(spark, folder)
    return feedback_ops.complaint_answerer(t.feedback, t.questions, t.statuses)


def reusable_answers(spark, folder):
    t = load_tables(spark, folder)
    return coverage.reusable_answers(t.questions, t.statuses, coverage.confirmed_duplicate_pairs(t.duplicates))


def review_precision(spark, folder):
    return sampling.review_precision(_queue(spark, folder).regular_tasks)


def unbacked_identical_answers(spark, folder, min_similarity: float = 0.8):
    t = load_tables(spark, folder)
    pairs = coverage.confirmed_duplicate_pairs(t.duplicates)
    return copied.unbacked_identical_answers(t.statuses, t.questions, pairs, min_similarity)


def worker_quality_shift(spark, folder, min_rows: int = 10):
    return shifts.worker_quality_shift(_queue(spark, folder).regular_tasks, min_rows)


def reviewer_strictness(spark, folder, penalty: float = 1.0):
    t = load_tables(spark, folder)
    return strictness.reviewer_strictness(strictness.review_examples(t.statuses, t.questions, t.reviews), penalty)


def answer_time_survival(spark, folder):
    t = load_tables(spark, folder)
    return waiting.answer_time_survival(t.questions, t.statuses)


def status_log_by_work_day(spark, folder, output: str | None = None):
    """Store all status changes by work day at ``output`` and return the stored log."""
    load_tables(spark, folder)
    path = output or fresh_work_path(spark, "status_log_by_work_day")
    work_day_log.load_by_work_day(read_table(spark, folder, "cms_status_arrival"), path)
    return work_day_log.read_work_days(spark, path)


# Messages -------------------------------------------------------------------
def answered_with_reviewer(spark, folder, start=None, end=None):
    t = load_tables(spark, folder)
    return messages.answered_with_reviewer(t.statuses, t.questions, t.reviews, t.users, start, end)


def message_notes(spark, folder):
    return messages.message_notes(load_tables(spark, folder).questions)


def keyword_message_matches(spark, folder, start=None, end=None, keyword="many"):
    t = load_tables(spark, folder)
    return messages.keyword_message_matches(t.statuses, t.questions, t.reviews, t.users, start, end, keyword)


def message_keyword_report(spark, folder, start=None, end=None, keyword="many", output: str | None = None):
    """Build the pay-check export, write it as a file set and return it."""
    t = load_tables(spark, folder)
    report = messages.message_keyword_report(t.statuses, t.questions, t.reviews, t.users, start, end, keyword)
    return sinks.write_and_read(report, output or default_output(spark, "message_keyword_report"))


def multi_task_answer_counts(spark, folder, start=None, end=None, keyword="many"):
    t = load_tables(spark, folder)
    return messages.multi_task_answer_counts(t.statuses, t.questions, start, end, keyword)


def question_links(spark, folder):
    return messages.question_links(load_tables(spark, folder).questions)


def review_outcomes(spark, folder):
    return messages.review_outcomes(load_tables(spark, folder).questions)


# Histories ------------------------------------------------------------------
def busiest_end_user(questions: DataFrame) -> DataFrame:
    """One-row frame with the end user who asked most (ties: smallest id)."""
    return (
        questions.filter(F.col("user_id_external").isNotNull())
        .groupBy("user_id_external")
        .count()
        .orderBy(F.col("count").desc(), "user_id_external")
        .limit(1)
        .select("user_id_external")
    )


def user_task_history(spark, folder, user: str | None = None):
    """History of ``user``; by default of the busiest end user."""
    t = load_tables(spark, folder)
    if user is not None:
        return history.user_task_history(t.questions, t.feedback, user)
    mine = t.questions.join(F.broadcast(busiest_end_user(t.questions)), "user_id_external", "left_semi")
    return history._history(mine, t.feedback, []).orderBy(F.col("created_at").desc_nulls_first())


def user_history_export(spark, folder, output: str | None = None):
    """Write every user's history as one folder per user and return the written rows."""
    t = load_tables(spark, folder)
    path = output or default_output(spark, "user_history_export")
    history.write_user_history_export(history.all_user_histories(t.questions, t.feedback), path)
    return history.read_user_history_export(spark, path)


# Worker monitoring ----------------------------------------------------------
def worker_daily_scorecard(spark, folder):
    t = load_tables(spark, folder)
    return workers.worker_daily_scorecard(t.statuses, t.questions, coverage.reviewed_questions(t.reviews))


def worker_daily_role_split(spark, folder):
    return workers.worker_daily_role_split(load_tables(spark, folder).statuses)


def identical_answer_share(spark, folder):
    return workers.identical_answer_share(load_tables(spark, folder).statuses)


def worker_weekly_rollup(spark, folder):
    return workers.worker_weekly_rollup(load_tables(spark, folder).statuses)


def worker_mistake_trend(spark, folder):
    return workers.worker_mistake_trend(_queue(spark, folder).regular_tasks)


def score_distribution(spark, folder):
    return workers.score_distribution(_queue(spark, folder).regular_tasks)


def newcomer_cohorts(spark, folder):
    rq = _queue(spark, folder)
    return workers.newcomer_cohorts(rq.tenure, rq.newcomer_tasks, rq.reviewed)


def worker_work_sessions(spark, folder):
    return workers.worker_work_sessions(load_tables(spark, folder).statuses)


def repeated_status_rows(spark, folder):
    return workers.repeated_status_rows(load_tables(spark, folder).statuses)


def status_transition_counts(spark, folder):
    return workers.status_transition_counts(load_tables(spark, folder).statuses)


def time_to_first_status(spark, folder):
    t = load_tables(spark, folder)
    return workers.time_to_first_status(t.questions, t.statuses)


def review_outcome_by_worker(spark, folder):
    t = load_tables(spark, folder)
    answered = t.statuses.filter(F.col("status") == "answered").select("assignee", "question_uuid").distinct()
    outcomes = messages.review_outcomes(t.questions).withColumnRenamed("uuid", "question_uuid")
    joined = answered.join(outcomes, "question_uuid", "inner")
    return joined.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count(F.when(F.col("assessing") == "checked", True)).alias("checked"),
        F.count(F.when(F.col("assessing") == "edited", True)).alias("edited"),
        F.count(F.when(F.col("assessing") == "-", True)).alias("unscored"),
    )


def reviewer_workload(spark, folder):
    t = load_tables(spark, folder)
    names = t.users.select(F.col("uuid").alias("author_uuid"), F.col("name").alias("reviewer"))
    finished = F.when(F.col("assessor_status").isNotNull(), F.col("question_uuid"))
    pending = F.when(F.col("assessor_status").isNull(), F.col("question_uuid"))
    per = t.reviews.groupBy("author_uuid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(finished).alias("finished"),
        F.count_distinct(pending).alias("pending"),
        F.count_distinct("assessor_status").alias("statuses"),
    )
    return per.join(names, "author_uuid", "left").select("author_uuid", "reviewer", "records", "finished", "pending", "statuses")


def second_review_disagreements(spark, folder):
    t = load_tables(spark, folder)
    done = t.reviews.filter(F.col("question_uuid").isNotNull() & F.col("assessor_status").isNotNull())
    per = done.groupBy("question_uuid").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("assessor_status")).alias("statuses"),
        F.count_distinct("author_uuid").alias("reviewers"),
    )
    return per.filter(F.col("records") >= 2).select(
        "question_uuid", "records", "statuses", (F.size("statuses") == 1).alias("agree"), "reviewers"
    )


# Ratings and end users -------------------------------------------------------
def negative_feedback_by_worker(spark, folder):
    t = load_tables(spark, folder)
    return feedback_ops.negative_feedback_by_worker(t.statuses, t.feedback)


def feedback_daily_summary(spark, folder):
    return feedback_ops.feedback_daily_summary(load_tables(spark, folder).feedback)


def review_effect_on_feedback(spark, folder):
    t = load_tables(spark, folder)
    return feedback_ops.review_effect_on_feedback(t.questions, coverage.reviewed_questions(t.reviews), t.feedback)


def cross_attempt_feedback(spark, folder):
    t = load_tables(spark, folder)
    return feedback_ops.cross_attempt_feedback(t.feedback, t.questions)


def feedback_resends(spark, folder):
    return feedback_ops.feedback_resends(load_tables(spark, folder).feedback)


def channel_daily_volume(spark, folder):
    t = load_tables(spark, folder)
    return endusers.channel_daily_volume(t.questions, t.statuses)


def end_user_activity(spark, folder):
    t = load_tables(spark, folder)
    return endusers.end_user_activity(t.questions, t.feedback)


def top_end_users(spark, folder, k: int = 20):
    return endusers.top_end_users(load_tables(spark, folder).questions, k)


# Data quality ------------------------------------------------------------------
def _quarantine(labeled: DataFrame, output: str) -> DataFrame:
    """Write clean rows and flagged rows to two tables and return all labeled rows."""
    from reviewdesk.functions.lineage import materialize

    frozen = materialize(labeled, "validation")
    sinks.write_table(frozen.filter(F.col("problem").isNull()).drop("problem"), f"{output}/clean")
    sinks.write_table(frozen.filter(F.col("problem").isNotNull()), f"{output}/quarantine")
    spark = labeled.sparkSession
    clean = spark.read.schema(frozen.drop("problem").schema).parquet(f"{output}/clean")
    flagged = spark.read.schema(frozen.schema).parquet(f"{output}/quarantine")
    return clean.withColumn("problem", F.lit(None).cast("string")).unionByName(flagged)


def status_log_validation(spark, folder, output: str | None = None):
    t = load_tables(spark, folder)
    labeled = validation.status_log_validation(t.statuses, t.questions, t.users)
    return _quarantine(labeled, output or fresh_work_path(spark, "status_log_validation"))


def feedback_validation(spark, folder, output: str | None = None):
    t = load_tables(spark, folder)
    labeled = validation.feedback_validation(t.feedback, t.questions)
    return _quarantine(labeled, output or fresh_work_path(spark, "feedback_validation"))


def review_record_validation(spark, folder, output: str | None = None):
    t = load_tables(spark, folder)
    labeled = validation.review_record_validation(t.reviews, t.questions, t.users)
    return _quarantine(labeled, output or fresh_work_path(spark, "review_record_validation"))


def message_json_validation(spark, folder):
    from reviewdesk.functions.messages import json_kind, parsed

    q = load_tables(spark, folder).questions
    v = parsed("messages")
    arr = F.try_variant_get(v, "$", "array<variant>")
    texts = F.filter(
        arr, lambda e: F.schema_of_variant(F.try_variant_get(e, "$.text", "variant")) == F.lit("STRING")
    )
    kind = F.when(F.col("messages").isNull(), "null").when(v.isNull(), "invalid").otherwise(json_kind(v))
    is_array = kind == "array"
    chars = F.aggregate(
        texts, F.lit(0).cast("long"), lambda acc, e: acc + F.char_length(F.try_variant_get(e, "$.text", "string"))
    )
    return q.select(
        "uuid",
        kind.alias("kind"),
        F.when(is_array, F.size(arr)).cast("int").alias("n_elements"),
        F.when(is_array, F.size(texts)).cast("int").alias("n_text"),
        F.when(is_array, chars).cast("long").alias("text_chars"),
    )


def staff_account_gaps(spark, folder):
    t = load_tables(spark, folder)
    return validation.staff_account_gaps(t.statuses, t.users)


def duplicate_clusters(spark, folder):
    return graph.duplicate_clusters(_queue(spark, folder).confirmed_pairs)


def transitive_review_coverage(spark, folder):
    rq = _queue(spark, folder)
    return graph.transitive_review_coverage(rq.reviewed, graph.duplicate_clusters(rq.confirmed_pairs))


def question_current_state_upsert(spark, folder, output: str | None = None):
    """Merge the status log into a question-state table by streaming it, and return the table."""
    t = load_tables(spark, folder)
    root = output or fresh_work_path(spark, "question_state")
    streams.run_question_state(spark, table_path(folder, "cms_question_status"), root)
    return streams.question_state_result(spark, root, t.questions)


# Approximate and learned -------------------------------------------------------
def approx_daily_distinct_end_users(spark, folder):
    return approx.approx_daily_distinct_end_users(load_tables(spark, folder).questions)


def approx_worker_score_quantiles(spark, folder):
    return approx.approx_worker_score_quantiles(_queue(spark, folder).regular_tasks)


def approx_frequent_note_words(spark, folder):
    return approx.approx_frequent_note_words(load_tables(spark, folder).questions)


def near_duplicate_questions(spark, folder):
    return similarity.near_duplicate_questions(load_tables(spark, folder).questions)


def review_mistake_model(spark, folder):
    return models.review_mistake_model(_queue(spark, folder).regular_tasks)


def complaint_group_classifier(spark, folder):
    return models.complaint_group_classifier(load_tables(spark, folder).feedback)


def daily_answer_volume_forecast(spark, folder):
    return forecast.daily_answer_volume_forecast(load_tables(spark, folder).statuses)


def late_status_rows(spark, folder):
    load_tables(spark, folder)
    return arrival.late_status_rows(read_table(spark, folder, "cms_status_arrival"))


# Streams -----------------------------------------------------------------------
def streaming_worker_day_counts(spark, folder, output: str | None = None):
    root = output or fresh_work_path(spark, "worker_day_counts")
    load_tables(spark, folder)
    streams.run_worker_day_counts(spark, table_path(folder, "cms_question_status"), root)
    return streams.worker_day_counts_result(spark, root)


def streaming_hourly_status_volume(spark, folder, output: str | None = None):
    root = output or fresh_work_path(spark, "hourly_status_volume")
    load_tables(spark, folder)
    streams.run_hourly_status_volume(spark, table_path(folder, "cms_question_status"), root)
    return streams.hourly_status_volume_result(spark, root)


def streaming_negative_feedback_alerts(spark, folder, output: str | None = None):
    t = load_tables(spark, folder)
    root = output or fresh_work_path(spark, "negative_feedback_alerts")
    streams.run_negative_feedback_alerts(spark, table_path(folder, "cms_feedback"), t.questions, root)
    return streams.latest_complaints_result(spark, root)


def streaming_unanswered_questions(spark, folder, output: str | None = None, hours: int = 24):
    """Stream questions and received status changes into the table of alerts at ``output``, and return the alerts."""
    load_tables(spark, folder)
    root = output or fresh_work_path(spark, "unanswered_questions")
    sources = table_path(folder, "cms_question"), table_path(folder, "cms_status_arrival")
    unanswered.run_unanswered_questions(spark, *sources, root, hours)
    return unanswered.unanswered_questions_result(spark, root)


def quota_fill_status(spark, folder):
    return _queue(spark, folder, freeze=True).quota_fill_status


def review_backlog_by_lane(spark, folder):
    return _queue(spark, folder, freeze=True).backlog_by_lane


def review_agreement_by_worker(spark, folder):
    t = load_tables(spark, folder)
    return workers.review_agreement_by_worker(t.statuses, t.reviews)
