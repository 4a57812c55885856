"""End-user ratings: complaints, resends and rating statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.days import day_on_or_after, ntz_micros, work_day
from reviewdesk.operators.asof import latest_before
from reviewdesk.policy import DEFAULT_POLICY, NO_ATTEMPT, TOO_LATE, QueuePolicy


def known_attempts(questions: DataFrame) -> DataFrame:
    """Distinct attempt ids carried by any question (de-duplicated before any join)."""
    return questions.select("attempt_uuid").filter(F.col("attempt_uuid").isNotNull()).distinct()


def counted_negative(feedback: DataFrame, since: dt.date | None, policy: QueuePolicy = DEFAULT_POLICY) -> Column:
    """Row-level conditions of a rating that can raise a complaint (without the attempt lookup)."""
    return (
        (F.col("score") == 0)
        & F.col("cms_question_uuid").isNotNull()
        & F.col("attempt_uuid").isNotNull()
        & (F.col("attempt_uuid") != F.lit(NO_ATTEMPT))
        & day_on_or_after("created_at", since, policy.day_offset_hours)
        & (F.col("comment_group").isNull() | (F.col("comment_group") != F.lit(TOO_LATE)))
    )


def counted_negative_ratings(
    feedback: DataFrame, questions: DataFrame, since=DEFAULT_POLICY.feedback_since, policy=DEFAULT_POLICY
) -> DataFrame:
    rows = feedback.filter(counted_negative(feedback, since, policy))
    return rows.join(known_attempts(questions), "attempt_uuid", "left_semi")


def latest_negative_feedback(
    feedback: DataFrame, questions: DataFrame, since=DEFAULT_POLICY.feedback_since, policy=DEFAULT_POLICY
) -> DataFrame:
    """Per rated question, the time of its latest counted negative rating.

    The attempt must exist on some question, not necessarily the rated one.
    """
    return (
        counted_negative_ratings(feedback, questions, since, policy)
        .groupBy(F.col("cms_question_uuid").alias("uuid"))
        .agg(F.max("created_at").alias("created_at"))
    )


def complaint_answerer(
    feedback: DataFrame, questions: DataFrame, statuses: DataFrame, since=DEFAULT_POLICY.feedback_since, policy=DEFAULT_POLICY
) -> DataFrame:
    """Per complaint (uuid, complained_at), who gave the answer that the end user had seen by then, and when."""
    rated = counted_negative_ratings(feedback, questions, since, policy)
    complaints = rated.select(F.col("cms_question_uuid").alias("uuid"), "created_at").distinct()
    answers = statuses.filter("status = 'answered'").select(F.col("question_uuid").alias("uuid"), "created_at", "assignee")
    return latest_before(complaints, answers, "uuid", "created_at", "assignee").select(
        "uuid", F.col("created_at").alias("complained_at"), "assignee", F.col("value_at").alias("answered_at")
    )


def complaint_response_time(
    feedback: DataFrame, questions: DataFrame, reviews: DataFrame, since=DEFAULT_POLICY.feedback_since, policy=DEFAULT_POLICY
) -> DataFrame:
    """Per question with a complaint, how long it took from the earliest one to the next finished review.

    ``reviews`` are review records with their time; ``reviewed_before`` tells questions that had a review already.
    """
    complaints = (
        counted_negative_ratings(feedback, questions, since, policy)
        .groupBy(F.col("cms_question_uuid").alias("uuid"))
        .agg(F.min("created_at").alias("complained_at"))
    )
    done = reviews.filter("assessor_status IS NOT NULL AND created_at IS NOT NULL")
    at, complained = F.col("reviewed"), F.col("complained_at")
    rows = complaints.join(done.select(F.col("question_uuid").alias("uuid"), F.col("created_at").alias("reviewed")), "uuid", "left")
    found = rows.groupBy("uuid", "complained_at").agg(
        F.min(F.when(at >= complained, at)).alias("reviewed_at"), F.coalesce(F.bool_or(at < complained), F.lit(False)).alias("reviewed_before")
    )
    hours = (ntz_micros("reviewed_at") - ntz_micros("complained_at")) / F.lit(3.6e9)
    return found.select("uuid", "complained_at", "reviewed_at", hours.alias("response_hours"), "reviewed_before")


def question_feedback_flags(feedback: DataFrame) -> DataFrame:
    """Per rated question id: has a scored rating, has a negative one, negative row count."""
    return (
        feedback.filter(F.col("cms_question_uuid").isNotNull())
        .groupBy(F.col("cms_question_uuid").alias("question_uuid"))
        .agg(
            F.bool_or(F.col("score").isNotNull()).alias("_rated"),
            F.bool_or(F.col("score") == 0).alias("_negative"),
            F.count(F.when(F.col("score") == 0, True)).alias("_negative_rows"),
            F.lit(True).alias("_any"),
        )
    )


def negative_feedback_by_worker(statuses: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per worker: answered questions, rated ones, ones with a negative rating, and the share."""
    answered = statuses.filter((F.col("status") == "answered") & F.col("question_uuid").isNotNull()).select(
        "assignee", "question_uuid"
    ).distinct()
    joined = answered.join(question_feedback_flags(feedback), "question_uuid", "left")
    out = joined.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("answered"),
        F.count(F.when(F.col("_rated"), True)).alias("rated"),
        F.count(F.when(F.col("_negative"), True)).alias("negative"),
    )
    return out.withColumn("negative_share", F.try_divide(F.col("negative").cast("double"), F.col("rated")))


def feedback_daily_summary(feedback: DataFrame, policy: QueuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per work day and complaint group: ratings, rated questions, negatives and mean score."""
    return feedback.groupBy(work_day("created_at", policy.day_offset_hours).alias("day"), "comment_group").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("cms_question_uuid").alias("questions"),
        F.count(F.when(F.col("score") == 0, True)).alias("negative"),
        F.avg("score").alias("avg_score"),
    )


def review_effect_on_feedback(questions: DataFrame, reviewed: DataFrame, feedback: DataFrame) -> DataFrame:
    """Negative-rating rates of reviewed versus unreviewed questions."""
    q = questions.select(F.col("uuid").alias("question_uuid"))
    marked = q.join(reviewed.select("question_uuid", F.lit(True).alias("_r")), "question_uuid", "left").join(
        question_feedback_flags(feedback), "question_uuid", "left"
    )
    out = marked.groupBy(F.coalesce(F.col("_r"), F.lit(False)).alias("reviewed")).agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(F.col("_rated"), True)).alias("rated"),
        F.count(F.when(F.col("_negative"), True)).alias("negative"),
    )
    return out.withColumn("negative_share", F.try_divide(F.col("negative").cast("double"), F.col("rated")))


def cross_attempt_feedback(feedback: DataFrame, questions: DataFrame) -> DataFrame:
    """Ratings whose attempt belongs to other questions but not to the rated one."""
    owners = (
        questions.filter(F.col("attempt_uuid").isNotNull())
        .groupBy("attempt_uuid")
        .agg(F.count(F.lit(1)).alias("owners"))
    )
    rows = feedback.filter(
        F.col("cms_question_uuid").isNotNull()
        & F.col("attempt_uuid").isNotNull()
        & (F.col("attempt_uuid") != F.lit(NO_ATTEMPT))
    ).select("cms_question_uuid", "attempt_uuid", "score", "created_at")
    rated = questions.select(F.col("uuid").alias("cms_question_uuid"), F.col("attempt_uuid").alias("_own_attempt"))
    return (
        rows.join(owners, "attempt_uuid", "inner")
        .join(rated, "cms_question_uuid", "left")
        .filter(F.col("_own_attempt").isNull() | (F.col("_own_attempt") != F.col("attempt_uuid")))
        .select("cms_question_uuid", "attempt_uuid", "score", "created_at", "owners")
    )


def feedback_resends(feedback: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Groups of identical ratings where some rows repeat the previous one within the window.

    Time is cut into cells as wide as the window.  Within a cell every row
    after the first is a resend; the first row of a cell is a resend only when
    the previous non-empty cell of its group ended within the window.  The
    break-finding window therefore sees one row per cell, so a group of
    thousands of copies is reduced map-side before it is ordered.
    """
    keys = ["cms_question_uuid", "attempt_uuid", "score", "comment_group", "user_input"]
    width = window_minutes * 60 * 1_000_000
    us = ntz_micros("created_at")
    rows = feedback.filter(F.col("created_at").isNotNull()).select(*keys, us.alias("_us"))
    cells = rows.groupBy(*keys, F.floor(F.col("_us") / F.lit(width)).alias("_cell")).agg(
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"), F.count(F.lit(1)).alias("_rows")
    )
    w = Window.partitionBy(*keys).orderBy("_cell")
    prev_hi = F.lag("_hi").over(w)
    cells = cells.withColumn(
        "_fresh", F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi > F.lit(width)), 1).otherwise(0)
    )
    out = cells.groupBy(*keys).agg(F.sum("_rows").alias("rows"), F.sum("_fresh").alias("_fresh"))
    return out.select(
        *keys, F.col("rows").cast("long").alias("rows"), (F.col("rows") - F.col("_fresh")).cast("long").alias("resends")
    ).filter(F.col("resends") > 0)
