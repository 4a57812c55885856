"""Keyword search in message histories, links and review outcomes.

The pay-check export looks for methodists' answers whose messages mention a
keyword (by default ``many``: one answer that solves many tasks).  Messages
are unnested and matched first, so the fan-out of answers times review records
is only paid for matching questions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.days import day_between, work_day
from reviewdesk.functions.messages import element_text, elements
from reviewdesk.functions.text import contains_keyword, not_identical_reason
from reviewdesk.policy import CHANNEL_LINK_PREFIXES, DEFAULT_POLICY, QUESTION_LINK_PREFIX, QueuePolicy


def message_notes(questions: DataFrame, *carried: Column) -> DataFrame:
    """One row per element of each valid messages array: uuid, pos, lower-cased text and the columns ``carried``."""
    found = questions.select("uuid", *carried, F.posexplode(elements("messages")).alias("pos", "_element"))
    note = F.lower(element_text("_element")).alias("note")
    return found.withColumn("pos", F.col("pos").cast("int")).select("uuid", "pos", note, *found.columns[1:-2])


def may_mention(messages: str, keyword: str) -> Column:
    """False for JSON texts of which no part can hold the keyword; a backslash may hide any character of it."""
    return contains_keyword(F.lower(messages), keyword) | F.col(messages).contains("\\")


def matching_notes(questions: DataFrame, keyword: str, *carried: Column) -> DataFrame:
    notes = message_notes(questions.filter(may_mention("messages", keyword)), *carried)
    return notes.filter(contains_keyword("note", keyword))


def corr_des() -> Column:
    return (F.col("correctness_score") + F.col("design_score")).cast("int")


def answered_rows(
    statuses: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    policy: QueuePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Methodists' non-identical answers with a work day in [start, end]."""
    return statuses.filter(
        (F.col("status") == "answered")
        & (F.col("assignee_role") == "methodist")
        & not_identical_reason()
        & day_between("created_at", start, end, policy.day_offset_hours)
    ).select("created_at", "question_uuid", "assignee")


def _with_reviews(df: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    recs = reviews.select("question_uuid", "assessor_status", "author_uuid")
    accounts = users.select(F.col("uuid").alias("author_uuid"), F.col("name").alias("reviewer"))
    return df.join(recs, "question_uuid", "left").join(accounts, "author_uuid", "left")


def answered_with_reviewer(
    statuses, questions, reviews, users, start=None, end=None, policy=DEFAULT_POLICY
) -> DataFrame:
    """Each answer paired with every review record of its question and the reviewer's name."""
    q = questions.select(
        F.col("uuid").alias("question_uuid"), "user_id_external", "user_type_external", corr_des().alias("corr_des")
    )
    rows = answered_rows(statuses, start, end, policy).join(q, "question_uuid", "inner")
    return _with_reviews(rows, reviews, users).select(
        "created_at",
        "question_uuid",
        "assignee",
        "user_id_external",
        "user_type_external",
        "corr_des",
        "assessor_status",
        "reviewer",
    )


def _keyword_candidates(statuses, questions, reviews, users, start, end, keyword, policy):
    """Answers in range with their questions' matching messages; only the messages of such questions are parsed."""
    rows = answered_rows(statuses, start, end, policy)
    asked = questions.join(rows.select(F.col("question_uuid").alias("uuid")), "uuid", "left_semi")
    carried = [F.col("user_id_external"), F.col("user_type_external"), corr_des().alias("corr_des")]
    hits = matching_notes(asked, keyword, *carried).withColumnRenamed("uuid", "question_uuid")
    return _with_reviews(rows.join(hits, "question_uuid"), reviews, users)


def keyword_message_matches(
    statuses, questions, reviews, users, start=None, end=None, keyword="many", policy=DEFAULT_POLICY
) -> DataFrame:
    """Every (answer, review record, matching message) combination."""
    return _keyword_candidates(statuses, questions, reviews, users, start, end, keyword, policy).select(
        "created_at", "question_uuid", "assignee", "pos", "note", "reviewer", "assessor_status"
    )


def first_per_key(df: DataFrame, key: str, order: list[Column], payload: list[str]) -> DataFrame:
    """Keep one row per ``key``: the least by ``order``, as a partial aggregation.

    ``min`` over a struct is combined map-side, so a key holding many rows is
    reduced before the shuffle instead of sorted in one task.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload])
    return df.groupBy(key).agg(F.min(packed).alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in payload]
    )


def user_link(
    channel: Column, user_id: Column, prefixes: dict[str, str] | None = None
) -> Column:
    """Channel-specific link to the end user; '-' for unknown or NULL channels."""
    prefixes = CHANNEL_LINK_PREFIXES if prefixes is None else prefixes
    expr = None
    for name, prefix in prefixes.items():
        link = F.concat(F.lit(prefix), user_id)
        expr = F.when(channel == name, link) if expr is None else expr.when(channel == name, link)
    return F.lit("-") if expr is None else expr.otherwise(F.lit("-"))


def assessing(score_sum: Column) -> Column:
    """Review outcome from correctness + design: 200 checked, positive edited, else '-'."""
    return F.when(score_sum == 200, "checked").when(score_sum > 0, "edited").otherwise("-")


def message_keyword_report(
    statuses,
    questions,
    reviews,
    users,
    start: dt.date | None = None,
    end: dt.date | None = None,
    keyword: str = "many",
    question_prefix: str = QUESTION_LINK_PREFIX,
    channel_prefixes: dict[str, str] | None = None,
    policy: QueuePolicy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per answer time with a keyword match, for the manual pay check.

    Of the candidates sharing a timestamp the one with the smallest question
    id, message position, reviewer name (NULLs last) and assignee is kept.
    ``count`` and ``how_solved`` are empty for the reviewer to fill in.
    """
    cands = _keyword_candidates(statuses, questions, reviews, users, start, end, keyword, policy)
    order = [
        F.col("question_uuid"),
        F.col("pos"),
        F.col("reviewer").isNull(),
        F.col("reviewer"),
        F.col("assignee").isNull(),
        F.col("assignee"),
    ]
    payload = ["question_uuid", "assignee", "note", "user_id_external", "user_type_external", "reviewer", "corr_des"]
    best = first_per_key(cands, "created_at", order, payload)
    return best.select(
        "created_at",
        F.concat(F.lit(question_prefix), F.col("question_uuid")).alias("link"),
        "assignee",
        "note",
        F.lit("").alias("count"),
        user_link(F.col("user_type_external"), F.col("user_id_external"), channel_prefixes).alias("user"),
        F.lit("").alias("how_solved"),
        F.col("reviewer").alias("assessor"),
        assessing(F.col("corr_des")).alias("assessing"),
    )


def question_links(questions, question_prefix=QUESTION_LINK_PREFIX, channel_prefixes=None) -> DataFrame:
    """Link to each question's page and to its end user's session."""
    return questions.select(
        "uuid",
        F.concat(F.lit(question_prefix), F.col("uuid")).alias("link"),
        user_link(F.col("user_type_external"), F.col("user_id_external"), channel_prefixes).alias("user"),
    )


def review_outcomes(questions: DataFrame) -> DataFrame:
    """Per question: score sum and outcome (checked, edited or '-')."""
    return questions.select("uuid", corr_des().alias("corr_des")).withColumn("assessing", assessing(F.col("corr_des")))


def multi_task_answer_counts(
    statuses, questions, start=None, end=None, keyword="many", policy=DEFAULT_POLICY
) -> DataFrame:
    """Per methodist and day: answered questions whose messages mention the keyword."""
    rows = answered_rows(statuses, start, end, policy).select(
        "assignee", work_day("created_at", policy.day_offset_hours).alias("day"), "question_uuid"
    ).distinct()
    notes = matching_notes(questions, keyword).select(F.col("uuid").alias("question_uuid"), "pos").distinct()
    return rows.join(notes, "question_uuid", "inner").groupBy("assignee", "day").agg(
        F.count_distinct("question_uuid").alias("questions"),
        F.count(F.lit(1)).alias("notes"),
    )
