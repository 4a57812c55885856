"""Answers marked as copied from an identical question that nobody had answered.

The mark takes an answer out of review, so it needs a source: another question, answered earlier, that is a confirmed
duplicate or has nearly the same text.  Only the earliest source of a question matters.  Questions with the same words
are therefore reduced to one set with its two earliest answers (the second for the question that holds the first), and
copies never meet in pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.operators.similarity import number_sets, similar_sets, text_key, word_sets


def _earliest_by_pairs(claimed: DataFrame, answered: DataFrame, pairs: DataFrame) -> DataFrame:
    a, b = "query_question_uuid", "document_question_uuid"
    ways = [pairs.select(F.col(x).alias("uuid"), F.col(y).alias("source")) for x, y in ((a, b), (b, a))]
    sources = answered.select(F.col("uuid").alias("source"), "answered_at")
    found = ways[0].union(ways[1]).filter("uuid != source").join(claimed, "uuid", "left_semi")
    return found.join(sources, "source").select("uuid", "answered_at")


def _earliest_by_text(claimed: DataFrame, answered: DataFrame, questions: DataFrame, min_similarity: float) -> DataFrame:
    marks = claimed.withColumn("claimed", F.lit(True))
    texts = word_sets(questions).join(answered, "uuid", "left").join(marks, "uuid", "left").filter("claimed OR answered_at IS NOT NULL")
    texts = materialize(texts, "claims-and-sources")
    answer = F.when(F.col("answered_at").isNotNull(), F.struct("answered_at", "uuid"))
    sets = number_sets(texts.groupBy("words").agg(F.min(answer).alias("first"), F.coalesce(F.bool_or("claimed"), F.lit(False)).alias("asked")))
    numbers = sets.select(text_key().alias("_text"), "_sid", "first")
    members = texts.select("uuid", "answered_at", "claimed", text_key().alias("_text")).join(numbers, "_text")

    # The same words: the first answer, or the next one for the question whose own answer it is.
    others = members.filter(F.col("uuid") != F.col("first.uuid")).groupBy("_sid").agg(F.min("answered_at").alias("next"))
    asked = members.filter("claimed").select("uuid", "_sid", "first")
    own = F.col("uuid") == F.col("first.uuid")
    same = asked.join(others, "_sid", "left").select("uuid", F.when(own, F.col("next")).otherwise(F.col("first.answered_at")).alias("answered_at"))

    # Nearly the same words: the first answer of each set that resembles the claim's.
    pairs = materialize(similar_sets(sets, min_similarity, F.col("asked")).select("_a", "_b"), "similar-sets")
    ways = pairs.union(pairs.select("_b", "_a")).toDF("_sid", "source")
    answers = sets.select(F.col("_sid").alias("source"), F.col("first.answered_at").alias("answered_at"))
    near = ways.join(answers, "source").groupBy("_sid").agg(F.min("answered_at").alias("answered_at"))
    return same.union(asked.join(near, "_sid").select("uuid", "answered_at"))


def unbacked_identical_answers(statuses: DataFrame, questions: DataFrame, pairs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Question, worker and time of their latest claim, where no other question had the answer before.

    ``pairs`` are the confirmed duplicate pairs.  A question without text resembles none.
    """
    rows = statuses.filter((F.col("status") == "answered") & F.col("created_at").isNotNull())
    rows = rows.join(questions.select(F.col("uuid").alias("question_uuid")), "question_uuid", "left_semi")
    claims = rows.filter(F.lower("status_reason") == "identical").groupBy("question_uuid", "assignee")
    claims = materialize(claims.agg(F.max("created_at").alias("claimed_at")), "copy-claims")
    answered = rows.groupBy(F.col("question_uuid").alias("uuid")).agg(F.min("created_at").alias("answered_at"))
    answered = materialize(answered, "first-answers")
    claimed = claims.select(F.col("question_uuid").alias("uuid")).distinct()
    found = _earliest_by_pairs(claimed, answered, pairs).union(_earliest_by_text(claimed, answered, questions, float(min_similarity)))
    earliest = found.groupBy(F.col("uuid").alias("question_uuid")).agg(F.min("answered_at").alias("answered_at"))
    unbacked = F.col("answered_at").isNull() | (F.col("answered_at") >= F.col("claimed_at"))
    return claims.join(earliest, "question_uuid", "left").filter(unbacked).select("question_uuid", "assignee", "claimed_at")
