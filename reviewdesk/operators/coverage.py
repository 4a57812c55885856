"""Review state: which questions are reviewed or covered by a duplicate.

* ``reviewed_questions`` - questions with a finished review record.
* ``confirmed_duplicate_pairs`` - ordered pairs accepted in round one and not
  vetoed in a later round on the same ordered pair.
* ``review_covered_questions`` - reviewed questions plus their confirmed
  duplicates one hop away in either direction; these need no more review.
* ``duplicate_pair_summary`` - judgement statistics per ordered pair.

All of them are aggregations with map-side combining, so a pair or question
that carries a large share of the rows does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def judging_round(order: str = "order") -> F.Column:
    """Round of a judgement; a NULL order means round one."""
    return F.coalesce(F.col(order), F.lit(1))


def reviewed_questions(reviews: DataFrame) -> DataFrame:
    """Distinct non-NULL question ids with a non-NULL review status."""
    return (
        reviews.filter(F.col("assessor_status").isNotNull() & F.col("question_uuid").isNotNull())
        .select("question_uuid")
        .distinct()
    )


def _pair_flags(duplicates: DataFrame) -> DataFrame:
    rnd = judging_round()
    rel = F.col("relevance")
    return (
        duplicates.filter(
            F.col("query_question_uuid").isNotNull() & F.col("document_question_uuid").isNotNull()
        )
        .groupBy("query_question_uuid", "document_question_uuid")
        .agg(
            F.count(F.lit(1)).alias("judgements"),
            F.count_distinct(rnd).alias("rounds"),
            F.coalesce(F.bool_or((rnd == 1) & (rel == 1)), F.lit(False)).alias("accepted_first"),
            F.coalesce(F.bool_or((rnd > 1) & (rel == 0)), F.lit(False)).alias("vetoed_later"),
            F.coalesce(F.bool_or((rnd > 1) & (rel == 1)), F.lit(False)).alias("confirmed_later"),
        )
    )


def confirmed_duplicate_pairs(duplicates: DataFrame) -> DataFrame:
    """Ordered pairs with a round-one acceptance and no later veto."""
    rnd = judging_round()
    rel = F.col("relevance")
    return (
        duplicates.filter(
            F.col("query_question_uuid").isNotNull() & F.col("document_question_uuid").isNotNull()
        )
        .groupBy("query_question_uuid", "document_question_uuid")
        .agg(
            F.bool_or((rnd == 1) & (rel == 1)).alias("_accept"),
            F.bool_or((rnd > 1) & (rel == 0)).alias("_veto"),
        )
        .filter(F.col("_accept") & ~F.coalesce(F.col("_veto"), F.lit(False)))
        .select("query_question_uuid", "document_question_uuid")
    )


def review_covered_questions(reviewed: DataFrame, pairs: DataFrame) -> DataFrame:
    """``reviewed`` plus one confirmed-duplicate hop in both directions."""
    edges = pairs.select(
        F.col("query_question_uuid").alias("src"), F.col("document_question_uuid").alias("dst")
    ).unionByName(
        pairs.select(
            F.col("document_question_uuid").alias("src"), F.col("query_question_uuid").alias("dst")
        )
    )
    hop = edges.join(
        reviewed.select(F.col("question_uuid").alias("src")), "src", "left_semi"
    ).select(F.col("dst").alias("question_uuid"))
    return reviewed.select("question_uuid").unionByName(hop).distinct()


def duplicate_pair_summary(duplicates: DataFrame) -> DataFrame:
    """Per judged ordered pair: counts, round flags, confirmation, reverse judging."""
    flags = _pair_flags(duplicates)
    reverse = flags.select(
        F.col("document_question_uuid").alias("query_question_uuid"),
        F.col("query_question_uuid").alias("document_question_uuid"),
        F.lit(True).alias("reverse_judged"),
    )
    return (
        flags.join(reverse, ["query_question_uuid", "document_question_uuid"], "left")
        .select(
            "query_question_uuid",
            "document_question_uuid",
            "judgements",
            "rounds",
            "accepted_first",
            "vetoed_later",
            "confirmed_later",
            (F.col("accepted_first") & ~F.col("vetoed_later")).alias("confirmed"),
            F.coalesce(F.col("reverse_judged"), F.lit(False)).alias("reverse_judged"),
        )
    )


def review_state(reviews: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Covered questions with ``reviewed`` = directly reviewed (else covered by a duplicate)."""
    reviewed = reviewed_questions(reviews)
    covered = review_covered_questions(reviewed, confirmed_duplicate_pairs(duplicates))
    marks = reviewed.withColumn("reviewed", F.lit(True))
    return covered.join(marks, "question_uuid", "left").select(
        "question_uuid", F.coalesce(F.col("reviewed"), F.lit(False)).alias("reviewed")
    )


def reusable_answers(questions: DataFrame, statuses: DataFrame, pairs: DataFrame) -> DataFrame:
    """Open questions with an answered duplicate: how many such duplicates, and the best scored one to copy from.

    ``pairs`` are the confirmed duplicate pairs; one hop counts, in either direction.
    """
    done = statuses.filter(F.col("status").isin("answered", "canceled")).groupBy(F.col("question_uuid").alias("uuid"))
    done = done.agg(F.bool_or(F.col("status") == "answered").alias("answered"))
    asked = questions.select("uuid", (F.col("correctness_score") + F.col("design_score")).alias("score")).join(done, "uuid", "left")
    usable = asked.filter("answered").select(F.col("uuid").alias("answer_uuid"), "score")
    ways = [("query_question_uuid", "document_question_uuid"), ("document_question_uuid", "query_question_uuid")]
    first, second = (pairs.select(F.col(a).alias("uuid"), F.col(b).alias("answer_uuid")) for a, b in ways)
    found = first.union(second).distinct().join(usable, "answer_uuid")
    # Ranked by score, unscored ones last, then by id.
    rank = F.struct(F.col("score").isNull(), (-F.col("score")).alias("less"), "answer_uuid", "score")
    best = found.groupBy("uuid").agg(F.count(F.lit(1)).alias("answers"), F.min(rank).alias("best"))
    return best.join(asked.filter("answered IS NULL"), "uuid", "left_semi").select("uuid", "answers", "best.answer_uuid", F.col("best.score").cast("int").alias("score"))
