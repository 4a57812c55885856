"""Dealing the review queue out to the reviewers.

Nobody may review a question that they worked on themselves, yet at every point of the queue all reviewers should
have had about the same number of questions.  ``deal`` hands questions out in rounds, in which each reviewer takes one
at most.  A round ends early only when all who still wait are barred both from the next question and from one that was
dealt in the round; so what they miss never exceeds what they are barred from.

The queue is cut into slices of consecutive questions, which separate tasks deal.  A slice leaves its last, unfinished
round open.  These leftovers, less than one question a reviewer and slice, are dealt together in a second pass.
Each pass adds one to the largest difference between two reviewers, so it is two, besides the questions barred.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.operators.lanes import QUEUE_ORDER
from reviewdesk.operators.numbering import number_rows

#: Questions in a slice, at least, and slices at most: together they bound the second pass.
SLICE_ROWS, MAX_SLICES = 50_000, 2_000


def deal(barred: Sequence[Collection[int]], reviewers: int) -> tuple[list[int], int]:
    """A reviewer (0, 1, ...) for each question, and the question with which the last, unfinished round begins.

    ``barred`` has the reviewers who may not take each question; somebody must be left to take it.
    """
    takers: list[int] = []
    begin, waiting, dealt = 0, dict.fromkeys(range(reviewers)), {}
    for question, bars in enumerate(barred):
        taker = next((r for r in waiting if r not in bars), None)
        if taker is None:
            # Somebody who had a question takes this one instead, if one who waits may have the other.
            swaps = ((r, w) for r in dealt if r not in bars for w in waiting if w not in barred[dealt[r]])
            taker, other = next(swaps, (None, None))
            if taker is None:
                begin, waiting, dealt = question, dict.fromkeys(range(reviewers)), {}
                taker = next(r for r in waiting if r not in bars)
            else:
                takers[dealt[taker]], dealt[other] = other, dealt[taker]
                del waiting[other]
        waiting.pop(taker, None)
        dealt[taker] = question
        takers.append(taker)
        if not waiting:
            begin, waiting, dealt = question + 1, dict.fromkeys(range(reviewers)), {}
    return takers, begin


def _dealt(questions: DataFrame, by: str, reviewers: int, leave_open: bool) -> DataFrame:
    """place and reviewer of each question of a slice; no reviewer in rounds left open."""

    def deal_slice(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        takers, begin = deal([frozenset(bars) for bars in rows["barred"]], reviewers)
        if leave_open:
            takers[begin:] = [None] * (len(takers) - begin)
        return pd.DataFrame({"place": rows["place"].to_numpy(), "reviewer": pd.array(takers, "Int64")})

    return questions.groupBy(by).applyInPandas(deal_slice, "place long, reviewer long")


def review_assignment(queue: DataFrame, statuses: DataFrame, users: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Each question of the queue with its place, the reviewer who gets it and its turn among that reviewer's questions.

    Reviewers are the active accounts with the role ``assessor``.  One whose name stands in a question's status log
    never gets that question; a question that is barred from everybody has no reviewer and no turn.
    """
    accounts = users.filter("role = 'assessor' AND deleted_at IS NULL").select(F.col("uuid").alias("reviewer_uuid"), "name")
    accounts = number_rows(accounts, [], [F.col("reviewer_uuid")], "reviewer").withColumn("reviewer", F.col("reviewer") - 1)
    accounts = materialize(accounts, "reviewers")
    reviewers = accounts.count()

    first = queue.groupBy("uuid").agg(F.min(F.struct(*QUEUE_ORDER[:-1])).alias("first")).select("first.*", "uuid")
    places = number_rows(first, [], [F.col(c) for c in QUEUE_ORDER], "place").select("uuid", "place")
    own_work = statuses.select(F.col("question_uuid").alias("uuid"), F.col("assignee").alias("name")).join(accounts, "name")
    bars = own_work.groupBy("uuid").agg(F.collect_set("reviewer").alias("barred"))
    nobody = F.array().cast("array<long>")
    places = materialize(places.join(bars, "uuid", "left").withColumn("barred", F.coalesce("barred", nobody)), "queue-places")

    rows = max(slice_rows, 20 * reviewers, -(-places.count() // MAX_SLICES))
    possible = places.filter(F.size("barred") < reviewers).withColumn("slice", F.expr(f"(place - 1) div {rows}"))
    dealt = materialize(_dealt(possible, "slice", reviewers, leave_open=True), "queue-dealt")
    left = possible.join(dealt.filter("reviewer IS NULL").select("place"), "place").withColumn("slice", F.lit(0))
    dealt = dealt.filter("reviewer IS NOT NULL").unionByName(_dealt(left, "slice", reviewers, leave_open=False))

    taken = places.select("uuid", "place").join(dealt, "place", "left").join(accounts.drop("name"), "reviewer", "left")
    turns = number_rows(taken.select("uuid", "place", "reviewer_uuid"), ["reviewer_uuid"], [F.col("place")], "turn")
    return turns.withColumn("turn", F.when(F.col("reviewer_uuid").isNotNull(), F.col("turn")))
