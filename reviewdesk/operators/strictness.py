"""Reviewers' strictness, told apart from the quality of the workers they were given.

Each score is taken as a level, plus what is typical of the worker, plus what is typical of the reviewer.  The numbers
that fit best, with a penalty on large ones, solve a linear system with one unknown for each worker and reviewer.

All examples of a worker and a reviewer count alike, so they are added up first, and the table of pairs is the system.
The workers' numbers follow from the reviewers' and drop out.  What is left is solved by conjugate gradients: the unknowns are rows,
a product with the system is two joins with sums, and the driver sees a few totals in each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize

#: The solution is taken once the error left is this much smaller than the first.
PRECISION = 1e-7
MAX_STEPS = 500


def review_examples(statuses: DataFrame, questions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct (question_uuid, assignee, author_uuid, score) of scored answers with a finished review."""
    scored = questions.filter("correctness_score IS NOT NULL").select(F.col("uuid").alias("question_uuid"), F.col("correctness_score").cast("double").alias("score"))
    answered = statuses.filter("status = 'answered' AND assignee IS NOT NULL").select("question_uuid", "assignee").distinct()
    finished = reviews.filter("assessor_status IS NOT NULL AND author_uuid IS NOT NULL").select("question_uuid", "author_uuid").distinct()
    return scored.join(answered, "question_uuid").join(finished, "question_uuid")


def _less_worker_part(pairs: DataFrame, value: Column, penalty: float) -> DataFrame:
    """Per reviewer, the sum of ``value`` over the examples less what the workers' numbers take up of it.

    ``pairs`` has assignee, author_uuid and n; ``value`` is the sum over the n examples of a pair.
    """
    valued = pairs.select("assignee", "author_uuid", "n", value.alias("value"))
    taken = valued.groupBy("assignee").agg((F.sum("value") / (F.sum("n") + penalty)).alias("typical"))
    left = valued.join(taken, "assignee")
    return left.groupBy("author_uuid").agg(F.sum(F.col("value") - F.col("n") * F.col("typical")).alias("left"))


def reviewer_strictness(examples: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per reviewer: examples, their mean score, and adjusted_score, the level plus the reviewer's own number.

    A reviewer with a lower adjusted_score is stricter.  ``penalty`` must be above zero.
    """
    pairs = examples.groupBy("assignee", "author_uuid").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("score").alias("total"))
    pairs = materialize(pairs, "strictness-pairs")
    totals = pairs.groupBy("author_uuid").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    examples_in_all, mean = pairs.agg(F.sum("n"), F.sum("total") / F.sum("n")).first()
    if not examples_in_all:
        return totals.select("author_uuid", F.col("n").cast("long").alias("examples"), *[F.lit(0.0).alias(c) for c in ("mean_score", "adjusted_score")])

    # Scores are counted from their mean, so the first guess for the level and all numbers is zero.
    wanted = _less_worker_part(pairs, F.col("total") - F.col("n") * F.lit(mean), penalty)
    state = totals.join(wanted, "author_uuid").select("author_uuid", "n", "total", F.lit(0.0).alias("x"), F.col("left").alias("error"), (F.col("left") / (F.col("n") + penalty)).alias("way"))
    state = materialize(state, "strictness")
    level, level_error = 0.0, state.agg(F.sum("error")).first()[0]
    level_way = level_error / examples_in_all
    size = first_size = state.agg(F.sum(F.col("error") ** 2 / (F.col("n") + penalty))).first()[0] + level_error**2 / examples_in_all
    for _ in range(MAX_STEPS):
        if size <= PRECISION**2 * first_size:
            break
        ways = pairs.join(state.select("author_uuid", "way"), "author_uuid")
        product = _less_worker_part(ways, F.col("n") * (F.col("way") + F.lit(level_way)), penalty)
        state = materialize(state.join(product, "author_uuid").withColumn("product", F.col("left") + penalty * F.col("way")), "strictness")
        weight = F.col("n") + penalty
        level_product, along, e_p, p_p = state.agg(
            F.sum("left"), F.sum(F.col("way") * F.col("product")), F.sum(F.col("error") * F.col("product") / weight), F.sum(F.col("product") ** 2 / weight)
        ).first()
        step = size / (along + level_way * level_product)
        level, new_level_error = level + step * level_way, level_error - step * level_product
        old_part = size - level_error**2 / examples_in_all
        new_size = max(0.0, old_part - 2 * step * e_p + step**2 * p_p) + new_level_error**2 / examples_in_all
        turn = new_size / size
        error = F.col("error") - step * F.col("product")
        state = state.select("author_uuid", "n", "total", (F.col("x") + step * F.col("way")).alias("x"), error.alias("error"), (error / weight + turn * F.col("way")).alias("way"))
        level_error, size = new_level_error, new_size
        level_way = level_error / examples_in_all + turn * level_way
    return state.select("author_uuid", F.col("n").cast("long").alias("examples"), (F.col("total") / F.col("n")).alias("mean_score"), (F.col("x") + F.lit(mean + level)).alias("adjusted_score"))
