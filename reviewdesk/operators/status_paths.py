"""Frequent ways of questions through their statuses.

Millions of questions share few distinct logs, so equal ones are counted first.  Only these few are taken
apart into the paths they contain, within Spark's own functions; the counts then add up exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def status_steps(statuses: DataFrame) -> DataFrame:
    """(question_uuid, steps): each question's statuses in time order, without repeats that follow each other.

    Rows without question, time or status don't count; of statuses with one time the first in the alphabet comes first.
    """
    known = statuses.filter("question_uuid IS NOT NULL AND created_at IS NOT NULL AND status IS NOT NULL")
    changes = F.array_sort(F.collect_set(F.struct("created_at", "status")))
    logs = known.groupBy("question_uuid").agg(changes.alias("changes")).select("question_uuid", F.col("changes.status").alias("all"))
    new = F.filter("all", lambda status, i: (i == 0) | (status != F.get("all", i - 1)))
    return logs.select("question_uuid", new.alias("steps"))


def contained_paths(steps: str, longest: int) -> Column:
    """The distinct paths of up to ``longest`` statuses that ``steps`` pass in this order, with others between them or not."""

    def longer(paths: Column, status: Column) -> Column:
        extended = F.transform(F.filter(paths, lambda p: F.size(p) < longest), lambda p: F.concat(p, F.array(status)))
        return F.array_distinct(F.concat(paths, extended))

    paths = F.aggregate(steps, F.array(F.array().cast("array<string>")), longer)
    return F.filter(paths, lambda p: F.size(p) > 0)


def frequent_status_paths(statuses: DataFrame, min_share: float = 0.01, longest: int = 4) -> DataFrame:
    """Paths that at least ``min_share`` of the logged questions pass: path, length, questions and share."""
    logs = status_steps(statuses).groupBy("steps").agg(F.count(F.lit(1)).alias("questions"))
    total = logs.agg(F.sum("questions").alias("total"))
    paths = logs.select(F.explode(contained_paths("steps", longest)).alias("path"), "questions")
    paths = paths.groupBy("path").agg(F.sum("questions").alias("questions")).crossJoin(F.broadcast(total))
    return paths.filter(F.col("questions") >= min_share * F.col("total")).select(
        F.array_join("path", " > ").alias("path"),
        F.size("path").alias("length"),
        "questions",
        (F.col("questions") / F.col("total")).alias("share"),
    )
