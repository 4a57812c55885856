"""Mixing the sources of a corpus to target weights.

Each source gets a share of the word budget by its weight, but never more than
``cap`` times what it holds; what it cannot use goes to the others.  A source
whose target is below its size is thinned out, one above it is repeated: every
document is taken ``copies`` times or once more, and a threshold on a hash of the
document decides which.

The threshold is found without sorting documents.  Words are summed by source
and hash bucket, the bucket in which the running sum passes the budget is the
only one to be split further, and after ``LEVELS`` splits it holds single
documents at any size of corpus.  Only sums per source and bucket are ever
gathered, so a source with a third of all documents is no hot spot.

Defined cases: a document without text has size 0 and is taken 0 words; a
missing source is a source of its own, the last one; rows that repeat exactly
share one hash and are taken alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import WORD, table, whole_row, whole_text

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
BUCKETS = 1024
LEVELS = 4


def _size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def _point() -> Column:
    """Where a document falls in [0, BUCKETS ** LEVELS)."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(BUCKETS**LEVELS))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """(source, source_size, target) from (source, size); one row per source passes the unpartitioned windows.

    Sources that reach their cap first are those with the least cap for their
    weight.  If the first k of them are capped, the others get
    (budget - caps) / weights each per unit of weight; the largest of these
    levels is the one at which the whole budget is given out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("capped", F.sum("most").over(by_room))
        .withColumn("capped_weights", F.sum("weight").over(by_room))
    )
    left = F.col("all_weights") - F.col("capped_weights")
    level = F.greatest(
        F.col("budget") / F.col("all_weights"),
        F.max(F.when(left > 0.5 * min(weights), (F.col("budget") - F.col("capped")) / left)).over(everything),
    )
    return rows.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")
    )


def _cuts(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source, cut): documents below the cut hold about ``want`` words of their source.

    ``wanted`` has (source, want), where want is less than the source holds.
    """
    opened = wanted.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("low"), "want")
    running = Window.partitionBy("of", "low", "want").orderBy("at")
    for level in range(LEVELS):
        width = BUCKETS ** (LEVELS - level - 1)
        inside = F.col("source").eqNullSafe(F.col("of")) & F.col("point").between(
            F.col("low"), F.col("low") + BUCKETS * width - 1
        )
        passed = (
            sizes.join(opened, inside)
            .groupBy("of", "low", "want", F.expr(f"(point - low) div {width}").alias("at"))
            .agg(F.sum("size").alias("held"))
            .withColumn("upto", F.sum("held").over(running))
            .filter(F.col("upto") > F.col("want"))
            .groupBy("of", "low", "want")
            .agg(F.min(F.struct("at", "held", "upto")).alias("b"))
        )
        opened = passed.select(
            "of",
            (F.col("low") + F.col("b.at") * width).alias("low"),
            (F.col("want") - F.col("b.upto") + F.col("b.held")).alias("want"),
            F.col("b.held").alias("held"),
        )
        if level < LEVELS - 1:
            opened = opened.drop("held")
    # The last bucket goes in if that comes nearer to the target than leaving it out.
    return opened.select(F.col("of").alias("source"), (F.col("low") + (2 * F.col("want") > F.col("held")).cast("long")).alias("cut"))


def mix_plan(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """(source, source_size, target, copies, cut) from (source, size, point).

    A document is taken ``copies`` times, and once more if its point is below ``cut``.
    """
    targets = materialize(source_targets(sizes, weights, share, cap), "mix-targets")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("copies", copies.cast("int"))
    want = F.col("target") - F.col("copies") * F.col("source_size")
    cuts = _cuts(sizes, plan.select("source", want.alias("want")))
    found = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
    return materialize(found.select("p.*", F.coalesce("c.cut", F.lit(0)).alias("cut")), "mix-plan")


def _times() -> Column:
    return F.col("copies") + (F.col("point") < F.col("cut")).cast("int")


def mixed_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken."""
    sizes = materialize(docs.select("doc_id", "source", _size().alias("size"), _point().alias("point")), "mix-sizes")
    plan = mix_plan(sizes, weights, share, cap)
    joined = sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def apply_mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, cap: float = 2.0
) -> DataFrame:
    """The mixed corpus: ``docs`` with each row left out, kept or repeated as the mix takes it."""
    sizes = materialize(docs.select("source", _size().alias("size"), _point().alias("point")), "mix-sizes")
    plan = mix_plan(sizes, weights, share, cap).select("source", "copies", "cut")
    rows = docs.select(whole_row(docs), _point().alias("point")).join(plan, F.col("row.source").eqNullSafe(F.col("source")))
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), _times()))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of ``folder``: a budget of 150 % of their words, no document over twice."""
    return mixed_documents(table(spark, folder, "documents"))
