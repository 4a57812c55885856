"""Linking the members of buckets without forming all their pairs.

Things that may be alike share a bucket.  A bucket can hold a large part of all things, so its
members don't all meet:

1. Each member is compared with the bucket's least one.  That links most groups of near copies.
2. Where members are still apart, two of them, drawn anew each time, are compared with all that they aren't
   connected with, as long as many of these pairs are links.  In a group whose members are alike more often than not,
   what is apart shrinks by more than half each time.
3. At last, whoever is still apart is compared with all members of the other components: within arrays, of which
   only links leave.

So every pair in a bucket is compared or already connected, and a bucket that has become one
component costs nothing more.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.operators.graph import components

#: Share of links among the pairs of a turn that makes another turn worth it.
WORTH_ANOTHER = 0.05


def _least() -> Column:
    """An aggregate: the least member, as (other, other_n)."""
    return F.min(F.struct(F.col("id").alias("other"), F.col("n").alias("other_n"))).alias("least")


def _met(members: DataFrame, others: DataFrame, apart: Column, near: Column) -> DataFrame:
    """Pairs (a, b) of ``members`` with ``others`` of the same bucket that are ``apart`` and ``near`` enough in size."""
    met = members.join(others, "bucket").filter((F.col("id") != F.col("other")) & apart & near)
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """(bucket): those of ``buckets`` (bucket, id) that hold several ids.  Plain numbers are summed up, without sorting."""
    several = buckets.groupBy("bucket").agg(F.min("id").alias("x"), F.max("id").alias("y")).filter("x < y")
    return materialize(several.select("bucket"), "linking-shared")


def met_with_least(members: DataFrame, near: Column) -> DataFrame:
    """Pairs (a, b) of each of ``members`` (bucket, id, n) with the least one of its bucket."""
    first = materialize(members.groupBy("bucket").agg(_least()).select("bucket", "least.*"), "linking-least")
    return _met(members, first, F.lit(True), near)


def dealt_in_blocks(rows: DataFrame, by: list[str], key: str, size: int) -> DataFrame:
    """``rows`` so that all of a group ``by`` can meet in tasks of about 2 * ``size`` rows: adds own, part and block.

    A group is cut into parts by a hash of ``key``.  Each row of part ``own`` comes once for each pair
    (part, block) of parts that has ``own`` in it, so any two rows of a group meet.
    """
    parts = rows.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(key, F.lit("part")), F.col("parts")).cast("int").alias("own")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    place = lambda part, block: F.struct(part.alias("part"), block.alias("block"))
    places = F.array_union(F.transform(every, lambda b: place(F.col("own"), b)), F.transform(every, lambda p: place(p, F.col("own"))))
    dealt = rows.join(materialize(parts, "linking-parts"), by).select("*", own).withColumn("place", F.explode(places))
    return dealt.select("*", "place.*").drop("place", "parts")


def links_in_blocks(apart: DataFrame, alike: Callable[[Column, Column], Column], size: int = 256) -> DataFrame:
    """Pairs (a, b) of alike members of a bucket in different components; ``apart`` has bucket, id, component and what ``alike`` needs.

    A bucket is cut into arrays of about ``size`` members, and each two of its arrays are compared in one row.
    """
    several = apart.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count(F.lit(1)) / size).alias("parts"))
    several = materialize(several.filter("x < y").select("bucket", "parts"), "linking-several")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).alias("part")
    member = F.struct(*[c for c in apart.columns if c != "bucket"])
    blocks = apart.join(several, "bucket").groupBy("bucket", part).agg(F.collect_list(member).alias("members"))
    blocks = materialize(blocks, "linking-blocks")
    others = blocks.select("bucket", F.col("part").alias("other_part"), F.col("members").alias("others"))
    # Little data but much to compare: spread over all tasks, which Spark wouldn't do for its size.
    tasks = int(apart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = blocks.join(others, "bucket").filter("part <= other_part").repartition(tasks, "bucket", "part", "other_part")

    def links_of(x: Column) -> Column:
        new = lambda y: (F.col("part") < F.col("other_part")) | (x["id"] < y["id"])
        found = F.filter("others", lambda y: (x["component"] != y["component"]) & new(y) & alike(x, y))
        return F.transform(found, lambda y: F.struct(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b")))

    # Written before it is exploded: Spark would test for empty arrays first, and so compare everything again.
    links = materialize(met.select(F.flatten(F.transform("members", links_of)).alias("links")), "linking-found")
    return links.select(F.explode("links").alias("link")).select("link.*").distinct()


def link_members(members: DataFrame, near: Column, similar: Callable[[DataFrame], DataFrame], rest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of all ids that have links; component is the least id of those connected.

    ``members`` has (bucket, id, n), ``near`` tells from the sizes n and other_n whether two can be alike, and
    ``similar`` keeps those of the pairs (a, b) that are.  ``rest`` finds all links between different components of a
    bucket among the rows (bucket, id, n, component) that are still apart.
    """
    tested = materialize(met_with_least(members, near), "linking-pairs")
    links = materialize(similar(tested), "linking-links")
    for turn in count():
        found = materialize(components(links, "a", "b"), "linking-components")
        placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        placed = materialize(placed, "linking-placed")
        several = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
        apart = materialize(placed.join(materialize(several, "linking-several"), "bucket", "left_semi"), "linking-apart")
        draw = F.struct(F.xxhash64("id", F.lit(turn)), F.col("component").alias("of"), F.col("id").alias("other"), F.col("n").alias("other_n"))
        drawn = apart.groupBy("bucket").agg(F.array(F.min(draw), F.max(draw)).alias("drawn"))
        drawn = materialize(drawn.select("bucket", F.explode("drawn").alias("drawn")).select("bucket", "drawn.*"), "linking-drawn")
        pairs = _met(apart, drawn, F.col("component") != F.col("of"), near)
        pairs = materialize(pairs.join(tested, ["a", "b"], "left_anti"), "linking-pairs")
        new = materialize(similar(pairs), "linking-links")
        tested = tested.unionByName(pairs)
        links = links.unionByName(new)
        if new.count() <= WORTH_ANOTHER * pairs.count():
            break
    return components(links.unionByName(rest(apart.select("bucket", "id", "n", "component"))), "a", "b")
