"""Connected components of the confirmed-duplicate graph.

Components are found with the alternating large-star / small-star edge
rewriting of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).  Each round is a pair of grouped aggregations and joins over the
edge list, and the rounds needed grow with the logarithm of the longest chain.
The driver only compares a count and a checksum; no vertex or edge list ever
passes through it.  At the fixed point every component is a star around its
least id.

A vertex may have a large share of all edges.  Its least neighbour comes from an
aggregation with partial sums, written before it is joined back, so that both
sides of the join are plain shuffles whose large partitions Spark can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize


def _undirected(a: Column, b: Column, edges: DataFrame) -> DataFrame:
    """Each edge once, as (a, b) with a < b."""
    return edges.filter(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the least vertex of u's neighbourhood."""
    neighbours = _both_ways(edges)
    least = materialize(neighbours.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components-least")
    larger = neighbours.filter(F.col("v") > F.col("u")).join(least, "u")
    return _undirected(F.col("v"), F.col("m"), larger)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the least of them."""
    smaller = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    least = materialize(smaller.groupBy("u").agg(F.min("v").alias("m")), "components-least")
    spokes = smaller.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return _undirected(F.col("v"), F.col("m"), spokes)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """(id, component) of every vertex on an edge between two; component is the least id that it reaches."""
    edges = materialize(_undirected(F.col(src), F.col(dst), pairs), "components")
    before = _fingerprint(edges)
    while before[0]:
        edges = materialize(_small_star(materialize(_large_star(edges), "components")), "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    # Now every edge (a, b) joins b to its component's least id a.
    centres = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return centres.unionByName(edges.select(F.col("b").alias("id"), F.col("a").alias("component")))


def connected_components(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """(uuid, cluster_id, cluster_size) for every vertex on an edge; cluster_id is the least id."""
    members = components(pairs, src, dst)
    sizes = materialize(members.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), "component-sizes")
    return members.join(sizes, "component").select(
        F.col("id").alias("uuid"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """Clusters of questions linked by confirmed duplicate pairs, in both directions."""
    return connected_components(pairs, "query_question_uuid", "document_question_uuid")


def transitive_review_coverage(reviewed: DataFrame, clusters: DataFrame) -> DataFrame:
    """Reviewed questions ('direct') and the rest of every cluster holding one ('cluster')."""
    hit = clusters.join(reviewed.select(F.col("question_uuid").alias("uuid")), "uuid", "left_semi").select(
        "cluster_id"
    ).distinct()
    via_cluster = clusters.join(hit, "cluster_id", "left_semi").select("uuid").join(
        reviewed.select(F.col("question_uuid").alias("uuid")), "uuid", "left_anti"
    )
    return reviewed.select(F.col("question_uuid").alias("uuid"), F.lit("direct").alias("via")).unionByName(
        via_cluster.select("uuid", F.lit("cluster").alias("via"))
    )
