"""Near-duplicate vectors by range search in a flat graph.

Vectors with equal labels are linked if their cosine is 0.93 or more; a component is what links connect.

1. Equal vectors are one node from here on, however many there are.
2. Cluster centres are fitted on a bounded sample.  Every vector goes to the shards of its nearest
   centres, to more of them the more centres there are, since finer shards part more links.  A shard that is too large for one task is dealt out in parts, and every
   vector of the shard is searched for in each of them, block by block.
3. Each part builds a robust-pruned graph (``flat_graph``).  The lists that a vector gets in several shards
   are united, so edges found in one shard also lead through the others.
4. Every vector searches its shards from their medoids and goes on as long as it finds others in range.
   Cosines are computed in double precision, so no link is below the threshold.  A
   link counts in the first shard that its two vectors share, that is, once.

A search can miss links; ``audit_recall`` compares it with all pairs for a sample of queries.

Defined cases: vectors that are missing, zero, or hold missing or non-finite components, and those without a
label, are linked with nothing; rows that repeat are copies of each other in their counts, and share an id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import table
from reviewdesk.llm.flat_graph import build, search, unit
from reviewdesk.llm.linking import dealt_in_blocks
from reviewdesk.operators.graph import components

LEAST_COSINE = 0.93
#: Rows on which the centres are fitted, at most, and vectors that a centre is meant for.
SAMPLE_ROWS = 20_000
SHARD_ROWS = 1000
MAX_CENTRES = 4096
#: Shards of a vector, at least.
OVERLAP = 3
#: Nodes of a part, at most.
PART_ROWS = 4000
PLACE = ["label", "shard", "part", "block"]


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, v) of the vectors that can be linked, in double precision."""
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.filter(F.col("label").isNotNull() & sound).select("vec_id", "label", v.alias("v"))


def fit_centres(nodes: DataFrame) -> dict:
    """{label: unit centres} from a sample by hash, a label's number of centres in proportion to its rows."""
    total = nodes.count()
    sample = nodes.select("label", "v", F.xxhash64("vec_id").alias("h")).orderBy("h").limit(SAMPLE_ROWS).toPandas()
    centres, rng = {}, np.random.default_rng(0)
    for label, rows in sample.groupby("label"):
        vectors = unit(rows["v"].tolist())
        wanted = int(np.ceil(min(total / SHARD_ROWS, MAX_CENTRES) * len(rows) / len(sample)))
        chosen = vectors[rng.permutation(len(vectors))[:wanted]]
        for _ in range(5):
            nearest = (vectors @ chosen.T).argmax(axis=1)
            sums = np.zeros_like(chosen)
            np.add.at(sums, nearest, vectors)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            chosen = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), chosen)
        centres[label] = chosen
    return centres


def overlap(centres: int) -> int:
    """Shards of a vector: one more whenever there are four times as many centres, from 64 on."""
    return max(OVERLAP, int(np.ceil(np.log2(centres) / 2)))


def _sharded(nodes: DataFrame, centres: dict) -> DataFrame:
    """``nodes`` once for each of their shards; ``shards`` lists these in ascending order."""

    def assign(batches):
        for rows in batches:
            for label, own in rows.groupby("label").indices.items():
                if label in centres:
                    alike = unit(rows["v"].iloc[own].tolist()) @ centres[label].T
                    shards = np.sort(np.argsort(-alike, axis=1)[:, : overlap(len(centres[label]))], axis=1)
                else:
                    shards = np.zeros((len(own), 1), int)
                for shard in shards.T:
                    yield rows.iloc[own].assign(shard=shard, shards=list(shards))

    kinds = {f.name: f.dataType.simpleString() for f in nodes.schema}
    return nodes.mapInPandas(assign, ", ".join(f"{k} {v}" for k, v in kinds.items()) + ", shard long, shards array<long>")


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["vec_id"].to_numpy()
    return pd.DataFrame({"vec_id": ids, "near": [ids[e[e >= 0]] for e in build(unit(rows["v"].tolist()))]})


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """(vec_id, links, root): links of each query that count in this shard, and the least id it is connected with here."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    ids, vectors = rows["vec_id"].to_numpy(), unit(rows["v"].tolist())
    nodes = np.flatnonzero(rows["part"] == rows["own"])
    queries = np.flatnonzero(rows["block"] == rows["own"])
    place = np.full(len(rows), -1)
    place[nodes] = np.arange(len(nodes))
    # United lists name nodes of other shards too; only those at hand are followed.
    lists = rows["near"].iloc[nodes].tolist()
    edges = np.full((len(nodes), max([1, *map(len, lists)])), -1)
    for i, near in enumerate(lists):
        at = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
        here = place[at[ids[at] == near]]
        edges[i, : len(here)] = here
    shard, shards, copies = rows["shard"].iloc[0], np.stack(rows["shards"]), rows["copies"].to_numpy()
    root, links = np.arange(len(rows)), np.zeros(len(rows), int)
    for at in range(0, len(queries) if len(nodes) else 0, 256):
        some = queries[at : at + 256]
        found = search(vectors[nodes], edges, vectors[some], place[some], LEAST_COSINE)
        inside = place[some] >= 0
        found[np.flatnonzero(inside), place[some[inside]]] = False
        query, node = np.nonzero(found)
        of_query, of_node = shards[some[query]], shards[nodes[node]]
        shared = (of_query[:, :, None] == of_node[:, None, :]).any(axis=2)
        first = of_query[np.arange(len(query)), shared.argmax(axis=1)] == shard
        links[some] = np.bincount(query, first * copies[nodes[node]], len(some))
        for query, hits in zip(some, found):
            joined = np.unique(root[np.append(nodes[hits], query)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    told = np.union1d(queries, np.flatnonzero(root != np.arange(len(rows))))
    return pd.DataFrame({"vec_id": ids[told], "links": links[told], "root": ids[root[told]]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links (others linked directly), component_id (least vec_id reachable) and kept, for each of ``vectors``."""
    usable = materialize(_usable(vectors), "vectors")
    nodes = usable.groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    nodes = materialize(nodes.filter("vec_id IS NOT NULL"), "vector-nodes")
    placed = materialize(dealt_in_blocks(_sharded(nodes, fit_centres(nodes)), ["label", "shard"], "vec_id", PART_ROWS), "vector-places")

    built = placed.filter("part = own AND block = own").groupBy("label", "shard", "part").applyInPandas(_build, "vec_id long, near array<long>")
    united = built.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    placed = placed.join(materialize(united, "vector-graph"), "vec_id")
    found = materialize(placed.groupBy(*PLACE).applyInPandas(_search, "vec_id long, links long, root long"), "vector-links")

    groups = components(found.select("vec_id", "root"), "vec_id", "root")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "vec_id", "left").join(groups, F.col("vec_id") == F.col("id"), "left")
    links_to = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    known = materialize(known.select("label", "v", links_to, F.coalesce("component", "vec_id").alias("component_id")), "vector-known")
    linked = usable.join(known, ["label", "v"]).select("vec_id", "n_links", "component_id").distinct()
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def audit_recall(vectors: DataFrame, linked: DataFrame, every: int = 100) -> float:
    """Share of the true links of the vectors with ids divisible by ``every`` that ``linked`` counts."""
    usable = _usable(vectors)
    queries = usable.filter(F.col("vec_id") % every == 0).select("label", F.col("vec_id").alias("q"), F.col("v").alias("w"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("v", "w") / F.sqrt(dot("v", "v") * dot("w", "w"))
    true = usable.join(queries, "label").filter((F.col("vec_id") != F.col("q")) & (cosine >= LEAST_COSINE)).groupBy("q").count()
    both = true.join(linked, F.col("q") == F.col("vec_id")).agg(F.sum(F.least("n_links", "count")), F.sum("count")).first()
    return 1.0 if not both[1] else both[0] / both[1]


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all embeddings of ``folder``."""
    return link_vectors(table(spark, folder, "embeddings"))
