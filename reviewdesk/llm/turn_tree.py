"""The tree of conversation beginnings: which turns conversations share, and what storing them once would save.

A node stands for a sequence of turns (role and text) with which at least one conversation begins; its parent
is the sequence without the last turn, and the root the empty one.  Sequences are told apart by 128 bits that sum up
the hashes of their turns and places.  The bits are a running total, so a conversation of any
length is worked on in slices by many tasks (``running``).

Totals over each node's subtree come from a centroid decomposition of the edges to the parents:

1. Every node has a weight, the number of conversations through it, and the weights below a node are known from the start:
   they are the turns that its conversations still have to come.
2. A component with more than ``WHOLE`` weight is split at its centroid, the deepest node that still has half of the weight at or
   below it.  The values at or below the centroid are added up and given to all nodes on the path from it to the
   component's top.  Then each child's subtree, and what is left above, is a component with at most half of the weight.
3. All components are split side by side, so there are about log2(turns / ``WHOLE``) rounds however deep the tree is.  Small
   ones are added up from the leaves, each within a task.

Defined cases: a missing role or text is an empty one; missing turn numbers come first, equal ones in order of
role and text; repeated rows are turns of their own; rows without conv_id are left out; extra columns play no part; an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import whole_text, words
from reviewdesk.llm.running import in_slices, running

#: Weight up to which a component is added up within one task; it has no more nodes than that.
WHOLE = 1 << 16
#: Characters of a text that decide in which slice its turn is sorted.
SLICED_BY = 32

def _root() -> Column:
    """What names the empty sequence."""
    return F.lit(bytearray(16))


def _node(high: Column, low: Column) -> Column:
    """16 bytes that name a sequence."""
    return F.unhex(F.concat(*[F.lpad(F.hex(x), 16, "0") for x in (high, low)]))


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, words): each conversation's sequences of one turn and more."""
    said = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", whole_text("role").alias("role"), whole_text().alias("text"))
    marks = [F.xxhash64(F.lit(seed), "role", "text").alias(f"mark{seed}") for seed in (1, 2)]
    said = said.select("*", *marks, F.size(words(F.col("text"))).cast("long").alias("words"))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc()]
    kept = ["mark1", "mark2", "words"]
    sliced = in_slices(said, "conv_id", [*order, F.substring("text", 1, SLICED_BY).asc()], [*order, F.col("text").asc()], kept)
    placed = running(sliced, "conv_id", {"depth": (F.sum, Column.__add__, F.lit(1))})
    marked = placed.select("*", *[F.xxhash64(F.lit(seed), "depth", f"mark{seed}").alias(f"own{seed}") for seed in (1, 2)])
    named = running(marked, "conv_id", {f"upto{seed}": (F.bit_xor, Column.bitwiseXOR, F.col(f"own{seed}")) for seed in (1, 2)})
    before = [F.col(f"upto{seed}").bitwiseXOR(F.col(f"own{seed}")) for seed in (1, 2)]
    parent = F.when(F.col("depth") == 1, _root()).otherwise(_node(*before))
    return named.select("conv_id", "depth", _node(F.col("upto1"), F.col("upto2")).alias("node"), parent.alias("parent"), "words")


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conv_ids, comma-joined, from rows in order of node and conv_id."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for at, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if at == node:
                digest.update(b",%d" % conv_id)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(b"%d" % conv_id)
        yield _hashes(done)
    if node is not None:
        yield _hashes([(node, digest.hexdigest())])


def _hashes(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()), "ends_sha256": pa.array([h for _, h in done], pa.string())})


def _from_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each row what lies below it; rows are in order of component, deepest first."""
    component, below = None, {}
    for batch in batches:
        sums: dict[str, list] = {"leaves": [], "saved": []}
        columns = (batch[c].to_pylist() for c in ("component", "node", "parent", "leaves", "saved"))
        for part, node, parent, leaves, saved in zip(*columns):
            if part != component:
                component, below = part, {}
            more = below.pop(node, (0, 0))
            leaves, saved = leaves + more[0], saved + more[1]
            held = below.get(parent, (0, 0))
            below[parent] = (held[0] + leaves, held[1] + saved)
            sums["leaves"].append(leaves)
            sums["saved"].append(saved)
        yield pa.RecordBatch.from_pydict({"node": batch["node"]} | {c: pa.array(v, pa.int64()) for c, v in sums.items()})


def _split(within: DataFrame, steps: DataFrame) -> DataFrame:
    """Components cut at their centroids: the rows of ``within``, with ``done`` true for the centroids themselves.

    ``within`` has the nodes of the components with the weight (total) and depth (top_depth) of the component's top.
    """
    half = within.filter(2 * F.col("weight") >= F.col("total"))
    deepest = F.max_by(F.struct("node", "conv_id", "depth", "weight"), "depth").alias("c")
    cuts = half.groupBy("component", "top_depth").agg(deepest)
    cuts = materialize(cuts.select("component", "top_depth", *[F.col(f"c.{c}").alias(f"c_{c}") for c in ("node", "conv_id", "depth", "weight")]), "tree-centroids")

    # Which child of the centroid each conversation goes on to: its nodes from there on are below the centroid.
    onward = steps.join(cuts.select("component", F.col("c_node").alias("parent")), "parent").select("component", "conv_id", F.col("node").alias("child"))
    # The path from the component's top down to the centroid's parent.
    on_path = (F.col("depth") >= F.col("top_depth")) & (F.col("depth") < F.col("c_depth"))
    path = steps.withColumnRenamed("conv_id", "c_conv_id").join(cuts, "c_conv_id").filter(on_path).select("node", F.lit(True).alias("above"))
    placed = within.drop("top_depth", "total").join(cuts.drop("top_depth", "c_conv_id"), "component")
    placed = placed.join(onward, ["component", "conv_id"], "left").join(path, "node", "left")
    placed = placed.withColumns(
        {
            "done": F.col("node") == F.col("c_node"),
            "below": F.col("child").isNotNull() & (F.col("depth") > F.col("c_depth")),
            "above": F.coalesce("above", F.lit(False)),
        }
    )
    placed = materialize(placed, "tree-placed")
    sums = placed.filter("done OR below").groupBy("component").agg(F.sum("leaves").alias("sum_leaves"), F.sum("saved").alias("sum_saved"))
    gets = F.col("done") | F.col("above")
    return placed.join(materialize(sums, "tree-sums"), "component").select(
        F.when(F.col("below"), F.col("child")).otherwise(F.col("component")).alias("component"),
        *["node", "parent", "conv_id", "depth", "leaves", "saved"],
        (F.col("weight") - F.when(F.col("above"), F.col("c_weight")).otherwise(0)).alias("weight"),
        *[(F.col(f"more_{c}") + F.when(gets, F.col(f"sum_{c}")).otherwise(0)).alias(f"more_{c}") for c in ("leaves", "saved")],
        "done",
    )


def subtree_sums(nodes: DataFrame, steps: DataFrame, whole: int = WHOLE) -> DataFrame:
    """(node, leaves, saved): the values of ``nodes`` added up over each node's subtree.

    ``nodes`` has node, parent, conv_id (of a conversation through it), depth, leaves, saved and weight; ``steps`` has
    (conv_id, depth, node, parent) of all nodes that a conversation goes through, the root included.
    """
    # Sums that a node gets from centroids below it are kept apart: the nodes above it have them already.
    zeros = {f"more_{c}": F.lit(0).cast("long") for c in ("leaves", "saved")}
    rows = materialize(nodes.withColumns({"component": _root()} | zeros), "tree-components")
    small, centroids = [], []
    while True:
        tops = rows.filter(F.col("node") == F.col("component")).select("component", F.col("weight").alias("total"), F.col("depth").alias("top_depth"))
        large = materialize(tops.filter(F.col("total") > whole), "tree-large")
        small.append(rows.join(large, "component", "left_anti"))
        if large.isEmpty():
            break
        split = materialize(_split(rows.join(large, "component"), steps), "tree-components")
        centroids.append(split.filter("done"))
        rows = split.filter("NOT done").drop("done")
    rest = reduce(DataFrame.unionByName, small)
    ordered = rest.select("component", "node", "parent", "depth", "leaves", "saved").repartition("component").sortWithinPartitions("component", F.col("depth").desc())
    added = ordered.select("component", "node", "parent", "leaves", "saved").mapInArrow(_from_leaves, "node binary, leaves long, saved long")
    own = rest.select("node", "more_leaves", "more_saved").join(added, "node")
    sums = own.select("node", *[(F.col(f"more_{c}") + F.col(c)).alias(c) for c in ("leaves", "saved")])
    return reduce(DataFrame.unionByName, [c.select("node", *[F.col(f"more_{x}").alias(x) for x in ("leaves", "saved")]) for c in centroids], sums)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, whole: int = WHOLE) -> DataFrame:
    """One row per node of the tree over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) names those that exist; one without turns belongs to the root alone.  Without it, they are those
    that have turns.  conv_id is the node's smallest conversation; n_convs counts those that begin with it;
    n_leaves and saved_tokens are totals over its subtree, where a node saves its last turn's words once for each
    conversation after the first; ends_sha256 is the hash of the comma-joined conv_ids of those that end there.
    """
    steps = materialize(beginnings(turns), "tree-steps")
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("length"))
    if conversations is not None:
        last = conversations.filter("conv_id IS NOT NULL").select("conv_id").distinct().join(last, "conv_id", "full")
    ends = materialize(last.select("conv_id", F.coalesce("node", _root()).alias("node"), F.coalesce("length", F.lit(0)).alias("length")), "tree-ends")

    roots = ends.select("conv_id", F.lit(0).cast("long").alias("depth"), _root().alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"))
    steps = materialize(steps.unionByName(roots), "tree-steps")
    passing = steps.join(ends.select("conv_id", "length"), "conv_id")
    nodes = passing.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.min(c).alias(c) for c in ("depth", "parent", "words")],
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = materialize(nodes, "tree-nodes")
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "tree-nodes")
    valued = nodes.withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")})
    sums = subtree_sums(valued.drop("n_children", "n_convs", "words"), steps, whole)

    hashed = ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(hashed, "node", "left").join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
