"""Near-duplicate documents by min-max hashing.

Documents are linked if their sets of five-word shingles have a Jaccard similarity of
0.75 or more; a component is what links connect.

1. One pass over the texts keeps for each document a checksum of its shingle set and a
   signature.  Every permutation of the shingles gives two values, its minimum and its maximum, which
   halves the hashing for a signature of the same length.  Bands of four values
   become buckets; at the threshold, 1 pair in 2,000 shares none of the 20.
2. Documents with equal sets are one class from here on, so exact copies never meet in pairs.
3. Each member of a bucket is compared with the bucket's least one, on their full sets.  That
   links most groups of near copies without forming their pairs.
4. Buckets whose members are still in several components are compared as a whole, in blocks: one
   matrix product counts what all documents of a block share, and only links leave the task.

Defined cases: a document without words, or without text, is linked with nothing; one with fewer
than five words has all of them as its one shingle; rows that repeat get the same
result; a row without doc_id belongs to no component and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize, settle
from reviewdesk.llm.corpus import table, whole_row
from reviewdesk.llm.linking import dealt_in_blocks, met_with_least, shared_buckets
from reviewdesk.llm.shingles import mix, odd_numbers, shingle_sets
from reviewdesk.operators.graph import components

BANDS = 20
ROWS = 4
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Documents of a bucket that a task compares with as many others.
BLOCK_ROWS = 250
SET_KEY = ["n_shingles", "sum_1", "sum_2"]

#: Each permutation gives a value to BANDS / 2 * ROWS rows of minima and as many of maxima.
_FACTORS = odd_numbers(BANDS * ROWS // 2, 3)[:, None]
_SHIFTS = odd_numbers(BANDS * ROWS // 2, 4)[:, None]
_IN_BAND = odd_numbers(BANDS * ROWS, 5).reshape(BANDS, ROWS)


def _bands(shingles: np.ndarray) -> np.ndarray:
    least, most = None, None
    for at in range(0, len(shingles), 4096):
        values = shingles[at : at + 4096] * _FACTORS + _SHIFTS
        low, high = values.min(axis=1), values.max(axis=1)
        least, most = (low, high) if least is None else (np.minimum(least, low), np.maximum(most, high))
    signature = np.concatenate([least, most]).reshape(BANDS, ROWS)
    return mix((signature * _IN_BAND).sum(axis=1))


def _longs(x: list | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(x, np.uint64).view(np.int64))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums_1, sums_2, bands = [], [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            sums_1.append(shingles.sum())
            sums_2.append(mix(shingles).sum())
            bands.append(_bands(shingles) if len(shingles) else shingles)
        ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
        listed = pa.ListArray.from_arrays(ends, _longs(np.concatenate(bands) if bands else []))
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), _longs(sums_1), _longs(sums_2), listed]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *SET_KEY, "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, shingles in enumerate(shingle_sets(batch["text"])):
            listed = pa.ListArray.from_arrays([0, len(shingles)], _longs(shingles))
            yield pa.RecordBatch.from_arrays([batch["doc_id"][at : at + 1], listed], ["id", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    both = F.size("set_a") + F.size("set_b") - F.col("common")
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b", common.alias("common"))
    return joined.filter(100 * F.col("common") >= PERCENT * both).select("a", "b")


def _links_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect all of ``rows`` (id, shingles) that are similar, directly or through each other."""
    rows = rows.sort_values("id", ignore_index=True)
    ids, sizes = rows["id"].to_numpy(), rows["shingles"].map(len).to_numpy()
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, column, seen = np.unique(np.concatenate(rows["shingles"].tolist()), return_inverse=True, return_counts=True)
    # Only shingles of several documents count, some thousand columns at a time.
    place = np.cumsum(seen > 1) - 1
    owner, column = owner[seen[column] > 1], place[column[seen[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        own = slice(*np.searchsorted(column, [at, at + 4096]))
        holds = np.zeros((len(rows), 4096), np.float32)
        holds[owner[own], column[own] - at] = 1
        common += holds @ holds.T
    alike = 100 * common >= PERCENT * (sizes[:, None] + sizes - common)
    np.fill_diagonal(alike, True)
    root = np.arange(len(rows))
    for i in range(len(rows)):
        joined = np.unique(root[alike[i]])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = root != np.arange(len(rows))
    return pd.DataFrame({"a": ids[root[linked]], "b": ids[linked]})


def link_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, component) of the classes that have links; ``classes`` has (id, n, bands), an id standing for its class."""
    banded = classes.select("id", "n", F.posexplode("bands").alias("place", "value"))
    buckets = materialize(banded.select(F.xxhash64("place", "value").alias("bucket"), "id", "n"), "near-buckets")
    members = materialize(buckets.join(shared_buckets(buckets), "bucket", "left_semi"), "near-members")

    wanted = members.select("id").distinct()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.join(wanted, F.col("doc_id") == F.col("id"), "left_semi")
    sets = materialize(texts.mapInArrow(_sets, "id long, shingles array<long>"), "near-sets")
    near = 100 * F.least("n", "other_n") >= PERCENT * F.greatest("n", "other_n")
    links = materialize(_similar(met_with_least(members, near), sets), "near-links")

    found = materialize(components(links, "a", "b"), "near-components")
    placed = materialize(members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")), "near-placed")
    # Two members have met already.
    several = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("size"))
    several = materialize(several.filter("x < y AND size > 2").select("bucket"), "near-several")
    apart = materialize(placed.join(several, "bucket", "left_semi").select("bucket", "id"), "near-apart")
    blocks = dealt_in_blocks(apart, ["bucket"], "id", BLOCK_ROWS).filter("part <= block").join(sets, "id")
    more = blocks.groupBy("bucket", "part", "block").applyInPandas(_links_within, "a long, b long")
    return components(links.unionByName(materialize(more.distinct(), "near-links")), "a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the least doc_id reachable by links) and kept, for each document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>"
    sketch = materialize(texts.mapInArrow(_sketch, schema), "near-sketch")
    classes = (
        sketch.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*SET_KEY)
        .agg(F.min(F.struct("doc_id", "bands")).alias("one"))
        .select(*SET_KEY, F.col("one.doc_id").alias("id"), F.col("one.bands").alias("bands"))
    )
    classes = materialize(classes, "near-classes")
    linked = link_classes(texts, classes.withColumnRenamed("n_shingles", "n"))
    groups = classes.join(linked, "id", "left").select(*SET_KEY, F.coalesce("component", "id").alias("component"))
    groups = materialize(groups, "near-groups")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketch.join(groups, SET_KEY, "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component; of rows that repeat, one stays."""
    gone = settle(lambda: near_duplicate_groups(docs).filter("NOT kept").select("doc_id").distinct(), "near-gone")
    rows = docs.select(whole_row(docs), F.col("doc_id").cast("long").alias("doc_id")).withColumn("hash", F.xxhash64("row"))
    return rows.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of ``folder``."""
    return near_duplicate_groups(table(spark, folder, "documents"))
