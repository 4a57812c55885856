"""Near-duplicate questions by Jaccard similarity of their word sets.

An exact set-similarity join (after Deng et al., "An Efficient Partition Based
Method for Exact Set Similarity Joins", VLDB 2015):

1. word sets are de-duplicated and numbered once, so identical bodies share
   one set and pair with each other at similarity 1;
2. sizes of a true pair differ by at most a factor 1/t, so sizes are cut into
   geometric bands of ratio 1/t; a pair meets in the band of its larger set,
   and a set takes part in its own band and the next;
3. if J(a, b) >= t, at most ``(1 - t) / (1 + t) * (|a| + |b|)`` words are in
   one of the two sets only.  Each band deals the words out to so many parts
   that in one of them the sets differ by one word at most;
4. hence the rarest words of that part are the same in both sets, but for one
   word that one of them may have more.  Those few words together are the key
   that candidates meet on: a single word is too common for that when many
   questions share a vocabulary;
5. meetings are dropped at once if too many bits differ between the sets'
   parities (each word flips one bit, so no true pair is lost);
6. the remaining pairs are verified exactly from the two word arrays.

No true pair can be missed, and no candidate is dropped unverified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize

_EPS = 1e-9

#: So many of the most frequent words are told apart by their frequency; all others count as rare.
KNOWN_WORDS = 50_000
#: Sets of up to so many words have a parity of 64 bits, larger ones of 512.
SHORT = 64
#: Words in a key, for short and for long sets: rare words are less rare among long texts.
KEY_WORDS = {1: 3, 8: 6}


def word_sets(questions: DataFrame) -> DataFrame:
    """Distinct lower-cased words (maximal non-white-space runs) of each body, sorted."""
    words = F.filter(F.split(F.lower(F.col("body_searchable")), r"(?U)\s+"), lambda w: w != "")
    return questions.select("uuid", F.array_sort(F.array_distinct(words)).alias("words")).filter(
        F.size("words") > 0
    )


def text_key() -> Column:
    """A digest of ``words``, to join on in their place: the words themselves are long."""
    return F.unhex(F.sha2(F.array_join("words", " "), 256))


def number_sets(grouped: DataFrame) -> DataFrame:
    """Distinct word sets with their size ``_n`` and a number ``_sid``, written once so that the numbers stay."""
    numbered = grouped.withColumn("_n", F.size("words")).withColumn("_sid", F.monotonically_increasing_id())
    return materialize(numbered, "word-sets")


def _mixed(columns: list[np.ndarray], seed: np.ndarray) -> np.ndarray:
    """One 64-bit hash of several columns."""
    mixed = seed.astype(np.uint64)
    for column in columns:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _part_keys(words: np.ndarray, owner: np.ndarray, parts: np.ndarray, band: np.ndarray, length: int):
    """Keys of each set's parts, with the set and whether a word was left out.

    ``words`` are hashes, by set and rarest first; ``parts`` and ``band`` have a value for each set.
    """
    first = np.cumsum(parts) - parts
    slot = first[owner] + (words >> np.uint64(8)) % parts[owner].astype(np.uint64)
    slot = slot.astype(np.int64)
    order = np.argsort(slot, kind="stable")
    held = np.bincount(slot, minlength=int(parts.sum()))
    rank = np.arange(len(words)) - (np.cumsum(held) - held)[slot[order]]
    near = rank <= length
    # A part with fewer words is filled up with zeros, which are the same for all sets.
    table = np.zeros((len(held), length + 1), np.uint64)
    table[slot[order][near], rank[near]] = words[order][near]
    sets = np.repeat(np.arange(len(parts)), parts)
    seed = (np.arange(len(held)) - first[sets]) * 1024 + band[sets]
    yield _mixed(list(table[:, :length].T), seed), sets, 0
    for left_out in range(length):
        some = held > left_out
        kept = [table[some, i] for i in range(length + 1) if i != left_out]
        yield _mixed(kept, seed[some]), sets[some], 1


def _keys(distinct_sets: DataFrame, t: float, longs: int, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Rows that candidates meet on: ``_key``, the set, its parity, and how the key came about.

    ``_way`` is 1 if a word was left out, else 0, and 2 more in the band after the set's own, where it can only be the
    smaller one of a pair.
    """
    length, ratio = KEY_WORDS[longs], math.log(1.0 / t)
    last_short = math.floor(math.log(SHORT) / ratio + _EPS)
    known_words, known_counts = known

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                sid, asked = some["_sid"].to_numpy(), some["_asked"].to_numpy(zero_copy_only=False)
                size = some["_n"].to_numpy().astype(np.int64)
                words = some["_hashes"].flatten().to_numpy().view(np.uint64)
                owner = np.repeat(np.arange(len(sid)), size)
                parity = np.bincount(owner * 64 * longs + (words % np.uint64(64 * longs)).astype(np.int64), minlength=len(sid) * 64 * longs) % 2
                parity = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(-1, longs)
                at = np.searchsorted(known_words, words).clip(max=len(known_words) - 1)
                order = np.lexsort((words, np.where(known_words[at] == words, known_counts[at], 0), owner))
                words = words[order]
                own_band = np.floor(np.log(size) / ratio + _EPS).astype(np.int64)
                for up in (0, 1):
                    band = own_band + up
                    # Half of the words that may differ, and one part more, leave one difference at most in some part.
                    parts = np.floor((1 - t) / (1 + t) * np.exp(ratio * (band + 1)) + _EPS).astype(np.int64) + 1
                    here = (band <= last_short) == (longs == 1)
                    mine = here[owner]
                    index = np.cumsum(here) - 1
                    found = list(_part_keys(words[mine], index[owner[mine]], parts[here], band[here], length)) if here.any() else []
                    for key, sets, skipped in found:
                        sets = np.flatnonzero(here)[sets]
                        way = np.full(len(sets), skipped + 2 * up, np.int8)
                        columns = [key.view(np.int64), sid[sets], size[sets].astype(np.int32), asked[sets], way, *parity[sets].T]
                        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    kinds = {"_key": "long", "_sid": "long", "_n": "int", "_asked": "boolean", "_way": "byte"}
    kinds |= {f"_bits{i}": "long" for i in range(longs)}
    names = list(kinds)
    sizes = F.col("_n") <= SHORT / t + 1 if longs == 1 else F.col("_n") >= SHORT * t * t - 1
    hashes = F.transform("words", lambda w: F.xxhash64(w)).alias("_hashes")
    return distinct_sets.filter(sizes).select("_sid", "_n", "_asked", hashes).mapInArrow(keys, ", ".join(f"{c} {k}" for c, k in kinds.items()))


def _meetings(keys: DataFrame, t: float, longs: int) -> DataFrame:
    """Pairs of sets that share a key and may be similar, the larger set (or the larger number) as ``a``."""
    a, b = keys.alias("a"), keys.alias("b")
    larger = (F.col("a._n") > F.col("b._n")) | ((F.col("a._n") == F.col("b._n")) & (F.col("a._sid") > F.col("b._sid")))
    unlike = sum((F.bit_count(F.col(f"a._bits{i}").bitwiseXOR(F.col(f"b._bits{i}"))) for i in range(longs)), F.lit(0))
    # A set has many keys, so that broadcasting them would cost far more than the size of the sets suggests.
    return a.join(
        b.hint("merge"),
        (F.col("a._key") == F.col("b._key"))
        & (F.col("a._way") + F.col("b._way") % 2 <= 1)
        & larger
        & (F.col("b._n") >= F.col("a._n") * F.lit(t) - F.lit(_EPS))
        & (unlike <= (F.col("a._n") + F.col("b._n")) * F.lit((1 - t) / (1 + t)) + F.lit(_EPS))
        & (F.col("a._asked") | F.col("b._asked")),
    ).select(F.least("a._sid", "b._sid").alias("_a"), F.greatest("a._sid", "b._sid").alias("_b"))


def candidate_pairs(distinct_sets: DataFrame, t: float, asked: Column | None = None) -> DataFrame:
    """Pairs of different sets (``_a`` < ``_b``) among which are all with a similarity of at least ``t``."""
    freq = distinct_sets.select(F.explode("words").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("_df"))
    top = freq.orderBy(F.desc("_df"), "w").limit(KNOWN_WORDS).select(F.xxhash64("w").alias("_hash"), "_df").toArrow()
    hashes, counts = (np.append(top[c].to_numpy(), 0) for c in ("_hash", "_df"))
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes, kind="stable")
    known = hashes[order], counts[order]

    marked = distinct_sets.select("_sid", "_n", "words", (F.lit(True) if asked is None else F.coalesce(asked, F.lit(False))).alias("_asked"))
    short, long = (_meetings(_keys(marked, t, longs, known), t, longs) for longs in KEY_WORDS)
    return short.union(long).distinct()


def similar_sets(distinct_sets: DataFrame, t: float, asked: Column | None = None) -> DataFrame:
    """Pairs of different sets (``_a`` < ``_b``) with a similarity of at least ``t``.

    With ``asked``, a condition on the sets, only pairs in which it holds for one of the two are searched for.
    """
    # Written first: when few candidates are left, the word sets needn't be shuffled to verify them.
    cands = materialize(candidate_pairs(distinct_sets, t, asked), "candidates")
    wa = distinct_sets.select(F.col("_sid").alias("_a"), F.col("words").alias("_wa"))
    wb = distinct_sets.select(F.col("_sid").alias("_b"), F.col("words").alias("_wb"))
    inter = F.size(F.array_intersect("_wa", "_wb"))
    union = F.size(F.array_union("_wa", "_wb"))
    return (
        cands.join(wa, "_a")
        .join(wb, "_b")
        .select("_a", "_b", (inter.cast("double") / union).alias("jaccard"))
        .filter(F.col("jaccard") >= F.lit(t))
    )


def near_duplicate_questions(questions: DataFrame, threshold: float = 0.8) -> DataFrame:
    sets = word_sets(questions)
    distinct_sets = number_sets(sets.groupBy("words").agg(F.count(F.lit(1)).alias("_members")))
    numbers = distinct_sets.select(text_key().alias("_text"), "_sid")
    members = sets.select("uuid", text_key().alias("_text")).join(numbers, "_text").select("uuid", "_sid")
    pairs = similar_sets(distinct_sets, float(threshold))

    ma = members.select(F.col("_sid").alias("_a"), F.col("uuid").alias("_ua"))
    mb = members.select(F.col("_sid").alias("_b"), F.col("uuid").alias("_ub"))
    across = pairs.join(ma, "_a").join(mb, "_b").select("_ua", "_ub", "jaccard")
    # Questions with the very same word set pair at similarity 1.
    shared = distinct_sets.filter(F.col("_members") > 1).select(F.col("_sid").alias("_a"))
    same = ma.join(shared, "_a")
    within = (
        same.join(same.select("_a", F.col("_ua").alias("_ub")), "_a")
        .filter(F.col("_ua") < F.col("_ub"))
        .select("_ua", "_ub", F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(within).select(
        F.least("_ua", "_ub").alias("uuid_a"), F.greatest("_ua", "_ub").alias("uuid_b"), "jaccard"
    )
