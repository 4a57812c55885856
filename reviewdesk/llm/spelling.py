"""Spelling variants: words of a corpus that are one letter apart, each led to its most frequent form.

Words are runs of Latin letters in which A to Z count as lower case; those with ``MIN_LETTERS`` letters and ``MIN_COUNT``
occurrences take part.  Two are near if they differ by one letter that is inserted, deleted or replaced.

Near words are found through an index of grams of variable length:

1. A dictionary holds the grams of two letters and more that occur in a large share of the words.  It is
   bounded, since only so many grams can have such a share.
2. At each place of a word stands one gram, as short as it can be without being in the dictionary; one of ``LONGEST``
   letters stays even so.  Common letter pairs thus become longer, rarer grams.
3. One edit changes only the grams over its place.  The most that this can be is known for each word, so a near word
   shares at least the others.  It is enough to merge the lists of a word's rarest grams, one more than
   an edit can change: a near word must be in one of them.
4. A gram that the edit left alone stands as far from the start of both words or as far from their ends, so the
   lists are kept by place and word length.  Words that meet are compared, in blocks if a list is long.

Defined cases: a missing text has no words; rows that repeat count again; extra columns play no part; an empty
table gives an empty result; words may have any length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import whole_text
from reviewdesk.llm.shingles import odd_numbers

#: A word: a run of these letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
SHORTEST, LONGEST = 2, 5
#: At most so many grams of each length are in the dictionary.
DICTIONARY = 1 << 16
#: Rows of a list that are compared with as many others in one task.
BLOCK = 4096
#: Pairs compared at a time.
PAIRS = 1 << 21
#: Distinct values that a task counts before it passes the counts on.
HELD = 1 << 20

#: A number for each letter, so that the sums over two near words differ by that of one letter or of two.
_LETTER = dict(zip(map(chr, [*range(97, 123), *range(0xC0, 0x100)]), (odd_numbers(90, 11) >> np.uint64(28)).tolist()))
_ONE_EDIT = np.zeros(1 << 20, bool)
_ONE_EDIT[[(a - b) % len(_ONE_EDIT) for a in [0, *_LETTER.values()] for b in [0, *_LETTER.values()] if a != b]] = True


def _lower(word: str) -> str:
    return word.lower() if word.isascii() else "".join(c.lower() if c < "\x80" else c for c in word)


def _counting(column: str, parts: Callable[[str], Iterable[str]], fits: Callable[[str], bool]) -> Callable:
    """Counts of the ``parts`` of each value of ``column`` that ``fits``; many tasks' counts are to be added up."""

    def counted(totals: Counter) -> pa.RecordBatch:
        rows = {"word": pa.array(totals.keys(), pa.string()), "n": pa.array(totals.values(), pa.int64())}
        return pa.RecordBatch.from_pydict(rows)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()
        for batch in batches:
            for value in batch[column]:
                for part, n in Counter(parts(value.as_py())).items():
                    if fits(part):
                        totals[_lower(part)] += n
                if len(totals) > HELD:
                    yield counted(totals)
                    totals.clear()
        yield counted(totals)

    return run


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(docs: DataFrame) -> DataFrame:
    """(word, n): the words of ``docs`` that are long and frequent enough."""
    found = docs.select(whole_text().alias("text")).mapInArrow(_counting("text", LETTERS.findall, lambda w: len(w) >= MIN_LETTERS), "word string, n long")
    return _summed(found).filter(F.col("n") >= MIN_COUNT)


def _marked(word: str) -> str:
    """The word between signs for its start and end."""
    return f"<{word}>"


def _dictionary(words: DataFrame) -> dict[str, int]:
    """The grams that may be extended and in how many places they stand: at most ``DICTIONARY`` of each length."""

    def grams(word: str) -> list[str]:
        text = _marked(word)
        return [text[i : i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(text) - size + 1)]

    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams_found = _summed(words.select("word").mapInArrow(_counting("word", grams, lambda g: True), "word string, n long"))
    return {gram: n for gram, n in grams_found.filter(F.col("n") * DICTIONARY > places).collect()}


def variable_grams(word: str, dictionary: dict[str, int]) -> list[str]:
    """The gram that stands at each place of ``word``."""
    text, grams = _marked(word), []
    for at in range(len(text) - 1):
        end = at + SHORTEST
        while end < len(text) and end - at < LONGEST and text[at:end] in dictionary:
            end += 1
        grams.append(text[at:end])
    return grams


def rarest_grams(grams: list[str], dictionary: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) of the rarest, one more than a single edit of the word can change."""
    over = [0] * (len(grams) + 2)
    for at, gram in enumerate(grams):
        over[at] += 1
        over[at + len(gram)] -= 1
    # How many grams lie over each letter; the signs for start and end can't be edited.
    changed = max(list(accumulate(over))[1 : len(grams)], default=0)
    # Equal grams are ranked by place, which gives those that an edit leaves alone one order in both words.
    ranked = sorted(range(len(grams)), key=lambda at: (dictionary.get(grams[at], 0), grams[at], at))
    return [(at, grams[at]) for at in ranked[: changed + 1]]


def _filing(dictionary: dict[str, int]) -> Callable:
    """Rows of the lists: a word is in those of its own length, and visits those of words a letter shorter."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, own, of, bags = [], [], [], []
            for i, word in enumerate(batch["word"].to_pylist()):
                bag = sum(map(_LETTER.__getitem__, word))
                for at, gram in rarest_grams(variable_grams(word, dictionary), dictionary):
                    here = [f"{gram}{len(word)}.{at}", f"{gram}{len(word) - 1}.{at}", f"{gram}{len(word) - 1}.{at - 1}"]
                    lists += here
                    own += [True, False, False]
                    of += [i] * 3
                    bags += [bag] * 3
            rows = {"list": pa.array(lists, pa.string()), "own": pa.array(own, pa.bool_()), "bag": pa.array(bags, pa.int64())}
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_pydict(rows | {c: batch[c].take(of) for c in ("word", "n")})

    return run


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _meetings(groups: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of all ``left`` and ``right`` rows with the same number in ``groups``, ``PAIRS`` or one row's at a time."""
    i, j = np.flatnonzero(left), np.flatnonzero(right)
    first, last = np.searchsorted(groups[j], groups[i], "left"), np.searchsorted(groups[j], groups[i], "right")
    ends = np.cumsum(last - first)
    done = 0
    while done < len(i):
        upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS, "right")))
        sizes = (last - first)[done:upto]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield np.repeat(i[done:upto], sizes), j[np.repeat(first[done:upto], sizes) + within]
        done = upto


def _near_in(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by list, part and block."""
    if not rows.num_rows:
        return
    keys = [rows[c].combine_chunks() for c in ("list", "part", "block")]
    new = np.zeros(rows.num_rows, bool)
    for key in keys:
        new[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
    mine, part, block = (rows[c].to_numpy() for c in ("mine", "part", "block"))
    bags, own = rows["bag"].to_numpy(), rows["own"].to_numpy()
    words, n = rows["word"].to_pylist(), rows["n"].to_pylist()
    for i, j in _meetings(np.cumsum(new), own & (mine == part), mine == block):
        # Two of a list's own words meet twice; near ones never have the same sum.
        hit = _ONE_EDIT[(bags[i] - bags[j]) % len(_ONE_EDIT)] & (~own[j] | (bags[i] < bags[j]))
        found = {(words[a], words[b], n[a], n[b]) for a, b in zip(i[hit].tolist(), j[hit].tolist()) if one_edit_apart(words[a], words[b])}
        both = [*((a, b, m) for a, b, _, m in found), *((b, a, m) for a, b, m, _ in found)]
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array([a for a, _, _ in both], pa.string()), "near": pa.array([b for _, b, _ in both], pa.string()), "near_n": pa.array([m for _, _, m in both], pa.int64())}
        )


def _merge_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the words of each list.  Of a batch's last list, more may follow: it waits for the next batch."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        last = [rows[c][-1] for c in ("list", "part", "block")]
        same = [pc.equal(rows[c], value) for c, value in zip(("list", "part", "block"), last)]
        whole = rows.num_rows - pc.sum(pc.and_(pc.and_(same[0], same[1]), same[2])).as_py()
        yield from _near_in(rows.slice(0, whole))
        waiting = rows.slice(whole)
    if waiting is not None:
        yield from _near_in(waiting)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): each two near words of ``words`` (word, n), both ways."""
    filed = words.mapInArrow(_filing(_dictionary(words)), "list string, own boolean, bag long, word string, n long")
    filed = materialize(filed, "gram-lists")
    sizes = filed.groupBy("list").agg(F.count(F.lit(1)).alias("rows"), F.bool_or("own").alias("met"))
    lists = sizes.filter("met AND rows > 1").select("list", F.ceil(F.col("rows") / BLOCK).cast("int").alias("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    place = lambda part, block: F.struct(part.alias("part"), block.alias("block"))
    places = F.array_union(F.transform(every, lambda b: place(F.col("mine"), b)), F.transform(every, lambda p: place(p, F.col("mine"))))
    dealt = filed.join(lists, "list").withColumn("mine", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    dealt = dealt.select("list", "own", "bag", "word", "n", "mine", F.explode(places).alias("place")).select("*", "place.*").drop("place")
    dealt = dealt.repartition("list", "part", "block").sortWithinPartitions("list", "part", "block")
    return dealt.mapInArrow(_merge_lists, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that starts at each word ends.  Each turn doubles the steps taken."""
    reached = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root", "left"), "spelling-roots")
        if moved.filter("next IS NOT NULL").isEmpty():
            return reached
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """word, n, form, form_n, n_near and root of each frequent word.

    ``form`` is the most frequent near word, the first in code-point order of equal ones, if it occurs at least twice
    as often as the word; ``root`` is the last form that the word leads to, itself if none.
    """
    words = materialize(frequent_words(docs), "spelling-words")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most)
    joined = words.join(near.select("word", "n_near", "most.near", (-F.col("most.less")).alias("near_n")), "word", "left")
    leads = F.col("near_n") >= 2 * F.col("n")
    variants = joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("near")).alias("form"), F.when(leads, F.col("near_n")).alias("form_n"))
    variants = materialize(variants, "spelling-forms")
    roots = _roots(variants.filter("form IS NOT NULL"))
    return variants.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
