"""Removing lines that repeat across a corpus, exactly or with a few typing differences.

Of lines that are equal or at most ``edits`` single-character edits apart, and of what such
steps connect, the first one stays: the one in the document with the least doc_id.
Lines under ``MIN_CHARS`` characters repeat only if they are equal: in so few characters an edit makes another word or number.
Blank lines stay, since they part paragraphs.

The edit join rests on a fact: cut a line into edits + 1 segments, and ``edits`` edits leave one of
them whole.  So every line is filed under its length and each of its segments, and looks
itself up under the substrings that could be such a segment of a line of its length or of one up to ``edits``
shorter.  Only a few places come into question: a segment can't have moved by more edits than
happened before it, nor leave more for the rest than remain.  Lines that meet are
compared by edit distance within a band.

Defined cases: a missing text stays missing; rows without doc_id keep their lines, and these don't
count as copies; rows that repeat keep and lose the same lines; a document may end up with an empty text; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize, settle
from reviewdesk.llm.bloom import with_possible
from reviewdesk.llm.corpus import table, whole_row
from reviewdesk.llm.linking import link_members, links_in_blocks, shared_buckets

MIN_CHARS = 40
EDITS = 2
#: Bytes of a character in the form in which lines are cut.
WIDTH = 4


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place, line, id) of the lines that aren't blank; id is a 64-bit hash of the line."""
    lines = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))


def _places(edits: int) -> Column:
    """Where to look for keys: segment k of a line ``less`` characters shorter, moved by ``shift``."""
    places = []
    for less in range(edits + 1):
        for k in range(edits + 1):
            for shift in range(max(-k, less - edits + k), min(k, less + edits - k) + 1):
                places.append(F.struct(*[F.lit(x).alias(c) for c, x in (("edits", edits), ("less", less), ("k", k), ("shift", shift))]))
    return F.array(*places)


def wide(text: Column) -> Column:
    """The text in ``WIDTH`` bytes a character, so that any part of it is found at once."""
    return F.encode(text, "UTF-32")


def with_keys(rows: DataFrame, text: str, places: Column) -> DataFrame:
    """``rows`` once for each of ``places``, with key, a hash of the part of the ``wide`` column ``text`` there.

    A text is filed under its segments, those without less and shift, and looks itself up under all.
    """
    rows = rows.withColumn("at", F.explode(places)).select("*", "at.*").drop("at")
    rows = rows.withColumn("length", (F.octet_length(text) / WIDTH).cast("int") - F.col("less"))
    short = F.expr("int(length div (edits + 1))")
    # Of the segments, the last ones are longer by one character if the length doesn't divide.
    extra = F.expr("k - edits - 1 + length % (edits + 1)")
    rows = rows.withColumns({"start": short * F.col("k") + F.greatest(F.lit(0), extra) + F.col("shift"), "size": short + (extra >= 0).cast("int")})
    part = F.substring(text, F.col("start") * WIDTH + 1, F.col("size") * WIDTH)
    return rows.withColumn("key", F.xxhash64("length", "k", part)).drop("edits", "less", "k", "shift", "length", "start", "size")


def _letters(line: Column) -> Column:
    """64 bits that tell of which characters a line has an odd number.  An edit changes one or two."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)
    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def _within(edits: int, line: Column, letters: Column, other_line: Column, other_letters: Column) -> Column:
    """Whether two lines are at most ``edits`` apart; most that aren't differ in more letters."""
    return (F.bit_count(letters.bitwiseXOR(other_letters)) <= 2 * edits) & (F.levenshtein(line, other_line, edits) >= 0)


def similar_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(id, component) of the lines that have near copies."""
    lines = _lines(docs).withColumn("n", F.length("line")).filter(F.col("n") >= MIN_CHARS)
    buckets = with_keys(lines.select("id", "n", wide(F.col("line")).alias("wide")), "wide", _places(edits)).select("id", "n", F.col("key").alias("bucket"))
    shared = shared_buckets(buckets)
    # Few segments are shared: the others needn't be shuffled again.
    members = with_possible(buckets, "bucket", shared).filter("possible")
    members = materialize(members.join(shared, "bucket", "left_semi").select("bucket", "id", "n").distinct(), "line-members")
    wanted = materialize(members.select("id").distinct(), "line-wanted")
    texts = with_possible(lines.select("id", "line"), "id", wanted).filter("possible").select("id", "line")
    texts = texts.dropDuplicates(["id"]).join(wanted, "id", "left_semi")
    texts = materialize(texts.withColumn("letters", _letters(F.col("line"))), "line-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "line_a", "letters_a"), "a").join(texts.toDF("b", "line_b", "letters_b"), "b")
        return both.filter(_within(edits, *map(F.col, ("line_a", "letters_a", "line_b", "letters_b")))).select("a", "b")

    def alike(x: Column, y: Column) -> Column:
        return (F.abs(x["n"] - y["n"]) <= edits) & _within(edits, x["line"], x["letters"], y["line"], y["letters"])

    def rest(apart: DataFrame) -> DataFrame:
        return links_in_blocks(apart.join(texts, "id"), alike)

    return link_members(members, F.abs(F.col("n") - F.col("other_n")) <= edits, similar, rest)


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """(doc_id, repeats): for each document that has any, the place and id of its lines that repeat earlier ones."""
    places = materialize(_lines(docs).select("id", "doc_id", "place"), "line-places")
    near = materialize(similar_lines(docs, edits), "line-near")
    found = places.join(near, "id", "left").withColumn("component", F.coalesce("component", "id"))
    found = materialize(found, "line-components")
    here = F.struct("doc_id", "place")
    first = found.groupBy("component").agg(F.min(here).alias("first"), F.max(here).alias("last")).filter("first < last")
    repeats = found.join(materialize(first.drop("last"), "line-first"), "component").filter(here != F.col("first"))
    return repeats.groupBy("doc_id").agg(F.collect_set(F.struct("place", "id")).alias("repeats"))


def _cleaned(docs: DataFrame, edits: int) -> DataFrame:
    """(row, text, n_removed): each row of ``docs``, its text without the repeated lines, and how many those were."""
    repeats = settle(lambda: repeated_lines(docs.select("doc_id", "text"), edits), "line-repeats")
    rows = docs.select(whole_row(docs), "doc_id").join(repeats, "doc_id", "left")
    kept = F.filter(
        F.split("row.text", "\n"),
        lambda line, i: ~F.array_contains("repeats", F.struct(i.alias("place"), F.xxhash64(line).alias("id"))),
    )
    text = F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select("row", text.alias("text"), F.when(F.col("repeats").isNull(), 0).otherwise(F.size("repeats")).alias("n_removed"))


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; other columns stay, whatever their names.

    ``keep_emptied`` tells whether a document stays of which only blank lines are left.
    """
    rows = _cleaned(docs, edits)
    if not keep_emptied:
        rows = rows.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rows.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` without repeated lines: doc_id, text, n_removed."""
    return _cleaned(table(spark, folder, "documents").select("doc_id", "text"), EDITS).select("row.doc_id", "text", "n_removed")
