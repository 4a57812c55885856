"""Documents whose texts are identical, found while most rows stay where they are.

Every text is addressed by its SHA-256.  Two passes over the addresses find the few that can repeat:

1. A first filter of many slots counts the addresses that fall into each.  Only these counts are shuffled, and
   copies of one text are added up before.  An address alone in its slot has no copy.
2. The slots hit more than once go into a blocked Bloom filter of bounded size, which every task holds.  Rows
   that it stops pass straight through.

The rest are grouped by their whole address, so chance hits of either filter cost a little shuffling and
change no result.  A text may have a large share of all rows as copies: the at most ``LARGE`` such groups are joined
by broadcast, so their rows stay spread.

Defined cases: a missing text equals an empty one; rows without doc_id are compared with nothing and stay;
rows that share a doc_id and a text stay or go together; an empty table gives an empty result; columns beside
doc_id and text play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.bloom import with_possible
from reviewdesk.llm.corpus import table, whole_row, whole_text

#: Slots of the first filter for each row: an address without a copy shares its slot one time in so many.
SLOTS_PER_ROW = 16
#: Groups with more than this fraction of the rows count as large.  There are fewer of them than its inverse.
LARGE = 1000


def text_address(text: Column) -> Column:
    """32 bytes that only equal texts share."""
    return F.unhex(F.sha2(text, 256))


def _possible_copies(marks: DataFrame, n: int) -> DataFrame:
    """``marks`` with the boolean ``possible``, false for rows whose address is certainly the only one."""
    slot = F.pmod(F.xxhash64("address"), F.lit(max(1, n * SLOTS_PER_ROW)))
    marks = marks.withColumn("slot", F.when(F.col("doc_id").isNotNull(), slot))
    hit_again = marks.groupBy("slot").agg(F.count(F.lit(1)).alias("hits")).filter("hits > 1 AND slot IS NOT NULL")
    return with_possible(marks, "slot", materialize(hit_again.select("slot"), "copy-slots"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (largest doc_id with the text), group_size, kept and text_sha256."""
    marks = materialize(docs.select("doc_id", text_address(whole_text()).alias("address")), "copy-addresses")
    n = marks.count()
    marks = materialize(_possible_copies(marks, n), "copy-marks")
    possible = marks.filter("possible").select("doc_id", "address")
    groups = possible.groupBy("address").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = materialize(groups.filter("group_size > 1"), "copy-groups")
    is_large = F.col("group_size") * LARGE > n
    large = F.broadcast(groups.filter(is_large))
    spread = possible.join(large, "address")
    others = possible.join(large, "address", "left_anti").join(groups.filter(~is_large), "address", "left")
    alone = marks.filter("NOT possible").select("address", "doc_id", F.lit(None).cast(groups.schema["keep_id"].dataType).alias("keep_id"), F.lit(None).cast("long").alias("group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return spread.unionByName(others).unionByName(alone).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("address")).alias("text_sha256"),
    )


def without_texts(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text has an address in ``gone``, distinct in its one column ``address``."""
    rows = docs.select(whole_row(docs), text_address(whole_text()).alias("address"))
    rows = with_possible(rows, "address", gone)
    checked = rows.filter("possible").join(gone, "address", "left_anti")
    return rows.filter("NOT possible").select("row.*").unionAll(checked.select("row.*"))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.  Only rows that may go are shuffled."""
    gone = exact_copies(docs).filter("NOT kept").select("doc_id", F.unhex("text_sha256").alias("address")).distinct()
    gone = materialize(gone, "copies-gone")
    rows = docs.select(whole_row(docs), "doc_id", whole_text().alias("text"))
    rows = with_possible(rows, "doc_id", gone.select("doc_id").distinct())
    checked = rows.filter("possible").withColumn("address", text_address(F.col("text"))).join(gone, ["doc_id", "address"], "left_anti")
    return rows.filter("NOT possible").select("row.*").unionAll(checked.select("row.*"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of ``folder``."""
    return exact_copies(table(spark, folder, "documents").select("doc_id", "text"))
