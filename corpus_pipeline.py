"""From raw documents to token ids, ready for training a language model.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs, folder) that works on all rows that
the step before kept; all but the last return the columns of the documents.  ``run`` writes each
step's result as Parquet to the session's shared folder and reads it back for the next one, so a lost
executor or a stopped run costs one step at most.  What a step wrote on its way goes when its result is written.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import settle
from reviewdesk.llm.corpus import table
from reviewdesk.llm.line_dedup import without_repeated_lines
from reviewdesk.llm.near_duplicates import keep_one_of_each
from reviewdesk.llm.quality_votes import keep_good
from reviewdesk.llm.source_mix import apply_mix
from reviewdesk.llm.text_pieces import pieces_and_texts


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those of which nothing is left go."""
    sizes = {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return without_repeated_lines(docs, keep_emptied=False).withColumns(sizes)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions: documents are left out or repeated."""
    return apply_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids and the text decoded from them."""
    return pieces_and_texts(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(partial(stage, spark, docs, folder), name.replace(" ", "-"))
    return docs
