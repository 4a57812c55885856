"""Judging the quality of documents by rules that vote.

A document that fails a hard base rule is out: too few words, or too much of it
in repeated passages.  For the others each rule of ``VOTES`` votes "good", "bad" or
abstains.  Dropping whatever one rule dislikes would lose many good documents, and
the rules aren't equally right, so expectation-maximisation estimates, without labels,
how often each rule casts each vote on good and on bad documents.  A document
stays if it is probably good given all its votes.

The votes of the whole corpus are counted by pattern first.  There are at most
3 ** len(VOTES) patterns at any number of documents, the steps of the estimate run over
those counts, and only one row of sums per step comes to the driver.

Defined cases: a missing or empty text has no words and fails the base rule; each row is
judged by itself, so repeated rows fare alike; an empty table keeps the starting estimates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import WORD, table, whole_text, words
from reviewdesk.llm.exact_copies import text_address, without_texts

#: Words in a window; windows found twice or more in a text are repetition.
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Frequent short words of the corpus' languages: junk of any kind has few of them.
FUNCTION_WORDS = (
    "the of and to in is a for it on was with as at by are that this "
    "de la el los las que y un una en le les des et est pour dans pas se no "
    "der die das und den ein eine mit von zu auf ist"
).split()

#: name: (bad if, good if, otherwise it abstains), over the columns of ``measures``.
VOTES = {
    "length": ("n_words < 20", "n_words >= 60"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "repeats": ("n_repeat_words > 0.1 * n_words", "n_repeat_words <= 0.02 * n_words"),
    "lines": ("n_dup_lines > 0.2 * n_lines", "n_dup_lines = 0"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 15 * n_words", "word_chars BETWEEN 3.5 * n_words AND 10 * n_words"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals <= 0.15 * word_chars"),
    "shouting": ("n_marks > 0.1 * n_words", "n_marks <= 0.02 * n_words"),
    "function_words": ("n_function < 0.05 * n_words", "n_function >= 0.1 * n_words"),
}
#: What a rule is taken to do before anything is counted: how often it votes bad or good on bad and on good
#: documents.  It weighs as much as PRIOR_WEIGHT of the corpus, so that rare kinds of junk stay junk.
START = {("bad", -1): 0.15, ("bad", 1): 0.8, ("good", -1): 0.005, ("good", 1): 0.9}
PRIOR_WEIGHT = 0.1
START_GOOD = 0.8
STEPS = 15


def _repeated_words(starts: Column) -> Column:
    """Words covered by the windows that begin at ``starts``, ascending."""
    steps = F.transform(
        starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)))
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)


def measures(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the measures that rules and votes use, one row for each of ``docs``."""
    text = F.col("_text")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # The k-th words of all windows side by side: one hash call a window instead of one for each of its words.
    n_windows = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    columns = [F.slice("_hashes", k + 1, n_windows) for k in range(WINDOW)]
    windows = F.transform(F.arrays_zip(*columns), lambda window: F.xxhash64(window))
    by_hash = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(
        "_sorted",
        lambda w, i: (w["h"] == F.get("_sorted", i - 1)["h"]) | (w["h"] == F.get("_sorted", i + 1)["h"]),
    )
    return (
        docs.select(*keep, whole_text().alias("_text"))
        .select(
            *keep,
            words(text).alias("_words"),
            lines.alias("_lines"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            count(r"\p{Lu}").alias("n_capitals"),
            count(r"[!?]{2}").alias("n_marks"),
        )
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", windows)
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), by_hash))
        .withColumn("_starts", F.array_sort(F.transform(repeated, lambda w: w["i"])))
        .select(
            *keep,
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(F.col("_starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
            "n_capitals",
            "n_marks",
            F.size(F.filter("_words", lambda w: w.isin(FUNCTION_WORDS))).alias("n_function"),
        )
    )


def base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")


def _votes() -> list[Column]:
    return [F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").alias(f"v_{name}") for name, (bad, good) in VOTES.items()]


def _evidence(chances: dict) -> Column:
    """Log odds that a document is good, given its votes."""
    odds = F.lit(math.log(chances["good"] / (1 - chances["good"])))
    for name in VOTES:
        for vote in (-1, 0, 1):
            weight = math.log(chances[name, "good", vote] / chances[name, "bad", vote])
            odds = odds + F.when(F.col(f"v_{name}") == vote, weight).otherwise(0.0)
    return odds


def _start() -> dict:
    chances: dict = {"good": START_GOOD}
    for name in VOTES:
        for kind in ("good", "bad"):
            chances |= {(name, kind, vote): START[kind, vote] for vote in (-1, 1)}
            chances[name, kind, 0] = 1 - START[kind, -1] - START[kind, 1]
    return chances


def estimate_chances(measured: DataFrame) -> dict:
    """{"good": share of good documents, (rule, "good" or "bad", vote): chance of that vote}."""
    names = [f"v_{name}" for name in VOTES]
    counts = measured.filter(~base_failed()).select(*_votes()).groupBy(*names).count()
    patterns = materialize(counts.coalesce(1), "vote-patterns")
    start = chances = _start()
    for _ in range(STEPS):
        good = F.col("count") / (1 + F.exp(-_evidence(chances)))
        both = {"good": F.col("good"), "bad": F.col("count") - F.col("good")}
        sums = [F.sum(part).alias(kind) for kind, part in both.items()]
        sums += [
            F.sum(F.when(F.col(f"v_{name}") == vote, part).otherwise(0.0)).alias(f"{name}.{kind}.{vote}")
            for name in VOTES for kind, part in both.items() for vote in (-1, 0, 1)
        ]
        row = patterns.withColumn("good", good).agg(*sums).first().asDict()
        if row["good"] is None:
            break
        total = row["good"] + row["bad"]
        prior = PRIOR_WEIGHT * total + 1
        chances = {"good": (row["good"] + 1) / (total + 2)} | {
            (name, kind, vote): (row[f"{name}.{kind}.{vote}"] + prior * start[name, kind, vote]) / (row[kind] + prior)
            for name in VOTES for kind in ("good", "bad") for vote in (-1, 0, 1)
        }
    return chances


def _judged(measured: DataFrame, chances: dict, *keep: str) -> DataFrame:
    likely = 1 / (1 + F.exp(-_evidence(chances)))
    return (
        measured.select("*", *_votes(), base_failed().alias("base_failed"))
        .withColumn("p_good", likely)
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed, kept and p_good for each document."""
    measured = materialize(measures(docs, "doc_id"), "quality-measures")
    return _judged(measured, estimate_chances(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is judged good."""
    texts = docs.select(whole_text().alias("text")).withColumn("address", text_address(F.col("text")))
    measured = materialize(measures(texts, "address"), "quality-measures")
    bad = _judged(measured, estimate_chances(measured)).filter("NOT kept").select("address").distinct()
    return without_texts(docs, materialize(bad, "quality-bad"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document of ``folder``."""
    return judge_documents(table(spark, folder, "documents"))
