"""Scanning documents for secrets, each text once.

The table may hold many versions and copies of the same text.  Each text is
addressed by its SHA-256, and a ledger records which rules, in which version, have
scanned which text.  A run scans only texts with pairs of text and rule version that
the ledger lacks, adds what it found (or that it found nothing), and joins the findings back to
every document that holds the text.  After new documents arrive or one rule changes,
only that much is scanned.

The ledger is a Parquet folder of its own to which every run appends one file set, written by
Spark's commit protocol: a stopped run leaves it as it was.  If two runs overlap and scan the
same text, their equal findings are taken once.

Defined cases: a missing text is scanned as an empty one; rows that repeat, and rows
without doc_id, each get their text's findings; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.llm.corpus import table, whole_text
from reviewdesk.session import fresh_work_path, path_exists


@dataclass(frozen=True)
class Rule:
    """``pattern``'s matches count if their ``group`` has ``least`` characters; those that don't are passed over."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1
    base: bool = True


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 and more; shorter ones would fail.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", base=False),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", base=False),
)
SPANS = "array<struct<start:int,end:int>>"


def _spans(text: Column, rule: Rule) -> Column:
    """Where the rule's matches begin and end, in characters.

    The pieces between matches and the matches alternate, so their lengths add up to the places.
    """
    pattern = F.lit(rule.pattern)
    matched = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(acc: Column, m: Column) -> Column:
        start = acc["at"] + F.length(m["gap"])
        span = F.struct(start.alias("start"), (start + m["size"]).alias("end"))
        found = F.when(m["value"] >= rule.least, F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        return F.struct((start + F.coalesce(m["size"], F.lit(0))).alias("at"), found.alias("found"))

    return F.when(text.rlike(rule.pattern), F.aggregate(matched, nothing, step, lambda acc: acc["found"])).otherwise(F.array().cast(SPANS))


def _named(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def scan_unseen(docs: DataFrame, blobs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, rule, spans) for each text and rule version that ``ledger`` lacks.

    ``blobs`` has (doc_id, blob) for ``docs``; one document stands for each text.
    """
    todo = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    wanted = F.array(*[F.lit(_named(r)) for r in rules])
    if ledger is None:
        todo = todo.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        left = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        todo = todo.join(seen, "blob", "left").select("blob", "doc_id", left.alias("rules")).filter(F.size("rules") > 0)
    texts = docs.select(F.col("doc_id").alias("of"), whole_text().alias("text"))
    texts = texts.withColumn("hash", content_address(F.col("text")))
    # doc_id is in the key so that the copies of one text are spread.
    one = texts.join(todo, (F.col("hash") == F.col("blob")) & F.col("of").eqNullSafe(F.col("doc_id")))
    scans = [
        F.when(F.array_contains("rules", _named(r)), F.struct(F.lit(_named(r)).alias("rule"), _spans(F.col("text"), r).alias("spans")))
        for r in rules
    ]
    return one.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select("blob", "scan.*")


def content_address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _of(*kinds: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each document: doc_id, n_<kind> of the base rules, base_sha256 and spans.

    ``ledger`` is the folder of earlier scans; it need not exist.  A span is written as
    kind:start:end, the end exclusive; spans are ordered by start, then as ``rules`` lists their
    kinds.  base_sha256 is the hash of the base rules' spans alone.
    """
    spark = docs.sparkSession
    blobs = materialize(docs.select("doc_id", content_address(whole_text()).alias("blob")), "blobs")
    past = spark.read.parquet(ledger) if path_exists(spark, ledger) else None
    scan_unseen(docs, blobs, past, rules).write.mode("append").parquet(ledger)

    places = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (_named(r), i)])
    found = (
        spark.read.parquet(ledger)
        .filter((F.size("spans") > 0) & F.col("rule").isin([_named(r) for r in rules]))
        .dropDuplicates(["blob", "rule"])
        .select("blob", places[F.col("rule")].alias("place"), F.split("rule", "@")[0].alias("kind"), F.explode("spans").alias("s"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.struct("s.start", "place", "s.end", "kind"))).alias("found"))
    )
    kinds = [r.kind for r in rules if r.base]
    all_found = F.coalesce("found", F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>"))
    return (
        blobs.join(found, "blob", "left")
        .withColumn("found", all_found)
        .select(
            "doc_id",
            *[F.size(_of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
            F.sha2(_joined(_of(*kinds)), 256).alias("base_sha256"),
            _joined(F.col("found")).alias("spans"),
        )
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents of ``folder``, with a ledger that begins with this run."""
    return find_secrets(table(spark, folder, "documents"), fresh_work_path(spark, "secret-ledger"))
