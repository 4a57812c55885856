"""Alerts for questions that have waited too long without a final status.

Questions and received status changes are read as two streams and meet in a streaming aggregation that keeps three
times per question: when it is due, when its first status and when its first final status became known.  All three are
minima, so the order of reading, the size of batches and repeated rows change nothing, and no row is ever too late.
(The state grows with the number of questions; on a cluster, let Spark keep it on disk with its RocksDB state store.)

Each batch adds the questions that it touched to ``changes``, by the day on which they are due.  The latest time of
receipt is the clock: the table ``result`` is then renewed for the days touched, and for those that the clock has passed
since the batch before.  A batch that is repeated after a stop writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewdesk.sources.schemas import QUESTION, SCHEMAS
from reviewdesk.streaming.incremental import overwrite_partitions, read_partitioned
from reviewdesk.streaming.jobs import _run, read_stream

FINAL = ("answered", "failed", "canceled")
CHANGES = "uuid string, due_at timestamp_ntz, known_at timestamp_ntz, final_at timestamp_ntz, latest_at timestamp_ntz, batch long, due_day date"
CLOCK = "clock timestamp_ntz, batch long"
RESULT = "uuid string, due_at timestamp_ntz, started boolean, alert boolean, due_day date"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_partitioned(spark, path, T.StructType.fromDDL(schema))


def question_times(questions: DataFrame, arrivals: DataFrame, hours: int) -> DataFrame:
    """Per question when it is due, and when a status, a final status and the latest status were received."""
    never = F.lit(None).cast("timestamp_ntz")
    due = F.col("created_at") + F.make_dt_interval(hours=F.lit(hours))
    asked = questions.select("uuid", due.alias("due_at"), never.alias("received_at"), never.alias("final_at"))
    final = F.when(F.col("status").isin(*FINAL), F.col("received_at"))
    changed = arrivals.filter(F.col("received_at").isNotNull())
    changed = changed.select(F.col("question_uuid").alias("uuid"), never.alias("due_at"), "received_at", final.alias("final_at"))
    return asked.union(changed).groupBy("uuid").agg(
        F.min("due_at").alias("due_at"),
        F.min("received_at").alias("known_at"),
        F.min("final_at").alias("final_at"),
        F.max("received_at").alias("latest_at"),
    )


def update_alerts(batch: DataFrame, batch_id: int, root: str) -> None:
    """Take in the questions that a batch touched, and renew the alerts of the days concerned."""
    spark = batch.sparkSession
    touched = batch.withColumns({"batch": F.lit(batch_id).cast("long"), "due_day": F.to_date("due_at")})
    overwrite_partitions(touched, f"{root}/changes", ["batch", "due_day"])
    changes = _table(spark, f"{root}/changes", CHANGES)
    mine = changes.filter(F.col("batch") == batch_id)

    # One row a batch, and one row a day: small enough to decide here which days to renew.
    before = _table(spark, f"{root}/clock", CLOCK).filter(F.col("batch") < batch_id).agg(F.max("clock")).first()[0]
    latest = mine.agg(F.max("latest_at")).first()[0]
    clock = max((t for t in (before, latest) if t), default=None)
    overwrite_partitions(spark.createDataFrame([(clock, batch_id)], CLOCK), f"{root}/clock", ["batch"])
    days = [row.due_day for row in mine.select("due_day").distinct().collect() if row.due_day]
    concerned = F.col("due_day").isin(days)
    if clock and clock != before:
        passed = F.col("due_day") <= F.lit(clock.date())
        concerned |= passed & (F.col("due_day") >= F.lit(before.date())) if before else passed

    times = changes.filter(concerned).groupBy("due_day", "uuid").agg(*[F.min(c).alias(c) for c in ("due_at", "known_at", "final_at")])
    in_time = lambda moment: F.coalesce(F.col(moment) <= F.col("due_at"), F.lit(False))
    is_due = F.coalesce(F.col("due_at") < F.lit(clock).cast("timestamp_ntz"), F.lit(False))
    alerts = times.select("uuid", "due_at", in_time("known_at").alias("started"), (is_due & ~in_time("final_at")).alias("alert"), "due_day")
    # Questions without an alert stay in the table, so that a day whose last alert is withdrawn is replaced as well.
    overwrite_partitions(alerts, f"{root}/result", ["due_day"])


def run_unanswered_questions(spark, questions: str, arrivals: str, root: str, hours: int = 24, max_files=None, available_now=True):
    """Stream both tables into the alerts at ``root``; a later run goes on where the last one stopped."""
    root = root.rstrip("/")
    streams = read_stream(spark, questions, QUESTION, max_files), read_stream(spark, arrivals, SCHEMAS["cms_status_arrival"], max_files)
    handle = lambda batch, batch_id: update_alerts(batch, batch_id, root)
    return _run(question_times(*streams, hours), handle, f"{root}/_checkpoint", available_now, "update")


def unanswered_questions_result(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: question, when it was due, and whether anyone had started on it by then."""
    return _table(spark, f"{root.rstrip('/')}/result", RESULT).filter("alert").select("uuid", "due_at", "started")
