"""Streaming jobs over the status log and the ratings.

Each job reads its table with ``readStream`` (a folder that grows with new
Parquet files, or one file), runs micro-batches with a checkpoint so that a
restart resumes where it stopped, and keeps its result as a partitioned table
updated by :class:`~reviewdesk.streaming.incremental.IncrementalTable`.

* ``worker_day_counts`` - rows and distinct questions per worker, work day
  and status; late rows land in their own day however late they arrive.
* ``hourly_status_volume`` - the same per fixed one-hour event-time window
  and status.
* ``negative_feedback_alerts`` - an alert when a question first gets a
  counted negative rating, and the latest complaint time per question.
* ``question_state`` - each question's current assignee and status, merged
  from new status changes; the merge is order-insensitive and idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewdesk.functions.days import work_day
from reviewdesk.operators.feedback import counted_negative, known_attempts
from reviewdesk.policy import DEFAULT_POLICY, QueuePolicy
from reviewdesk.sources.schemas import FEEDBACK, QUESTION_STATUS
from reviewdesk.streaming.incremental import IncrementalTable, overwrite_partitions, stream_path, read_partitioned

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType()


def _field(name, kind):
    return T.StructField(name, kind)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, output_mode: str = "append"):
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_path(path))


# Worker-day counts --------------------------------------------------------------
def worker_day_counts_table(root: str, policy: QueuePolicy = DEFAULT_POLICY) -> IncrementalTable:
    keys = ["assignee", "day", "status"]

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(
            "assignee", work_day("created_at", policy.day_offset_hours).alias("day"), "status", "question_uuid"
        ).agg(F.count(F.lit(1)).alias("rows"))

    def combine(parts: DataFrame) -> DataFrame:
        per_q = parts.groupBy(*keys, "question_uuid").agg(F.sum("rows").alias("rows"))
        return per_q.groupBy(*keys).agg(
            F.sum("rows").cast("long").alias("rows"), F.count("question_uuid").alias("questions")
        )

    return IncrementalTable(
        root,
        "day",
        T.StructType([_field("assignee", S), _field("status", S), _field("question_uuid", S), _field("rows", L), _field("day", D)]),
        T.StructType([_field("assignee", S), _field("status", S), _field("rows", L), _field("questions", L), _field("day", D)]),
        partial,
        combine,
    )


def run_worker_day_counts(spark, source: str, root: str, max_files=None, available_now=True, policy=DEFAULT_POLICY):
    table = worker_day_counts_table(root, policy)
    stream = read_stream(spark, source, QUESTION_STATUS, max_files)
    return _run(stream, table.apply_batch, f"{root.rstrip('/')}/_checkpoint", available_now)


def worker_day_counts_result(spark, root: str, policy=DEFAULT_POLICY) -> DataFrame:
    return worker_day_counts_table(root, policy).result(spark).select("assignee", "day", "status", "rows", "questions")


# Hourly volume -------------------------------------------------------------------
def hourly_status_volume_table(root: str) -> IncrementalTable:
    def partial(batch: DataFrame) -> DataFrame:
        start = F.window("created_at", "1 hour").start.cast("timestamp_ntz")
        return (
            batch.filter(F.col("created_at").isNotNull())
            .groupBy(start.alias("window_start"), "status", "question_uuid")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("window_day", F.to_date("window_start"))
        )

    def combine(parts: DataFrame) -> DataFrame:
        per_q = parts.groupBy("window_day", "window_start", "status", "question_uuid").agg(F.sum("rows").alias("rows"))
        return per_q.groupBy("window_day", "window_start", "status").agg(
            F.sum("rows").cast("long").alias("rows"), F.count("question_uuid").alias("questions")
        )

    return IncrementalTable(
        root,
        "window_day",
        T.StructType([_field("window_start", TS), _field("status", S), _field("question_uuid", S), _field("rows", L), _field("window_day", D)]),
        T.StructType([_field("window_start", TS), _field("status", S), _field("rows", L), _field("questions", L), _field("window_day", D)]),
        partial,
        combine,
    )


def run_hourly_status_volume(spark, source: str, root: str, max_files=None, available_now=True):
    table = hourly_status_volume_table(root)
    stream = read_stream(spark, source, QUESTION_STATUS, max_files)
    return _run(stream, table.apply_batch, f"{root.rstrip('/')}/_checkpoint", available_now)


def hourly_status_volume_result(spark, root: str) -> DataFrame:
    return hourly_status_volume_table(root).result(spark).select("window_start", "status", "rows", "questions")


# Complaint alerts ------------------------------------------------------------------
BUCKETS = 64


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def complaint_table(root: str) -> IncrementalTable:
    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.col("cms_question_uuid").alias("uuid")).agg(
            F.max("created_at").alias("created_at")
        ).withColumn("bucket", _bucket("uuid"))

    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("bucket", "uuid").agg(
            F.max("created_at").alias("created_at"), F.min("batch").alias("first_batch")
        )

    return IncrementalTable(
        root,
        "bucket",
        T.StructType([_field("uuid", S), _field("created_at", TS), _field("bucket", T.IntegerType())]),
        T.StructType([_field("uuid", S), _field("created_at", TS), _field("first_batch", L), _field("bucket", T.IntegerType())]),
        partial,
        combine,
    )


def run_negative_feedback_alerts(
    spark, source: str, questions: DataFrame, root: str, since: dt.date | None = DEFAULT_POLICY.feedback_since,
    max_files=None, available_now=True, policy=DEFAULT_POLICY,
):
    """Stream ratings, keep the latest complaint per question and write new alerts per batch.

    ``questions`` is a static lookup of attempt ids, joined to the stream.
    A question's alert belongs to the first batch in which it qualified, so a
    replayed batch rewrites the same alerts.
    """
    table = complaint_table(root)
    stream = read_stream(spark, source, FEEDBACK, max_files)
    counted = stream.filter(counted_negative(stream, since, policy)).join(
        known_attempts(questions), "attempt_uuid", "left_semi"
    )
    alerts_path = f"{root.rstrip('/')}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch, batch_id)
        latest = table.result(batch.sparkSession)
        new = latest.filter(F.col("first_batch") == batch_id).select(
            "uuid", "created_at", F.col("first_batch").alias("batch")
        )
        overwrite_partitions(new, alerts_path, ["batch"])

    return _run(counted, handle, f"{root.rstrip('/')}/_checkpoint", available_now)


def latest_complaints_result(spark, root: str) -> DataFrame:
    return complaint_table(root).result(spark).select("uuid", "created_at")


def complaint_alerts(spark, root: str) -> DataFrame:
    schema = T.StructType([_field("uuid", S), _field("created_at", TS), _field("batch", L)])
    return read_partitioned(spark, f"{root.rstrip('/')}/alerts", schema)


# Question state ------------------------------------------------------------------
def question_state_table(root: str) -> IncrementalTable:
    from reviewdesk.operators import state

    key_fields = [
        _field("_k_time", L), _field("_k_rank", T.IntegerType()), _field("_k_null", T.BooleanType()),
        _field("_k_assignee", S), _field("_k_status", S),
    ]
    payload = [_field("assignee", S), _field("status", S), _field("status_at", TS)]

    def partial(batch: DataFrame) -> DataFrame:
        return state.best_per_question(state.keyed_status_rows(batch)).withColumn("bucket", _bucket("uuid"))

    def combine(parts: DataFrame) -> DataFrame:
        return state.best_per_question(parts).withColumn("bucket", _bucket("uuid"))

    schema = T.StructType([_field("uuid", S)] + key_fields + payload + [_field("bucket", T.IntegerType())])
    return IncrementalTable(root, "bucket", schema, schema, partial, combine)


def run_question_state(spark, source: str, root: str, max_files=None, available_now=True):
    table = question_state_table(root)
    stream = read_stream(spark, source, QUESTION_STATUS, max_files)
    return _run(stream, table.apply_batch, f"{root.rstrip('/')}/_checkpoint", available_now)


def question_state_result(spark, root: str, questions: DataFrame) -> DataFrame:
    from reviewdesk.operators import state

    return state.with_questions(questions, question_state_table(root).result(spark))
