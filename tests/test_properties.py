"""Checks for queries without a plain-SQL statement: brute force, bounds,
round trips through a restarted stream, and held-out model quality."""

import datetime as dt
import os
import random
import shutil
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import duck
from reviewdesk.operators import lanes, models
from reviewdesk.operators.forecast import daily_answer_volume_forecast
from reviewdesk.operators.numbering import number_rows
from reviewdesk.plans import jobs
from reviewdesk.plans.queue import ReviewQueue
from reviewdesk.sources.tables import load_tables
from reviewdesk.streaming import jobs as streams


def test_numbering_matches_brute_force_with_a_hot_group(spark):
    random.seed(7)
    rows = [("hot", random.randrange(50), f"id{i:05d}") for i in range(3000)]
    rows += [(f"g{random.randrange(40)}", random.choice([None, 1, 2, 3]), f"x{i:05d}") for i in range(500)]
    rows += [(None, 1, "n1"), (None, None, "n2")]
    df = spark.createDataFrame(rows, "g string, p int, id string").repartition(7)
    order = [F.col("p").desc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.num for r in number_rows(df, ["g"], order).collect()}
    expected = {}
    groups = {}
    for g, p, i in rows:
        groups.setdefault(g, []).append((p, i))
    for members in groups.values():
        members.sort(key=lambda m: (m[0] is not None, -(m[0] or 0), m[1]))
        for n, (_, i) in enumerate(members, 1):
            expected[i] = n
    assert got == expected


def test_queue_changes(spark):
    entry = "assignee string, uuid string, priority date"
    day = dt.date(2024, 1, 1)
    now = spark.createDataFrame([("w", "a", day), ("w", "b", day), (None, "c", None)], entry)
    before = spark.createDataFrame([("w", "a", day), ("w", "a", day), ("v", "b", day), (None, "c", None), ("w", "d", day)], entry)
    covered = spark.createDataFrame([("d",)], "uuid string")
    got = sorted((r.assignee, r.uuid, r.change, r.covered) for r in lanes.queue_changes(now, before, covered).collect())
    assert got == [("v", "b", "disappeared", False), ("w", "b", "appeared", False), ("w", "d", "disappeared", True)]


def test_mistake_model_holdout_auc(spark, sf001):
    rq = ReviewQueue(load_tables(spark, sf001))
    ex = models.mistake_examples(rq.regular_tasks)
    model = models.fit_mistake_model(ex)
    held = models.risk_scores(model, ex.filter(F.col("part") == "holdout"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc >= 0.55
    risk = jobs.review_mistake_model(spark, sf001).collect()
    assert risk and all(0.0 <= r.risk <= 1.0 for r in risk)


def test_complaint_classifier_beats_majority(spark, sf001):
    fb = load_tables(spark, sf001).feedback
    labelled, todo = models.complaint_examples(fb)
    model = models.fit_complaint_model(labelled)
    test = labelled.filter(models.holdout(models.complaint_row_key()))
    pred = model.predict(test)
    acc = pred.select(F.avg((F.col("predicted_group") == F.col("comment_group")).cast("double"))).first()[0]
    majority = test.groupBy("comment_group").count().agg(F.max("count")).first()[0] / test.count()
    assert acc >= majority + 0.1
    out = jobs.complaint_group_classifier(spark, sf001).collect()
    assert len(out) == todo.count()


def _split_source(spark, folder, name, parts):
    """Copy one table into a folder of several files, in arrival order."""
    target = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    rows = df.collect()
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(target, f"part{i:03d}"))
    files = []
    for i in range(parts):
        sub = os.path.join(target, f"part{i:03d}")
        if os.path.isdir(sub):
            for f in sorted(os.listdir(sub)):
                if f.endswith(".parquet"):
                    files.append(os.path.join(sub, f))
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(flat, f"{i:03d}.parquet"))
    return flat


def _feed(source, target, files):
    """Let some more files arrive in the folder that a stream watches."""
    os.makedirs(target, exist_ok=True)
    for name in files:
        shutil.copy(os.path.join(source, name), os.path.join(target, name))


def test_worker_day_counts_survive_a_restart(spark, sf001, scratch):
    source = _split_source(spark, sf001, "cms_question_status", 6)
    root, watched, files = os.path.join(scratch, "counts"), os.path.join(scratch, "in"), sorted(os.listdir(source))
    for name in files[:2]:
        _feed(source, watched, [name])
        streams.run_worker_day_counts(spark, watched, root)
    first = spark.read.parquet(os.path.join(watched, files[1]))
    # The batch that ran last is applied again, as after a stop between its write and its commit.
    streams.worker_day_counts_table(root).apply_batch(first, 1)
    _feed(source, watched, files[2:])
    streams.run_worker_day_counts(spark, watched, root, max_files=2)
    con = duck(sf001)
    expected = con.sql(
        "SELECT assignee, CAST(created_at + INTERVAL 3 HOUR AS DATE), status, count(*), count(DISTINCT question_uuid) "
        "FROM cms_question_status GROUP BY 1, 2, 3"
    ).fetchall()
    key = lambda r: tuple((x is None, x) for x in r)
    got = [tuple(r) for r in streams.worker_day_counts_result(spark, root).collect()]
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_streams_start_on_empty_and_quiet_input(spark, sf001, scratch):
    t = load_tables(spark, sf001)
    status, ratings = os.path.join(scratch, "status"), os.path.join(scratch, "ratings")
    t.statuses.limit(0).coalesce(1).write.parquet(status)
    t.feedback.filter("score > 0").limit(5).coalesce(1).write.parquet(ratings)
    root = lambda name: os.path.join(scratch, name)
    streams.run_worker_day_counts(spark, status, root("days"))
    assert streams.worker_day_counts_result(spark, root("days")).count() == 0
    streams.run_hourly_status_volume(spark, status, root("hours"))
    assert streams.hourly_status_volume_result(spark, root("hours")).count() == 0
    streams.run_question_state(spark, status, root("state"))
    states = streams.question_state_result(spark, root("state"), t.questions)
    assert states.count() == t.questions.count()
    streams.run_negative_feedback_alerts(spark, ratings, t.questions, root("alerts"))
    assert streams.complaint_alerts(spark, root("alerts")).count() == 0
    t.feedback.filter("score = 0").coalesce(1).write.mode("append").parquet(ratings)
    streams.run_negative_feedback_alerts(spark, ratings, t.questions, root("alerts"))
    latest = streams.latest_complaints_result(spark, root("alerts")).count()
    assert streams.complaint_alerts(spark, root("alerts")).count() == latest > 0


def test_forecast_does_not_learn_from_the_running_day(spark):
    start = dt.datetime(2024, 1, 1, 8)
    rows = [(f"q{d} {i}", start + dt.timedelta(days=d)) for d in range(35) for i in range(10)] + [("last", start + dt.timedelta(days=35))]
    statuses = spark.createDataFrame(rows, "question_uuid string, created_at timestamp_ntz").selectExpr(
        "question_uuid", "'w' assignee", "'methodist' assignee_role", "'answered' status", "CAST(NULL AS STRING) status_reason", "created_at"
    )
    out = {r.day: r for r in daily_answer_volume_forecast(statuses, horizon=3).collect()}
    running = dt.date(2024, 2, 5)
    assert [out[running + dt.timedelta(days=i)].forecast for i in range(3)] == pytest.approx([10, 10, 10])
    assert out[running - dt.timedelta(days=1)].answered == 10


def test_question_state_is_order_insensitive(spark, sf001, scratch):
    source = _split_source(spark, sf001, "cms_question_status", 4)
    root = os.path.join(scratch, "state")
    streams.run_question_state(spark, source, root, max_files=1)
    t = load_tables(spark, sf001)
    streamed = sorted(tuple(r) for r in streams.question_state_result(spark, root, t.questions).collect())
    from reviewdesk.operators.state import question_current_state

    batch = sorted(tuple(r) for r in question_current_state(t.questions, t.statuses).collect())
    assert streamed == batch
