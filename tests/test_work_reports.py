"""The stored status log, reviewers' strictness, complaints' answerers, and the review queue as a whole."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewdesk.operators import waiting
from reviewdesk.operators.asof import latest_before
from reviewdesk.operators.strictness import reviewer_strictness
from reviewdesk.plans import jobs
from reviewdesk.plans.queue import ReviewQueue
from reviewdesk.sources.schemas import SCHEMAS
from reviewdesk.sources.tables import load_tables, read_table
from reviewdesk.sources.work_day_log import load_by_work_day, read_work_days

from helpers import rows_of, same_bag

T = dt.datetime
NTZ = "timestamp_ntz"


def test_status_log_loads(spark, sf001, scratch):
    load_tables(spark, sf001)
    arrivals = read_table(spark, sf001, "cms_status_arrival")
    dates = [r.d for r in arrivals.select(F.to_date("received_at").alias("d")).distinct().collect()]
    few = random.Random(1).sample(sorted(d for d in dates if d), 5)
    log, whole = f"{scratch}/log", f"{scratch}/whole"
    loads = [arrivals.filter(F.to_date("received_at") == F.lit(d)) for d in few]
    for load in (loads[3], loads[0], loads[3], loads[4], loads[1], loads[2], loads[0]):
        load_by_work_day(load, log)
    load_by_work_day(arrivals.filter(F.to_date("received_at").isin(few)), whole)
    stored = read_work_days(spark, log)
    assert same_bag(rows_of(stored), rows_of(read_work_days(spark, whole)))
    assert stored.count() == sum(load.count() for load in loads)

    # A load doesn't touch the files of days that it has no rows for, and a report on one day reads that day's alone.
    day = few[2]
    one = read_work_days(spark, log, day, day)
    assert one.count() == stored.filter(F.col("day") == F.lit(day)).count() > 0
    assert one.inputFiles() == stored.inputFiles()  # partitions are pruned when the plan runs
    assert "day#" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("]")[0]
    before = {f for f in stored.inputFiles() if f"day={day}" in f}
    load_by_work_day(loads[0].filter(F.to_date(F.col("created_at") + F.expr("INTERVAL 3 HOURS")) != F.lit(day)), log)
    assert before == {f for f in read_work_days(spark, log).inputFiles() if f"day={day}" in f}


def test_status_log_keeps_rows_without_times(spark, scratch):
    row = ("q", "ann", "methodist", "answered", None)
    rows = [(*row, None, None), (*row, None, None), (*row, T(2024, 1, 1, 22), None), (*row, None, T(2024, 1, 3))]
    for _ in range(2):
        load_by_work_day(spark.createDataFrame(rows, SCHEMAS["cms_status_arrival"]), f"{scratch}/log")
    days = [r.day for r in read_work_days(spark, f"{scratch}/log").collect()]
    assert sorted(days, key=str) == [dt.date(2024, 1, 2), None, None, None]


def exact_strictness(examples, penalty):
    workers, reviewers = (sorted({e[i] for e in examples}) for i in (0, 1))
    a = np.zeros((len(examples), 1 + len(workers) + len(reviewers)))
    for row, (worker, reviewer, _) in zip(a, examples):
        row[[0, 1 + workers.index(worker), 1 + len(workers) + reviewers.index(reviewer)]] = 1
    system = a.T @ a + np.diag([0] + [penalty] * (a.shape[1] - 1))
    x = np.linalg.solve(system, a.T @ np.array([e[2] for e in examples]))
    return {r: x[0] + x[1 + len(workers) + i] for i, r in enumerate(reviewers)}


@pytest.mark.parametrize("penalty", [1.0, 0.01])
def test_strictness_matches_the_exact_solution(spark, penalty):
    rng = random.Random(4)
    # Made-up scores: strict reviewers mostly get good workers, and one worker has half of the answers.
    examples = []
    for _ in range(1500):
        worker = rng.choice([0, rng.randrange(40)])
        reviewer = min(19, max(0, worker // 2 + rng.randrange(-2, 3)))
        examples.append((f"w{worker}", f"r{reviewer}", 60 + worker - 1.5 * reviewer + rng.gauss(0, 5)))
    for shift in (0, 1):
        moved = [(w, r, s + shift) for w, r, s in examples]
        found = reviewer_strictness(spark.createDataFrame(moved, "assignee string, author_uuid string, score double"), penalty).collect()
        expected = exact_strictness(moved, penalty)
        assert len(found) == len(expected)
        for row in found:
            own = [s for _, r, s in moved if r == row.author_uuid]
            assert (row.examples, row.mean_score) == (len(own), pytest.approx(np.mean(own)))
            assert row.adjusted_score == pytest.approx(expected[row.author_uuid], rel=1e-5)


def test_strictness_of_nobody(spark):
    assert reviewer_strictness(spark.createDataFrame([], "assignee string, author_uuid string, score double")).count() == 0


def test_latest_before(spark):
    rng = random.Random(6)
    at = lambda n: T(2024, 1, 1) + dt.timedelta(minutes=n)
    # One key has most of the rows; equal moments are frequent.
    key = lambda: rng.choice(["hot"] * 6 + ["a", "b", None])
    rows = [(key(), rng.choice([at(rng.randrange(300)), None]), rng.choice(["ann", "bob", None])) for _ in range(700)]
    events = list({(key(), at(rng.randrange(-20, 320))) for _ in range(700)})
    expected = []
    for k, moment in events:
        known = [(t, v is None, v or "") for of, t, v in rows if k is not None and of == k and t and t <= moment]
        last = max((t for t, *_ in known), default=None)
        best = min(((none, v) for t, none, v in known if t == last), default=(True, None))
        expected.append((k, moment, None if best[0] else best[1], last))
    frames = spark.createDataFrame(events, f"k string, t {NTZ}"), spark.createDataFrame(rows, f"k string, t {NTZ}, v string")
    assert same_bag(rows_of(latest_before(*frames, "k", "t", "v")), expected)


def test_open_questions_count_as_waiting(spark):
    asked = T(2024, 1, 1, 12)
    minutes = {"a": 10, "b": 20, "c": 30}
    questions = spark.createDataFrame([(q, "web", asked) for q in "abc"] + [("d", "web", asked + dt.timedelta(minutes=10))], f"uuid string, user_type_external string, created_at {NTZ}")
    statuses = [(q, "answered", asked + dt.timedelta(minutes=m)) for q, m in minutes.items()] + [("d", "in_progress", None)]
    found = waiting.answer_time_survival(questions, spark.createDataFrame(statuses, f"question_uuid string, status string, created_at {NTZ}"))
    assert [r[1:] for r in rows_of(found.orderBy("minutes"))] == [(10, 4, 1, 0.75), (20, 3, 1, 0.5), (30, 1, 1, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_review_queue_is_its_lanes_in_order(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    queue = jobs.review_queue(spark, path, f"{scratch}/queue")
    rows = rows_of(queue)
    lanes = ("newcomer", "complaint", "regular", "failed", "canceled", "popular")
    single = {lane: rows_of(ReviewQueue(load_tables(spark, path)).lane(lane).select(*queue.columns)) for lane in lanes}
    assert same_bag(rows, [row for lane in single.values() for row in lane])
    priorities = [row[3] for row in rows]
    assert priorities == sorted(priorities)
    backlog = jobs.review_backlog_by_lane(spark, path).collect()
    assert {lane: sum(r["rows"] for r in backlog if r.lane == lane) for lane in lanes} == {lane: len(part) for lane, part in single.items()}


def test_queue_changes_chain(spark, sf001, scratch):
    first = jobs.review_queue_changes(spark, sf001, f"{scratch}/first")
    assert first.count() > 0
    assert same_bag(rows_of(first), rows_of(jobs.review_queue_changes(spark, sf001, f"{scratch}/again")))
    assert jobs.review_queue_changes(spark, sf001, f"{scratch}/second", previous=f"{scratch}/first").count() == 0
