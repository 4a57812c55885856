"""Dealing the review queue: fair at every place, and nobody reviews their own work."""

import datetime as dt
import itertools
import os
import random

import pytest

from reviewdesk.operators.assignment import deal, review_assignment
from reviewdesk.plans import jobs
from reviewdesk.sources.tables import load_tables

QUEUE = "assignee string, uuid string, num long, priority date, percent_assessed double"
STATUSES = "question_uuid string, assignee string"
USERS = "uuid string, name string, role string, deleted_at timestamp_ntz"


def check_fair(takers, barred, reviewers, allowed):
    """At every place no one is ahead of another by more than ``allowed`` and what the other is barred from."""
    had, missed = dict.fromkeys(reviewers, 0), dict.fromkeys(reviewers, 0)
    for place, (taker, bars) in enumerate(zip(takers, barred)):
        assert taker not in bars
        assert (taker is None) == (len(bars) == len(reviewers))
        if taker is not None:
            had[taker] += 1
        for r in bars:
            missed[r] += 1
        if had:
            assert max(had.values()) <= allowed + min(had[r] + missed[r] for r in reviewers), place


def random_bars(rng, questions, reviewers):
    """Questions with the reviewers barred from each; some reviewers are barred from long stretches."""
    bars, often = [], set()
    for _ in range(questions):
        if rng.random() < 0.1:
            often = set(rng.sample(range(reviewers), rng.randrange(reviewers)))
        some = {r for r in range(reviewers) if rng.random() < 0.15}
        bars.append(often | some if rng.random() < 0.9 else set())
    return bars


def test_rounds_are_fair():
    rng = random.Random(5)
    for _ in range(400):
        reviewers = rng.randrange(1, 8)
        barred = [b for b in random_bars(rng, rng.randrange(80), reviewers) if len(b) < reviewers]
        takers, begin = deal(barred, reviewers)
        check_fair(takers, barred, range(reviewers), 1)
        check_fair(takers[:begin], barred[:begin], range(reviewers), 1)
        closed = [takers[:begin].count(r) + sum(r in b for b in barred[:begin]) for r in range(reviewers)]
        assert max(map(takers[:begin].count, range(reviewers))) <= min(closed)


@pytest.mark.parametrize("reviewers, seed", [(1, 1), (3, 2), (6, 3)])
def test_slices_are_fair_together(spark, reviewers, seed):
    rng = random.Random(seed)
    barred = random_bars(rng, 900, reviewers)
    day = dt.date(2024, 1, 1)
    queue = [("w", f"q{n:04}", n, day, 0.0) for n in range(900)]
    queue += [("w", f"q{n:04}", 2000 + n, day, 0.0) for n in range(0, 900, 3)]
    rng.shuffle(queue)
    logged = [(f"q{n:04}", f"name{r}") for n, bars in enumerate(barred) for r in bars for _ in range(rng.choice([1, 1, 2]))]
    logged += [("q0001", None), ("q0002", "Name0"), (None, "name0"), ("unknown", "name0")]
    users = [(f"id{r}", f"name{r}", "assessor", None) for r in range(reviewers)]
    users += [("gone", "x", "assessor", dt.datetime(2024, 1, 1)), ("other", "y", "methodist", None)]
    found = review_assignment(
        spark.createDataFrame(queue, QUEUE), spark.createDataFrame(logged, STATUSES), spark.createDataFrame(users, USERS), slice_rows=50
    ).orderBy("place").collect()
    assert [(r.uuid, r.place) for r in found] == [(f"q{n:04}", n + 1) for n in range(900)]
    takers = [r.reviewer_uuid and int(r.reviewer_uuid[2:]) for r in found]
    check_fair(takers, barred, range(reviewers), 2)
    turns = {r: itertools.count(1) for r in range(reviewers)}
    assert [r.turn for r in found] == [None if t is None else next(turns[t]) for t in takers]


def test_no_reviewers_or_questions(spark):
    queue = spark.createDataFrame([("w", "q", 1, dt.date(2024, 1, 1), 0.0)], QUEUE)
    statuses, users = spark.createDataFrame([], STATUSES), spark.createDataFrame([("a", None, "assessor", None)], USERS)
    assert [tuple(r) for r in review_assignment(queue, statuses, users.limit(0)).collect()] == [("q", 1, None, None)]
    assert [tuple(r) for r in review_assignment(queue, statuses, users).collect()] == [("q", 1, "a", 1)]
    assert review_assignment(queue.limit(0), statuses, users).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    found = jobs.review_assignment(spark, folder).orderBy("place").collect()
    tables = load_tables(spark, folder)
    names = {u.uuid: u.name for u in tables.users.filter("role = 'assessor' AND deleted_at IS NULL").collect()}
    workers = {}
    for row in tables.statuses.select("question_uuid", "assignee").distinct().collect():
        workers.setdefault(row.question_uuid, set()).add(row.assignee)
    barred = [{u for u, name in names.items() if name is not None and name in workers.get(r.uuid, ())} for r in found]
    check_fair([r.reviewer_uuid for r in found], barred, list(names), 2)
    order = dict.fromkeys(r.uuid for r in jobs.review_queue(spark, folder).collect())
    assert [r.uuid for r in found] == list(order)
