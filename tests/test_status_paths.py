"""Frequent status paths against trying all of them, and against Spark's own pattern mining."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from reviewdesk.operators.status_paths import frequent_status_paths, status_steps
from reviewdesk.sources.tables import load_tables

LOG = "question_uuid string, status string, created_at timestamp_ntz"


def test_matches_every_way_to_choose(spark):
    rng = random.Random(4)
    at = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)
    rows, counts = [], Counter()
    for q in range(60):
        log = [(at(rng.randrange(12)), rng.choice(["answered", "failed", "in_progress"])) for _ in range(rng.randrange(1, 9))]
        rows += [(f"q{q}", status, time) for time, status in log + log[:1]]
        steps = [status for status, _ in itertools.groupby(status for _, status in sorted(set(log)))]
        counts.update({way for n in range(1, 4) for way in itertools.combinations(steps, n)})
    rows += [(None, "failed", at(1)), ("q1", None, at(1)), ("q2", "canceled", None), ("nothing", None, None)]
    rng.shuffle(rows)
    found = frequent_status_paths(spark.createDataFrame(rows, LOG), 0.2, 3).collect()
    expected = {" > ".join(way): n for way, n in counts.items() if n >= 12}
    assert {r.path: r.questions for r in found} == expected and len(found) == len(expected) > 10
    assert all(r.length == r.path.count(">") + 1 and r.share == r.questions / 60 for r in found)
    assert frequent_status_paths(spark.createDataFrame([], LOG)).count() == 0


def test_matches_pattern_mining(spark, sf001):
    statuses = load_tables(spark, sf001).statuses
    sequences = status_steps(statuses).select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    mined = PrefixSpan(minSupport=0.01, maxPatternLength=4).findFrequentSequentialPatterns(sequences).collect()
    found = frequent_status_paths(statuses).collect()
    assert {r.path: r.questions for r in found} == {" > ".join(s for (s,) in m.sequence): m.freq for m in mined}
    assert len(found) == len(mined) > 5
