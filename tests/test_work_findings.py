"""Lasting changes of workers' error levels, copied answers without a source, and alerts for waiting questions."""

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewdesk import sqlref
from reviewdesk.operators.copied import unbacked_identical_answers
from reviewdesk.operators.shifts import best_cuts, worker_quality_shift
from reviewdesk.sources.tables import load_tables, read_table
from reviewdesk.streaming.unanswered import run_unanswered_questions, unanswered_questions_result

from helpers import duck, rows_of, same_bag, sql_rows

REGULAR = "assignee string, day date, correctness_score int, design_score int"


def every_way_to_cut(days, min_rows):
    """The best cuts of a list of days, each a list of errors, by trying all of them."""
    flat = [e for day in days for e in day]
    charge = 2 * np.var(flat) * np.log(len(flat))
    ways = []
    for count in range(len(days)):
        for cuts in itertools.combinations(range(1, len(days)), count):
            bounds = [0, *cuts, len(days)]
            periods = [[e for day in days[a:b] for e in day] for a, b in zip(bounds, bounds[1:])]
            if count == 0 or min(map(len, periods)) >= min_rows:
                ways.append((round(sum(np.var(p) * len(p) for p in periods) + charge * count, 6), count, cuts))
    return list(min(ways)[2])


def test_cuts_are_the_best_of_all():
    rng = random.Random(8)
    found_some = 0
    for trial in range(150):
        spread = rng.choice([0, 1, 30])
        days, level = [], 300
        for _ in range(rng.randrange(1, 9)):
            level += rng.choice([0, 0, 0, 100, -100])
            days.append([level + rng.randint(-spread, spread) for _ in range(rng.randrange(1, 9))])
        numbers = [np.array([f(day) for day in days]) for f in (len, sum, lambda day: sum(e * e for e in day))]
        min_rows = rng.choice([1, 4, 10])
        cuts = best_cuts(*numbers, min_rows)
        assert cuts == every_way_to_cut(days, min_rows), (days, min_rows)
        found_some += bool(cuts)
    assert found_some > 30


def test_planted_shift_is_found_and_noise_is_not(spark):
    rng = random.Random(3)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    score = lambda mean: max(0, min(100, round(rng.gauss(mean, 6))))
    rows = [(None, day(n), score(90 if n < 25 else 60), score(80)) for n in range(50) for _ in range(8)]
    rows += [(f"steady{w}", day(n), score(80), score(80)) for w in range(10) for n in range(50) for _ in range(8)]
    rows += [("few", day(n), 10 * n, 50) for n in range(5)] + [("unscored", day(1), None, 50), (None, day(3), 0, None)]
    found = worker_quality_shift(spark.createDataFrame(rows, REGULAR)).collect()
    errors = [[100 - 0.7 * c - 0.3 * d for w, at, c, d in rows if w is None and d is not None and (at < day(25)) == early] for early in (True, False)]
    assert [tuple(r) for r in found] == [(None, day(25), pytest.approx(np.mean(errors[0])), pytest.approx(np.mean(errors[1])), 200)]
    assert worker_quality_shift(spark.createDataFrame([], REGULAR)).count() == 0


def test_copied_answers_and_their_sources(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    text = "how many ways are there to sort these five red books"
    # Made-up questions: b repeats a, c changes one word of them, d has a judged duplicate e, f and g have no text.
    texts = {"a": text, "b": "  " + text.upper().replace(" ", "  "), "c": text.replace("red", "blue"), "d": "one", "e": "two", "f": " ", "g": None}
    questions = spark.createDataFrame(list(texts.items()), "uuid string, body_searchable string")
    claim = lambda q, who, hour, reason="Identical": (q, who, "answered", reason, at(hour))
    rows = [
        claim("a", "ann", 1),  # the first answer to this text, so a copy of nothing
        claim("a", "bob", 5), claim("a", "bob", 5),  # by then b had been answered
        claim("b", "ann", 3),
        claim("c", None, 4),
        claim("d", "ann", 6), claim("d", "ann", 2), claim("e", "bob", 6, None),  # e wasn't answered before
        claim("f", "ann", 7), claim("g", "ann", 8), claim("g", "ann", 9, "identical "),
        claim("unknown", "ann", 9), ("b", "eve", "failed", "identical", at(9)), ("b", "eve", "answered", "identical", None),
    ]
    statuses = spark.createDataFrame(rows, "question_uuid string, assignee string, status string, status_reason string, created_at timestamp_ntz")
    pairs = spark.createDataFrame([("e", "d"), ("f", "f")], "query_question_uuid string, document_question_uuid string")
    found = rows_of(unbacked_identical_answers(statuses, questions, pairs))
    assert same_bag(found, [("a", "ann", at(1)), ("d", "ann", at(6)), ("f", "ann", at(7)), ("g", "ann", at(8))])
    # Only the very same words will do: the one changed word leaves c without a source.
    assert ("c", None, at(4)) in rows_of(unbacked_identical_answers(statuses, questions, pairs, 0.95))


def test_alerts_do_not_depend_on_reading_order(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    questions, arrivals = load_tables(spark, folder).questions, read_table(spark, folder, "cms_status_arrival")
    expected = sql_rows(duck(folder), sqlref.reference_sql("streaming_unanswered_questions"), ["uuid", "due_at", "started"])
    assert len(expected) > 0
    late_first = arrivals.filter(F.month("received_at") >= 11), arrivals.filter(F.coalesce(F.month("received_at") < 11, F.lit(True)))
    asked = questions.filter("uuid >= '8'"), questions.filter("uuid < '8'")
    paths = f"{scratch}/questions", f"{scratch}/arrivals", f"{scratch}/alerts"
    seen = []
    for some_questions, some_arrivals in zip(asked, late_first):
        some_questions.coalesce(1).write.mode("append").parquet(paths[0])
        some_arrivals.repartition(2).write.mode("append").parquet(paths[1])
        run_unanswered_questions(spark, *paths, max_files=1)  # the second run goes on from the first
        seen.append(rows_of(unanswered_questions_result(spark, paths[2])))
    assert same_bag(seen[1], expected)
    # Alerts were raised before the streams' end; some were withdrawn by answers that were read later.
    assert set(seen[0]) - set(expected)


def test_alerts_come_when_the_clock_passes(spark, scratch):
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    questions = spark.createDataFrame([("q", at(0)), ("r", at(30)), ("never", None)], "uuid string, created_at timestamp_ntz")
    questions.coalesce(1).write.parquet(f"{scratch}/questions")
    counts = []
    # Made-up status changes of another question move the clock: not yet due, due to the second, past it, and past r.
    for hour in (20, 24, 25, 80):
        row = spark.createDataFrame([("other", "answered", at(0), at(hour))], "question_uuid string, status string, created_at timestamp_ntz, received_at timestamp_ntz")
        row.coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
        run_unanswered_questions(spark, f"{scratch}/questions", f"{scratch}/arrivals", f"{scratch}/alerts")
        counts.append(sorted(r.uuid for r in unanswered_questions_result(spark, f"{scratch}/alerts").collect()))
    assert counts == [[], [], ["q"], ["q", "r"]]
