"""Small hand-built inputs for the rules that are easy to get wrong."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewdesk.operators import coverage, lanes, messages, sampling
from reviewdesk.operators.cohorts import worker_daily_activity, worker_tenure_days
from reviewdesk.operators.feedback import latest_negative_feedback
from reviewdesk.plans.queue import ReviewQueue
from reviewdesk.policy import QueuePolicy
from reviewdesk.sources.schemas import SCHEMAS
from reviewdesk.sources.tables import tables_from_frames

D = dt.date
T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_duplicate_cover_is_one_hop(spark):
    reviews = frame(spark, "cms_question_assessor_status", [("A", "checked", "u1")])
    dups = frame(
        spark,
        "cms_job_duplicate",
        [
            ("A", "B", None, 1), ("C", "A", 1, 1), ("B", "D", 1, 1), ("A", "E", 1, 1), ("A", "E", 2, 0),
            ("A", "F", 1, 1), ("F", "A", 2, 0), ("A", "G", 2, 1), ("A", "H", 1, 0),
        ],
    )
    covered = coverage.review_covered_questions(
        coverage.reviewed_questions(reviews), coverage.confirmed_duplicate_pairs(dups)
    )
    assert sorted(r.question_uuid for r in covered.collect()) == ["A", "B", "C", "F"]


def test_work_day_starts_at_21_utc(spark):
    from reviewdesk.functions.days import work_day

    df = spark.createDataFrame([(T(2024, 1, 1, 20, 59, 59),), (T(2024, 1, 1, 21, 0, 0),)], "ts timestamp_ntz")
    assert [r.d for r in df.select(work_day("ts").alias("d")).collect()] == [D(2024, 1, 1), D(2024, 1, 2)]


def _status(q, who, day, status="answered", role="methodist", reason=None, hour=10):
    return (q, who, role, status, reason, T(day.year, day.month, day.day, hour, 0, 0))


def test_tenure_uses_active_days_and_start_date_applies_later(spark):
    users = frame(spark, "cms_user", [("u1", "w1", "methodist", T(2023, 1, 1), None)])
    days = [D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 9), D(2024, 1, 10)]
    statuses = frame(spark, "cms_question_status", [_status(f"q{i}", "w1", d) for i, d in enumerate(days)])
    questions = frame(spark, "cms_question", [(f"q{i}", "a", None, 1, None, None, None, None, None, None, None, None, None) for i in range(4)])
    tenure = worker_tenure_days(worker_daily_activity(statuses, users))
    newcomer = {r.day for r in tenure.filter("newcomer").collect()}
    assert newcomer == {D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 9)}
    t = tables_from_frames(spark, questions=questions, statuses=statuses, users=users)
    tasks = ReviewQueue(t, QueuePolicy(answered_since=D(2024, 1, 6))).newcomer_tasks
    assert [r.day for r in tasks.collect()] == [D(2024, 1, 9)]


def _question(q, popularity=0, corr=None, design=None, created=T(2024, 1, 1), attempt=None, user=None, channel=None, messages_=None):
    return (q, attempt, created, popularity, corr, design, messages_, user, channel, None, None, None, None)


def test_newcomer_quota_and_lane(spark):
    users = frame(spark, "cms_user", [("u1", "w1", "methodist", T(2023, 1, 1), None)])
    pops = {"q1": 9, "q2": 7, "q3": None, "q4": 3, "q5": 1}
    statuses = frame(spark, "cms_question_status", [_status(q, "w1", D(2024, 1, 3)) for q in pops])
    questions = frame(spark, "cms_question", [_question(q, p) for q, p in pops.items()])
    reviews = frame(spark, "cms_question_assessor_status", [("q1", "checked", "u9")])
    dups = frame(spark, "cms_job_duplicate", [("q1", "q2", 1, 1)])
    t = tables_from_frames(spark, questions=questions, statuses=statuses, reviews=reviews, duplicates=dups, users=users)
    rq = ReviewQueue(t, QueuePolicy(answered_since=D(2024, 1, 1)))
    quota = rq.newcomer_quota.collect()[0]
    assert (quota.need_check, quota.assessed, quota.percent_assessed) == (4, 1, 20.0)
    lane = sorted((r.uuid, r.num) for r in rq.lane("newcomer").collect())
    assert lane == [("q3", 1), ("q4", 2), ("q5", 3)]


def test_failed_and_canceled_work_is_all_due(spark):
    users = frame(spark, "cms_user", [("u1", "w1", "methodist", T(2023, 1, 1), None)])
    day = D(2024, 3, 3)
    statuses = frame(
        spark,
        "cms_question_status",
        [_status("f1", "w1", day, "failed"), _status("f2", "w1", day, "failed"), _status("f3", "w1", day, "failed", "operator"),
         _status("c1", "w1", day, "canceled"), _status("c2", "w1", day, "canceled")],
    )
    questions = frame(spark, "cms_question", [_question(q, p) for q, p in [("f1", 1), ("f2", 5), ("f3", 9), ("c1", 2), ("c2", 3)]])
    reviews = frame(spark, "cms_question_assessor_status", [("c1", "edited", "u9")])
    t = tables_from_frames(spark, questions=questions, statuses=statuses, reviews=reviews, users=users)
    rq = ReviewQueue(t, QueuePolicy())
    quota = lambda df: [(r.assessed, r.percent_assessed, r.need_check) for r in df.collect()]
    assert quota(rq.failed_quota) == [(0, 0.0, 2)]
    assert quota(rq.canceled_quota) == [(1, 50.0, 2)]
    lane = lambda name: [(r.uuid, r.num, r.priority) for r in rq.lane(name).orderBy("num").collect()]
    assert lane("failed") == [("f2", 1, day), ("f1", 2, day)]
    assert lane("canceled") == [("c2", 1, day)]


def test_regular_coverage_counts_questions_once(spark):
    users = frame(spark, "cms_user", [("u1", "w1", "methodist", T(2023, 1, 1), None)])
    old = [_status(f"old{i}", "w1", D(2024, 1, 1 + i)) for i in range(3)]
    today = [_status("q1", "w1", D(2024, 1, 9)), _status("q1", "w1", D(2024, 1, 9), role="operator"), _status("q2", "w1", D(2024, 1, 9))]
    statuses = frame(spark, "cms_question_status", old + today)
    questions = frame(spark, "cms_question", [_question("q1"), _question("q2")] + [_question(f"old{i}") for i in range(3)])
    reviews = frame(spark, "cms_question_assessor_status", [("q2", "checked", "u9"), ("q2", "edited", "u8")])
    t = tables_from_frames(spark, questions=questions, statuses=statuses, reviews=reviews, users=users)
    rows = ReviewQueue(t, QueuePolicy(answered_since=D(2024, 1, 1))).regular_coverage.collect()
    assert [(r.day, r.total_solved, r.assessed, r.percent_assessed) for r in rows] == [(D(2024, 1, 9), 2, 1, 50.0)]


def test_trailing_history_example(spark):
    rows = [
        (4, "q1", 0, 0), (5, "q2", 90, 80), (19, "q2", 90, 80), (19, "q3", 60, None), (19, "q4", None, 10), (20, "q5", 0, 0),
    ]
    regular = spark.createDataFrame(
        [
            (q, "w1", "methodist", "a", 1, D(2024, 1, d), c, s, 1 if c is not None else 0)
            for d, q, c, s in rows
        ],
        "question_uuid string, assignee string, assignee_role string, attempt_uuid string, popularity int, "
        "day date, correctness_score int, design_score int, flg_checked int",
    )
    out = sampling.trailing_error_rate(regular).filter(F.col("day") == D(2024, 1, 20)).collect()[0]
    assert out.qty_solved == 3
    assert out.mistake == pytest.approx(20.0)


def test_tier_edge_is_exact(spark):
    regular = spark.createDataFrame(
        [("q1", "w1", "methodist", "a", 1, D(2024, 1, 1), 97, 87, 1), ("q2", "w1", "methodist", "a", 1, D(2024, 1, 2), None, None, 0)],
        "question_uuid string, assignee string, assignee_role string, attempt_uuid string, popularity int, "
        "day date, correctness_score int, design_score int, flg_checked int",
    )
    errors = sampling.trailing_error_rate(regular, exact=True)
    rate = sampling.expected_defect_rate(errors).filter(F.col("day") == D(2024, 1, 2)).collect()[0]
    assert rate.future_percent == 0.06


@pytest.mark.parametrize(
    "p,n,expected",
    [(0.06, 100, 0.368436), (0.2, 100, 0.623345), (0.06, 520, 0.100136), (0.06, 1, 1.0), (None, 0, None), (1.0, 1, None)],
)
def test_sample_fraction(spark, p, n, expected):
    df = spark.createDataFrame([(p, n)], "future_percent double, qty_solved long")
    got = sampling.sample_fraction(df).collect()[0].percent
    assert (got is None and expected is None) or got == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("total,percent,need", [(20, 0.368436, 8), (20, 0.659794, 14), (20, None, 2), (30, 0.1, 3)])
def test_regular_quota_floor(spark, total, percent, need):
    fr = spark.createDataFrame([("w", D(2024, 1, 1), "methodist", percent)], "assignee string, day date, assignee_role string, percent double")
    cov = spark.createDataFrame([("w", D(2024, 1, 1), total, 0, 0.0)], "assignee string, day date, total_solved long, assessed long, percent_assessed double")
    assert sampling.regular_quota(fr, cov).collect()[0].need_check == need


def test_two_roles_give_two_quotas(spark):
    users = frame(spark, "cms_user", [("u1", "w1", "methodist", T(2023, 1, 1), None)])
    old = [_status(f"old{i}", "w1", D(2024, 1, 1 + i)) for i in range(3)]
    today = [_status("q1", "w1", D(2024, 1, 9)), _status("q2", "w1", D(2024, 1, 9), role="operator")]
    statuses = frame(spark, "cms_question_status", old + today)
    questions = frame(spark, "cms_question", [_question("q1", 5), _question("q2", 1)] + [_question(f"old{i}") for i in range(3)])
    t = tables_from_frames(spark, questions=questions, statuses=statuses, users=users)
    rq = ReviewQueue(t, QueuePolicy(answered_since=D(2024, 1, 1), regular_display_from=D(2024, 1, 1)))
    quotas = rq.regular_quota.filter(F.col("day") == D(2024, 1, 9)).collect()
    assert sorted((r.assignee_role, r.need_check) for r in quotas) == [("methodist", 1), ("operator", 1)]
    lane = rq.lane("regular").filter(F.col("priority") == D(2024, 1, 9)).collect()
    assert [r.uuid for r in lane] == ["q1", "q1"]


def test_feedback_groups_by_rated_question(spark):
    fb = frame(
        spark,
        "cms_feedback",
        [("q1", "a2", 0, None, T(2024, 1, 1, 10), "x", "s"), ("q1", "a2", 0, "Too late ", T(2024, 1, 1, 12), "x", "s"),
         ("q1", "a2", 0, "Too late", T(2024, 1, 1, 13), "x", "s")],
    )
    questions = frame(spark, "cms_question", [_question("q2", attempt="a2")])
    out = [(r.uuid, r.created_at) for r in latest_negative_feedback(fb, questions, since=D(2024, 1, 1)).collect()]
    assert out == [("q1", T(2024, 1, 1, 12))]


def test_message_elements(spark):
    # Message histories made up for the test, including broken JSON.
    rows = [("q1", '[{"text":"A"},7,{"x":1}]'), ("q2", "[]"), ("q3", None), ("q4", '{"text":"A"}'),
            ("q5", '[{"text":"a"'), ("q6", '[{"text":"B"}] x'), ("q7", ' [{"text":"C"}]\n'), ("q8", '\t[{"text":"D"}]\t'),
            ("q9", '[{"text":"E"}] [2]'), ("r1", '[1],[2]'), ("r2", '[{"text":"F","text":"G"}]'), ("r3", '[3]}'), ("r4", "[4]]")]
    q = spark.createDataFrame(rows, "uuid string, messages string")
    notes = sorted((r.uuid, r.pos, r.note) for r in messages.message_notes(q).collect())
    assert notes == [("q1", 0, "a"), ("q1", 1, None), ("q1", 2, None), ("q7", 0, "c"), ("q8", 0, "d"), ("r2", 0, "g")]


def test_same_instant_keeps_smallest_question(spark):
    users = frame(spark, "cms_user", [])
    at = T(2024, 1, 5, 10)
    statuses = frame(spark, "cms_question_status", [("q2", "w1", "methodist", "answered", None, at), ("q1", "w2", "methodist", "answered", None, at)])
    msg = '[{"text":"so many"}]'
    questions = frame(spark, "cms_question", [_question("q1", messages_=msg), _question("q2", messages_=msg)])
    reviews = frame(spark, "cms_question_assessor_status", [])
    out = messages.message_keyword_report(statuses, questions, reviews, users).collect()
    assert len(out) == 1 and out[0].link.endswith("q1")


def test_links_and_outcomes(spark):
    q = frame(
        spark,
        "cms_question",
        [_question("q1", user=None, channel="messenger", corr=100, design=100), _question("q2", user="7", channel="Messenger", corr=100, design=90),
         _question("q3", user="7", channel="mobile_app", corr=0, design=0), _question("q4", corr=100)],
    )
    links = {r.uuid: r.user for r in messages.question_links(q).collect()}
    assert links == {"q1": None, "q2": "-", "q3": "https://cms.example/app/sessions?user=7", "q4": "-"}
    outcomes = {r.uuid: r.assessing for r in messages.review_outcomes(q).collect()}
    assert outcomes == {"q1": "checked", "q2": "edited", "q3": "-", "q4": "-"}


def test_lane_order_in_queue(spark):
    rows = [
        ("popular question", "p", 1, D(2032, 12, 31), 0.0), ("w", "r", 1, D(2024, 1, 9), 10.0),
        ("w", "f", 1, D(2024, 1, 8), 0.0), ("negative feedback", "c", 1, D(1999, 12, 31), 0.0),
        ("w", "n", 1, D(1998, 12, 31), 50.0),
    ]
    lane = spark.createDataFrame(rows, "assignee string, uuid string, num long, priority date, percent_assessed double")
    assert [r.uuid for r in lanes.merge_lanes(lane).collect()] == ["n", "c", "f", "r", "p"]
