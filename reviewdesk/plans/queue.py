"""The prioritised review queue and its intermediate results.

:class:`ReviewQueue` wires the operators together once per set of tables, so
every intermediate (covered questions, tenure, task sets, quotas, lanes) is a
property that later steps and the reports share.  ``review_queue`` ranks the
candidates of all six lanes in one distributed numbering pass and returns the
merged, ordered queue:

1. newcomer quotas (priority 1998-12-31),
2. complaints (1999-12-31),
3. sampled regular work, failures and cancellations, interleaved by work day,
4. popular questions without scores (2032-12-31).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize
from reviewdesk.operators import cohorts, coverage, feedback, lanes, sampling
from reviewdesk.operators.numbering import number_rows
from reviewdesk.policy import DEFAULT_POLICY, QueuePolicy
from reviewdesk.sources.tables import Tables


def _candidate_counts(tasks: DataFrame, covered: DataFrame) -> DataFrame:
    return (
        tasks.join(covered.select("question_uuid"), "question_uuid", "left_anti")
        .groupBy("assignee", "day")
        .agg(F.count(F.lit(1)).alias("candidates"))
    )


def _fill_rows(lane: str, quota: DataFrame, candidates: DataFrame, role) -> DataFrame:
    gap = F.greatest(F.col("need_check") - F.col("assessed"), F.lit(0)).cast("long")
    joined = quota.join(candidates, ["assignee", "day"], "left")
    cands = F.coalesce(F.col("candidates"), F.lit(0)).cast("long")
    queued = F.least(gap, cands)
    return joined.select(
        F.lit(lane).alias("lane"),
        "assignee",
        "day",
        role.alias("assignee_role"),
        F.col("need_check").cast("long").alias("need_check"),
        F.col("assessed").cast("long").alias("assessed"),
        gap.alias("gap"),
        cands.alias("candidates"),
        queued.alias("queued"),
        (gap - queued).alias("unfilled"),
    )


class ReviewQueue:
    """Lazy DataFrames of every step of the review queue for one set of tables."""

    def __init__(self, tables: Tables, policy: QueuePolicy = DEFAULT_POLICY, freeze: bool = True):
        """``freeze`` writes the shared intermediates once; turn it off for one-off small reports."""
        self.t = tables
        self.policy = policy
        self.freeze = freeze

    def _frozen(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, name) if self.freeze else df

    # Review state -----------------------------------------------------------
    @cached_property
    def review_state(self) -> DataFrame:
        """Covered questions with a ``reviewed`` flag, computed once."""
        return self._frozen(coverage.review_state(self.t.reviews, self.t.duplicates), "review-state")

    @cached_property
    def reviewed(self) -> DataFrame:
        return self.review_state.filter(F.col("reviewed")).select("question_uuid")

    @cached_property
    def confirmed_pairs(self) -> DataFrame:
        return coverage.confirmed_duplicate_pairs(self.t.duplicates)

    @cached_property
    def covered(self) -> DataFrame:
        return self.review_state.select("question_uuid")

    # Cohorts and task sets --------------------------------------------------
    @cached_property
    def activity(self) -> DataFrame:
        return cohorts.worker_daily_activity(self.t.statuses, self.t.users, policy=self.policy)

    @cached_property
    def tenure(self) -> DataFrame:
        return cohorts.worker_tenure_days(self.activity, self.policy.newcomer_days)

    @cached_property
    def work(self) -> DataFrame:
        """All lane-relevant status rows joined to their questions, computed once."""
        return self._frozen(cohorts.work_rows(self.t.statuses, self.t.questions, self.tenure, self.policy), "work")

    @cached_property
    def newcomer_tasks(self) -> DataFrame:
        return cohorts.newcomer_tasks_from(self.work)

    @cached_property
    def regular_tasks(self) -> DataFrame:
        return cohorts.regular_tasks_from(self.work)

    @cached_property
    def failed_tasks(self) -> DataFrame:
        return cohorts.status_tasks_from(self.work, cohorts.FAILED)

    @cached_property
    def canceled_tasks(self) -> DataFrame:
        return cohorts.status_tasks_from(self.work, cohorts.CANCELED)

    # Quotas -----------------------------------------------------------------
    @cached_property
    def newcomer_quota(self) -> DataFrame:
        cov = sampling.review_coverage(self.newcomer_tasks, self.reviewed)
        return sampling.fixed_rate_quota(cov, self.policy.newcomer_rate).select(
            "assignee", "day", "total_solved", "need_check", "assessed", "percent_assessed"
        )

    @cached_property
    def failed_quota(self) -> DataFrame:
        cov = sampling.review_coverage(self.failed_tasks, self.reviewed)
        return sampling.fixed_rate_quota(cov, self.policy.failed_rate).select(
            "assignee", "day", "total_solved", "need_check", "assessed", "percent_assessed"
        )

    @cached_property
    def canceled_quota(self) -> DataFrame:
        cov = sampling.review_coverage(self.canceled_tasks, self.reviewed)
        return sampling.fixed_rate_quota(cov, self.policy.canceled_rate).select(
            "assignee", "day", "total_solved", "need_check", "assessed", "percent_assessed"
        )

    @cached_property
    def regular_coverage(self) -> DataFrame:
        return sampling.review_coverage(self.regular_tasks, self.reviewed)

    @cached_property
    def trailing_errors_exact(self) -> DataFrame:
        return sampling.trailing_error_rate(self.regular_tasks, self.policy, exact=True)

    @cached_property
    def trailing_errors(self) -> DataFrame:
        return self.trailing_errors_exact.drop("_mistake_num", "_mistake_den")

    @cached_property
    def defect_rates_exact(self) -> DataFrame:
        return sampling.expected_defect_rate(self.trailing_errors_exact)

    @cached_property
    def defect_rates(self) -> DataFrame:
        return self.defect_rates_exact.drop("_mistake_num", "_mistake_den")

    @cached_property
    def sample_fractions(self) -> DataFrame:
        return sampling.sample_fraction(self.defect_rates, self.policy)

    @cached_property
    def regular_quota(self) -> DataFrame:
        return sampling.regular_quota(self.sample_fractions, self.regular_coverage, self.policy)

    # Ranked candidates and lanes -------------------------------------------
    @cached_property
    def regular_candidates_ranked(self) -> DataFrame:
        ranked = lanes.rank_unreviewed(self.regular_tasks, self.covered, with_role=True)
        return ranked.select("assignee", "day", "question_uuid", "assignee_role", "popularity", "num")

    def _lane_of(self, name: str) -> DataFrame:
        p = self.policy
        if name == "newcomer":
            ranked = lanes.rank_unreviewed(self.newcomer_tasks, self.covered)
            return lanes.quota_lane(ranked, self.newcomer_quota, p.newcomer_priority)
        if name == "regular":
            return self._regular_lane_from(self.regular_candidates_ranked)
        if name == "failed":
            ranked = lanes.rank_unreviewed(self.failed_tasks, self.covered)
            return lanes.quota_lane(ranked, self.failed_quota)
        if name == "canceled":
            ranked = lanes.rank_unreviewed(self.canceled_tasks, self.covered)
            return lanes.quota_lane(ranked, self.canceled_quota)
        if name == "complaint":
            return lanes.negative_feedback_lane(self.latest_negative, self.covered, p.complaint_priority)
        if name == "popular":
            return lanes.popular_lane(self.t.questions, self.covered, p.popular_priority)
        raise ValueError(name)

    def _regular_lane_from(self, ranked: DataFrame) -> DataFrame:
        kept = lanes.fill_quota(ranked, self.regular_quota)
        lane = lanes.as_lane(kept, F.col("assignee"), F.col("day"), F.col("percent_assessed"))
        return lane.filter(F.col("priority") >= F.lit(self.policy.regular_display_from))

    @cached_property
    def latest_negative(self) -> DataFrame:
        p = self.policy
        return feedback.latest_negative_feedback(self.t.feedback, self.t.questions, p.feedback_since, p)

    def lane(self, name: str) -> DataFrame:
        """One lane on its own: newcomer, complaint, regular, failed, canceled or popular."""
        return self._lane_of(name)

    @cached_property
    def all_lanes(self) -> dict[str, DataFrame]:
        """All six lanes, ranked together in a single distributed numbering pass."""
        p = self.policy
        role_none = F.lit(None).cast("string")
        day_none = F.lit(None).cast("date")

        def pop_cands(lane_name, tasks, with_role):
            c = tasks.join(self.covered.select("question_uuid"), "question_uuid", "left_anti")
            return c.select(
                F.lit(lane_name).alias("_lane"),
                "assignee",
                "day",
                "question_uuid",
                (F.col("assignee_role") if with_role else role_none).alias("assignee_role"),
                lanes.popularity_key().alias("_k"),
            )

        complaints = self.latest_negative.select(
            F.col("uuid").alias("question_uuid"), "created_at"
        ).join(self.covered.select("question_uuid"), "question_uuid", "left_anti")
        popular = lanes.popular_candidates(self.t.questions, self.covered)

        def time_cands(lane_name, df, descending):
            return df.select(
                F.lit(lane_name).alias("_lane"),
                role_none.alias("assignee"),
                day_none.alias("day"),
                "question_uuid",
                role_none.alias("assignee_role"),
                lanes.time_key("created_at", descending).alias("_k"),
            )

        cands = (
            pop_cands("newcomer", self.newcomer_tasks, False)
            .unionByName(pop_cands("regular", self.regular_tasks, True))
            .unionByName(pop_cands("failed", self.failed_tasks, False))
            .unionByName(pop_cands("canceled", self.canceled_tasks, False))
            .unionByName(time_cands("complaint", complaints, False))
            .unionByName(time_cands("popular", popular, True))
        )
        numbered = number_rows(
            cands,
            ["_lane", "assignee", "day"],
            [F.col("_k").asc(), F.col("question_uuid").asc(), F.col("assignee_role").asc_nulls_first()],
        )

        def part(name):
            return numbered.filter(F.col("_lane") == name).drop("_lane", "_k")

        return {
            "newcomer": lanes.quota_lane(part("newcomer"), self.newcomer_quota, p.newcomer_priority),
            "complaint": lanes.as_lane(
                part("complaint"), F.lit("negative feedback"), F.lit(p.complaint_priority), F.lit(0.0)
            ),
            "regular": self._regular_lane_from(part("regular")),
            "failed": lanes.quota_lane(part("failed"), self.failed_quota),
            "canceled": lanes.quota_lane(part("canceled"), self.canceled_quota),
            "popular": lanes.as_lane(
                part("popular"), F.lit("popular question"), F.lit(p.popular_priority), F.lit(0.0)
            ),
        }

    @cached_property
    def queue_rows(self) -> DataFrame:
        """The six lanes concatenated, not yet sorted."""
        ls = self.all_lanes
        return lanes.union_lanes(
            ls["newcomer"], ls["complaint"], ls["regular"], ls["failed"], ls["canceled"], ls["popular"]
        )

    @cached_property
    def queue(self) -> DataFrame:
        """The merged queue, sorted by priority, percent_assessed, num, assignee, uuid."""
        return lanes.order_queue(self.queue_rows)

    @cached_property
    def quota_fill_status(self) -> DataFrame:
        """Per quota row of every lane: the review gap, uncovered candidates, and what stays unfilled."""
        methodist = F.lit("methodist")
        parts = [
            _fill_rows("newcomer", self.newcomer_quota, _candidate_counts(self.newcomer_tasks, self.covered), methodist),
            _fill_rows(
                "regular", self.regular_quota, _candidate_counts(self.regular_tasks, self.covered), F.col("assignee_role")
            ),
            _fill_rows("failed", self.failed_quota, _candidate_counts(self.failed_tasks, self.covered), methodist),
            _fill_rows("canceled", self.canceled_quota, _candidate_counts(self.canceled_tasks, self.covered), methodist),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def backlog_by_lane(self) -> DataFrame:
        """Queue size per lane and priority date: rows, distinct questions, distinct workers."""
        ls = self.all_lanes
        out = None
        for name in ["newcomer", "complaint", "regular", "failed", "canceled", "popular"]:
            part = ls[name].withColumn("lane", F.lit(name))
            out = part if out is None else out.unionByName(part)
        return out.groupBy("lane", "priority").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("uuid").alias("questions"),
            F.count_distinct("assignee").alias("workers"),
        )


def review_queue(tables: Tables, policy: QueuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Prioritised quality-review queue over the six tables."""
    return ReviewQueue(tables, policy).queue
