"""Review progress, error history and sample sizes.

``review_coverage`` counts what is already reviewed per worker-day; the quota
functions turn that into how many more reviews are needed.  Regular work is
sampled: the trailing error level of the last days sets an expected defect
rate, and Cochran's sample size for a proportion with finite-population
correction sets the share of the day to review.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewdesk.functions.exact import ceil_rounded, ceil_times_rate
from reviewdesk.policy import (
    DEFAULT_POLICY,
    METHODIST_TIERS,
    METHODIST_TOP_RATE,
    OPERATOR_LOW_RATE,
    OPERATOR_THRESHOLD,
    QueuePolicy,
)

KEYS = ("assignee", "day")


def review_coverage(tasks: DataFrame, reviewed: DataFrame, keys=KEYS) -> DataFrame:
    """Per group: distinct questions, those directly reviewed, and the share in percent."""
    keys = list(keys)
    distinct_tasks = tasks.select("question_uuid", *keys).distinct()
    marked = distinct_tasks.join(
        reviewed.select("question_uuid", F.lit(1).alias("_reviewed")), "question_uuid", "left"
    )
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_solved"),
        F.count("_reviewed").alias("assessed"),
    ).withColumn(
        "percent_assessed",
        F.col("assessed").cast("double") / F.col("total_solved") * F.lit(100.0),
    )


def fixed_rate_quota(coverage: DataFrame, rate: float) -> DataFrame:
    """``need_check`` = least integer >= total_solved * rate, exactly."""
    return coverage.withColumn("need_check", ceil_times_rate("total_solved", rate))


def _integer_weights(*weights: float) -> tuple[int, list[int]]:
    """Scale decimal weights to integers: returns (q, [w * q]) with q a power of ten."""
    q = 1
    while any(Decimal(str(w)) * q != int(Decimal(str(w)) * q) for w in weights):
        q *= 10
    return q, [int(Decimal(str(w)) * q) for w in weights]


def trailing_error_rate(regular: DataFrame, policy: QueuePolicy = DEFAULT_POLICY, exact: bool = False):
    """Error level of each worker's previous ``history_days`` days of regular work.

    One row per distinct (day, assignee, assignee_role) of ``regular``.  The
    history is the worker's rows in any role from day-15 to day-1.

    * ``qty_solved`` is a distinct count over a sliding range, which Spark's
      windows cannot do.  Each (worker, question, day) occurrence instead owns
      the target days ``day+1 .. day+span``, where ``span`` stops at the next
      occurrence of the same question, so every question is counted once per
      target day.  The +1/-1 edges of those spans are summed per worker-day
      and a running sum gives the count.
    * The averages come from per worker-day sums and counts summed over a
      15-day range window.  Both windows hold one row per worker-day.
    * With ``exact`` the rational numerator and denominator of ``mistake`` are
      kept, so that tier tests are exact.
    """
    days = policy.history_days
    hist = regular.filter(F.col("assignee").isNotNull())

    occ = hist.select("assignee", "question_uuid", "day").distinct()
    nxt = F.lead("day").over(Window.partitionBy("assignee", "question_uuid").orderBy("day"))
    occ = occ.withColumn(
        "_span", F.least(F.lit(days), F.coalesce(F.datediff(nxt, F.col("day")), F.lit(days)))
    )
    edges = occ.select(
        "assignee", F.date_add("day", 1).alias("day"), F.lit(1).alias("_delta")
    ).unionByName(
        occ.select(
            "assignee", F.date_add(F.col("day"), F.col("_span") + 1).alias("day"), F.lit(-1).alias("_delta")
        )
    )

    checked = F.col("flg_checked") == 1
    sums = hist.groupBy("assignee", "day").agg(
        F.sum(F.when(checked, F.col("correctness_score"))).alias("_sc"),
        F.count(F.when(checked, F.col("correctness_score"))).alias("_nc"),
        F.sum(F.when(checked, F.col("design_score"))).alias("_sd"),
        F.count(F.when(checked, F.col("design_score"))).alias("_nd"),
    )
    zero = F.lit(0).cast("long")
    daily = (
        sums.select("assignee", "day", "_sc", "_nc", "_sd", "_nd", zero.alias("_delta"))
        .unionByName(
            edges.groupBy("assignee", "day").agg(F.sum("_delta").alias("_delta")).select(
                "assignee", "day", zero.alias("_sc"), zero.alias("_nc"), zero.alias("_sd"),
                zero.alias("_nd"), "_delta",
            )
        )
        .groupBy("assignee", "day")
        .agg(*[F.sum(c).alias(c) for c in ("_sc", "_nc", "_sd", "_nd", "_delta")])
    )
    running = Window.partitionBy("assignee").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("assignee").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    daily = daily.select(
        "assignee",
        "day",
        F.sum("_delta").over(running).alias("_qty"),
        *[F.coalesce(F.sum(c).over(back), zero).alias(f"_h{c}") for c in ("_sc", "_nc", "_sd", "_nd")],
    )

    targets = regular.select("day", "assignee", "assignee_role").distinct()
    joined = targets.join(daily, ["assignee", "day"], "left")
    nc, nd = F.col("_h_nc"), F.col("_h_nd")
    sc, sd = F.col("_h_sc"), F.col("_h_sd")
    have = (nc > 0) & (nd > 0)
    wc, wd = policy.correctness_weight, policy.design_weight
    # Exact form: mistake = (100 q Nc Nd - a Sc Nd - b Sd Nc) / (q Nc Nd) with wc = a/q, wd = b/q.
    q, (iwc, iwd) = _integer_weights(wc, wd)
    big = "decimal(38,0)"
    mistake = F.when(
        have,
        F.lit(100.0) - (F.lit(wc) * (sc.cast("double") / nc) + F.lit(wd) * (sd.cast("double") / nd)),
    )
    out = joined.select(
        "day",
        "assignee",
        "assignee_role",
        F.coalesce(F.col("_qty"), zero).cast("long").alias("qty_solved"),
        mistake.alias("mistake"),
        *(
            [
                F.when(
                    have,
                    F.lit(100 * q).cast(big) * nc.cast(big) * nd.cast(big)
                    - F.lit(iwc).cast(big) * sc.cast(big) * nd.cast(big)
                    - F.lit(iwd).cast(big) * sd.cast(big) * nc.cast(big),
                ).alias("_mistake_num"),
                F.when(have, F.lit(q).cast(big) * nc.cast(big) * nd.cast(big)).alias("_mistake_den"),
            ]
            if exact
            else []
        ),
    )
    return out


def expected_defect_rate(errors: DataFrame) -> DataFrame:
    """Defect rate by role-specific tiers of the trailing error level.

    Needs the exact ``_mistake_num`` / ``_mistake_den`` columns of
    ``trailing_error_rate(..., exact=True)``; tier bounds are compared exactly.
    """
    num, den = F.col("_mistake_num"), F.col("_mistake_den")
    role = F.col("assignee_role")

    def at_most(bound):
        return num <= den * F.lit(bound).cast("decimal(38,0)")

    meth = None
    for bound, rate in METHODIST_TIERS:
        cond = (role == "methodist") & at_most(bound)
        meth = F.when(cond, F.lit(rate)) if meth is None else meth.when(cond, F.lit(rate))
    top = METHODIST_TIERS[-1][0]
    rate = (
        meth.when((role == "methodist") & (num > den * F.lit(top).cast("decimal(38,0)")), F.lit(METHODIST_TOP_RATE))
        .when((role == "operator") & (num < den * F.lit(OPERATOR_THRESHOLD).cast("decimal(38,0)")), F.lit(OPERATOR_LOW_RATE))
        .when(
            (role == "operator") & (num >= den * F.lit(OPERATOR_THRESHOLD).cast("decimal(38,0)")),
            F.col("mistake") / F.lit(100.0),
        )
    )
    return errors.withColumn("future_percent", rate)


def sample_fraction(rates: DataFrame, policy: QueuePolicy = DEFAULT_POLICY) -> DataFrame:
    """Share to review: ``n0 / (1 + (n0 - 1) / N) / N`` with ``n0 = z^2 p (1-p) / m^2``."""
    p = F.col("future_percent")
    n = F.col("qty_solved").cast("double")
    z, m = policy.z, policy.margin
    n0 = (F.lit(z) * F.lit(z) * p * (F.lit(1.0) - p)) / (F.lit(m) * F.lit(m))
    corrected = F.try_divide(n0, F.lit(1.0) + F.try_divide(n0 - F.lit(1.0), n))
    return rates.withColumn("percent", F.try_divide(corrected, n))


def regular_quota(fractions: DataFrame, coverage: DataFrame, policy: QueuePolicy = DEFAULT_POLICY):
    """Join sample fractions to worker-day coverage (ignoring role) and size the quota."""
    share = F.greatest(F.lit(policy.floor), F.col("percent"))
    return fractions.select("assignee", "day", "assignee_role", "percent").join(
        coverage, ["assignee", "day"], "inner"
    ).select(
        "assignee",
        "day",
        "assignee_role",
        "total_solved",
        "assessed",
        "percent_assessed",
        "percent",
        ceil_rounded(F.col("total_solved") * share).alias("need_check"),
    )


def review_precision(regular: DataFrame, days: int = 15, z: float = 1.28) -> DataFrame:
    """Per worker-day, the share of faulty answers among those reviewed in the ``days`` before, and its margin of error.

    A question answered several times counts once.  As in ``trailing_error_rate``, each answer counts for the days after
    it until the question's next one, and the sums run over one row per worker-day.
    """
    both = F.col("correctness_score").isNotNull() & F.col("design_score").isNotNull()
    faulty = both & (F.col("correctness_score") + F.col("design_score") != 200)
    counts = {"solved": F.lit(1), "reviewed": both.cast("int"), "faulty": faulty.cast("int")}
    answers = regular.select("assignee", "question_uuid", "day", *[v.alias(c) for c, v in counts.items()]).distinct()
    following = F.lead("day").over(Window.partitionBy("assignee", "question_uuid").orderBy("day"))
    span = F.least(F.lit(days), F.coalesce(F.datediff(following, "day"), F.lit(days)))
    answers = answers.withColumn("last", F.date_add("day", span + 1))
    starts = answers.select("assignee", F.date_add("day", 1).alias("day"), *counts, F.lit(False).alias("wanted"))
    ends = answers.select("assignee", F.col("last").alias("day"), *[(-F.col(c)).alias(c) for c in counts], F.lit(False).alias("wanted"))
    worked = answers.select("assignee", "day", *[F.lit(0).alias(c) for c in counts], F.lit(True).alias("wanted"))
    changes = starts.unionByName(ends).unionByName(worked).groupBy("assignee", "day")
    changes = changes.agg(*[F.sum(c).alias(c) for c in counts], F.bool_or("wanted").alias("wanted"))
    so_far = Window.partitionBy("assignee").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = changes.select("assignee", "day", "wanted", *[F.sum(c).over(so_far).alias(c) for c in counts]).filter("wanted").drop("wanted")
    share = F.col("faulty") / F.nullif(F.col("reviewed"), F.lit(0))
    left = (F.col("solved") - F.col("reviewed")) / F.nullif(F.col("solved") - 1, F.lit(0))
    margin = F.lit(z) * F.sqrt(F.col("faulty_share") * (1 - F.col("faulty_share")) / F.nullif(F.col("reviewed"), F.lit(0)) * left)
    margin = F.when(F.col("reviewed") == 0, None).when(F.col("solved") == F.col("reviewed"), 0.0).otherwise(margin)
    return known.withColumn("faulty_share", share).withColumn("margin", margin)
