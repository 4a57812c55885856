"""Days on which a worker's reviewed error level changed lastingly.

A worker's days are cut into periods so that the errors' squared deviations from their period's mean, plus a charge per
cut that grows with the worker's own spread, sum up to the least.  The best cuts need only each day's count, sum and
sum of squares: Spark adds those up first, so a task holds one row per calendar day of a worker, however much they did.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewdesk.operators.sampling import _integer_weights
from reviewdesk.policy import DEFAULT_POLICY, QueuePolicy


def best_cuts(rows: np.ndarray, sums: np.ndarray, squares: np.ndarray, min_rows: int) -> list[int]:
    """First day of each period after the first, from the whole-number counts, sums and sums of squares of each day.

    Of equally good ways the one with the fewest cuts wins, then the earliest first cut, second cut and so on.
    """
    # Taking a whole number off all errors keeps the sums exact and the result the same for errors moved by an amount.
    middle = int(sums.sum()) // int(rows.sum())
    squares = squares - 2 * middle * sums + middle * middle * rows
    sums = sums - middle * rows
    n, s, q = (np.concatenate([[0], np.cumsum(x)]) for x in (rows, sums, squares))
    days, total = len(rows), n[-1]
    spread = float(q[-1] - s[-1] / total * s[-1])
    charge = 2 * spread / total * np.log(total)
    near = 1e-9 * max(spread, 1e-9)

    # From the last day back: the least cost and fewest cuts from each day on, and where its first period ends.
    cost, cuts, ends = np.full(days + 1, np.inf), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days], cuts[days] = -charge, -1
    for day in range(days - 1, -1, -1):
        end = np.arange(day + 1, days + 1)
        count = n[end] - n[day]
        part = (s[end] - s[day]).astype(float)
        each = (q[end] - q[day]) - part * part / count + charge + cost[end]
        allowed = count >= min_rows
        if day == 0:
            allowed[-1] = True
        each[~allowed] = np.inf
        if not np.isfinite(each.min()):
            continue
        best = end[each <= each.min() + near]
        ends[day] = best[np.argmin(cuts[best])]
        cost[day], cuts[day] = each[ends[day] - day - 1], cuts[ends[day]] + 1
    found, day = [], ends[0]
    while day < days:
        found.append(int(day))
        day = ends[day]
    return found


def worker_quality_shift(regular: DataFrame, min_rows: int = 10, policy: QueuePolicy = DEFAULT_POLICY) -> DataFrame:
    """One row per period after a worker's first: its first day, the mean errors before and after, and its rows.

    An error is 100 less the weighted scores; rows without both scores don't count.  A period has at least
    ``min_rows`` rows.  Workers without a lasting change give no rows; a NULL worker is one of their own.
    """
    scale, (correctness, design) = _integer_weights(policy.correctness_weight, policy.design_weight)
    error = F.lit(100 * scale) - F.col("correctness_score") * correctness - F.col("design_score") * design
    scored = regular.select("assignee", "day", error.cast("long").alias("error")).filter("error IS NOT NULL AND day IS NOT NULL")
    daily = scored.groupBy("assignee", "day").agg(
        F.count("error").alias("rows"), F.sum("error").alias("sums"), F.sum(F.col("error") * F.col("error")).alias("squares")
    )

    def shifts(worker: pd.DataFrame) -> pd.DataFrame:
        worker = worker.sort_values("day", ignore_index=True)
        starts = best_cuts(*(worker[c].to_numpy(np.int64) for c in ("rows", "sums", "squares")), min_rows)
        period = np.searchsorted(starts, worker.index, side="right")
        sizes = worker.groupby(period)[["rows", "sums"]].sum()
        level = (sizes["sums"] / (sizes["rows"] * scale)).to_numpy()
        first = worker.loc[starts, ["assignee", "day"]].reset_index(drop=True)
        return first.assign(error_before=level[:-1], error_after=level[1:], rows=sizes["rows"].to_numpy()[1:])

    return daily.groupBy("assignee").applyInPandas(shifts, "assignee string, day date, error_before double, error_after double, rows long")
