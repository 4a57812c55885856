"""Work-day arithmetic.

The service's working day starts at 21:00 UTC: a change belongs to the date of
``created_at + 3 hours``.  Filters on that date are also expressed on the raw
timestamp so that Parquet row-group statistics can skip data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_OFFSET_HOURS = 3


def shifted(ts: Column | str, hours: int = DAY_OFFSET_HOURS) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return col + F.make_dt_interval(F.lit(0), F.lit(hours))


def work_day(ts: Column | str, hours: int = DAY_OFFSET_HOURS) -> Column:
    """Date of ``ts + hours``."""
    return F.to_date(shifted(ts, hours))


def day_start_ts(day: dt.date, hours: int = DAY_OFFSET_HOURS) -> Column:
    """First raw timestamp whose work day is ``day``."""
    start = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=hours)
    return F.lit(start).cast("timestamp_ntz")


def day_on_or_after(ts: str, day: dt.date | None, hours: int = DAY_OFFSET_HOURS) -> Column:
    """``work_day(ts) >= day``, plus the same bound on the raw column for pruning."""
    if day is None:
        return F.lit(True)
    return (F.col(ts) >= day_start_ts(day, hours)) & (work_day(ts, hours) >= F.lit(day))


def day_between(
    ts: str, start: dt.date | None, end: dt.date | None, hours: int = DAY_OFFSET_HOURS
) -> Column:
    """Inclusive work-day range; ``None`` leaves that side open.  NULL times never match."""
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & day_on_or_after(ts, start, hours)
    if end is not None:
        nxt = end + dt.timedelta(days=1)
        cond = cond & (F.col(ts) < day_start_ts(nxt, hours)) & (work_day(ts, hours) <= F.lit(end))
    return cond


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    return F.next_day(F.date_sub(col_or(day), 7), "Mon")


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a UTC-holding ``TIMESTAMP_NTZ``.

    Exact because the session time zone is pinned to UTC.
    """
    return F.unix_micros(col_or(ts).cast("timestamp"))
