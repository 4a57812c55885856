"""Exact numeric helpers.

Quota sizes must not flip because of binary floating point: ``ceil(5 * 0.8)``
is 4, and ``20 * 0.1`` must give 2, not 3.  Rates are applied as decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ceil_times_rate(count: Column | str, rate: float | Decimal) -> Column:
    """Least integer >= count * rate, computed in decimal arithmetic."""
    col = F.col(count) if isinstance(count, str) else count
    dec = Decimal(str(rate))
    return F.ceil(col.cast("decimal(20,0)") * F.lit(dec)).cast("long")


def ceil_rounded(value: Column, places: int = 9) -> Column:
    """``ceil`` of a double after rounding away representation noise."""
    return F.ceil(F.round(value, places)).cast("long")
