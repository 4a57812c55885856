"""Text predicates shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason that marks an answer copied from an identical question, matched
# after lower-casing and without trimming.
IDENTICAL_REASON = "identical"


def not_identical_reason(reason: str = "status_reason") -> Column:
    """True unless the lower-cased reason (NULL as '') equals 'identical'."""
    return F.lower(F.coalesce(F.col(reason), F.lit(""))) != F.lit(IDENTICAL_REASON)


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """Substring match of the lower-cased keyword, like ``LIKE '%kw%'``."""
    col = F.col(text) if isinstance(text, str) else text
    return col.contains(keyword.lower())
