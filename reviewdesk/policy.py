"""Parameters of the review queue and the reports, with their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

D = dt.date


@dataclass(frozen=True)
class QueuePolicy:
    """Everything that sizes and orders the review queue."""

    day_offset_hours: int = 3
    # Newcomers: the first `newcomer_days` active days get `newcomer_rate` reviewed.
    newcomer_days: int = 3
    newcomer_rate: float = 0.8
    # First work day counted for answered and failed work, and for canceled work.
    answered_since: dt.date = D(2021, 12, 24)
    failed_since: dt.date = D(2021, 12, 24)
    canceled_since: dt.date = D(2022, 3, 1)
    # First rating day that can raise a complaint.
    feedback_since: dt.date = D(2022, 1, 20)
    # Regular-lane days before this still feed the error history but are not queued.
    regular_display_from: dt.date = D(2022, 3, 7)
    failed_rate: float = 1.0
    canceled_rate: float = 1.0
    # Trailing error level: look-back in days and the weights of the two scores.
    history_days: int = 15
    correctness_weight: float = 0.7
    design_weight: float = 0.3
    # Sample size: normal quantile, margin of error and the minimum share reviewed.
    z: float = 1.28
    margin: float = 0.04
    floor: float = 0.1
    # Priority dates of the constant lanes.
    newcomer_priority: dt.date = D(1998, 12, 31)
    complaint_priority: dt.date = D(1999, 12, 31)
    popular_priority: dt.date = D(2032, 12, 31)
    # Account lifetime end used when deleted_at is NULL.
    open_account_end: dt.datetime = dt.datetime(2031, 12, 31)


# Defect rate assumed for methodists by trailing error level: (upper bound, rate).
METHODIST_TIERS = ((6, 0.06), (11, 0.11), (16, 0.16))
METHODIST_TOP_RATE = 0.20
# Operators: below this level the rate is fixed, above it equals level / 100.
OPERATOR_THRESHOLD = 10
OPERATOR_LOW_RATE = 0.10

# The all-zero attempt id means "no attempt".
NO_ATTEMPT = "00000000-0000-0000-0000-000000000000"
# Complaint group that never raises a complaint (compared exactly).
TOO_LATE = "Too late"

# Link prefixes of the pay-check export: question page and end-user sessions per channel.
QUESTION_LINK_PREFIX = "https://cms.example/question/"
CHANNEL_LINK_PREFIXES = {
    "messenger": "https://chat.example/c/",
    "mobile_app": "https://cms.example/app/sessions?user=",
}


@dataclass(frozen=True)
class LinkPolicy:
    question_prefix: str = QUESTION_LINK_PREFIX
    channel_prefixes: dict = field(default_factory=lambda: dict(CHANNEL_LINK_PREFIXES))


DEFAULT_POLICY = QueuePolicy()
