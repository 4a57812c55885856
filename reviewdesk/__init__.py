"""reviewdesk: quality-review analytics for a homework-help work log, on Spark.

The library turns the service's tables (questions, status changes, reviews,
duplicate judgements, end-user ratings and staff accounts) into a prioritised
review queue, keyword exports for pay checks, user histories, data-quality
checks and monitoring reports.  Every job is a composition of DataFrame
operators built from Spark's own expressions; see ``reviewdesk.plans`` for the
reports and ``reviewdesk.operators`` for the reusable steps.
"""

__version__ = "0.1.0"
