"""The status log stored by work day.

Rows arrive in loads, one for each date on which they were received.  They are kept in one folder per work day and load,
so that

* a report over a range of days reads only those days' folders;
* a late row goes to the day on which it happened;
* loading the same rows again replaces the same folders by equal ones, and other folders aren't touched;
* a stopped load leaves no partial folder, since Spark moves whole folders into place when all rows are
  written.  Running the load again completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewdesk.functions.days import work_day
from reviewdesk.policy import DEFAULT_POLICY
from reviewdesk.sources.schemas import SCHEMAS

ARRIVAL = SCHEMAS["cms_status_arrival"]
#: The folders' columns: the work day, and the date of the load, both NULL where the time is.
FOLDERS = [T.StructField("day", T.DateType()), T.StructField("received_on", T.DateType())]


def load_by_work_day(arrivals: DataFrame, path: str, policy=DEFAULT_POLICY) -> None:
    """Add ``arrivals``, all rows of one load or more, to the log at ``path``.

    Rows are sorted into files of balanced size, so a busy day is written by many tasks.
    """
    dated = arrivals.select(
        *ARRIVAL.names,
        work_day("created_at", policy.day_offset_hours).alias("day"),
        F.to_date("received_at").alias("received_on"),
    )
    ordered = dated.repartitionByRange("day", "received_on", "created_at", "question_uuid")
    writer = ordered.sortWithinPartitions("day", "received_on", "created_at").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("day", "received_on").parquet(path)


def read_work_days(spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The log's rows with their ``day``, from ``start`` to ``end`` if given; a row without a day is in no range."""
    log = spark.read.schema(T.StructType([*ARRIVAL.fields, *FOLDERS])).parquet(path)
    if start is not None:
        log = log.filter(F.col("day") >= F.lit(start))
    if end is not None:
        log = log.filter(F.col("day") <= F.lit(end))
    return log.select(*ARRIVAL.names, "day")
