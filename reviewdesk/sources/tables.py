"""Loading the work-log tables.

``load_tables`` reads the six tables from a folder of Parquet files (one
``<name>.parquet`` file or directory per table) with the declared schemas and
returns them as a :class:`Tables` bundle.  Scans are lazy: Catalyst prunes
columns and pushes filters into each Parquet reader, so a report that needs two
columns of ``cms_question`` never reads the wide ``messages`` text.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reviewdesk.session import pin_utc
from reviewdesk.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The six inputs of the review and reporting jobs."""

    questions: DataFrame
    statuses: DataFrame
    reviews: DataFrame
    duplicates: DataFrame
    feedback: DataFrame
    users: DataFrame


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the six tables from ``folder`` with the session pinned to UTC."""
    pin_utc(spark)
    return Tables(
        questions=read_table(spark, folder, "cms_question"),
        statuses=read_table(spark, folder, "cms_question_status"),
        reviews=read_table(spark, folder, "cms_question_assessor_status"),
        duplicates=read_table(spark, folder, "cms_job_duplicate"),
        feedback=read_table(spark, folder, "cms_feedback"),
        users=read_table(spark, folder, "cms_user"),
    )


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Bundle frames built in memory; missing tables become empty frames."""
    pin_utc(spark)
    names = {
        "questions": "cms_question",
        "statuses": "cms_question_status",
        "reviews": "cms_question_assessor_status",
        "duplicates": "cms_job_duplicate",
        "feedback": "cms_feedback",
        "users": "cms_user",
    }
    built = {}
    for field, name in names.items():
        df = frames.get(field)
        built[field] = df if df is not None else spark.createDataFrame([], SCHEMAS[name])
    return Tables(**built)
