"""Writing job results.

Results are written with Spark's file commit protocol: task files stay in a
temporary folder until the job commits, and ``overwrite`` replaces the earlier
run's output, so a rerun after a stop produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table with the same schema."""
    write_table(df, path, partition_by)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
