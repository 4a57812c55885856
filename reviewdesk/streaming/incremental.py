"""Storage-backed incremental aggregation for Structured Streaming jobs.

The streaming jobs read a table as a stream and keep their result as a
partitioned Parquet table that each micro-batch updates in place:

1. the micro-batch is reduced to partial aggregates, written under
   ``parts/<partition>=<p>/batch=<id>`` with dynamic partition overwrite, so a
   replayed batch id rewrites exactly its own files (idempotent);
2. the result partitions the batch touched are recomputed from all parts of
   those partitions and replace the old ones (dynamic partition overwrite
   again).

Late rows of any age are counted in their own partition, no state lives in
executor memory, and the stream's checkpoint (offsets and commits) plus the
idempotent writes give exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewdesk.session import path_exists


def stream_path(path: str) -> str:
    """A path for the file stream source that works for a folder or a single file."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty if no batch has written to it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class IncrementalTable:
    """A result table kept current from per-batch partial aggregates.

    ``partial(batch)`` reduces one micro-batch and must contain the partition
    column; ``combine(parts)`` turns all parts of some partitions into result
    rows (with the partition column).
    """

    def __init__(
        self,
        root: str,
        partition_col: str,
        part_schema: T.StructType,
        result_schema: T.StructType,
        partial: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.root = root.rstrip("/")
        self.partition_col = partition_col
        self.part_schema = part_schema
        self.result_schema = result_schema
        self.partial = partial
        self.combine = combine

    @property
    def parts_path(self) -> str:
        return f"{self.root}/parts"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    def parts(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(list(self.part_schema.fields) + [T.StructField("batch", T.LongType())])
        return read_partitioned(spark, self.parts_path, schema)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_partitioned(spark, self.result_path, self.result_schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = self.partial(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        part = part.select(*[f.name for f in self.part_schema.fields], "batch")
        overwrite_partitions(part, self.parts_path, [self.partition_col, "batch"])
        touched = self.parts(spark).filter(F.col("batch") == batch_id).select(self.partition_col).distinct()
        values = [r[0] for r in touched.collect()]
        if not values:
            return
        col = F.col(self.partition_col)
        cond = col.isin([v for v in values if v is not None]) if any(v is not None for v in values) else F.lit(False)
        if any(v is None for v in values):
            cond = cond | col.isNull()
        fresh = self.combine(self.parts(spark).filter(cond))
        overwrite_partitions(fresh.select(*[f.name for f in self.result_schema.fields]), self.result_path, [self.partition_col])
