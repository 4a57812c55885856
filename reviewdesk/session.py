"""Session settings the jobs rely on.

* The work day and every timestamp comparison are in UTC, so the session time
  zone is pinned to UTC before any table is read.
* Lineage cuts (``DataFrame.checkpoint``) and job outputs that must survive a
  lost executor go to the shared folder named by ``spark.checkpoint.dir``.  The
  setting is read from the session; only a local session with no setting gets
  a fresh private folder (as in tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Work in UTC, and read JSON objects that repeat a member name (the last one counts)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating a local one if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="reviewdesk-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for job outputs and state."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "reviewdesk", *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run has written, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def build_session(master: str = "local[*]", app: str = "reviewdesk", **conf: str) -> SparkSession:
    """Session used by the command line and the tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master.startswith("local"):
        # One process has few cores; a cluster keeps its own setting.
        builder = builder.config("spark.sql.shuffle.partitions", os.environ.get("REVIEWDESK_SHUFFLE_PARTITIONS", "8"))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark
