"""Session settings and storage locations shared by all jobs.

Times in the feed carry no zone; they are wall-clock values. Jobs therefore run
with a UTC session so that parsing, calendar fields and durations see the wall
clock unchanged (no daylight-saving shifts).

Intermediate and output folders live under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). A run takes a fresh sub-folder, so nothing
ever has to be removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from casework.schema import RAW_SCHEMA

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.python.filterPushdown.enabled": "true",
    # Feed records are decoded into maps; a repeated JSON key keeps its last value.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on; idempotent."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``, else from the folder already registered
    with ``setCheckpointDir``. When neither is set on a local session (tests, a
    laptop) a private folder is created and registered. On a cluster that is an
    error: a machine-local folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    registered = context.getCheckpointDir()
    if not root and registered:
        # setCheckpointDir registers a new sub-folder of the folder it is given.
        root = registered.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running casework jobs")
        root = tempfile.mkdtemp(prefix="casework-")
        spark.conf.set("spark.checkpoint.dir", root)
    if registered is None:
        context.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder below the checkpoint root for one run's output.

    It is created through the file system that the path belongs to, so a path
    without a scheme lands on the cluster's default file system.
    """
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/casework/{purpose}-{uuid.uuid4().hex[:12]}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps read the files instead of computing ``df`` again, a lost
    executor loses nothing, and the planner knows the table's true size.
    """
    path = f"{fresh_folder(df.sparkSession, purpose)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table: ``<root>/<name>.parquet``, or ``<database>.<name>`` when root is ``catalog:<database>``.

    Catalog tables keep their bucketing, so jobs over tables loaded with
    ``sinks.append_table(..., buckets=N)`` join on the key without a shuffle.
    """
    configure(spark)
    if root.startswith(CATALOG_PREFIX):
        return spark.table(f"{root[len(CATALOG_PREFIX):]}.{name}")
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Read landed raw rows with their declared schema (no inference)."""
    configure(spark)
    if root.startswith(CATALOG_PREFIX):
        return read_table(spark, root, "raw_requests")
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(root, "raw_requests"))
