"""Keeping curated tables current as raw rows land, as a restartable Structured Streaming query.

Raw rows are read with the file stream source from the landing folder. Each
micro-batch (``foreachBatch``):

1. appends its rows to the append-only raw store, partitioned by creation month;
2. merges its cleaned rows into the newest-version state (see
   :mod:`casework.streaming.state`), rewriting only the months it touches;
3. rewrites the same months of ``case_details``, ``case_location`` and
   ``case_complaint`` from the merged state, so the three tables move together.

Progress lives in the query's checkpoint folder: a restart resumes after the
last committed batch, and a batch replayed after a failure changes nothing
(the merge is idempotent; repeated raw copies cannot change a maximum).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from casework import sinks
from casework.operators.cleaning import clean_rows
from casework.schema import CLEAN_SCHEMA, CURATED_TABLES, RAW_FIELDS, RAW_SCHEMA
from casework.streaming.state import LatestVersionState

STATE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("fetched_at", T.TimestampType())])
VERSION_ORDER = ["resolution_action_updated_date", "closed_date", "status", "fetched_at"]


def raw_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw files as a stream, oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def curated_state(root: str) -> LatestVersionState:
    """The newest-version state of cleaned requests kept under ``root/state``."""
    return LatestVersionState(f"{root.rstrip('/')}/state", STATE_SCHEMA, VERSION_ORDER)


def refresh_batch(batch: DataFrame, root: str, name: str) -> list[tuple]:
    """Apply one micro-batch of raw rows to the state and curated tables under ``root``.

    The raw rows go to a folder of their own, ``raw/batch=<name>``. A batch that is
    replayed under its name replaces them, so no row is stored twice.
    """
    sinks.append_raw(batch, f"{root.rstrip('/')}/raw/batch={name}", replace=True)
    state = curated_state(root)
    content, touched = state.merge(clean_rows(batch))
    if touched:
        for name, cols in CURATED_TABLES.items():
            sinks.write_partitioned_months(content.select(*cols, *sinks.PARTITION_COLUMNS),
                                           f"{root.rstrip('/')}/{name}")
    return touched


def incremental_refresh(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Process every raw file landed so far (``availableNow``) and stop; rerun to pick up new files."""
    # Batches are numbered per checkpoint, so both together name one.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    query = (raw_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, number: refresh_batch(batch, root, f"{stream}-{number}"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def curated_result(spark: SparkSession, root: str) -> DataFrame:
    """The curated wide table maintained under ``root`` (33 cleaned columns)."""
    return curated_state(root).live(spark).select(*RAW_FIELDS)
