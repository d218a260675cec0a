"""Running counts over raw rows read as a stream, built on the newest-version state.

Both queries keep one row per request (its newest version) in month-partitioned
state, and per touched month a small partial aggregate. Late rows update the
earlier days or agencies they belong to, and a request counts once however
many versions or copies of it arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework import sinks
from casework.functions import strict_timestamp
from casework.schema import KEY, MISSING_BOROUGH
from casework.streaming.refresh import raw_stream
from casework.streaming.state import LatestVersionState, folder_exists

ORDER = ["updated", "closed", "status", "fetched_at"]


def _order_columns() -> list:
    return [
        strict_timestamp("resolution_action_updated_date").alias("updated"),
        strict_timestamp("closed_date").alias("closed"),
        F.col("status"),
        F.col("fetched_at"),
    ]


DAILY_STATE = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("updated", T.TimestampType()),
    T.StructField("closed", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("created_date", T.TimestampType()),
    T.StructField("borough", T.StringType()),
])

BACKLOG_STATE = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("updated", T.TimestampType()),
    T.StructField("closed", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("created_date", T.TimestampType()),
    T.StructField("agency", T.StringType()),
])


def _run(spark: SparkSession, landing: str, checkpoint: str, handle, max_files_per_trigger: int | None) -> None:
    query = (raw_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _epoch: handle(batch))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# ---- distinct requests per creation day and borough ----------------------------------

def daily_volume_batch(batch: DataFrame, root: str) -> None:
    """Merge a batch of raw rows and refresh the day counts of the touched months."""
    rows = (batch.where(F.col(KEY).isNotNull())
            .select(KEY, *_order_columns(), strict_timestamp("created_date").alias("created_date"),
                    F.coalesce(F.col("borough"), F.lit(MISSING_BOROUGH)).alias("borough"))
            .where(F.col("created_date").isNotNull()))
    state = LatestVersionState(f"{root}/state", DAILY_STATE, ORDER)
    content, touched = state.merge(rows)
    if touched:
        counts = (content.groupBy(F.to_date("created_date").alias("day"), "borough", *sinks.PARTITION_COLUMNS)
                  .agg(F.count(F.lit(1)).alias("n_requests")))
        sinks.write_partitioned_months(counts, f"{root}/counts")


def streaming_daily_volume(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Count distinct requests per creation day and borough from every raw file landed so far."""
    _run(spark, landing, checkpoint, lambda b: daily_volume_batch(b, root), max_files_per_trigger)


def daily_volume_result(spark: SparkSession, root: str) -> DataFrame:
    """(day, borough, n_requests) summed over the month partitions of the counts.

    A request's day follows its newest version while it stays in its first
    month partition, so partial counts of one day may sit in two partitions.
    """
    schema = "day date, borough string, n_requests bigint, created_year int, created_month int"
    if not folder_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], schema).select("day", "borough", "n_requests")
    return (spark.read.schema(schema).parquet(f"{root}/counts")
            .groupBy("day", "borough").agg(F.sum("n_requests").cast("long").alias("n_requests")))


# ---- open requests per agency ----------------------------------------------------------

def open_backlog_batch(batch: DataFrame, root: str) -> None:
    """Merge a batch of raw rows and refresh the per-agency partial counts of the touched months."""
    rows = (batch.where(F.col(KEY).isNotNull())
            .select(KEY, *_order_columns(), strict_timestamp("created_date").alias("created_date"), "agency"))
    state = LatestVersionState(f"{root}/state", BACKLOG_STATE, ORDER)
    content, touched = state.merge(rows)
    if touched:
        is_open = ~F.coalesce(F.col("status") == "Closed", F.lit(False))
        partial = (content.groupBy("agency", *sinks.PARTITION_COLUMNS)
                   .agg(F.count_if(is_open).alias("n_open"), F.count(F.lit(1)).alias("n_keys")))
        sinks.write_partitioned_months(partial, f"{root}/partial")


def streaming_open_backlog(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Count open requests per agency from every raw file landed so far."""
    _run(spark, landing, checkpoint, lambda b: open_backlog_batch(b, root), max_files_per_trigger)


def open_backlog_result(spark: SparkSession, root: str) -> DataFrame:
    """(agency, n_open, n_keys) summed over the month partitions."""
    schema = "agency string, n_open bigint, n_keys bigint, created_year int, created_month int"
    if not folder_exists(spark, f"{root}/partial"):
        return spark.createDataFrame([], schema).select("agency", "n_open", "n_keys")
    return (spark.read.schema(schema).parquet(f"{root}/partial").groupBy("agency")
            .agg(F.sum("n_open").cast("long").alias("n_open"), F.sum("n_keys").cast("long").alias("n_keys")))
