"""One alert for each request that passes its due date without being closed.

Every request keeps a small state: its newest version, and whether it was
alerted. Each batch of landed rows moves the clock to its last landing time, and
every request whose due date the clock has passed is alerted; no further row of
the request is needed. All requests of a batch are judged together, by one
shuffle on the key.

A batch stores what it changed beside the stream's checkpoint, and its alerts,
in folders that carry its number. One that is repeated after a stop replaces them, so
a restart neither loses nor repeats an alert.

Landing time is the clock. Rows landed in one go must be in place before later
ones are: a row that arrives behind the clock is left out. ``late`` sets the
clock back by some time to wait for such rows; rows ahead of it wait, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions import strict_timestamp
from casework.schema import KEY
from casework.streaming.refresh import raw_stream

#: Newest first by these; NULL ranks lowest. Times are microseconds.
VERSION = "struct<updated: bigint, closed: bigint, status: string, due: bigint, agency: string>"
LANDED = f"{KEY} string, at bigint, version {VERSION}"
CHANGED = f"{KEY} string, version {VERSION}, alert struct<at: bigint, version: {VERSION}>"
ALERTS = f"{KEY} string, alerted_at timestamp, due_date timestamp, status string, agency string"


def landed_versions(raw: DataFrame) -> DataFrame:
    """Every keyed row with its landing time and what decides about alerts."""
    micros = lambda name: F.unix_micros(strict_timestamp(name))
    version = F.struct(micros("resolution_action_updated_date").alias("updated"), micros("closed_date").alias("closed"), "status",
                       micros("due_date").alias("due"), "agency")
    return (raw.where(F.col(KEY).isNotNull() & F.col("fetched_at").isNotNull())
            .select(KEY, F.unix_micros("fetched_at").alias("at"), version.alias("version")))


def changed_requests(known: DataFrame, landed: DataFrame, start: int | None, clock: int | None) -> DataFrame:
    """Requests with new rows or a new alert, as time goes on from ``start`` to ``clock``.

    ``known`` holds what earlier batches changed. Versions only get newer, so the greatest one is a request's state.
    """
    before = known.select(KEY, F.lit(start).cast("long").alias("at"), "version", F.col("alert").isNotNull().alias("alerted"),
                          F.lit(False).alias("is_new"))
    now = landed.withColumns({"alerted": F.lit(False), "is_new": F.lit(True)})
    moments = (before.unionByName(now).repartition(KEY).groupBy(KEY, "at")
               .agg(F.max("version").alias("version"), F.max("alerted").alias("alerted"), F.max("is_new").alias("is_new")))
    in_time = Window.partitionBy(KEY).orderBy("at")
    states = moments.withColumns({"version": F.max("version").over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
                                  "until": F.lead("at").over(in_time)})
    due = F.col("version.due")
    since = F.greatest(due, "at")
    overdue = (due.isNotNull() & ~F.col("version.status").eqNullSafe("Closed")
               & F.when(F.col("until").isNull(), since <= F.lit(clock)).otherwise(since < F.col("until")))
    return (states.groupBy(KEY)
            .agg(F.max("version").alias("version"), F.min(F.when(overdue, F.struct(since.alias("at"), "version"))).alias("alert"),
                 F.max("alerted").alias("alerted"), F.max("is_new").alias("is_new"))
            .where(~F.col("alerted") & (F.col("is_new") | F.col("alert").isNotNull()))
            .select(KEY, "version", "alert"))


def _alert_batch(batch: DataFrame, number: int, path: str, progress: str, late: str) -> None:
    """Judge one batch; it reads only what earlier ones stored, so it may be repeated."""
    spark = batch.sparkSession

    def earlier(name: str, schema: str) -> DataFrame:
        if not number:
            return spark.createDataFrame([], f"{schema}, batch int")
        return spark.read.schema(f"{schema}, batch int").parquet(f"{progress}/{name}").where(F.col("batch") < number)

    def store(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{progress}/{name}/batch={number}")

    start = earlier("clock", "clock bigint").agg(F.max("clock")).first()[0]
    latest = batch.agg(F.unix_micros(F.max("fetched_at") - F.expr(f"INTERVAL '{late}'"))).first()[0]
    clock = max((time for time in (start, latest) if time is not None), default=None)
    landed = landed_versions(batch)
    if start is not None:
        landed = landed.where(F.col("at") >= start)
    landed = landed.unionByName(earlier("waiting", LANDED).where(F.col("batch") == number - 1).drop("batch"))
    store(landed.where(F.col("at") > F.lit(clock)), "waiting")
    store(changed_requests(earlier("requests", CHANGED), landed.where(F.col("at") <= F.lit(clock)), start, clock), "requests")
    found = spark.read.schema(CHANGED).parquet(f"{progress}/requests/batch={number}").where("alert IS NOT NULL")
    (found.select(KEY, F.timestamp_micros("alert.at").alias("alerted_at"), F.timestamp_micros("alert.version.due").alias("due_date"),
                  "alert.version.status", "alert.version.agency")
     .write.mode("overwrite").parquet(f"{path}/batch={number}"))
    store(spark.createDataFrame([(clock,)], "clock bigint"), "clock")


def overdue_alerts(spark: SparkSession, landing: str, path: str, checkpoint: str, late: str = "0 seconds",
                   max_files_per_trigger: int | None = None) -> None:
    """Add to ``path`` the alerts that follow from every raw file landed so far."""
    columns = [KEY, "fetched_at", "resolution_action_updated_date", "closed_date", "status", "due_date", "agency"]
    query = (raw_stream(spark, landing, max_files_per_trigger).select(*columns).writeStream
             .foreachBatch(lambda batch, number: _alert_batch(batch, number, path, f"{checkpoint}/alerts", late))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(path).drop("batch")
