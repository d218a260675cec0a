"""Landing feed pages as they arrive, as a restartable Structured Streaming query.

Pages are read with the file stream source from the folder where fetch runs
drop them. A slot (run, window, offset) may be fetched successfully more than
once; only the latest successful page of a slot counts. Each micro-batch:

1. keeps the batch's latest successful page per slot;
2. compares it with the slot index (latest page landed so far per slot) and
   keeps only pages that are newer;
3. rewrites, for the window months touched, the slot index and the landed
   records: records of replaced slots are swapped for the new page's records.

Readers join records to the slot index on the page's fetch time, so a record
of a replaced page can never be read even if its month was not rewritten.
Progress lives in the checkpoint folder; replaying a batch lands nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.sinks import write_month_folders
from casework.schema import FEED_PAGE_SCHEMA, RAW_FIELDS
from casework.sources.feed import SLOT, decode_body, latest_successful_pages
from casework.streaming.state import folder_exists

MONTH = "window_month"

SLOT_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("window_start", T.StringType()),
    T.StructField("page_offset", T.LongType()), T.StructField("page_fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField(MONTH, T.StringType()),
])
RECORD_COLUMNS = ["run_id", "window_start", "page_offset", "page_fetched_at"] + RAW_FIELDS
RECORDS_SCHEMA = T.StructType(
    [f for f in SLOT_SCHEMA.fields if f.name in RECORD_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in RAW_FIELDS]
    + [T.StructField(MONTH, T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not folder_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_batch(batch: DataFrame, root: str) -> None:
    """Land one micro-batch of feed pages under ``root`` (``slots`` and ``records`` folders)."""
    spark = batch.sparkSession
    newest = (latest_successful_pages(batch)
              .withColumn(MONTH, F.substring("window_start", 1, 7))
              .withColumnRenamed("fetched_at", "page_fetched_at")
              .checkpoint(eager=True))
    months = [r[MONTH] for r in newest.select(MONTH).distinct().collect()]
    if not months:
        return
    slots = _read(spark, f"{root}/slots", SLOT_SCHEMA).where(F.col(MONTH).isin(months))
    records = _read(spark, f"{root}/records", RECORDS_SCHEMA).where(F.col(MONTH).isin(months))

    old = slots.select(*SLOT, F.struct("page_fetched_at", "page_id").alias("old"))
    candidates = newest.join(old, SLOT, "left")
    winners = candidates.where(F.col("old").isNull() | (F.struct("page_fetched_at", "page_id") > F.col("old")))
    winners = winners.drop("old").checkpoint(eager=True)

    new_slots = (slots.join(winners.select(*SLOT), SLOT, "left_anti")
                 .unionByName(winners.select(*SLOT_SCHEMA.fieldNames())))
    new_records = (winners.select(*SLOT, "page_fetched_at", MONTH, F.explode(decode_body("body")).alias("r"))
                   .select(*SLOT, "page_fetched_at", *[F.col(f"r.{c}").alias(c) for c in RAW_FIELDS], MONTH))
    kept_records = records.join(winners.select(*SLOT), SLOT, "left_anti")
    new_slots = new_slots.checkpoint(eager=True)
    # Slots say which pages have landed, so they come last: a batch that stopped in between is done again in full.
    write_month_folders(kept_records.unionByName(new_records).checkpoint(eager=True), f"{root}/records", [MONTH])
    write_month_folders(new_slots, f"{root}/slots", [MONTH])


def feed_page_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page files dropped in ``landing`` as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED_PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def streaming_feed_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Land every page file present (``availableNow``) and stop; rerun to pick up new files."""
    query = (feed_page_stream(spark, landing, max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, _epoch: ingest_batch(batch, root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the latest successful page of every slot, as landed under ``root``."""
    slots = _read(spark, f"{root}/slots", SLOT_SCHEMA)
    records = _read(spark, f"{root}/records", RECORDS_SCHEMA)
    current = records.join(slots.select(*SLOT, "page_fetched_at"), [*SLOT, "page_fetched_at"], "left_semi")
    return current.select(*RECORD_COLUMNS)
