"""Per-request "newest version" state kept as Parquet, merged one micro-batch at a time.

The state holds one row per key: the greatest version seen so far under a
version order (compared as a struct, NULL lowest), with payload columns, and is
partitioned by the creation month of that version. Merging a batch

1. reduces the batch to its best version per key (map-side combined maximum);
2. finds where those keys live with a key-only scan of the state, then reads
   full rows only from those months and takes the maximum of old and new;
3. rewrites only the months touched by the batch's keys.

A request stays in the month partition where it was first stored (the creation
month of its first version), even if a later version reports another creation
date; the row itself always carries the newest version. Keys therefore never
leave a partition, so every rewritten month has rows and dynamic partition
overwrite replaces it completely.

Because a maximum is associative, commutative and idempotent, the final state
is the same for any split of the input into batches, for any arrival order and
for a batch replayed after a failure: a stale version landing late never wins
and a repeated batch changes nothing. The new content of the touched months is
checkpointed before it replaces them, so the write never reads its own target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.operators.versions import pick_latest
from casework.sinks import PARTITION_COLUMNS, write_partitioned_months
from casework.schema import KEY
from casework.session import checkpoint_root


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def month_predicate(months: Sequence[tuple]) -> Column:
    """True for rows in any of the (year, month) pairs; NULL months match NULL-safely."""
    pred = F.lit(False)
    for year, month in months:
        pred = pred | (F.col("created_year").eqNullSafe(F.lit(year).cast("int"))
                       & F.col("created_month").eqNullSafe(F.lit(month).cast("int")))
    return pred


class LatestVersionState:
    """Newest version per key, stored under ``path`` and partitioned by creation month.

    ``schema`` lists the state columns (key, order columns, payload, and the
    creation timestamp column ``created``); ``order`` names the columns that
    define "newer", most significant first.
    """

    def __init__(self, path: str, schema: T.StructType, order: Sequence[str], created: str = "created_date"):
        self.path = path
        self.schema = schema
        self.order = list(order)
        self.created = created
        self.stored_schema = T.StructType(schema.fields + [
            T.StructField("created_year", T.IntegerType()), T.StructField("created_month", T.IntegerType())])

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored state with its partition columns (empty before the first merge)."""
        if not folder_exists(spark, self.path):
            return spark.createDataFrame([], self.stored_schema)
        return spark.read.schema(self.stored_schema).parquet(self.path)

    def live(self, spark: SparkSession) -> DataFrame:
        """The state rows without the partition columns."""
        return self.read(spark).select(*self.schema.fieldNames())

    def merge(self, rows: DataFrame) -> tuple[DataFrame, list[tuple]]:
        """Merge ``rows`` (state columns) into the state.

        Returns the checkpointed new content of the rewritten months and the
        list of those (year, month) pairs, so that derived tables can be
        refreshed for the same months.

        The batch's keys are first looked up in a key-only scan of the state
        (Parquet reads just the key column; the month is a partition value),
        which gives their home months. Full rows are then read only from the
        touched months, which are rewritten anyway.
        """
        spark = rows.sparkSession
        checkpoint_root(spark)
        columns = self.schema.fieldNames()
        order = [F.col(c) for c in self.order]
        # Reused several times below; its inputs are durable, so caching (not a checkpoint) is enough.
        best = pick_latest(rows.select(*columns), KEY, order, payload=columns).persist(StorageLevel.MEMORY_AND_DISK)
        state = self.read(spark)
        homes = (state.select(KEY, F.col("created_year").alias("__y"), F.col("created_month").alias("__m"))
                 .join(best.select(KEY), KEY, "left_semi")
                 .withColumn("__known", F.lit(True)))
        own = F.col(self.created)
        placed = (best.join(homes, KEY, "left")
                  .withColumn("created_year", F.when(F.col("__known"), F.col("__y")).otherwise(F.year(own)))
                  .withColumn("created_month", F.when(F.col("__known"), F.col("__m")).otherwise(F.month(own)))
                  .drop("__known", "__y", "__m")
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            return self._rewrite(state, best, placed, columns, order)
        finally:
            placed.unpersist()
            best.unpersist()

    def _rewrite(self, state: DataFrame, best: DataFrame, placed: DataFrame, columns, order):
        touched = [(r.created_year, r.created_month)
                   for r in placed.select(*PARTITION_COLUMNS).distinct().collect()]
        if not touched:
            return placed.limit(0), touched
        region = state.where(month_predicate(touched))
        previous = region.join(best.select(KEY), KEY, "left_semi")
        # The newest version per key; its home month stays the one assigned above.
        newest = pick_latest(previous.select(*columns).unionByName(best), KEY, order, payload=columns)
        merged = newest.join(placed.select(KEY, *PARTITION_COLUMNS), KEY, "inner")
        kept = region.join(best.select(KEY), KEY, "left_anti")
        content = kept.unionByName(merged).checkpoint(eager=True)
        write_partitioned_months(content, self.path)
        return content, touched
