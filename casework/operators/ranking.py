"""The first N rows in a global order, without funnelling candidates through one task.

``orderBy(...).limit(n)`` plans as a take-ordered: every partition keeps its
own first n rows and a single task merges them, up to partitions x n rows.
Here rows are range-partitioned and sorted instead; a small table holds the
row count of each partition (one row per partition, so its size is bounded by
the partition count), and each partition keeps rows while the running count
before them is below n. Only whole partitions below the cut and the head of
the boundary partition survive, and no task ever holds more than its own
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.session import checkpoint_root


def first_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order`` (all rows when fewer), computed eagerly.

    Among rows equal under ``order`` straddling the cut, which are kept is
    open. The numbered rows are persisted while the cut is computed, so the
    counts and the kept rows come from the same partitioning; the result is
    checkpointed, which cuts lineage before they are released.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__rid", F.monotonically_increasing_id())
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        counts = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"), F.min("__rid").alias("__first"))
        before = F.coalesce(F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0))
        cuts = counts.withColumn("__before", before).where(F.col("__before") < n).select(
            "__pid", "__first", "__before")
        # One row per partition: its size is bounded by the partition count.
        kept = (ordered.join(F.broadcast(cuts), "__pid", "inner")
                .where(F.col("__before") + (F.col("__rid") - F.col("__first")) < n)
                .select(*df.columns))
        return kept.checkpoint(eager=True)
    finally:
        ordered.unpersist()
