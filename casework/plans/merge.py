"""Merging newly landed raw rows into an existing curated snapshot by key.

Plain Parquet tables have no ``MERGE``; the merge is expressed as joins:

1. clean the raw rows and keep each key's best raw version (grouped maximum,
   combined map-side);
2. compare it with the snapshot's lifecycle row: the raw version replaces the
   snapshot when its (update time, close time, status) is strictly greater,
   NULLs lowest; on a full tie the snapshot stays;
3. each of the three tables keeps its snapshot rows for keys the raw side did
   not win (anti join) and takes the winning raw version's columns otherwise.

Merging the same rows a second time changes nothing: a merged row ties with
the raw version it came from, and ties keep the snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions import duck
from casework.operators.cleaning import clean_rows
from casework.operators.versions import pick_latest, version_order_clean
from casework.schema import CASE_DETAILS_COLUMNS, COMPLAINT_COLUMNS, KEY, LOCATION_COLUMNS, RAW_FIELDS
from casework.session import checkpoint_root
from casework.sinks import PARTITION_COLUMNS, write_partitioned_months
from casework.streaming.state import month_predicate

TABLE_COLUMNS = {
    "case_details": CASE_DETAILS_COLUMNS,
    "case_location": LOCATION_COLUMNS,
    "case_complaint": COMPLAINT_COLUMNS,
}
ORDER_FIELDS = ["resolution_action_updated_date", "closed_date", "status"]


@dataclass
class MergeResult:
    """Merged tables (lazy) and the per-key decision: inserted, updated or unchanged."""

    tables: dict[str, DataFrame]
    decisions: DataFrame

    def counts(self) -> DataFrame:
        """One row: inserted, updated and unchanged key counts."""
        d = self.decisions
        return d.agg(
            F.count_if(F.col("action") == "inserted").alias("inserted"),
            F.count_if(F.col("action") == "updated").alias("updated"),
            F.count_if(F.col("action") == "unchanged").alias("unchanged"))


def best_raw_versions(raw: DataFrame) -> DataFrame:
    """Cleaned raw rows reduced to the best version per key (33 cleaned columns)."""
    cleaned = clean_rows(raw)
    return pick_latest(cleaned, KEY, version_order_clean(True), payload=cleaned.columns).select(*RAW_FIELDS)


def merge_into_snapshot(snapshot: dict[str, DataFrame], raw: DataFrame) -> MergeResult:
    """Merge ``raw`` into the snapshot tables ``case_details``, ``case_location``, ``case_complaint``."""
    checkpoint_root(raw.sparkSession)
    # Used by the comparison and by all three tables: materialise once, cutting lineage.
    best = best_raw_versions(raw).checkpoint(eager=True)
    cd = snapshot["case_details"]
    raw_order = F.struct(*[F.col(f"r_{c}") for c in ORDER_FIELDS])
    snap_order = F.struct(*[F.col(f"s_{c}") for c in ORDER_FIELDS])
    compare = (best.select(KEY, F.lit(True).alias("in_raw"), *[F.col(c).alias(f"r_{c}") for c in ORDER_FIELDS])
               .join(cd.select(KEY, F.lit(True).alias("in_snapshot"),
                               *[F.col(c).alias(f"s_{c}") for c in ORDER_FIELDS]), KEY, "full"))
    # Struct comparison orders NULL fields lowest, matching "NULLs last" for the newest version.
    decisions = compare.select(
        KEY,
        F.when(F.col("in_snapshot").isNull(), F.lit("inserted"))
         .when(F.col("in_raw").isNull(), F.lit("unchanged"))
         .when(raw_order > snap_order, F.lit("updated"))
         .otherwise(F.lit("unchanged")).alias("action"))
    decisions = decisions.checkpoint(eager=True)
    winners = decisions.where(F.col("action") != "unchanged").select(KEY)
    taken = best.join(winners, KEY, "left_semi")
    merged = {}
    for name, cols in TABLE_COLUMNS.items():
        kept = snapshot[name].join(winners, KEY, "left_anti").select(*cols)
        merged[name] = kept.unionByName(taken.select(*cols))
    return MergeResult(tables=merged, decisions=decisions)


# DuckDB statement stating the merged case_details over the raw_requests and case_details views.

UPSERT_CURATED_SQL = f"""
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY unique_key
      ORDER BY resolution_action_updated_date DESC NULLS LAST, closed_date DESC NULLS LAST,
               status DESC NULLS LAST, fetched_at DESC NULLS LAST,
               {duck.payload_order(RAW_FIELDS, skip={KEY})}) AS rn
    FROM ({duck.clean_select()}))
  WHERE rn = 1),
cand AS (
  SELECT {', '.join(CASE_DETAILS_COLUMNS)}, 1 AS src FROM case_details
  UNION ALL
  SELECT {', '.join(CASE_DETAILS_COLUMNS)}, 0 AS src FROM best)
SELECT {', '.join(CASE_DETAILS_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key
    ORDER BY resolution_action_updated_date DESC NULLS LAST, closed_date DESC NULLS LAST,
             status DESC NULLS LAST, src DESC) AS rn
  FROM cand)
WHERE rn = 1
"""


def merge_by_months(spark: SparkSession, root: str, raw: DataFrame) -> DataFrame:
    """Merge ``raw`` into a snapshot stored under ``root`` partitioned by creation month.

    ``root`` holds ``case_details``, ``case_location`` and ``case_complaint``
    as written by :func:`casework.sinks.write_curated`. The decision per key is
    the same as :func:`merge_into_snapshot`; only the months holding affected
    keys are read in full and rewritten:

    * key-only scans (Parquet reads just the key; the month is a partition
      value) find where the batch's keys already live;
    * a row that exists stays in the partition it was first written to; a new
      request goes to its creation month (NULL when unknown);
    * each table's touched months are rebuilt from a checkpoint, so the write
      never reads its own target, and no touched month can end up empty.

    Returns the per-key decisions (inserted, updated, unchanged).
    """
    checkpoint_root(spark)
    paths = {name: f"{root.rstrip('/')}/{name}" for name in TABLE_COLUMNS}
    best = best_raw_versions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cd = spark.read.parquet(paths["case_details"])
        homes = (cd.select(KEY, F.col("created_year").alias("h_y"), F.col("created_month").alias("h_m"),
                           F.lit(True).alias("known"))
                 .join(best.select(KEY), KEY, "left_semi"))
        previous = cd.join(homes.select(KEY), KEY, "left_semi").select(KEY, *ORDER_FIELDS)
        compare = (best.select(KEY, *[F.col(c).alias(f"r_{c}") for c in ORDER_FIELDS], "created_date")
                   .join(previous.select(KEY, F.lit(True).alias("in_snapshot"),
                                         *[F.col(c).alias(f"s_{c}") for c in ORDER_FIELDS]), KEY, "left"))
        raw_order = F.struct(*[F.col(f"r_{c}") for c in ORDER_FIELDS])
        snap_order = F.struct(*[F.col(f"s_{c}") for c in ORDER_FIELDS])
        decisions = (compare.join(homes, KEY, "left").select(
            KEY,
            F.when(F.col("in_snapshot").isNull(), F.lit("inserted"))
             .when(raw_order > snap_order, F.lit("updated"))
             .otherwise(F.lit("unchanged")).alias("action"),
            F.when(F.col("known"), F.col("h_y")).otherwise(F.year("created_date")).alias("t_y"),
            F.when(F.col("known"), F.col("h_m")).otherwise(F.month("created_date")).alias("t_m"),
            ).checkpoint(eager=True))
        winners = decisions.where(F.col("action") != "unchanged")
        # Decisions are taken from case_details, so it is written last: a merge that stopped before is done again in full.
        for name in sorted(TABLE_COLUMNS, key=lambda n: n == "case_details"):
            _rewrite_months(spark, paths[name], TABLE_COLUMNS[name], best, winners)
        return decisions.select(KEY, "action")
    finally:
        best.unpersist()


def _rewrite_months(spark: SparkSession, path: str, cols, best: DataFrame, winners: DataFrame) -> None:
    """Replace the winners' rows of one month-partitioned table, rewriting only the months involved."""
    table = spark.read.parquet(path)
    existing = (table.select(KEY, F.col("created_year").alias("e_y"), F.col("created_month").alias("e_m"),
                             F.lit(True).alias("present"))
                .join(winners.select(KEY), KEY, "left_semi"))
    target = (best.join(winners.select(KEY, "t_y", "t_m"), KEY, "inner")
              .join(existing, KEY, "left")
              .select(*cols,
                      F.when(F.col("present"), F.col("e_y")).otherwise(F.col("t_y")).cast("int").alias("created_year"),
                      F.when(F.col("present"), F.col("e_m")).otherwise(F.col("t_m")).cast("int").alias("created_month"))
              .checkpoint(eager=True))
    months = [(r.created_year, r.created_month) for r in target.select(*PARTITION_COLUMNS).distinct().collect()]
    if not months:
        return
    region = table.where(month_predicate(months))
    content = (region.join(winners.select(KEY), KEY, "left_anti").select(*cols, *PARTITION_COLUMNS)
               .unionByName(target).checkpoint(eager=True))
    write_partitioned_months(content, path)
