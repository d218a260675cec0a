"""Curation run: clean landed raw rows, check them, keep the newest version, split and load.

One run reads raw once and writes:

* ``wide``: the curated wide table (one row per key) plus per-key check
  counts. The newest-version choice and the checks share one grouped
  aggregate on the key: raw is scanned and shuffled once. The table is
  written once and read back, so the splits and the report share one
  computed result and lineage is cut.
* ``quality/run_date=<date>``: the check report over cleaned, not yet
  deduplicated keyed rows, summed from the per-key counts. The report never
  blocks the load.
* ``case_details``, ``case_location``, ``case_complaint``: the splits,
  partitioned by creation month with only the months present replaced.
* optionally catalog tables, appended or replaced (created, optionally bucketed, when absent).
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import sinks
from casework.operators import quality, versions
from casework.operators.cleaning import clean_rows
from casework.schema import (
    CASE_DETAILS_COLUMNS,
    CLEAN_SCHEMA,
    COMPLAINT_COLUMNS,
    CURATED_TABLES,
    KEY,
    LOCATION_COLUMNS,
    RAW_FIELDS,
)

log = logging.getLogger(__name__)


@dataclass
class CurationRun:
    """Where a curation run put its outputs."""

    root: str
    wide: str
    tables: dict[str, str]
    report: str | None
    catalog_tables: list[str] = field(default_factory=list)
    rows_written: dict[str, int] = field(default_factory=dict)


def split_tables(wide: DataFrame) -> dict[str, DataFrame]:
    """The three curated slices of a wide curated table; they share its key set."""
    return {
        "case_details": wide.select(*CASE_DETAILS_COLUMNS),
        "case_location": wide.select(*LOCATION_COLUMNS),
        "case_complaint": wide.select(*COMPLAINT_COLUMNS),
    }


def write_quality_report(per_key: DataFrame, root: str, run_date: dt.date) -> str:
    """Write the check report for ``run_date`` under ``root/quality`` from per-key check counts."""
    path = f"{root.rstrip('/')}/quality/run_date={run_date.isoformat()}"
    quality.report_from_per_key(per_key).hint("rebalance").write.mode("overwrite").parquet(path)
    return path


def curate_with_checks(raw: DataFrame) -> DataFrame:
    """The curated wide table with per-key check counts, from one grouped aggregate on the key."""
    flags = {f"{quality.CHECK_PREFIX}{n}": c for n, c in quality.check_flags().items()}
    keyed = raw.where(F.col(KEY).isNotNull()).withColumns(flags)
    cleaned = clean_rows(keyed, extra=list(flags))
    has_fetched = "fetched_at" in cleaned.columns
    payload = [*RAW_FIELDS, *(["fetched_at"] if has_fetched else [])]
    latest = versions.pick_latest(cleaned, KEY, versions.version_order_clean(has_fetched), payload=payload,
                                  extra=quality.per_key_check_aggregates())
    return latest.drop("fetched_at")


def curate_and_load(spark: SparkSession, raw: DataFrame, root: str, run_date: dt.date | None = None,
                    catalog_database: str | None = None, buckets: int | None = None,
                    replace_catalog: bool = False) -> CurationRun:
    """Run the whole curation of ``raw`` into ``root`` and return where everything went.

    Catalog tables get the rows appended; with ``replace_catalog`` they hold
    these rows alone, for runs that curate all history or may be repeated.
    """
    run_date = run_date or dt.date.today()
    wide_path = f"{root.rstrip('/')}/wide"
    sinks.write_snapshot(curate_with_checks(raw), wide_path)
    wide = spark.read.schema(CLEAN_SCHEMA).parquet(wide_path)

    tables = split_tables(wide)
    paths = sinks.write_slices(wide, CURATED_TABLES, root)

    loaded = []
    if catalog_database:
        for name, df in tables.items():
            qualified = f"{catalog_database}.{name}"
            sinks.append_table(df, qualified, buckets=buckets, replace=replace_catalog)
            loaded.append(qualified)
    # The report comes after the load, which it must never block or undo.
    report = None
    try:
        report = write_quality_report(spark.read.parquet(wide_path), root, run_date)
    except Exception:
        log.exception("the tables are loaded, but their quality report failed")
    # A Parquet row count is answered from file footers, without reading the data.
    return CurationRun(root=root, wide=wide_path, tables=paths, report=report, catalog_tables=loaded,
                       rows_written={"wide": wide.count()})


def tables_from_catalog(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The three curated tables as loaded into ``database`` (bucketed on the key when created so).

    Analyses over these pair tables without a shuffle when both sides share
    the bucketing on ``unique_key``.
    """
    return {name: spark.table(f"{database}.{name}") for name in CURATED_TABLES}
