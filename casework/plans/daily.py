"""The scheduled daily run: land the year's feed pages, then curate and load the three tables.

Each step is retried a bounded number of times with a pause, as a scheduler
would. A repeated landing may store rows twice, but curation keeps one row per
request, and it replaces the tables it loads, so a repeated step or day leaves
the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import sinks
from casework.plans.curate import CurationRun, curate_and_load
from casework.schema import RAW_SCHEMA
from casework.sources import feed
from casework.sources.http import land_feed_pages

log = logging.getLogger(__name__)
T = TypeVar("T")


def with_retries(step: Callable[[], T], name: str, attempts: int = 3, pause_seconds: float = 5.0) -> T:
    """Run ``step``; on failure wait and try again, at most ``attempts`` times in total."""
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("step %s failed (attempt %d of %d); retrying", name, attempt, attempts, exc_info=True)
            time.sleep(pause_seconds)
    raise AssertionError("unreachable")


def land_pages(pages: DataFrame, raw_folder: str) -> DataFrame:
    """Walk the pages, warn about capped windows and append the kept records to the raw folder.

    Landed rows carry the page's fetch time as ``fetched_at``; the nested
    location record is kept so the raw folder holds every feed field.
    """
    feed.warn_capped_windows(feed.window_audit(pages))
    records = feed.walk_records(pages, extra=("fetched_at",))
    landed = records.select(*[c for c in RAW_SCHEMA.fieldNames()])
    sinks.append_raw(landed, raw_folder)
    return landed


def daily_refresh(spark: SparkSession, pages: DataFrame, raw_folder: str, curated_root: str,
                  run_date: dt.date | None = None, catalog_database: str | None = None,
                  attempts: int = 3, pause_seconds: float = 5.0) -> CurationRun:
    """Land ``pages`` into ``raw_folder``, then curate all landed raw rows into ``curated_root``."""
    with_retries(lambda: land_pages(pages, raw_folder), "land", attempts, pause_seconds)
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_folder)
    return with_retries(
        lambda: curate_and_load(spark, raw, curated_root, run_date=run_date, catalog_database=catalog_database,
                                replace_catalog=True),
        "curate", attempts, pause_seconds)


def fetch_and_refresh(spark: SparkSession, year: int, pages_folder: str, raw_folder: str, curated_root: str,
                      run_date: dt.date | None = None, catalog_database: str | None = None,
                      attempts: int = 3, pause_seconds: float = 5.0, **feed_options) -> CurationRun:
    """The whole daily run: fetch the year's pages from the feed, land them once, then land and curate.

    ``feed_options`` go to the feed reader (endpoint, token_env, page_size,
    row_cap, delay_seconds, max_attempts, ...). The pages are written before
    anything reads them twice, because offsets into a changing feed are not
    a snapshot. Each day appends a new fetch run to ``pages_folder``.
    """
    run_id = int((run_date or dt.date.today()).strftime("%Y%m%d"))
    pages = with_retries(
        lambda: land_feed_pages(spark, year, pages_folder, run_id=run_id, **feed_options),
        "fetch", attempts, pause_seconds)
    todays = pages.where(F.col("run_id") == run_id)
    return daily_refresh(spark, todays, raw_folder, curated_root, run_date=run_date,
                         catalog_database=catalog_database, attempts=attempts, pause_seconds=pause_seconds)


def run_summary(spark: SparkSession, run: CurationRun) -> DataFrame:
    """(output, n_rows) for the curated outputs of a run, from the row count recorded by the run.

    The three slices and the catalog tables hold exactly the wide table's rows.
    """
    n = run.rows_written["wide"]
    outputs = ["wide", *run.tables] + [f"{t.split('.')[-1]} (catalog)" for t in run.catalog_tables]
    return spark.createDataFrame([(name, n) for name in outputs], "output string, n_rows bigint")
