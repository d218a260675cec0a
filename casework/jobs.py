"""Folder-level jobs: each takes a Spark session and a folder of Parquet tables.

A table folder holds ``raw_requests``, ``feed_pages`` and the curated
``case_details``, ``case_location`` and ``case_complaint`` tables, each stored
as ``<name>.parquet``. Every job reads only the columns it needs (Parquet
column pruning and filter pushdown come from Catalyst) and returns a lazy
DataFrame; jobs that write data put it in a fresh folder under the shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework import sinks
from casework.operators import (analyses, cleaning, excess, forecast, history, incidents, locate, model, periods, places,
                                quality, reports, resolution, sketches, survival, trends, versions)
from casework.plans import daily, merge, publish, suite
from casework.plans.curate import curate_and_load, split_tables
from casework.schema import (
    CASE_DETAILS_COLUMNS,
    CLEAN_SCHEMA,
    COMPLAINT_COLUMNS,
    KEY,
    LOCATION_COLUMNS,
    RAW_FIELDS,
    RAW_SCHEMA,
    RECORD_SCHEMA,
)
from casework.session import checkpoint_root, fresh_folder, read_raw, read_table
from casework.sources import bootstrap, feed
from casework.sources import raw as raw_source

def _cd(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_details")


def _loc(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_location")


def _cmp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_complaint")


def _curated(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"case_details": _cd(spark, root), "case_location": _loc(spark, root),
            "case_complaint": _cmp(spark, root)}


# ---- analyses over the curated tables -------------------------------------------------

def complaints_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Requests per borough (count of non-NULL borough), largest first."""
    return analyses.complaints_by_borough(_loc(spark, root))


def borough_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Requests per borough with the sorted set of ZIP codes seen there."""
    return analyses.borough_zip_codes(_loc(spark, root))


def top_complaint_types(spark: SparkSession, root: str) -> DataFrame:
    """The seven most frequent complaint types."""
    return analyses.top_complaint_types(_cmp(spark, root))


def complaint_types_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Request counts per borough, ZIP code and complaint type."""
    return analyses.complaint_types_by_zip(_cmp(spark, root), _loc(spark, root))


def top_type_per_borough(spark: SparkSession, root: str) -> DataFrame:
    """The most common complaint type of each borough, keeping ties."""
    return analyses.top_type_per_borough(_loc(spark, root), _cmp(spark, root))


def yearly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests per creation year, latest first."""
    return analyses.yearly_volume(_cd(spark, root))


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Requests per wall-clock hour of creation."""
    return analyses.hourly_volume(_cd(spark, root))


def peak_month_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint type's busiest creation month; the ten largest peaks."""
    return analyses.peak_month_per_type(_cd(spark, root), _cmp(spark, root))


def hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Request counts per complaint type, descriptor, borough and ZIP code."""
    return analyses.hotspots(_cmp(spark, root), _loc(spark, root))


def agency_workload(spark: SparkSession, root: str) -> DataFrame:
    """Requests per agency code and name."""
    return analyses.agency_workload(_cmp(spark, root))


def agency_complaint_types(spark: SparkSession, root: str) -> DataFrame:
    """Per agency name, the complaint types it handles and its request count."""
    return analyses.agency_complaint_types(_cmp(spark, root))


def agency_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    """The ten agencies closing requests fastest on average, with the types they closed."""
    return analyses.agency_resolution_time(_cd(spark, root), _cmp(spark, root))


def clearance_rate(spark: SparkSession, root: str) -> DataFrame:
    """Each (status, complaint type) pair's rounded share of all requests."""
    return analyses.clearance_rate(_cd(spark, root), _cmp(spark, root))


def status_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status."""
    return analyses.status_frequency(_cd(spark, root))


def unresolved_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Share of each borough's requests in a status other than Closed, Open or Started."""
    return analyses.unresolved_by_borough(_loc(spark, root), _cd(spark, root))


def closures_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Closed requests per calendar month of closing, years pooled."""
    return analyses.closures_by_month(_cd(spark, root))


def closures_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Closed requests per calendar year of closing."""
    return analyses.closures_by_year(_cd(spark, root))


def open_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests still Open per complaint type and agency."""
    return analyses.open_rate_by_type(_cmp(spark, root), _cd(spark, root))


def resolution_time_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole hours to close per borough, ZIP code and creation month."""
    return analyses.resolution_time_by_area(_loc(spark, root), _cd(spark, root))


def vehicle_cases(spark: SparkSession, root: str) -> DataFrame:
    """Requests per named vehicle type."""
    return analyses.vehicle_cases(_cmp(spark, root))


# ---- quality checks ------------------------------------------------------------------

def row_count_parity(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three curated tables and whether they agree."""
    return quality.row_count_parity(_curated(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every column of the three curated tables."""
    return quality.null_profile(_curated(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Request keys found on more than one raw row."""
    return quality.duplicate_keys(read_raw(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest parseable creation time of keyed raw rows."""
    return quality.date_range(read_raw(spark, root))


def value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned values of the categorical columns."""
    return quality.value_domains(read_raw(spark, root))


def outside_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Keyed raw rows with a coordinate outside the city's bounding box."""
    return quality.count_outside_bounds(read_raw(spark, root))


def invalid_zips(spark: SparkSession, root: str) -> DataFrame:
    """Keyed raw rows whose ZIP code is present but not a valid city ZIP."""
    return quality.count_invalid_zips(read_raw(spark, root))


def invalid_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Keyed raw rows whose agency code is not on the allowed list."""
    return quality.count_invalid_agencies(read_raw(spark, root))


def parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Present values that fail to convert, per converted column."""
    return quality.parse_failures(read_raw(spark, root))


def curated_key_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Requests missing from some of the three curated tables."""
    return quality.curated_key_consistency(_cd(spark, root), _loc(spark, root), _cmp(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All raw-row checks in one pass, as (check, n) rows; kept under the date of the run."""
    path = f"{fresh_folder(spark, 'quality')}/run_date={dt.date.today().isoformat()}"
    quality.quality_report(read_raw(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month, rows landing more than 30 days after their update."""
    return quality.late_landing_report(read_raw(spark, root))


# ---- cleaning and curation -----------------------------------------------------------

def drop_nested(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows without the nested location record."""
    return cleaning.drop_nested(read_raw(spark, root))


def require_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that carry a request key."""
    return cleaning.require_key(read_raw(spark, root))


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with the four date texts parsed to timestamps."""
    return cleaning.parse_timestamps(read_raw(spark, root))


def cast_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with latitude and longitude parsed to numbers."""
    return cleaning.cast_coordinates(read_raw(spark, root))


def fold_case(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with location_type lower-cased."""
    return cleaning.fold_case(read_raw(spark, root))


def fill_borough(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a missing borough marked Unspecified."""
    return cleaning.fill_borough(read_raw(spark, root))


def fill_missing_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with NULL replaced by 'N/A' in the seventeen fill columns."""
    return cleaning.fill_missing_text(read_raw(spark, root))


def drop_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned keyed raw rows with whole-row copies removed."""
    return versions.drop_exact_duplicates(read_raw(spark, root))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each request, as sent."""
    return versions.latest_per_key(read_raw(spark, root))


def case_details_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated lifecycle table built from raw rows."""
    return versions.curate(read_raw(spark, root), CASE_DETAILS_COLUMNS)


def location_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated place table built from raw rows."""
    return versions.curate(read_raw(spark, root), LOCATION_COLUMNS)


def complaint_table(spark: SparkSession, root: str) -> DataFrame:
    """The curated classification table built from raw rows."""
    return versions.curate(read_raw(spark, root), COMPLAINT_COLUMNS)


# ---- time series, agencies and places ------------------------------------------------

def monthly_volume_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly request counts per complaint type."""
    return trends.monthly_volume_by_type(_cd(spark, root), _cmp(spark, root))


def volume_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose volume is far above the trailing four weeks."""
    return trends.volume_anomaly_days(_cd(spark, root))


def year_over_year_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Annual requests per complaint type with growth over the previous year."""
    return trends.year_over_year_by_type(_cd(spark, root), _cmp(spark, root))


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Requests by weekday and hour of creation."""
    return trends.weekday_hour_profile(_cd(spark, root))


def channel_mix_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests per intake channel and creation year."""
    return trends.channel_mix_by_year(_cd(spark, root))


def open_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Requests open at each month end, per agency."""
    return trends.open_backlog_by_month(_cd(spark, root), _cmp(spark, root))


def agency_monthly_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Closed requests and mean hours to close per agency and creation month."""
    return resolution.agency_monthly_resolution(_cd(spark, root), _cmp(spark, root))


def sla_breach_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests with a due date not closed by it, per agency."""
    return resolution.sla_breach_by_agency(_cd(spark, root), _cmp(spark, root))


def resolution_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of hours to close per agency."""
    checkpoint_root(spark)
    return resolution.resolution_time_percentiles(_cd(spark, root), _cmp(spark, root))


def approx_resolution_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per agency."""
    return resolution.approx_resolution_quantiles(_cd(spark, root), _cmp(spark, root))


def geo_grid_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Request counts on a grid of about one kilometre."""
    return places.geo_grid_hotspots(_loc(spark, root))


def approx_distinct_zips(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct ZIP codes per borough."""
    return places.approx_distinct_zips(_loc(spark, root))


def repeat_address_requests(spark: SparkSession, root: str) -> DataFrame:
    """Addresses with five or more requests of the same type."""
    return places.repeat_address_requests(_loc(spark, root), _cmp(spark, root), _cd(spark, root))


def near_duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of requests of the same type and address within an hour."""
    return places.near_duplicate_requests(_loc(spark, root), _cmp(spark, root), _cd(spark, root))


def hotspot_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Eight geographic clusters of request locations."""
    checkpoint_root(spark)
    return places.hotspot_kmeans(_loc(spark, root))


# ---- request histories ---------------------------------------------------------------

def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How requests move between statuses across their versions."""
    return history.status_transitions(read_raw(spark, root))


def reopened_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests closed in one version and not closed in a later one."""
    return history.reopened_requests(read_raw(spark, root))


def late_cutoff_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts accepting rows that landed within 48 hours of the hour's end."""
    return history.late_cutoff_hourly_counts(read_raw(spark, root))


# ---- feed pages ----------------------------------------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_pages")


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every successful feed page."""
    return feed.decode_records(_pages(spark, root))


def paged_scan(spark: SparkSession, root: str) -> DataFrame:
    """The records a fetch run's page walk keeps."""
    return feed.paged_scan(_pages(spark, root))


def date_range_scan(spark: SparkSession, root: str,
                    start: str = "2024-01-01T00:00:00.000", end: str = "2025-01-01T00:00:00.000") -> DataFrame:
    """The page walk's records created in a date range."""
    return feed.date_range_scan(_pages(spark, root), start, end)


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run and window: fetches, failures, records kept, cap reached."""
    return feed.window_audit(_pages(spark, root))


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Field names the feed's records carry, against the declared schema."""
    return feed.feed_schema_drift(_pages(spark, root))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw rows plus newly decoded feed records."""
    return feed.union_batches(read_raw(spark, root), _pages(spark, root))


# ---- sinks and write-side plans ------------------------------------------------------
# These jobs write into a fresh folder under the shared checkpoint folder and
# return what they wrote, read back.

def read_raw_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Raw rows created in one year."""
    return raw_source.read_raw_year(read_raw(spark, root), year)


def write_snapshot(spark: SparkSession, root: str, n_files: int = 32) -> DataFrame:
    """Replace a raw snapshot folder by ``n_files`` even files; returns it read back."""
    out = fresh_folder(spark, "snapshot")
    sinks.write_snapshot(read_raw(spark, root), out, n_files)
    return spark.read.schema(RAW_SCHEMA).parquet(out)


LANDED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField("created_year", T.IntegerType()), T.StructField("created_month", T.IntegerType())])


def append_raw(spark: SparkSession, root: str) -> DataFrame:
    """Append raw rows to a landing folder partitioned by creation month; returns it read back."""
    out = fresh_folder(spark, "landing")
    sinks.append_raw(read_raw(spark, root), out)
    return spark.read.schema(LANDED_SCHEMA).parquet(out)


def write_curated(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated tables partitioned by creation month; returns case_details read back."""
    out = fresh_folder(spark, "curated")
    paths = sinks.write_curated(_cd(spark, root), _loc(spark, root), _cmp(spark, root), out)
    schema = T.StructType(_cd(spark, root).schema.fields + LANDED_SCHEMA.fields[-2:])
    return spark.read.schema(schema).parquet(paths["case_details"])


def _fresh_database(spark: SparkSession) -> str:
    """A new catalog database whose tables live in a fresh folder under the checkpoint folder."""
    database = f"casework_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{fresh_folder(spark, 'catalog')}'")
    return database


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the curated tables into catalog tables; returns case_details read back."""
    database = _fresh_database(spark)
    for name, df in _curated(spark, root).items():
        sinks.append_table(df, f"{database}.{name}")
    return spark.table(f"{database}.case_details")


def compact_files(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """Rewrite raw rows into eight even files; returns them read back."""
    out = fresh_folder(spark, "compact")
    sinks.compact_files(read_raw(spark, root), out, n_files)
    return spark.read.schema(RAW_SCHEMA).parquet(out)


def bootstrap_fetch(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """First load: the first records in key order, written as a raw snapshot."""
    checkpoint_root(spark)
    out = fresh_folder(spark, "bootstrap")
    pages = _pages(spark, root)
    sinks.write_snapshot(feed.bootstrap_records(pages, n), f"{out}/records")
    feed.fetch_counts(pages).write.parquet(f"{out}/counts")
    return spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/records")


def live_bootstrap(spark: SparkSession, **feed_options) -> DataFrame:
    """First load of the whole live feed: lands its pages and their counts; returns the records."""
    out = fresh_folder(spark, "live-bootstrap")
    pages = bootstrap.land_whole_feed(spark, f"{out}/pages", **feed_options)
    feed.fetch_counts(pages, feed_options.get("page_size", bootstrap.PAGE_SIZE)).write.parquet(f"{out}/counts")
    return feed.decode_records(pages).select(*RECORD_SCHEMA.fieldNames())


def fetch_year_pages(spark: SparkSession, root: str) -> DataFrame:
    """Yearly fetch: land the walked records by creation month."""
    out = fresh_folder(spark, "landing")
    pages = _pages(spark, root)
    feed.warn_capped_windows(feed.window_audit(pages))
    records = feed.walk_records(pages, extra=("run_id", "window_start", "fetched_at")).drop("location")
    sinks.append_raw(records, out)
    landed = spark.read.schema(records.schema).parquet(out)
    return landed.select("run_id", "window_start", *RAW_FIELDS)


def curate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Full curation run: report, newest versions, split and write; returns the wide table."""
    out = fresh_folder(spark, "curation")
    run = curate_and_load(spark, read_raw(spark, root), out, catalog_database=_fresh_database(spark))
    return spark.read.schema(CLEAN_SCHEMA).parquet(run.wide)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Set invalid raw rows aside with their reasons and curate the rest."""
    out = fresh_folder(spark, "quarantine")
    bad, good = quality.split_quarantine(read_raw(spark, root))
    sinks.write_snapshot(bad, f"{out}/quarantined")
    curate_and_load(spark, good, f"{out}/curated")
    return spark.read.parquet(f"{out}/quarantined").select(KEY, "fetched_at", "reasons")


def upsert_curated(spark: SparkSession, root: str) -> DataFrame:
    """Merge raw rows into the curated snapshot by key; returns merged case_details."""
    out = fresh_folder(spark, "merge")
    result = merge.merge_into_snapshot(_curated(spark, root), read_raw(spark, root))
    for name, df in result.tables.items():
        sinks.write_snapshot(df, f"{out}/{name}")
    result.counts().write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/case_details")


def analysis_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the twenty analyses and store each result; returns a summary."""
    out = fresh_folder(spark, "analyses")
    return suite.run_suite(spark, _cd(spark, root), _loc(spark, root), _cmp(spark, root), out)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land feed pages, then curate and write the tables; returns a run summary."""
    raw_folder = fresh_folder(spark, "raw")
    sinks.append_raw(read_raw(spark, root), raw_folder)
    run = daily.daily_refresh(spark, _pages(spark, root), raw_folder, fresh_folder(spark, "curation"),
                              catalog_database=_fresh_database(spark))
    return daily.run_summary(spark, run)


def closure_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of closing within 72 hours for requests created from 2025."""
    return model.closure_time_model(_cd(spark, root), _cmp(spark, root), _loc(spark, root))


# ---- further analyses ----------------------------------------------------------------

def reopen_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of closed requests per complaint type that were later reopened."""
    return history.reopen_rate_by_type(read_raw(spark, root))


def first_response_hours_by_agency(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours from creation to the first status other than Open, per agency."""
    return history.first_response_hours_by_agency(read_raw(spark, root))


def seasonal_share_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint type's share of the requests of a calendar month, years pooled."""
    return trends.seasonal_share_by_type(_cd(spark, root), _cmp(spark, root))


# ---- service reports -----------------------------------------------------------------

def borough_response_gap(spark: SparkSession, root: str) -> DataFrame:
    """Hours to close per borough and type against the whole city, to show areas served slower."""
    return reports.borough_response_gap(_cd(spark, root), _loc(spark, root), _cmp(spark, root))


def channel_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median hours to close per intake channel and agency."""
    return reports.channel_resolution_time(_cd(spark, root), _cmp(spark, root))


def duplicate_report_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each type's requests that were reported again within an hour."""
    return reports.duplicate_report_share(_cd(spark, root), _loc(spark, root), _cmp(spark, root))


def dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write all subtotals as a table for dashboards; returns it read back."""
    table = reports.subtotals(_cd(spark, root), _loc(spark, root), _cmp(spark, root))
    path = f"{fresh_folder(spark, 'dashboard')}/subtotals"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def request_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every state of every request with the time it held; returns the table read back."""
    table = periods.request_history(read_raw(spark, root))
    path = f"{fresh_folder(spark, 'history')}/states"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def locate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Missing boroughs and ZIP codes, taken from the nearest located request."""
    return locate.locate_requests(_loc(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly requests per complaint type for the first half of 2025."""
    return forecast.demand_forecast(_cd(spark, root), _cmp(spark, root))


def closing_time_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests still open after any number of hours, per agency; the medians are stored beside it."""
    out = fresh_folder(spark, "closing-times")
    survival.closing_time_survival(_cd(spark, root), _cmp(spark, root)).write.parquet(f"{out}/survival")
    curve = spark.read.parquet(f"{out}/survival")
    survival.median_closing_time(curve).write.parquet(f"{out}/medians")
    return curve


def significant_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Places where a complaint type is more frequent than chance explains."""
    return excess.significant_hotspots(_loc(spark, root), _cmp(spark, root))


def incident_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Requests of one type that lie close together in space and time, grouped into incidents."""
    return incidents.incident_clusters(_cd(spark, root), _loc(spark, root), _cmp(spark, root))


def period_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store daily summaries per agency, then answer every month, quarter and year from them."""
    path = f"{fresh_folder(spark, 'sketches')}/days"
    sketches.store_summaries(sketches.daily_summaries(_cd(spark, root), _loc(spark, root), _cmp(spark, root)), path)
    return sketches.period_sketches(sketches.read_summaries(spark, path))


def atomic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the curated snapshot, then newly curated raw rows; returns the requests of both versions."""
    store = publish.VersionStore(spark, f"{fresh_folder(spark, 'published')}/tables")
    store.publish(_curated(spark, root), "snapshot")
    run = curate_and_load(spark, read_raw(spark, root), fresh_folder(spark, "curation"))
    store.publish(split_tables(spark.read.schema(CLEAN_SCHEMA).parquet(run.wide)), "curation")
    current = store.current()
    versions_read = []
    for version in range(1, current + 1):
        tables = store.read(version)
        versions_read.append(
            tables["case_details"].select(KEY, "status", "closed_date")
            .join(tables["case_location"].select(KEY, "borough").hint("merge"), KEY)
            .join(tables["case_complaint"].select(KEY, "agency").hint("merge"), KEY)
            .select(F.lit(version).cast("long").alias("version"), KEY, F.lit(version == current).alias("is_current"),
                    "status", "closed_date", "borough", "agency"))
    return reduce(DataFrame.unionByName, versions_read)
