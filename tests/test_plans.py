"""Physical plans: built-in expressions only, pruning at the scan, bucketed joins without a shuffle."""

from __future__ import annotations

import uuid

import pytest

from casework import jobs, sinks
from casework.operators import analyses
from casework.session import fresh_folder, read_raw, read_table
from casework.sources import raw as raw_source
from tests.conftest import table_folder

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]
# Jobs whose plans are built lazily (no writes or model fitting while building).
LAZY_JOBS = [
    "complaints_by_borough", "borough_zip_codes", "top_complaint_types", "complaint_types_by_zip",
    "top_type_per_borough", "yearly_volume", "hourly_volume", "peak_month_per_type", "hotspots",
    "agency_workload", "agency_complaint_types", "agency_resolution_time", "clearance_rate",
    "status_frequency", "unresolved_by_borough", "closures_by_month", "closures_by_year",
    "open_rate_by_type", "resolution_time_by_area", "vehicle_cases", "row_count_parity", "null_profile",
    "duplicate_keys", "date_range", "value_domains", "outside_bounds", "invalid_zips", "invalid_agencies",
    "parse_failures", "curated_key_consistency", "quality_report", "late_landing_report", "drop_nested",
    "require_key", "parse_timestamps", "cast_coordinates", "fold_case", "fill_borough", "fill_missing_text",
    "drop_exact_duplicates", "latest_per_key", "case_details_table", "location_table", "complaint_table",
    "monthly_volume_by_type", "volume_anomaly_days", "year_over_year_by_type", "weekday_hour_profile",
    "channel_mix_by_year", "open_backlog_by_month", "agency_monthly_resolution", "sla_breach_by_agency",
    "resolution_time_percentiles", "approx_resolution_quantiles", "geo_grid_hotspots", "approx_distinct_zips",
    "repeat_address_requests", "near_duplicate_requests", "status_transitions", "reopened_requests",
    "late_cutoff_hourly_counts", "decode_records", "paged_scan", "date_range_scan", "page_fetch_audit",
    "feed_schema_drift", "union_batches", "read_raw_year",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_cartesian_operators(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, table_folder("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_raw_reads_push_the_key_filter_and_prune_columns(spark):
    plan = plan_text(jobs.duplicate_keys(spark, table_folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(unique_key)]" in plan
    assert "ReadSchema: struct<unique_key:string>" in plan


def test_year_read_prunes_landing_partitions(spark):
    landing = fresh_folder(spark, "t-plan-landing")
    sinks.append_raw(read_raw(spark, table_folder("sf0.001")), landing)
    year = raw_source.read_raw_year(spark.read.parquet(landing), 2024)
    plan = plan_text(year)
    assert "PartitionFilters: [isnotnull(created_year" in plan and "(created_year" in plan and "= 2024)" in plan


def test_bucketed_tables_join_without_exchange(spark):
    root = table_folder("sf0.01")
    database = f"plans_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 't-plan-catalog')}'")
    for name in ("case_details", "case_complaint"):
        sinks.append_table(read_table(spark, root, name), f"{database}.{name}", buckets=8)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = analyses.open_rate_by_type(spark.table(f"{database}.case_complaint"),
                                            spark.table(f"{database}.case_details"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "hashpartitioning(unique_key" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_curation_loads_bucketed_catalog_tables_for_shuffle_free_analyses(spark):
    from casework.plans.curate import curate_and_load, tables_from_catalog

    database = f"loads_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 't-plan-load')}'")
    curate_and_load(spark, read_raw(spark, table_folder("sf0.001")), fresh_folder(spark, "t-plan-curation"),
                    catalog_database=database, buckets=4)
    tables = tables_from_catalog(spark, database)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(analyses.hotspots(tables["case_complaint"], tables["case_location"]))
        assert "SortMergeJoin" in plan and "hashpartitioning(unique_key" not in plan
        plan = plan_text(jobs.open_rate_by_type(spark, f"catalog:{database}"))
        assert "SortMergeJoin" in plan and "hashpartitioning(unique_key" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", ["atomic_publish", "closure_time_model", "hotspots", "borough_response_gap", "reopened_requests",
                                  "sla_breach_by_agency"])
def test_no_table_of_requests_is_broadcast(spark, name):
    assert "BroadcastHashJoin [unique_key" not in plan_text(getattr(jobs, name)(spark, table_folder("sf0.001")))
