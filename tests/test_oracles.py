"""Each job against an independent DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from casework import jobs
from casework.operators import (analyses, cleaning, excess, history, incidents, locate, places, quality, reports, resolution,
                                survival, trends, versions)
from casework import sinks
from casework.plans import merge
from casework.sources import feed
from casework.sources import raw as raw_source
from tests.compare import assert_same
from tests.conftest import table_folder

CASES = {
    "locate_requests": locate.LOCATE_REQUESTS_SQL,
    "incident_clusters": incidents.INCIDENT_CLUSTERS_SQL,
    "closing_time_survival": survival.CLOSING_TIME_SURVIVAL_SQL,
    "significant_hotspots": excess.SIGNIFICANT_HOTSPOTS_SQL,
    "complaints_by_borough": analyses.COMPLAINTS_BY_BOROUGH_SQL,
    "borough_zip_codes": analyses.BOROUGH_ZIP_CODES_SQL,
    "top_complaint_types": analyses.TOP_COMPLAINT_TYPES_SQL,
    "complaint_types_by_zip": analyses.COMPLAINT_TYPES_BY_ZIP_SQL,
    "top_type_per_borough": analyses.TOP_TYPE_PER_BOROUGH_SQL,
    "yearly_volume": analyses.YEARLY_VOLUME_SQL,
    "hourly_volume": analyses.HOURLY_VOLUME_SQL,
    "peak_month_per_type": analyses.PEAK_MONTH_PER_TYPE_SQL,
    "hotspots": analyses.HOTSPOTS_SQL,
    "agency_workload": analyses.AGENCY_WORKLOAD_SQL,
    "agency_complaint_types": analyses.AGENCY_COMPLAINT_TYPES_SQL,
    "agency_resolution_time": analyses.AGENCY_RESOLUTION_TIME_SQL,
    "clearance_rate": analyses.CLEARANCE_RATE_SQL,
    "status_frequency": analyses.STATUS_FREQUENCY_SQL,
    "unresolved_by_borough": analyses.UNRESOLVED_BY_BOROUGH_SQL,
    "closures_by_month": analyses.CLOSURES_BY_MONTH_SQL,
    "closures_by_year": analyses.CLOSURES_BY_YEAR_SQL,
    "open_rate_by_type": analyses.OPEN_RATE_BY_TYPE_SQL,
    "resolution_time_by_area": analyses.RESOLUTION_TIME_BY_AREA_SQL,
    "vehicle_cases": analyses.VEHICLE_CASES_SQL,
    "row_count_parity": quality.ROW_COUNT_PARITY_SQL,
    "null_profile": quality.NULL_PROFILE_SQL,
    "duplicate_keys": quality.DUPLICATE_KEYS_SQL,
    "date_range": quality.DATE_RANGE_SQL,
    "value_domains": quality.VALUE_DOMAINS_SQL,
    "outside_bounds": quality.OUTSIDE_BOUNDS_SQL,
    "invalid_zips": quality.INVALID_ZIPS_SQL,
    "invalid_agencies": quality.INVALID_AGENCIES_SQL,
    "parse_failures": quality.PARSE_FAILURES_SQL,
    "curated_key_consistency": quality.CURATED_KEY_CONSISTENCY_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "late_landing_report": quality.LATE_LANDING_REPORT_SQL,
    "drop_nested": cleaning.DROP_NESTED_SQL,
    "require_key": cleaning.REQUIRE_KEY_SQL,
    "parse_timestamps": cleaning.PARSE_TIMESTAMPS_SQL,
    "cast_coordinates": cleaning.CAST_COORDINATES_SQL,
    "fold_case": cleaning.FOLD_CASE_SQL,
    "fill_borough": cleaning.FILL_BOROUGH_SQL,
    "fill_missing_text": cleaning.FILL_MISSING_TEXT_SQL,
    "drop_exact_duplicates": versions.DROP_EXACT_DUPLICATES_SQL,
    "latest_per_key": versions.LATEST_PER_KEY_SQL,
    "case_details_table": versions.CASE_DETAILS_TABLE_SQL,
    "location_table": versions.LOCATION_TABLE_SQL,
    "complaint_table": versions.COMPLAINT_TABLE_SQL,
    "monthly_volume_by_type": trends.MONTHLY_VOLUME_BY_TYPE_SQL,
    "volume_anomaly_days": trends.VOLUME_ANOMALY_DAYS_SQL,
    "year_over_year_by_type": trends.YEAR_OVER_YEAR_BY_TYPE_SQL,
    "weekday_hour_profile": trends.WEEKDAY_HOUR_PROFILE_SQL,
    "channel_mix_by_year": trends.CHANNEL_MIX_BY_YEAR_SQL,
    "open_backlog_by_month": trends.OPEN_BACKLOG_BY_MONTH_SQL,
    "agency_monthly_resolution": resolution.AGENCY_MONTHLY_RESOLUTION_SQL,
    "sla_breach_by_agency": resolution.SLA_BREACH_BY_AGENCY_SQL,
    "resolution_time_percentiles": resolution.RESOLUTION_TIME_PERCENTILES_SQL,
    "geo_grid_hotspots": places.GEO_GRID_HOTSPOTS_SQL,
    "repeat_address_requests": places.REPEAT_ADDRESS_REQUESTS_SQL,
    "near_duplicate_requests": places.NEAR_DUPLICATE_REQUESTS_SQL,
    "status_transitions": history.STATUS_TRANSITIONS_SQL,
    "reopened_requests": history.REOPENED_REQUESTS_SQL,
    "late_cutoff_hourly_counts": history.LATE_CUTOFF_HOURLY_COUNTS_SQL,
    "decode_records": feed.DECODE_RECORDS_SQL,
    "paged_scan": feed.PAGED_SCAN_SQL,
    "date_range_scan": feed.DATE_RANGE_SCAN_SQL,
    "page_fetch_audit": feed.PAGE_FETCH_AUDIT_SQL,
    "feed_schema_drift": feed.FEED_SCHEMA_DRIFT_SQL,
    "union_batches": feed.UNION_BATCHES_SQL,
    "fetch_year_pages": feed.FETCH_YEAR_PAGES_SQL,
    "bootstrap_fetch": feed.BOOTSTRAP_FETCH_SQL,
    "read_raw_year": raw_source.READ_RAW_YEAR_SQL,
    "write_snapshot": sinks.WRITE_SNAPSHOT_SQL,
    "append_raw": sinks.APPEND_RAW_SQL,
    "write_curated": sinks.WRITE_CURATED_SQL,
    "append_table": sinks.APPEND_TABLE_SQL,
    "compact_files": sinks.COMPACT_FILES_SQL,
    "curate_requests": versions.CURATE_SQL,
    "quarantine_invalid_rows": quality.QUARANTINE_INVALID_ROWS_SQL,
    "upsert_curated": merge.UPSERT_CURATED_SQL,
    "reopen_rate_by_type": history.REOPEN_RATE_BY_TYPE_SQL,
    "first_response_hours_by_agency": history.FIRST_RESPONSE_HOURS_BY_AGENCY_SQL,
    "seasonal_share_by_type": trends.SEASONAL_SHARE_BY_TYPE_SQL,
    "borough_response_gap": reports.BOROUGH_RESPONSE_GAP_SQL,
    "channel_resolution_time": reports.CHANNEL_RESOLUTION_TIME_SQL,
    "duplicate_report_share": reports.DUPLICATE_REPORT_SHARE_SQL,
    "dashboard_extract": reports.DASHBOARD_EXTRACT_SQL,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, duck_for, name, folder):
    root = table_folder(folder)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck_for(root), CASES[name])
