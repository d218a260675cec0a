"""Hand-written raw rows with worked-out results: NULLs, ties, edges and negative durations.

All rows are invented for the test. Short times stand for full feed text with
milliseconds; ``agency_name`` equals ``agency``; the update time equals the
close time; other columns are NULL.
"""

from __future__ import annotations

import pytest

from casework.operators import analyses, cleaning, quality, versions
from casework.plans.curate import split_tables
from casework.schema import RAW_FIELDS, RAW_SCHEMA

COLUMNS = ["unique_key", "created_date", "closed_date", "status", "agency", "complaint_type", "borough",
           "incident_zip", "latitude", "longitude", "location_type", "vehicle_type"]
ROWS = [
    ("1", "2024-01-01T23:50", "2024-01-02T00:10", "Closed", "NYPD", "Noise", "BRONX", "10451", "40.8", "-73.9", "Street", None),
    ("1", "2024-01-01T23:50", "2024-01-02T00:10", "Closed", "NYPD", "Noise", "BRONX", "10451", "40.8", "-73.9", "Street", None),
    ("2", "2024-01-31T23:59:59.999", None, "Open", "HPD", "Heat", "BRONX", "10001", "40.4774", "-74.2591", "N/A", None),
    ("2", "2024-01-31T23:59:59.999", "2024-02-03T12:00", "Closed", "HPD", "Heat", "BRONX", "10001", "40.4774", "-74.2591", "N/A", None),
    (None, "2024-02-01T10:00", None, "Open", "DOT", "Noise", "QUEENS", "11368", "40.7", "-73.8", "Street", None),
    ("3", "2024-02-29T10:00", "2024-02-29T08:30", "Closed", "NYPD", "Parking", "QUEENS", "11699", "40.9176", "-73.7002", "STREET", "Car"),
    ("4", "not-a-date", "2024-03-05T09:00", "Closed", "XYZ", "Parking", "QUEENS", "11700", "bad", "-73.8", None, "N/A"),
    ("5", "2024-03-10T02:30", "2024-03-10T04:30", "Pending", "NYPD", "Noise", "QUEENS", "ABCDE", None, "-75.0", "Park", None),
    ("6", "2023-12-31T10:00", None, "Open", "HPD", "Heat", None, None, None, None, None, None),
    ("7", "2023-01-15T10:00", None, None, None, None, "BROOKLYN", "00083", "0", "0", None, None),
    ("8", "2023-01-20T09:00", "2023-01-21T10:00", "Closed", "NYPD", "Parking", "BROOKLYN", "11222", "40.7", "-73.95", "Street", "Van"),
]


def _full(text):
    if text is None or "T" not in text:
        return text
    date, clock = text.split("T")
    parts = clock.split(":")
    if len(parts) == 2:
        clock = f"{clock}:00.000"
    return f"{date}T{clock}"


@pytest.fixture(scope="module")
def raw(spark):
    out = []
    for values in ROWS:
        rec = dict(zip(COLUMNS, values))
        rec["created_date"] = _full(rec["created_date"])
        rec["closed_date"] = _full(rec["closed_date"])
        rec["agency_name"] = rec["agency"]
        rec["resolution_action_updated_date"] = rec["closed_date"]
        out.append(tuple(rec.get(c) for c in RAW_FIELDS) + (None, None))
    return spark.createDataFrame(out, RAW_SCHEMA)


@pytest.fixture(scope="module")
def tables(raw):
    return split_tables(versions.curate(raw).cache())


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_row_counts_through_cleaning(raw):
    assert cleaning.require_key(raw).count() == 10
    assert versions.drop_exact_duplicates(raw).count() == 9
    assert versions.curate(raw).count() == 8


def test_later_version_wins(raw):
    latest = {r.unique_key: r for r in versions.latest_per_key(raw).collect()}
    assert latest["2"].status == "Closed" and latest["2"].closed_date == "2024-02-03T12:00:00.000"


def test_checks(raw):
    assert rows(quality.duplicate_keys(raw), "unique_key", "n_rows") == [("1", 2), ("2", 2)]
    domain = {r.value for r in quality.value_domains(raw).where("column_name = 'location_type'").collect()}
    assert domain == {"street", "park", "n/a", "N/A"}
    assert quality.count_outside_bounds(raw).first().n_invalid == 2
    assert quality.count_invalid_zips(raw).first().n_invalid == 3
    assert quality.count_invalid_agencies(raw).first().n_invalid == 1
    failed = {r.column_name: r.n_failed for r in quality.parse_failures(raw).collect()}
    assert failed["created_date"] == 1 and failed["latitude"] == 1 and failed["longitude"] == 0


def test_borough_and_type_counts(tables):
    loc, cmp = tables["case_location"], tables["case_complaint"]
    assert rows(analyses.complaints_by_borough(loc), "borough", "count_complaints") == sorted(
        [("QUEENS", 3), ("BRONX", 2), ("BROOKLYN", 2), ("Unspecified", 1)], key=repr)
    top = [(r.complaint_type, r.complaint_count) for r in analyses.top_complaint_types(cmp).collect()]
    assert top == [("Parking", 3), ("Heat", 2), ("Noise", 2), (None, 0)]
    assert rows(analyses.top_type_per_borough(loc, cmp), "borough", "complaint_type") == sorted(
        [("BRONX", "Heat"), ("BRONX", "Noise"), ("BROOKLYN", "Parking"), ("QUEENS", "Parking"),
         ("Unspecified", "Heat")], key=repr)


def test_time_analyses(tables):
    cd, cmp = tables["case_details"], tables["case_complaint"]
    assert rows(analyses.yearly_volume(cd), "year", "total_complaints") == sorted(
        [(2024, 4), (2023, 3), (None, 1)], key=repr)
    assert rows(analyses.hourly_volume(cd), "hour_of_day", "total_complaints") == sorted(
        [(10, 3), (23, 2), (None, 1), (2, 1), (9, 1)], key=repr)
    assert rows(analyses.peak_month_per_type(cd, cmp), "complaint_type", "month_yr", "yr", "cnt") == sorted(
        [("Heat", 12, 2023, 1), ("Noise", 1, 2024, 1), ("Parking", None, None, 1), (None, 1, 2023, 0)], key=repr)
    assert rows(analyses.closures_by_month(cd), "month", "resolved_cases") == [(1, 2), (2, 2), (3, 1)]
    assert rows(analyses.closures_by_year(cd), "yr", "resolved_cases") == [(2023, 1), (2024, 4)]


def test_agency_speed_and_rates(tables):
    cd, cmp, loc = tables["case_details"], tables["case_complaint"], tables["case_location"]
    speed = {r.agency_name: (r.avg_days_to_resolve, r.avg_hours_to_resolve)
             for r in analyses.agency_resolution_time(cd, cmp).collect()}
    assert speed["XYZ"] == (None, None)
    assert speed["NYPD"][0] == pytest.approx(1 / 3) and speed["NYPD"][1] == pytest.approx(8)
    assert speed["HPD"] == (2, 60)
    rates = {(r.status, r.complaint_type): r.clearance_rate for r in analyses.clearance_rate(cd, cmp).collect()}
    assert rates[("Closed", "Parking")] == 42.86
    assert [k for k, v in rates.items() if v == 14.29] and len([v for v in rates.values() if v == 14.29]) == 4
    assert rates[(None, None)] == 0
    assert rows(analyses.status_frequency(cd), "status", "complaint_count") == sorted(
        [("Closed", 5), ("Open", 1), ("Pending", 1), (None, 0)], key=repr)
    unresolved = {r.borough: r.unresolved_complaints_perct for r in analyses.unresolved_by_borough(loc, cd).collect()}
    assert unresolved["QUEENS"] == pytest.approx(100 / 3)
    assert [unresolved[b] for b in ("BRONX", "BROOKLYN", "Unspecified")] == [0, 0, 0]
    open_rate = {(r.complaint_type, r.agency): r.unresolved_rate for r in analyses.open_rate_by_type(cmp, cd).collect()}
    assert open_rate[("Heat", "HPD")] == 50 and sum(open_rate.values()) == 50 and len(open_rate) == 5


def test_resolution_hours_and_vehicles(tables):
    cd, cmp, loc = tables["case_details"], tables["case_complaint"], tables["case_location"]
    hours = sorted((r.avg_resolution_time_hours for r in analyses.resolution_time_by_area(loc, cd).collect()),
                   key=lambda v: (v is None, v))
    assert hours == [-1, 0, 2, 25, 60, None]
    assert rows(analyses.vehicle_cases(cmp), "vehicle_type", "vehicle_count") == [("Car", 1), ("Van", 1)]
