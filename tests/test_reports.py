"""Service reports and request histories on a few hand-worked rows, made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from casework.operators import periods, reports

DAY = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def tables(spark):
    # key, minutes after DAY, hours until closed (None: open), borough, address, type, channel
    rows = [("a", 0, 2, "X", "1 Elm", "Noise", "PHONE"), ("b", 60, 4, "X", "1 Elm", "Noise", "PHONE"),
            ("c", 121, 9, "Y", "1 Elm", "Noise", "ONLINE"), ("d", 0, None, "Y", "N/A", "Noise", "ONLINE"),
            ("e", 0, None, "Y", "N/A", None, None), ("f", 5, 5, None, "2 Elm", "Noise", "PHONE")]
    times = [(k, DAY + dt.timedelta(minutes=m), h is not None and DAY + dt.timedelta(minutes=m + 60 * h + 59) or None,
              "Open" if h is None else "Closed") for k, m, h, *_ in rows]
    cd = spark.createDataFrame([(*t, r[6]) for t, r in zip(times, rows)],
                               "unique_key string, created_date timestamp, closed_date timestamp, status string, "
                               "open_data_channel_type string")
    loc = spark.createDataFrame([(r[0], r[3], r[4], "10001") for r in rows],
                                "unique_key string, borough string, incident_address string, incident_zip string")
    cmp = spark.createDataFrame([(r[0], r[5], "DOT") for r in rows], "unique_key string, complaint_type string, agency string")
    return cd, loc, cmp


def test_gap_to_the_city(tables):
    found = {r.borough: (r.n_closed, r.avg_hours, r.city_avg_hours, r.gap_hours) for r in
             reports.borough_response_gap(*tables).collect()}
    assert found == {"X": (2, 3.0, 5.0, -2.0), "Y": (1, 9.0, 5.0, 4.0), None: (1, 5.0, 5.0, 0.0)}


def test_median_is_a_value_that_occurs(tables):
    found = {r.open_data_channel_type: tuple(r)[2:] for r in reports.channel_resolution_time(tables[0], tables[2]).collect()}
    assert found == {"PHONE": (3, 11 / 3, 4.0), "ONLINE": (1, 9.0, 9.0)}


def test_reports_an_hour_apart_are_duplicates(tables):
    found = {r.complaint_type: tuple(r)[1:] for r in reports.duplicate_report_share(*tables).collect()}
    assert found == {"Noise": (5, 2, 40.0), None: (1, 0, 0.0)}


def test_subtotals_add_up(tables):
    rows = reports.subtotals(*tables).collect()
    total = [r for r in rows if r.all_months and r.all_boroughs and r.all_agencies and r.all_types]
    assert [(r.n_requests, r.n_closed, r.avg_hours_to_resolve) for r in total] == [(6, 4, 5.0)]
    boroughs = [r for r in rows if r.all_months and not r.all_boroughs and r.all_agencies and r.all_types]
    assert {r.borough: r.n_requests for r in boroughs} == {"X": 2, "Y": 3, None: 1}


def test_periods_follow_each_other(spark):
    at = "2024-03-0{}T00:00:00.000".format
    rows = [("a", at(1), None, "Open"), ("a", at(3), at(2), "Closed"), ("a", at(3), None, "Open"), ("a", "soon", None, "New"),
            ("a", at(1), None, "Open"), (None, at(1), None, "Open"), ("b", None, None, None)]
    raw = spark.createDataFrame([(*r, "DOT", "Noise") for r in rows],
                                "unique_key string, resolution_action_updated_date string, closed_date string, status string, "
                                "agency string, complaint_type string")
    found = [(r.unique_key, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.status)
             for r in periods.request_history(raw).collect()]
    assert sorted(found, key=lambda r: (r[0], r[1] or 0)) == [
        ("a", None, 1, False, "New"), ("a", 1, 3, False, "Open"), ("a", 3, None, True, "Closed"), ("b", None, None, True, None)]
