"""Forecast, closing times with open requests, and hotspots. All requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from casework.operators.forecast import demand_forecast
from casework.operators.excess import significant_hotspots
from casework.operators.survival import closing_time_survival, median_closing_time

DETAILS = "unique_key string, created_date timestamp, status string, closed_date timestamp"


def test_forecast_follows_trend_and_seasons(spark):
    rng = random.Random(1)
    rows, actual, last = [], {}, {}
    for month in range(54):
        year, calendar = 2021 + month // 12, month % 12 + 1
        for kind, season in (("heat", 1 + (calendar in (12, 1, 2))), ("noise", 1 + (calendar in (5, 6, 7))), (None, 1)):
            n = int((20 + month) * season * rng.uniform(0.9, 1.1))
            actual[kind, calendar] = n if year == 2025 else 0
            if year == 2024:
                last[kind, calendar] = n
            rows += [(kind, dt.datetime(year, calendar, 1 + k % 28)) for k in range(n)]
            if year == 2025:
                actual[kind, calendar] = n
    rows.append(("only once", dt.datetime(2020, 1, 1)))
    details = spark.createDataFrame([(str(i), t) for i, (_, t) in enumerate(rows)], "unique_key string, created_date timestamp")
    kinds = spark.createDataFrame([(str(i), k) for i, (k, _) in enumerate(rows)], "unique_key string, complaint_type string")
    found = {(r.complaint_type, r.month.month): r.n_forecast for r in demand_forecast(details, kinds).collect()}
    assert len(found) == 4 * 6 and min(found.values()) >= 0
    error = sum(abs(n - actual.get(key, 0)) for key, n in found.items())
    assert error < 0.6 * sum(abs(last.get(key, 0) - actual.get(key, 0)) for key in found)
    # Nothing after the start may matter.
    early = demand_forecast(details.where("created_date < '2025-01-01'"), kinds)
    assert {(r.complaint_type, r.month.month): r.n_forecast for r in early.collect()} == found


def test_survival_of_a_hand_worked_case(spark):
    start = dt.datetime(2024, 1, 1)
    after = lambda hours: start + dt.timedelta(hours=hours)
    rows = [("1", start, "Closed", after(2)), ("2", start, "Closed", after(2)), ("3", start, "Closed", after(5)),
            ("4", after(7), "Open", after(8)), ("5", after(9), None, None), ("6", start, "Closed", None),
            ("7", None, "Closed", after(10)), ("8", start, "Closed", after(4))]
    agencies = spark.createDataFrame([(str(k), "A" if k < 8 else None) for k in range(1, 9)], "unique_key string, agency string")
    found = closing_time_survival(spark.createDataFrame(rows, DETAILS), agencies)
    # Watched until hour 10: request 4 lasted 3 hours and request 5 one hour.
    got = {(r.agency, r.hours): (r.n_at_risk, r.n_closed, round(r.share_open, 9)) for r in found.collect()}
    assert got == {("A", 2): (4, 2, 0.5), ("A", 5): (1, 1, 0.0), (None, 4): (1, 1, 0.0)}
    assert {r.agency: r.median_hours for r in median_closing_time(found).collect()} == {"A": 2, None: 4}


def test_hotspots_are_found_and_chance_is_not(spark):
    rng = random.Random(6)
    place = lambda: (40.6 + rng.uniform(0, 0.2), -74 + rng.uniform(0, 0.2))
    spread = [(rng.choice("abcd"), *place()) for _ in range(3000)]
    planted = [("b", 40.705 + rng.uniform(0, 0.004), -73.905) for _ in range(60)]

    def found(rows):
        loc = spark.createDataFrame([(str(i), lat, lon) for i, (_, lat, lon) in enumerate(rows)], "unique_key string, latitude double, longitude double")
        cmp = spark.createDataFrame([(str(i), kind) for i, (kind, _, _) in enumerate(rows)], "unique_key string, complaint_type string")
        return {(r.complaint_type, r.lat_idx, r.lon_idx) for r in significant_hotspots(loc, cmp).collect()}

    assert found(spread) == set()
    hot = found(spread + planted)
    assert ("b", 4070, -7391) in hot and {kind for kind, _, _ in hot} == {"b"}
