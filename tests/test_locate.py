"""Missing places filled from the nearest donor, against a comparison of all pairs. All requests are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from casework.operators.locate import locate_requests

SCHEMA = "unique_key string, borough string, incident_zip string, latitude double, longitude double"


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = ([math.radians(v) for v in p] for p in (a, b))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(chord))


def expected(rows):
    inside = [r for r in rows if r[3] and r[4] and 40.4774 <= r[3] <= 40.9176 and -74.2591 <= r[4] <= -73.7002]
    donors = [r for r in inside if r[1] != "Unspecified" and len(r[2]) == 5 and r[2].isdigit() and 10001 <= int(r[2]) <= 11699]
    for r in rows:
        near = []
        if "Unspecified" in r or "N/A" in r:
            near = [(km(r[3:], d[3:]), d[0], d) for d in donors if r in inside
                    and r[1] in ("Unspecified", d[1]) and r[2] in ("N/A", d[2])]
        near = [n for n in near if n[0] <= 1]
        d = min(near)[2] if near else (None, r[1], r[2])
        yield (r[0], d[1] if r[1] == "Unspecified" else r[1], d[2] if r[2] == "N/A" else r[2], d[0])


@pytest.mark.parametrize("spread", [0.002, 0.02, 0.3])
def test_equals_all_pairs(spark, spread):
    rng = random.Random(spread)
    rows = []
    for i in range(500):
        lat, lon = 40.6 + rng.uniform(0, spread), -73.99 + rng.uniform(0, spread)
        if rng.random() < 0.5:  # many requests come from one place, so distances are equal
            lat, lon = round(lat, 3), round(lon, 3)
        rows.append((str(i), rng.choice(["QUEENS", "BRONX", "Unspecified"]), rng.choice(["11226", "10001", "N/A", "00000", "1122"]),
                     rng.choice([lat, lat, lat, lat, None]), lon))
    got = locate_requests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows), key=str)
    assert any(r.filled_from for r in got)


def test_no_rows(spark):
    assert locate_requests(spark.createDataFrame([], SCHEMA)).count() == 0
