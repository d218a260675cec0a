"""Incidents against a comparison of all pairs. All requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from casework.operators.groups import connected_groups
from casework.operators.incidents import incident_clusters
from tests.test_locate import km

START = dt.datetime(2024, 2, 28)


def tables(spark, rows):
    return (spark.createDataFrame([(r[0], r[2]) for r in rows], "unique_key string, created_date timestamp"),
            spark.createDataFrame([(r[0], r[3], r[4]) for r in rows], "unique_key string, latitude double, longitude double"),
            spark.createDataFrame([(r[0], r[1]) for r in rows], "unique_key string, complaint_type string"))


def expected(rows):
    rows = [r for r in rows if None not in r and 40.4774 <= r[3] <= 40.9176]
    near = {a[0]: [b[0] for b in rows if a[0] != b[0] and a[1] == b[1] and abs(a[2] - b[2]) <= dt.timedelta(days=1)
                   and km(a[3:], b[3:]) <= 0.5] for a in rows}
    central = {k for k, others in near.items() if len(others) > 1}
    incident = {}
    for first in sorted(central):
        todo = [first]
        while todo:
            k = todo.pop()
            if k not in incident:
                incident[k] = first
                todo += [o for o in near[k] if o in central]
    for k in set(near) - central:
        if joined := [o for o in near[k] if o in central]:
            incident[k] = incident[min(joined)]
    sizes = Counter(incident.values())
    return {(k, i, sizes[i]) for k, i in incident.items()}


@pytest.mark.parametrize("n_places, width, days", [(400, 0.05, 6), (300, 0.02, 12), (12, 0.01, 20)])
def test_equals_all_pairs(spark, n_places, width, days):
    rng = random.Random(n_places)
    places = [(40.6 + rng.uniform(0, width), -73.99 + rng.uniform(0, width)) for _ in range(n_places)]
    rows = [(str(i), rng.choice(["noise", "heat"]), START + dt.timedelta(hours=rng.randint(0, 24 * days)), *rng.choice(places)) for i in range(500)]
    rows += [("x1", None, START, *places[0]), ("x2", "heat", None, *places[0]), ("x3", "heat", START, None, None), ("x4", "heat", START, 41.0, -73.9)]
    got = [tuple(r) for r in incident_clusters(*tables(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows) and got


def test_no_requests(spark):
    assert incident_clusters(*tables(spark, [])).count() == 0


def test_long_chains_and_hubs(spark):
    rng = random.Random(2)
    names = [f"{i:04d}" for i in rng.sample(range(1000), 1000)]
    chain = list(zip(names[:400], names[1:400]))
    hub = [(names[400], n) for n in names[401:900]]
    got = {r.node: r.group_id for r in connected_groups(spark.createDataFrame(chain + hub, "a string, b string")).collect()}
    assert got == dict.fromkeys(names[:400], min(names[:400])) | dict.fromkeys(names[400:900], min(names[400:900]))
