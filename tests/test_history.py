"""Version histories against a brute-force computation, with one request spread over many tasks."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from casework.operators import history
from casework.schema import RAW_FIELDS, RAW_SCHEMA

STATUSES = ["Closed", "Open", "In Progress", "Started", None]


def _raw_rows(seed: int):
    # Invented request versions: one request with a long history, many short ones, some exact copies.
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for key, n in [("k-hot", 400)] + [(f"k{i:03d}", rng.randint(1, 6)) for i in range(60)]:
        for j in range(n):
            updated = base + dt.timedelta(hours=rng.randint(0, 50))
            fetched = updated + dt.timedelta(minutes=rng.randint(0, 3))
            rec = {c: None for c in RAW_FIELDS}
            rec.update(unique_key=key, status=rng.choice(STATUSES),
                       resolution_action_updated_date=updated.strftime("%Y-%m-%dT%H:%M:%S.000"))
            row = tuple(rec[c] for c in RAW_FIELDS) + (None, fetched)
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    return rows


def _histories(rows):
    by_key = {}
    for row in set(rows):
        rec = dict(zip(RAW_FIELDS + ["location", "fetched_at"], row))
        updated = dt.datetime.strptime(rec["resolution_action_updated_date"], "%Y-%m-%dT%H:%M:%S.000")
        by_key.setdefault(rec["unique_key"], []).append((updated, rec["fetched_at"], rec["status"]))
    for versions in by_key.values():
        versions.sort(key=lambda v: (v[0], v[1], v[2] is not None, v[2] or ""))
    return by_key


def _expected_transitions(rows):
    counts = Counter()
    for versions in _histories(rows).values():
        for a, b in zip(versions, versions[1:]):
            if a[2] != b[2]:
                counts[(a[2], b[2])] += 1
    return counts


def _expected_reopened(rows):
    out = {}
    for key, versions in _histories(rows).items():
        for i, v in enumerate(versions):
            if v[2] == "Closed":
                later = [w for w in versions[i + 1:] if w[2] != "Closed"]
                if later:
                    out[key] = (v[0], later[0][0])
                    break
    return out


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_transitions_and_reopenings_match_brute_force(spark, many_partitions, seed):
    rows = _raw_rows(seed)
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    got = {(r.from_status, r.to_status): r.n for r in history.status_transitions(raw).collect()}
    assert got == dict(_expected_transitions(rows))
    reopened = {r.unique_key: (r.closed_at, r.reopened_at) for r in history.reopened_requests(raw).collect()}
    assert reopened == _expected_reopened(rows)
