"""Exact nearest-rank quantiles against a brute-force computation, with one group dominating."""

from __future__ import annotations

import math
import random

import pytest

from casework.operators.resolution import exact_quantiles


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_matches_nearest_rank(spark, many_partitions):
    rng = random.Random(5)
    # Invented durations: one group holds most rows, ties and NULL groups included.
    rows = [("big", float(rng.randint(-5, 300))) for _ in range(3000)]
    rows += [(g, float(rng.randint(0, 50))) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    rows += [("one", 7.0), ("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.q50, r.q90) for r in exact_quantiles(df, "g", "v", [50, 90]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    expected = {}
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        expected[g] = (n, vals[max(1, math.ceil(0.5 * n)) - 1], vals[max(1, math.ceil(0.9 * n)) - 1])
    assert got == expected
