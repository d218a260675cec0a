"""The distributed first-N cut against a plain sort, with many partitions and ties."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from casework.operators.ranking import first_n


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("n", [0, 1, 7, 500, 1999, 2000, 5000])
def test_first_n_matches_a_plain_sort(spark, many_partitions, n):
    rng = random.Random(n)
    # Invented keys with ties and NULLs.
    rows = [(rng.choice([None, *range(300)]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, i int")
    order = [F.col("k").asc_nulls_last(), F.col("i")]
    got = [(r.k, r.i) for r in first_n(df, order, n).orderBy(*order).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))[:n]
    assert got == expected
