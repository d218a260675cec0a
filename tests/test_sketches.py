"""Stored daily summaries against exact results. All requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from casework.operators.sketches import daily_summaries, period_sketches, read_summaries, store_summaries
from casework.session import fresh_folder


def tables(spark, rows):
    return (spark.createDataFrame([(r[0], r[1], r[2], r[3]) for r in rows], "unique_key string, created_date timestamp, status string, closed_date timestamp"),
            spark.createDataFrame([(r[0], r[4], "10001") for r in rows], "unique_key string, incident_address string, incident_zip string"),
            spark.createDataFrame([(r[0], r[5]) for r in rows], "unique_key string, agency string"))


def test_periods_within_their_errors(spark):
    rng = random.Random(4)
    rows = []
    for i in range(20_000):
        created = dt.datetime(2023, 11, 1) + dt.timedelta(hours=rng.randint(0, 24 * 120))
        closed = rng.choice([None, created + dt.timedelta(hours=rng.randint(-5, 900))])
        rows.append((str(i), created, rng.choice(["Closed", "Closed", "Open", None]), closed,
                     rng.choice(["N/A", f"{rng.randint(1, 6000)} MAIN STREET"]), rng.choice("AAAAAAAB") if i > 50 else None))
    rows.append(("none closed", dt.datetime(2020, 1, 1), "Open", None, "N/A", "C"))
    path = f"{fresh_folder(spark, 'days')}/days"
    outdated = [(*r[:5], "Z") for r in rows[:300] if r[1].day < 15]
    for part in (outdated, [r for r in rows if r[1].day < 15], [r for r in rows if r[1].day >= 15]):
        store_summaries(daily_summaries(*tables(spark, part)), path)

    exact = defaultdict(list)
    for r in rows:
        day = r[1].date()
        for period, start in (("month", day.replace(day=1)), ("quarter", day.replace(day=1, month=(day.month - 1) // 3 * 3 + 1)),
                              ("year", day.replace(day=1, month=1))):
            exact[period, start, r[5]].append(r)
    got = {tuple(r[:3]): r for r in period_sketches(read_summaries(spark, path)).collect()}
    assert set(got) == set(exact)
    for key, own in exact.items():
        found = got[key]
        assert found.n_requests == len(own)
        n = len({r[4] for r in own} - {"N/A"})
        assert abs(found.approx_addresses - n) <= (1 if n < 20 else 0.05 * n)
        hours = sorted((r[3] - r[1]).total_seconds() / 3600 for r in own if r[2] == "Closed" and r[3])
        if not hours:
            assert found.p50_hours is None
            continue
        ranks = [i + 1 for i, h in enumerate(hours) if h == found.p50_hours]
        assert ranks and min(abs(rank - 0.5 * len(hours)) for rank in ranks) <= 0.02 * len(hours) + 1


def test_no_requests(spark):
    assert period_sketches(daily_summaries(*tables(spark, []))).count() == 0
