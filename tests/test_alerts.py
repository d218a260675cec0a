"""Alerts for overdue requests against a moment-by-moment check. All request versions are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time

from casework.schema import RAW_FIELDS, RAW_SCHEMA
from casework.session import fresh_folder
from casework.streaming.alerts import overdue_alerts, read_alerts

START = dt.datetime(2024, 6, 1)


def hour(n):
    return START + dt.timedelta(hours=n)


def row(key, landed, updated, status, due, agency="HPD"):
    text = lambda n: None if n is None else hour(n).strftime("%Y-%m-%dT%H:%M:%S.000")
    own = dict(unique_key=key, resolution_action_updated_date=text(updated), status=status, due_date=text(due), agency=agency)
    return tuple(own.get(c) for c in RAW_FIELDS) + (None, hour(landed))


def expected(versions, end):
    """Go through all hours; times are whole hours here."""
    found = set()
    for key in {v[0] for v in versions} - {None}:
        for now in range(end + 1):
            known = [v for v in versions if v[0] == key and v[1] <= now]
            if known:
                _, _, _, status, due = max(known, key=lambda v: [(x is not None, x) for x in v[2:]])
                if due is not None and due <= now and status != "Closed":
                    found.add((key, hour(now), hour(due), status, "HPD"))
                    break
    return found


def test_each_overdue_request_alerts_once(spark):
    rng = random.Random(6)
    versions = [(str(rng.randint(1, 60)), rng.randint(0, 40), rng.choice([None, *range(9)]), rng.choice(["Closed", "Open", None]),
                 rng.choice([None, *range(60)])) for _ in range(150)]
    versions += [("on the last hour", 1, 1, "Open", 41), ("after the end", 1, 1, "Open", 42), (None, 41, 1, "Open", 3), ("last", 40, 1, "Closed", 2)]
    versions += versions[:20]
    landing, out = fresh_folder(spark, "landing"), fresh_folder(spark, "alerts")
    run = lambda: overdue_alerts(spark, landing, f"{out}/alerts", f"{out}/progress")
    for since, until in ((0, 15), (15, 16), (16, 42)):
        part = [row(*v) for v in versions if since <= v[1] < until]
        spark.createDataFrame(part, RAW_SCHEMA).write.mode("append").parquet(landing)
        run()
    run()
    got = [tuple(r) for r in read_alerts(spark, f"{out}/alerts").collect()]
    assert len(got) == len(set(got)) and set(got) == expected(versions, 41) and len(got) > 20


def test_rows_that_land_late_are_waited_for(spark):
    landing, out = fresh_folder(spark, "landing"), fresh_folder(spark, "alerts")
    batches = [[("closed in time", 1, 1, "Open", 5), ("never closed", 1, 1, "Open", 5), (None, 8, 1, "Open", 5)],
               [("closed in time", 4, 2, "Closed", 5), (None, 20, 1, "Open", 5)]]
    for versions in batches:
        spark.createDataFrame([row(*v) for v in versions], RAW_SCHEMA).write.mode("append").parquet(landing)
        overdue_alerts(spark, landing, f"{out}/alerts", f"{out}/progress", late="5 hours")
    assert [(r.unique_key, r.alerted_at) for r in read_alerts(spark, f"{out}/alerts").collect()] == [("never closed", hour(5))]


def test_many_requests_are_judged_together(spark):
    landing, out = fresh_folder(spark, "landing"), fresh_folder(spark, "alerts")
    one = spark.createDataFrame([row("", 9, 1, "Open", 5)], RAW_SCHEMA).drop("unique_key")
    spark.range(100_000).selectExpr("CAST(id AS string) AS unique_key").crossJoin(one).write.mode("append").parquet(landing)
    started = time.monotonic()
    overdue_alerts(spark, landing, f"{out}/alerts", f"{out}/progress")
    assert read_alerts(spark, f"{out}/alerts").count() == 100_000
    assert time.monotonic() - started < 60  # a call of Python for each request takes minutes
