"""Streaming refresh and ingest on files the test lands one by one: order, lateness, restart, replay."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from casework.operators import versions
from casework.schema import CASE_DETAILS_COLUMNS, FEED_PAGE_SCHEMA, RAW_FIELDS, RAW_SCHEMA
from casework.session import fresh_folder
from casework.streaming import ingest, refresh, volume

T0 = dt.datetime(2024, 6, 1, 12, 0)


def raw_row(key, created, status, updated, fetched_hours, closed=None, borough="BRONX", agency="NYPD"):
    # Invented request versions for the test.
    rec = {c: None for c in RAW_FIELDS}
    rec.update(unique_key=key, created_date=created, status=status, resolution_action_updated_date=updated,
               closed_date=closed, borough=borough, agency=agency, complaint_type="Noise")
    return tuple(rec[c] for c in RAW_FIELDS) + (None, T0 + dt.timedelta(hours=fetched_hours))


FILES = [
    # key 2 first lands open ...
    [raw_row("1", "2024-01-05T10:00:00.000", "Open", "2024-01-05T10:00:00.000", 1),
     raw_row("2", "2024-01-31T23:59:59.999", "Open", "2024-02-01T09:00:00.000", 1)],
    # ... then closed; key 3 appears twice (an exact copy); key 4's creation month changes later.
    [raw_row("2", "2024-01-31T23:59:59.999", "Closed", "2024-02-03T12:00:00.000", 2, closed="2024-02-03T12:00:00.000"),
     raw_row("3", "2024-02-10T08:00:00.000", "Open", "2024-02-10T08:00:00.000", 2),
     raw_row("3", "2024-02-10T08:00:00.000", "Open", "2024-02-10T08:00:00.000", 2),
     raw_row("4", "2024-03-01T00:00:00.000", "Open", "2024-03-01T00:00:00.000", 2, borough=None)],
    # A stale open version of key 2 lands after the closed one; key 4 is corrected into April.
    [raw_row("2", "2024-01-31T23:59:59.999", "Open", "2024-02-01T09:00:00.000", 3),
     raw_row("4", "2024-04-02T00:00:00.000", "Started", "2024-04-02T06:00:00.000", 3, agency="HPD"),
     raw_row(None, "2024-04-02T00:00:00.000", "Open", "2024-04-02T06:00:00.000", 3)],
]


def land(spark, rows, landing):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def sorted_rows(df):
    return sorted(df.collect(), key=lambda r: [str(v) for v in r])


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0]])
def test_refresh_equals_batch_curation_with_restart_and_replay(spark, order):
    base = fresh_folder(spark, "t-stream")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    land(spark, FILES[order[0]], landing)
    refresh.incremental_refresh(spark, landing, out, ckpt, max_files_per_trigger=1)
    for i in order[1:]:
        land(spark, FILES[i], landing)
    refresh.incremental_refresh(spark, landing, out, ckpt, max_files_per_trigger=1)
    result = sorted_rows(refresh.curated_result(spark, out))

    everything = spark.createDataFrame([r for f in FILES for r in f], RAW_SCHEMA)
    assert result == sorted_rows(versions.curate(everything))
    by_key = {r.unique_key: r for r in result}
    assert by_key["2"].status == "Closed" and by_key["4"].status == "Started"
    assert set(by_key) == {"1", "2", "3", "4"}

    refresh.incremental_refresh(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert sorted_rows(refresh.curated_result(spark, out)) == result
    # Restarts resumed after the last finished batch: every landed row reached the raw store once.
    assert spark.read.parquet(f"{out}/raw").count() == sum(len(f) for f in FILES)
    details = spark.read.parquet(f"{out}/case_details").select(*CASE_DETAILS_COLUMNS)
    assert sorted(r.unique_key for r in details.collect()) == ["1", "2", "3", "4"]
    for name in ("case_location", "case_complaint"):
        assert spark.read.parquet(f"{out}/{name}").count() == 4


def test_daily_volume_and_backlog_follow_the_newest_version(spark):
    base = fresh_folder(spark, "t-volume")
    landing = f"{base}/landing"
    for rows in FILES:
        land(spark, rows, landing)
    volume.streaming_daily_volume(spark, landing, f"{base}/v", f"{base}/v-ckpt", max_files_per_trigger=1)
    days = {(str(r.day), r.borough): r.n_requests for r in volume.daily_volume_result(spark, f"{base}/v").collect()}
    assert days == {("2024-01-05", "BRONX"): 1, ("2024-01-31", "BRONX"): 1, ("2024-02-10", "BRONX"): 1,
                    ("2024-04-02", "BRONX"): 1}
    volume.streaming_open_backlog(spark, landing, f"{base}/b", f"{base}/b-ckpt", max_files_per_trigger=1)
    backlog = {r.agency: (r.n_open, r.n_keys) for r in volume.open_backlog_result(spark, f"{base}/b").collect()}
    assert backlog == {"NYPD": (2, 3), "HPD": (1, 1)}


def page(page_id, offset, fetched_hours, status, records):
    # Invented feed pages for the test.
    body = json.dumps(records) if status == 200 else json.dumps({"error": True})
    return (page_id, 7, "2024-05-01T00:00:00.000", "2024-05-31T23:59:59.999", offset, 2, 10,
            T0 + dt.timedelta(hours=fetched_hours), status, body)


def test_feed_ingest_keeps_the_latest_successful_page_per_slot(spark):
    base = fresh_folder(spark, "t-ingest")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    batches = [
        [page(1, 0, 1, 200, [{"unique_key": "a"}, {"unique_key": "b"}]), page(2, 2, 1, 503, [])],
        [page(3, 2, 2, 200, [{"unique_key": "c"}]), page(4, 0, 3, 200, [{"unique_key": "a2"}, {"unique_key": "b2"}])],
    ]
    spark.createDataFrame(batches[0], FEED_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest.streaming_feed_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    spark.createDataFrame(batches[1], FEED_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    ingest.streaming_feed_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    ingest.streaming_feed_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    keys = sorted(r.unique_key for r in ingest.landed_records(spark, out).collect())
    assert keys == ["a2", "b2", "c"]
