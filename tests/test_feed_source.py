"""The live-feed reader against a file-backed transport: paging, caps, retries and decoding."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from casework.operators.cleaning import drop_nested
from casework.sources import feed
from casework.sources.http import month_window_table, month_windows, read_feed_pages

JAN = "2024-01-01T00:00:00.000"
FEB = "2024-02-01T00:00:00.000"
MAR = "2024-03-01T00:00:00.000"
# A made-up credential; it must never show up in errors or plans.
FAKE_TOKEN = "made-up-token-for-tests-1234"


def records(n: int, start: int = 0, month: int = 1) -> list[dict]:
    # Invented feed records for the test.
    return [{"unique_key": str(900000 + start + i), "created_date": f"2024-{month:02d}-10T08:00:00.000",
             "complaint_type": "Noise", "status": "Open"} for i in range(n)]


def write_window(folder, start: str, recs: list[dict]) -> None:
    with open(os.path.join(folder, f"{start}.json"), "w", encoding="utf-8") as fh:
        json.dump(recs, fh)


def pages(spark, folder, **options):
    opts = {"transport": "files", "files_root": str(folder), "page_size": 10, "row_cap": 1000,
            "max_attempts": 3, "delay_seconds": 0}
    opts.update(options)
    return read_feed_pages(spark, 2024, **opts).where(F.col("window_start") == JAN)


@pytest.mark.parametrize("n", [25, 20, 0])
def test_every_record_once(spark, tmp_path, n):
    write_window(tmp_path, JAN, records(n))
    rows = feed.paged_scan(pages(spark, tmp_path)).collect()
    assert sorted(r.unique_key for r in rows) == sorted(str(900000 + i) for i in range(n))
    assert len(feed.paged_scan(pages(spark, tmp_path)).columns) == 35


def test_short_pages_do_not_end_a_window(spark, tmp_path):
    write_window(tmp_path, JAN, records(25))
    rows = feed.paged_scan(pages(spark, tmp_path, most=4)).collect()
    assert sorted(r.unique_key for r in rows) == sorted(str(900000 + i) for i in range(25))


def test_cap_inside_a_page_trims_and_warns(spark, tmp_path):
    write_window(tmp_path, JAN, records(25))
    p = pages(spark, tmp_path, row_cap=15).cache()
    assert feed.paged_scan(p).count() == 15
    assert feed.warn_capped_windows(feed.window_audit(p)) == [(0, JAN)]


def test_page_size_does_not_change_rows(spark, tmp_path):
    write_window(tmp_path, JAN, records(23))
    results = []
    for size in (3, 7, 10, 50):
        rows = feed.paged_scan(pages(spark, tmp_path, page_size=size)).select("unique_key").collect()
        results.append(sorted(r.unique_key for r in rows))
    assert all(r == results[0] for r in results)


def test_sparse_and_nested_records_land_by_name(spark, tmp_path):
    # Invented records with different key orders, explicit nulls and an extra field.
    recs = [
        {"status": "Closed", "unique_key": "1", "borough": None, "extra_field": "x",
         "created_date": "2024-01-03T00:00:00.000",
         "location": {"latitude": "40.7", "longitude": "-73.9", "human_address": "{}"}},
        {"borough": "QUEENS", "created_date": "2024-01-04T00:00:00.000", "unique_key": "2"},
    ]
    write_window(tmp_path, JAN, recs)
    rows = {r.unique_key: r for r in feed.paged_scan(pages(spark, tmp_path)).collect()}
    assert rows["1"].status == "Closed" and rows["1"].borough is None
    assert rows["1"].location.latitude == "40.7" and rows["2"].location is None
    assert rows["2"].borough == "QUEENS" and rows["2"].status is None
    assert "location" not in drop_nested(feed.paged_scan(pages(spark, tmp_path))).columns


def test_failed_fetch_is_retried_without_duplicates(spark, tmp_path):
    write_window(tmp_path, JAN, records(15))
    p = pages(spark, tmp_path, fail={f"{JAN}@10": 2}).cache()
    statuses = sorted(r.http_status for r in p.collect())
    assert statuses == [200, 200, 200, 503, 503]  # the last page is empty and ends the window
    assert feed.paged_scan(p).count() == 15


def test_failure_everywhere_fails_without_the_token(spark, tmp_path):
    write_window(tmp_path, JAN, records(5))
    df = pages(spark, tmp_path, fail={f"{JAN}@0": 9}, token=FAKE_TOKEN)
    assert FAKE_TOKEN not in df._jdf.queryExecution().toString()
    with pytest.raises(Exception) as err:
        df.collect()
    assert "all 3 attempts failed" in str(err.value)
    assert FAKE_TOKEN not in str(err.value)


def test_window_filter_prunes_fetches(spark, tmp_path):
    write_window(tmp_path, JAN, records(3, month=1))
    write_window(tmp_path, FEB, records(4, start=10, month=2))
    write_window(tmp_path, MAR, records(5, start=20, month=3))
    df = read_feed_pages(spark, 2024, transport="files", files_root=str(tmp_path), page_size=10, row_cap=100)
    only_feb = df.where(F.col("window_start") == FEB)
    assert {r.window_start for r in only_feb.collect()} == {FEB}
    assert feed.paged_scan(only_feb).count() == 4


def test_month_windows_are_half_open_and_cover_the_year():
    windows = month_windows(2024)
    assert len(windows) == 12
    assert windows[0] == (JAN, FEB)
    assert windows[1] == (FEB, MAR)
    assert windows[-1][1] == "2025-01-01T00:00:00.000"


def test_month_edge_records_fall_in_their_own_month(spark, tmp_path):
    # Invented records on both sides of a month boundary.
    write_window(tmp_path, JAN, [{"unique_key": "a", "created_date": "2024-01-31T23:59:59.999"}])
    write_window(tmp_path, FEB, [{"unique_key": "b", "created_date": "2024-02-01T00:00:00.000"}])
    df = read_feed_pages(spark, 2024, transport="files", files_root=str(tmp_path), page_size=10, row_cap=100)
    feb = feed.date_range_scan(df, FEB, MAR).collect()
    assert [r.unique_key for r in feb] == ["b"]
    jan = feed.date_range_scan(df, JAN, FEB).collect()
    assert [r.unique_key for r in jan] == ["a"]


def test_month_window_table_matches_the_text_windows(spark):
    rows = month_window_table(spark, 2024).orderBy("month").collect()
    assert [r.month for r in rows] == list(range(1, 13))
    text = month_windows(2024)
    for r, (start, end) in zip(rows, text):
        assert r.start.strftime("%Y-%m-%dT%H:%M:%S.000") == start
        assert r.end.strftime("%Y-%m-%dT%H:%M:%S.000") == end
    assert rows[1].end.day == 1 and rows[1].end.month == 3


def test_date_range_options_filter_on_the_server_and_skip_windows(spark, tmp_path):
    # Invented records spread over three months.
    write_window(tmp_path, JAN, [{"unique_key": "j1", "created_date": "2024-01-05T00:00:00.000"},
                                 {"unique_key": "j2", "created_date": "2024-01-20T00:00:00.000"}])
    write_window(tmp_path, FEB, [{"unique_key": "f1", "created_date": "2024-02-05T00:00:00.000"},
                                 {"unique_key": "f2", "created_date": "2024-02-20T00:00:00.000"}])
    write_window(tmp_path, MAR, [{"unique_key": "m1", "created_date": "2024-03-05T00:00:00.000"}])
    df = read_feed_pages(spark, 2024, transport="files", files_root=str(tmp_path), page_size=10, row_cap=100,
                         start="2024-01-15T00:00:00.000", end="2024-02-10T00:00:00.000")
    assert {r.window_start for r in df.collect()} == {JAN, FEB}
    assert sorted(r.unique_key for r in feed.paged_scan(df).collect()) == ["f1", "j2"]


def test_landing_with_bounded_windows_in_flight(spark, tmp_path):
    from casework.session import fresh_folder
    from casework.sources.http import land_feed_pages

    for start, month in ((JAN, 1), (FEB, 2), (MAR, 3)):
        write_window(tmp_path, start, records(3, start=10 * month, month=month))
    folder = fresh_folder(spark, "t-land-pages")
    landed = land_feed_pages(spark, 2024, folder, windows_in_flight=1, transport="files",
                             files_root=str(tmp_path), page_size=2, row_cap=100)
    assert feed.paged_scan(landed).count() == 9
    assert landed.select("window_start").distinct().count() == 12


def test_http_transport_sends_the_token_only_as_a_header(monkeypatch):
    import io
    import urllib.error
    import urllib.parse

    from casework.sources import http

    seen = []

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout):
        seen.append((request.full_url, dict(request.header_items()), timeout))
        return Reply(b'[{"unique_key": "1"}]')

    monkeypatch.setattr(http.urllib.request, "urlopen", fake_urlopen)
    # Made-up endpoint and credential for the test.
    transport = http.HttpTransport("https://feed.example/resource.json", FAKE_TOKEN, 12.0)
    page = http.PageRequest(JAN, JAN, FEB, 20, 10, "unique_key")
    assert transport.fetch(page) == (200, '[{"unique_key": "1"}]')
    url, headers, timeout = seen[0]
    assert FAKE_TOKEN not in url and timeout == 12.0
    assert {k.lower(): v for k, v in headers.items()}["x-app-token"] == FAKE_TOKEN
    query = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)
    assert set(query) == {"$limit", "$offset", "$order", "$where"}
    assert query["$where"] == [f"created_date >= '{JAN}' AND created_date < '{FEB}'"]

    def failing(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)

    monkeypatch.setattr(http.urllib.request, "urlopen", failing)
    status, body = transport.fetch(page)
    assert status == 503 and FAKE_TOKEN not in body
