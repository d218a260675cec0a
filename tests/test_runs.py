"""Whole runs checked by round trip: the analysis suite and the daily refresh."""

from __future__ import annotations

import pytest

from casework import sinks
from casework.operators import versions
from casework.plans import daily, suite
from casework.schema import CLEAN_SCHEMA, RAW_SCHEMA
from casework.session import fresh_folder, read_raw, read_table
from casework.sources import feed
from tests.conftest import table_folder


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suite_stores_every_analysis(spark, folder):
    root = table_folder(folder)
    cd, loc, cmp = (read_table(spark, root, t) for t in ("case_details", "case_location", "case_complaint"))
    out = fresh_folder(spark, "t-suite")
    summary = {r.analysis: r.n_rows for r in suite.run_suite(spark, cd, loc, cmp, out).collect()}
    assert set(summary) == set(suite.ANALYSES)
    inputs = {"cd": cd, "loc": loc, "cmp": cmp}
    for name, (fn, args) in suite.ANALYSES.items():
        direct = fn(*[inputs[a] for a in args])
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.columns == direct.columns
        assert _rows(stored) == _rows(direct), name
        assert summary[name] == stored.count()


def test_daily_refresh_curates_everything_landed(spark):
    root = table_folder("sf0.001")
    raw = read_raw(spark, root)
    pages = read_table(spark, root, "feed_pages")
    raw_folder = fresh_folder(spark, "t-daily-raw")
    sinks.append_raw(raw, raw_folder)
    run = daily.daily_refresh(spark, pages, raw_folder, fresh_folder(spark, "t-daily-out"), pause_seconds=0)
    landed = feed.walk_records(pages, extra=("fetched_at",)).select(*RAW_SCHEMA.fieldNames())
    expected = versions.curate(raw.unionByName(landed))
    wide = spark.read.schema(CLEAN_SCHEMA).parquet(run.wide)
    assert _rows(wide) == _rows(expected)
    for name, path in run.tables.items():
        assert spark.read.parquet(path).count() == expected.count(), name


def test_curation_report_equals_the_standalone_checks(spark):
    import datetime as dt

    from casework.operators import quality
    from casework.plans.curate import curate_and_load

    raw = read_raw(spark, table_folder("odd"))
    run = curate_and_load(spark, raw, fresh_folder(spark, "t-curation"), run_date=dt.date(2025, 1, 2))
    assert run.report.endswith("run_date=2025-01-02")
    stored = {r.check: r.n for r in spark.read.parquet(run.report).collect()}
    assert stored == {r.check: r.n for r in quality.quality_report(raw).collect()}
    wide = spark.read.schema(CLEAN_SCHEMA).parquet(run.wide)
    assert _rows(wide) == _rows(versions.curate(raw))
    assert run.rows_written["wide"] == wide.count()


def test_fetch_and_refresh_from_a_file_feed(spark, tmp_path):
    import datetime as dt
    import json

    from casework.plans.daily import fetch_and_refresh

    # Invented feed records for two months, one request updated within the feed.
    jan = [{"unique_key": "7001", "created_date": "2024-01-03T10:00:00.000", "status": "Open",
            "resolution_action_updated_date": "2024-01-03T10:00:00.000", "borough": "BRONX"},
           {"unique_key": "7002", "created_date": "2024-01-04T10:00:00.000", "status": "Closed",
            "closed_date": "2024-01-05T10:00:00.000", "resolution_action_updated_date": "2024-01-05T10:00:00.000"}]
    feb = [{"unique_key": "7001", "created_date": "2024-02-01T00:00:00.000", "status": "Closed",
            "resolution_action_updated_date": "2024-02-02T10:00:00.000", "borough": "BRONX"}]
    (tmp_path / "2024-01-01T00:00:00.000.json").write_text(json.dumps(jan))
    (tmp_path / "2024-02-01T00:00:00.000.json").write_text(json.dumps(feb))
    base = fresh_folder(spark, "t-fetch-refresh")
    run = fetch_and_refresh(spark, 2024, f"{base}/pages", f"{base}/raw", f"{base}/curated",
                            run_date=dt.date(2024, 2, 3), pause_seconds=0,
                            transport="files", files_root=str(tmp_path), page_size=1, row_cap=10)
    wide = {r.unique_key: r for r in spark.read.schema(CLEAN_SCHEMA).parquet(run.wide).collect()}
    assert set(wide) == {"7001", "7002"}
    assert wide["7001"].status == "Closed" and wide["7002"].status == "Closed"
    assert spark.read.parquet(f"{base}/pages").where("run_id = 20240203").count() >= 3


def test_retries_are_bounded():
    import pytest

    from casework.plans.daily import with_retries

    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 2:
            raise RuntimeError("transient")
        return "done"

    assert with_retries(flaky, "flaky", attempts=3, pause_seconds=0) == "done" and len(calls) == 2

    def broken():
        calls.append(1)
        raise RuntimeError("permanent")

    calls.clear()
    with pytest.raises(RuntimeError):
        with_retries(broken, "broken", attempts=3, pause_seconds=0)
    assert len(calls) == 3


def test_shared_views_join_without_exchange(spark):
    from casework.operators import analyses

    root = table_folder("sf0.001")
    cd, loc, cmp = (read_table(spark, root, t) for t in ("case_details", "case_location", "case_complaint"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    views, persisted = suite.shared_inputs(cd, loc, cmp)
    try:
        df = analyses.hotspots(views["cmp"], views["loc"])
        df.collect()
        top = df._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert "SortMergeJoin" in top and "hashpartitioning(unique_key" not in top
    finally:
        persisted.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
