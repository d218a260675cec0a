"""The daily run leaves one row per request, however often it is repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casework import jobs, sinks
from casework.plans import daily
from casework.schema import CURATED_TABLES, KEY
from casework.session import fresh_folder, read_raw, read_table
from tests.conftest import table_folder


@pytest.fixture
def day(spark):
    root = table_folder("sf0.001")
    raw, curated, database = fresh_folder(spark, "raw"), fresh_folder(spark, "curated"), jobs._fresh_database(spark)
    sinks.append_raw(read_raw(spark, root), raw)
    pages = read_table(spark, root, "feed_pages")

    def run(date):
        daily.daily_refresh(spark, pages, raw, curated, run_date=date, catalog_database=database, attempts=2, pause_seconds=0)
        return {name: spark.table(f"{database}.{name}") for name in CURATED_TABLES}
    return run


def test_two_days_and_a_retry_leave_one_row_per_request(spark, day, monkeypatch):
    tables = day(dt.date(2025, 7, 1))
    first = {name: df.count() for name, df in tables.items()}
    load, calls = sinks.append_table, []

    def fails_once(df, name, **options):
        calls.append(name)
        if len(calls) == 2:
            raise OSError("the catalog is away for a moment")
        load(df, name, **options)

    monkeypatch.setattr(sinks, "append_table", fails_once)
    tables = day(dt.date(2025, 7, 2))
    assert len(calls) == 5
    for name, df in tables.items():
        assert df.count() == first[name] == df.select(F.countDistinct(KEY)).first()[0]


def test_a_failing_report_keeps_the_load(spark, day, monkeypatch):
    def fails(*_):
        raise ValueError("no report today")
    monkeypatch.setattr("casework.plans.curate.write_quality_report", fails)
    assert day(dt.date(2025, 7, 1))["case_details"].count() > 0
