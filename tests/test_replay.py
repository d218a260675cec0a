"""Runs that stop between two writes and are done again end as if they had never stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casework.plans import merge
from casework.session import fresh_folder, read_raw, read_table
from casework.sinks import write_curated
from casework.streaming import ingest, refresh
from tests.conftest import table_folder


class Stopped(Exception):
    pass


def stop_at_write(monkeypatch, module, name: str, number: int) -> None:
    """Let the given call of a writing function fail, as a lost driver would."""
    write, calls = getattr(module, name), []

    def failing(*args, **kwargs):
        calls.append(args)
        if len(calls) == number:
            raise Stopped
        return write(*args, **kwargs)

    monkeypatch.setattr(module, name, failing)


def test_page_ingest(spark, monkeypatch):
    pages = read_table(spark, table_folder("sf0.001"), "feed_pages")
    whole, resumed = fresh_folder(spark, "t-whole"), fresh_folder(spark, "t-resumed")
    ingest.ingest_batch(pages, whole)
    with monkeypatch.context() as patch:
        stop_at_write(patch, ingest, "write_month_folders", 2)
        with pytest.raises(Stopped):
            ingest.ingest_batch(pages, resumed)
    ingest.ingest_batch(pages, resumed)
    expected = ingest.landed_records(spark, whole)
    assert expected.count() > 0 and expected.exceptAll(ingest.landed_records(spark, resumed)).isEmpty()


def test_refresh_keeps_one_copy_of_a_replayed_batch(spark):
    raw, root = read_raw(spark, table_folder("sf0.001")), fresh_folder(spark, "t-refresh")
    for _ in range(2):
        refresh.refresh_batch(raw, root, "stream-0")
    assert spark.read.parquet(f"{root}/raw").count() == raw.count()


def test_merge_into_month_folders(spark, monkeypatch):
    folder = table_folder("sf0.001")
    tables = [read_table(spark, folder, name) for name in ("case_details", "case_location", "case_complaint")]
    roots = [fresh_folder(spark, "t-merge") for _ in range(2)]
    for root in roots:
        write_curated(*tables, root)
    raw = read_raw(spark, folder)
    merge.merge_by_months(spark, roots[0], raw)
    with monkeypatch.context() as patch:
        stop_at_write(patch, merge, "_rewrite_months", 2)
        with pytest.raises(Stopped):
            merge.merge_by_months(spark, roots[1], raw)
    merge.merge_by_months(spark, roots[1], raw)
    for name in merge.TABLE_COLUMNS:
        keys = [spark.read.parquet(f"{root}/{name}").groupBy("unique_key").agg(F.count(F.lit(1))) for root in roots]
        assert keys[0].exceptAll(keys[1]).isEmpty() and keys[1].exceptAll(keys[0]).isEmpty()
