"""Inputs at the edge of what jobs accept: a feed without pages, and a request closed just too late."""

from __future__ import annotations

import datetime as dt

from casework import jobs
from casework.operators import model
from casework.session import read_table
from tests.conftest import table_folder


def test_feed_without_pages_gives_no_rows(spark, tmp_path):
    pages = read_table(spark, table_folder("sf0.001"), "feed_pages").limit(0)
    pages.write.parquet(f"{tmp_path}/feed_pages.parquet")
    assert jobs.fetch_year_pages(spark, str(tmp_path)).collect() == []


def test_fractions_of_a_second_count_towards_72_hours(spark):
    start = dt.datetime(2024, 1, 1)
    end = start + dt.timedelta(hours=72)
    cd = spark.createDataFrame(
        [("in time", start, end, "Closed", None), ("late", start, end + dt.timedelta(milliseconds=1), "Closed", None)],
        "unique_key string, created_date timestamp, closed_date timestamp, status string, open_data_channel_type string")
    cmp = cd.selectExpr("unique_key", "'Noise' AS complaint_type", "'Loud' AS descriptor", "'DOT' AS agency")
    loc = cd.selectExpr("unique_key", "'X' AS borough", "'street' AS location_type")
    assert {r.unique_key: r.label for r in model.modelling_rows(cd, cmp, loc).collect()} == {"in time": 1.0, "late": 0.0}
