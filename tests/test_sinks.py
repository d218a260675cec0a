"""Sink behaviour: overwrite versus append, file counts, month-only overwrite, idempotent merges."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casework import sinks
from casework.plans import merge
from casework.schema import RAW_SCHEMA
from casework.session import fresh_folder, read_raw, read_table
from tests.conftest import table_folder

ROOT = "sf0.001"


def test_snapshot_replaces_and_append_repeats(spark):
    raw = read_raw(spark, table_folder(ROOT))
    n = raw.count()
    snap = fresh_folder(spark, "t-snapshot")
    sinks.write_snapshot(raw, snap)
    sinks.write_snapshot(raw, snap)
    assert spark.read.schema(RAW_SCHEMA).parquet(snap).count() == n
    landing = fresh_folder(spark, "t-landing")
    sinks.append_raw(raw, landing)
    before = {f: os.path.getmtime(f.removeprefix("file:")) for f in sinks.data_files(spark, landing)}
    sinks.append_raw(raw, landing)
    after = {f: os.path.getmtime(f.removeprefix("file:")) for f in sinks.data_files(spark, landing)}
    assert all(after.get(f) == t for f, t in before.items()) and len(after) > len(before)
    landed = spark.read.parquet(landing)
    assert landed.count() == 2 * n
    assert {"created_year", "created_month"} <= set(landed.columns)
    assert any(d.startswith("created_year=") for d in os.listdir(landing))


def test_compaction_writes_the_asked_number_of_files(spark):
    raw = read_raw(spark, table_folder(ROOT))
    out = fresh_folder(spark, "t-compact")
    sinks.compact_files(raw, out, 8)
    files = sinks.data_files(spark, out)
    assert len(files) == 8
    assert all(os.path.getsize(f.removeprefix("file:")) > 0 for f in files)
    assert spark.read.schema(RAW_SCHEMA).parquet(out).count() == raw.count()


def test_curated_overwrite_touches_only_present_months(spark):
    root = table_folder(ROOT)
    cd, loc, cmp = (read_table(spark, root, t) for t in ("case_details", "case_location", "case_complaint"))
    out = fresh_folder(spark, "t-curated")
    sinks.write_curated(cd, loc, cmp, out)
    before = spark.read.parquet(f"{out}/case_details").count()
    one_month = cd.where((F.year("created_date") == 2024) & (F.month("created_date") == 3))
    keys = one_month.select("unique_key")
    sinks.write_curated(one_month, loc.join(keys, "unique_key", "left_semi"), cmp.join(keys, "unique_key", "left_semi"), out)
    assert spark.read.parquet(f"{out}/case_details").count() == before
    sinks.write_curated(one_month.limit(1), loc.limit(0), cmp.limit(0), out)
    after = spark.read.parquet(f"{out}/case_details")
    assert after.count() == before - one_month.count() + 1
    assert after.where("created_year = 2024 AND created_month = 3").count() == 1


def test_merge_twice_changes_nothing(spark):
    root = table_folder("sf0.01")
    snapshot = {t: read_table(spark, root, t) for t in ("case_details", "case_location", "case_complaint")}
    raw = read_raw(spark, root)
    first = merge.merge_into_snapshot(snapshot, raw)
    out = fresh_folder(spark, "t-merge")
    for name, df in first.tables.items():
        sinks.write_snapshot(df, f"{out}/{name}")
    merged = {name: spark.read.parquet(f"{out}/{name}") for name in first.tables}
    counts = first.counts().first()
    assert counts.inserted > 0 and counts.updated > 0 and counts.unchanged > 0
    second = merge.merge_into_snapshot(merged, raw)
    again = second.counts().first()
    assert again.inserted == 0 and again.updated == 0
    for name in merged:
        assert sorted(second.tables[name].collect()) == sorted(merged[name].collect())


def test_catalog_append_creates_then_appends(spark):
    import uuid

    root = table_folder(ROOT)
    cd = read_table(spark, root, "case_details")
    database = f"sinks_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 't-catalog')}'")
    name = f"{database}.case_details"
    assert not spark.catalog.tableExists(name)
    sinks.append_table(cd, name, buckets=4)
    assert spark.catalog.tableExists(name) and spark.table(name).count() == cd.count()
    sinks.append_table(cd, name, buckets=4)
    assert spark.table(name).count() == 2 * cd.count()
    assert spark.table(name).schema == cd.schema


def test_snapshot_with_a_fixed_number_of_files(spark):
    raw = read_raw(spark, table_folder(ROOT))
    out = fresh_folder(spark, "t-snapshot-files")
    sinks.write_snapshot(raw, out, n_files=3)
    assert len(sinks.data_files(spark, out)) == 3
    assert spark.read.schema(RAW_SCHEMA).parquet(out).count() == raw.count()


def test_bootstrap_keeps_the_first_keys_in_numeric_order(spark, duck_for):
    from casework.sources import feed

    root = table_folder(ROOT)
    pages = read_table(spark, root, "feed_pages")
    first = [r.unique_key for r in feed.bootstrap_records(pages, 5).collect()]
    everything = [r.unique_key for r in feed.bootstrap_records(pages, 10**9).collect()]
    numeric = sorted((k for k in everything if k is not None and k.strip().isdigit()), key=lambda k: int(k))
    assert len(first) == 5 and sorted(first, key=int) == numeric[:5]


def _sorted(rows):
    return sorted(rows, key=lambda r: [(v is None, str(v)) for v in r])


def test_month_scoped_merge_equals_the_full_merge(spark):
    from casework.plans import merge as merging

    root = table_folder("odd")
    snapshot = {t: read_table(spark, root, t) for t in ("case_details", "case_location", "case_complaint")}
    raw = read_raw(spark, root)
    expected = merging.merge_into_snapshot(snapshot, raw)
    expected_tables = {name: _sorted(df.collect()) for name, df in expected.tables.items()}

    out = fresh_folder(spark, "t-merge-months")
    sinks.write_curated(snapshot["case_details"], snapshot["case_location"], snapshot["case_complaint"], out)
    decisions = merging.merge_by_months(spark, out, raw)
    counts = {r.action: r.n for r in decisions.groupBy("action").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts.get("inserted", 0) > 0 and counts.get("updated", 0) > 0
    for name, cols in merging.TABLE_COLUMNS.items():
        got = spark.read.parquet(f"{out}/{name}").select(*cols)
        assert _sorted(got.collect()) == expected_tables[name], name

    again = merging.merge_by_months(spark, out, raw)
    assert again.where("action <> 'unchanged'").count() == 0
    for name, cols in merging.TABLE_COLUMNS.items():
        assert _sorted(spark.read.parquet(f"{out}/{name}").select(*cols).collect()) == expected_tables[name]
