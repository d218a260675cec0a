"""Session helpers: settings, storage folders and table lookup."""

from __future__ import annotations

import uuid

from casework.session import SESSION_SETTINGS, checkpoint_root, configure, fresh_folder, read_table
from tests.conftest import table_folder


def test_configure_sets_every_setting_and_is_idempotent(spark):
    configure(spark)
    configure(spark)
    assert all(spark.conf.get(k) == v for k, v in SESSION_SETTINGS.items())
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_fresh_folders_are_new_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark).rstrip("/")
    a, b = fresh_folder(spark, "t-session"), fresh_folder(spark, "t-session")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_catalog_prefix_reads_catalog_tables(spark):
    root = table_folder("sf0.001")
    database = f"session_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_folder(spark, 't-session-db')}'")
    read_table(spark, root, "case_details").write.saveAsTable(f"{database}.case_details")
    from_catalog = read_table(spark, f"catalog:{database}", "case_details")
    assert from_catalog.count() == read_table(spark, root, "case_details").count()
