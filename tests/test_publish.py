"""Tables published together: readers see whole versions, whatever happens to a run. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from casework.plans.publish import Entry, VersionStore
from casework.session import fresh_folder


def tables(spark, value):
    return {name: spark.createDataFrame([(1, f"{name} {value}")], "id long, value string") for name in ("a", "b", "c")}


def values(store, version=None):
    return sorted(row.value for df in store.read(version).values() for row in df.collect())


@pytest.fixture
def store(spark):
    return VersionStore(spark, fresh_folder(spark, "store"))


def test_versions_replace_each_other_as_a_whole(spark, store):
    assert store.current() is None
    with pytest.raises(ValueError):
        store.read()
    assert store.publish(tables(spark, 1), "monday") == 1
    assert store.publish(tables(spark, 2), "tuesday") == 2
    assert store.current() == 2
    assert values(store) == ["a 2", "b 2", "c 2"] and values(store, 1) == ["a 1", "b 1", "c 1"]
    store.go_back(1)
    assert store.current() == 1 and values(store) == ["a 1", "b 1", "c 1"]
    assert store.publish(tables(spark, 3), "wednesday") == 3
    assert values(store) == ["a 3", "b 3", "c 3"]
    with pytest.raises(ValueError):
        store.go_back(9)


@pytest.mark.parametrize("broken", ["a", "b", "c"])
def test_a_stopped_run_changes_nothing_and_can_be_repeated(spark, store, broken):
    store.publish(tables(spark, 1), "monday")
    failing = tables(spark, 2)
    failing[broken] = failing[broken].selectExpr("id", "raise_error('stopped') AS value")
    with pytest.raises(Exception, match="stopped"):
        store.publish(failing, "tuesday")
    assert store.current() == 1 and values(store) == ["a 1", "b 1", "c 1"]
    assert store.publish(tables(spark, 2), "tuesday") == 2
    assert store.publish(tables(spark, 7), "tuesday") == 2  # finished before, so nothing happens
    assert values(store) == ["a 2", "b 2", "c 2"]


def test_two_runs_at_once(spark, store):
    store.publish(tables(spark, 1), "monday")
    with pytest.raises(RuntimeError, match="same time"):
        store._append(Entry(1, 2, "tuesday", ("a",)))
    assert store.current() == 1
