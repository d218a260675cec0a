"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _exact(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        return tuple(_exact(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dict):
        return tuple(_exact(x) for x in v.values())
    return v


def _rows(rows) -> list[tuple]:
    pairs = [(tuple(_norm(x) for x in r), tuple(_exact(x) for x in r)) for r in rows]
    pairs.sort(key=lambda p: _key(p[0]))
    return [p[1] for p in pairs]


def spark_rows(df: DataFrame) -> list[tuple]:
    return _rows(df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


# Spark type -> DuckDB type of the same values (Spark's timestamp is an instant).
TYPE_NAMES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
              "timestamp": "TIMESTAMP WITH TIME ZONE", "date": "DATE", "boolean": "BOOLEAN",
              "array<string>": "VARCHAR[]"}


def assert_same(df: DataFrame, con, sql: str, columns_must_match: bool = True):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if columns_must_match:
        described = con.execute(f"DESCRIBE {sql}").fetchall()
        assert df.columns == [d[0] for d in described], (df.columns, [d[0] for d in described])
        for (name, spark_type), d in zip(df.dtypes, described):
            if not spark_type.startswith("struct"):
                assert TYPE_NAMES.get(spark_type) == d[1], (name, spark_type, d[1])
    assert len(got) == len(want), (len(got), len(want))
    if not _close(tuple(got), tuple(want)):
        diff = [(a, b) for a, b in zip(got, want) if not _close(a, b)][:5]
        raise AssertionError(f"first differing rows (spark, duckdb): {diff}")
