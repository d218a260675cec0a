"""Row-level cleaning of landed raw rows.

Each step is a narrow projection or filter, so Catalyst collapses the whole
chain into one scan-side projection inside a single whole-stage-codegen span.
The order matters and is kept: ``location_type`` is lower-cased *before*
missing values are filled, so a sent ``'N/A'`` becomes ``'n/a'`` while a NULL
becomes ``'N/A'``. Cleaning is therefore not idempotent; always start from raw
text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import duck, strict_timestamp, to_double
from casework.schema import (
    COORD_FIELDS,
    DATE_FIELDS,
    FILL_FIELDS,
    KEY,
    MISSING_BOROUGH,
    MISSING_TEXT,
    RAW_FIELDS,
)


def drop_nested(df: DataFrame, cols: Iterable[str] = ("location",)) -> DataFrame:
    """Remove nested feed records (by default ``location``); other columns stay as they are."""
    return df.drop(*cols)


def require_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep rows whose key is not NULL; empty or blank keys stay."""
    return df.where(F.col(key).isNotNull())


def parse_timestamps(df: DataFrame, cols: Iterable[str] = DATE_FIELDS) -> DataFrame:
    """Parse date text in the exact feed form as zone-less wall-clock time; bad text gives NULL."""
    return df.withColumns({c: strict_timestamp(c) for c in cols})


def cast_coordinates(df: DataFrame, cols: Iterable[str] = COORD_FIELDS) -> DataFrame:
    """Convert coordinate text to DOUBLE; non-numbers give NULL."""
    return df.withColumns({c: to_double(c) for c in cols})


def fold_case(df: DataFrame, cols: Iterable[str] = ("location_type",)) -> DataFrame:
    """Lower-case the given text columns (no trimming); NULL stays NULL."""
    return df.withColumns({c: F.lower(F.col(c)) for c in cols})


def fill_borough(df: DataFrame, value: str = MISSING_BOROUGH) -> DataFrame:
    """A NULL borough becomes ``'Unspecified'``."""
    return df.fillna({"borough": value})


def fill_missing_text(df: DataFrame, cols: Iterable[str] = FILL_FIELDS, value: str = MISSING_TEXT) -> DataFrame:
    """NULL becomes ``'N/A'`` in the listed text columns; other values keep their case."""
    return df.fillna(value, subset=list(cols))


def clean_rows(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Full per-row cleaning of keyed raw rows, keeping ``fetched_at`` for version ordering.

    Returns the 33 cleaned fields followed by ``fetched_at`` and any ``extra``
    columns passed through unchanged; the nested ``location`` record is dropped.
    """
    keep = [c for c in RAW_FIELDS] + (["fetched_at"] if "fetched_at" in raw.columns else []) + list(extra)
    df = require_key(raw).select(*keep)
    df = parse_timestamps(df)
    df = cast_coordinates(df)
    df = fold_case(df)
    df = fill_missing_text(df)
    return fill_borough(df)


# DuckDB statements stating the same results over the raw_requests view.

PARSE_TIMESTAMPS_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"{duck.ts(c)} AS {c}" for c in DATE_FIELDS) + ") FROM raw_requests"
)
CAST_COORDINATES_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"{duck.dbl(c)} AS {c}" for c in COORD_FIELDS) + ") FROM raw_requests"
)
DROP_NESTED_SQL = "SELECT * EXCLUDE (location) FROM raw_requests"
REQUIRE_KEY_SQL = "SELECT * FROM raw_requests WHERE unique_key IS NOT NULL"
FOLD_CASE_SQL = "SELECT * REPLACE (lower(location_type) AS location_type) FROM raw_requests"
FILL_BOROUGH_SQL = "SELECT * REPLACE (coalesce(borough, 'Unspecified') AS borough) FROM raw_requests"
FILL_MISSING_TEXT_SQL = (
    "SELECT * REPLACE (" + ", ".join(f"coalesce({c}, 'N/A') AS {c}" for c in FILL_FIELDS) + ") FROM raw_requests"
)
