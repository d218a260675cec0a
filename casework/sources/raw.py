"""Reading landed raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import duck, strict_timestamp


def read_raw_year(raw: DataFrame, year: int) -> DataFrame:
    """Raw rows whose creation text parses to a time in calendar ``year``; all columns as they are.

    On a landing folder partitioned by ``created_year`` the partition filter is
    added as well, so only that year's folders are listed and scanned.
    """
    if "created_year" in raw.columns:
        raw = raw.where(F.col("created_year") == year)
    return raw.where(F.year(strict_timestamp("created_date")) == year)


# DuckDB statement stating the same result over the raw_requests view.

READ_RAW_YEAR_SQL = f"SELECT * FROM raw_requests WHERE extract(year FROM {duck.ts('created_date')}) = 2024"
