"""Data-quality checks over landed raw rows and the curated tables.

Checks return small DataFrames instead of printing, so a run can store them
next to its output. Scalar checks over one input are fused into a single
aggregate (one scan, one tiny shuffle). Unless stated otherwise the raw checks
see keyed rows before any deduplication: copies and versions all count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import invalid_agency, invalid_zip, outside_bounds, strict_timestamp, to_double
from casework.functions.columns import elapsed_whole
from casework.functions.duck import INVALID_AGENCY_SQL, INVALID_ZIP_SQL, OUTSIDE_SQL
from casework.functions.duck import dbl as _dbl
from casework.functions.duck import ts as _ts
from casework.schema import (
    COORD_FIELDS,
    DATE_FIELDS,
    DOMAIN_FIELDS,
    KEY,
    MISSING_TEXT,
)


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col(KEY).isNotNull())


def _stack(df: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turn one wide row of named values into (name, value) rows."""
    return df.unpivot([], list(names), name_col, value_col)


def row_count_parity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count per table and whether all counts agree (same flag on every row)."""
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    everything = Window.partitionBy()
    return counts.withColumn("matches", F.min("n_rows").over(everything) == F.max("n_rows").over(everything))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count for every column of every table; sentinel text is not NULL."""
    out = None
    for name, df in tables.items():
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        tall = _stack(wide, df.columns, "column_name", "n_nulls").select(
            F.lit(name).alias("table_name"), "column_name", "n_nulls")
        out = tall if out is None else out.unionByName(tall)
    return out


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys found on two or more keyed raw rows, with their row counts."""
    return (_keyed(raw).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def date_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest parseable creation time of keyed raw rows."""
    created = strict_timestamp("created_date")
    return _keyed(raw).agg(F.min(created).alias("min_date"), F.max(created).alias("max_date"))


def value_domains(raw: DataFrame, cols: Sequence[str] = DOMAIN_FIELDS) -> DataFrame:
    """Distinct cleaned values of categorical columns, as (column_name, value) rows.

    ``location_type`` is lower-cased then filled, ``address_type`` and
    ``vehicle_type`` are filled, ``status`` stays as sent.
    """
    cleaned = {
        "location_type": F.coalesce(F.lower("location_type"), F.lit(MISSING_TEXT)),
        "address_type": F.coalesce(F.col("address_type"), F.lit(MISSING_TEXT)),
        "vehicle_type": F.coalesce(F.col("vehicle_type"), F.lit(MISSING_TEXT)),
    }
    projected = _keyed(raw).select(*[cleaned.get(c, F.col(c)).alias(c) for c in cols])
    return _stack(projected, cols, "column_name", "value").distinct()


def _count_one(raw: DataFrame, flag: Column) -> DataFrame:
    return _keyed(raw).agg(F.count_if(flag).alias("n_invalid"))


def count_outside_bounds(raw: DataFrame) -> DataFrame:
    """Keyed raw rows with a known coordinate outside the city box."""
    return _count_one(raw, outside_bounds(to_double("latitude"), to_double("longitude")))


def count_invalid_zips(raw: DataFrame) -> DataFrame:
    """Keyed raw rows whose ZIP is present but not a valid city ZIP."""
    return _count_one(raw, invalid_zip("incident_zip"))


def count_invalid_agencies(raw: DataFrame) -> DataFrame:
    """Keyed raw rows whose non-NULL agency code is not on the allowed list."""
    return _count_one(raw, invalid_agency("agency"))


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per converted column, present text that does not convert (NULL text is no failure)."""
    converters = {c: strict_timestamp for c in DATE_FIELDS} | {c: to_double for c in COORD_FIELDS}
    names = list(converters)
    wide = _keyed(raw).agg(*[
        F.count_if(F.col(c).isNotNull() & conv(c).isNull()).alias(c) for c, conv in converters.items()
    ])
    return _stack(wide, names, "column_name", "n_failed")


def curated_key_consistency(cd: DataFrame, loc: DataFrame, cmp: DataFrame) -> DataFrame:
    """Keys present in some but not all three curated tables, with where they are.

    One union and one aggregate (a single shuffle) instead of two full outer joins.
    """
    tagged = (cd.select(KEY, F.lit(1).alias("d"), F.lit(0).alias("l"), F.lit(0).alias("c"))
              .unionByName(loc.select(KEY, F.lit(0).alias("d"), F.lit(1).alias("l"), F.lit(0).alias("c")))
              .unionByName(cmp.select(KEY, F.lit(0).alias("d"), F.lit(0).alias("l"), F.lit(1).alias("c"))))
    per_key = tagged.groupBy(KEY).agg(
        (F.max("d") == 1).alias("in_details"),
        (F.max("l") == 1).alias("in_location"),
        (F.max("c") == 1).alias("in_complaint"))
    return per_key.where(~(F.col("in_details") & F.col("in_location") & F.col("in_complaint")))


def check_flags() -> dict[str, Column]:
    """The report's row-level checks over raw text, as 0/1 integer columns."""
    return {
        "outside_bounds": outside_bounds(to_double("latitude"), to_double("longitude")).cast("int"),
        "invalid_zip": invalid_zip("incident_zip").cast("int"),
        "invalid_agency": invalid_agency("agency").cast("int"),
        "bad_created_date": (F.col("created_date").isNotNull()
                             & strict_timestamp("created_date").isNull()).cast("int"),
    }


CHECK_PREFIX = "check_"
REPORT_ORDER = ["rows", "duplicate_keys", "outside_bounds", "invalid_zip", "invalid_agency", "bad_created_date"]


def per_key_check_aggregates() -> list[Column]:
    """Aggregates over one key's raw rows: row count and the sum of each check flag."""
    return [F.count(F.lit(1)).alias(f"{CHECK_PREFIX}rows")] + [
        F.sum(f"{CHECK_PREFIX}{name}").alias(f"{CHECK_PREFIX}{name}") for name in check_flags()]


def report_from_per_key(per_key: DataFrame) -> DataFrame:
    """The (check, n) report from per-key check sums (one row per key)."""
    wide = per_key.agg(
        F.coalesce(F.sum(f"{CHECK_PREFIX}rows"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(F.col(f"{CHECK_PREFIX}rows") > 1).cast("long").alias("duplicate_keys"),
        *[F.coalesce(F.sum(f"{CHECK_PREFIX}{name}"), F.lit(0)).cast("long").alias(name) for name in check_flags()])
    return _stack(wide, REPORT_ORDER, "check", "n")


def quality_report(raw: DataFrame) -> DataFrame:
    """All raw-row checks in one job, as (check, n) rows.

    Runs on keyed rows after cleaning and before deduplication. One shuffle on
    the key carries per-key partial sums, so the duplicate-key count and the
    row-level counts come out of the same pass.
    """
    flags = _keyed(raw).select(KEY, *[c.alias(f"{CHECK_PREFIX}{n}") for n, c in check_flags().items()])
    return report_from_per_key(flags.groupBy(KEY).agg(*per_key_check_aggregates()))


# Reasons in ascending order, so the array built below is already sorted.
QUARANTINE_REASONS = ["bad_created_date", "invalid_zip", "missing_key", "outside_bounds"]


def quarantine_reasons(raw: DataFrame) -> Column:
    """Sorted array of the validation rules a raw row fails (empty when it passes)."""
    tests = {
        "bad_created_date": strict_timestamp("created_date").isNull(),
        "invalid_zip": invalid_zip("incident_zip"),
        "missing_key": F.col(KEY).isNull(),
        "outside_bounds": outside_bounds(to_double("latitude"), to_double("longitude")),
    }
    return F.array_compact(F.array(*[F.when(tests[r], F.lit(r)) for r in QUARANTINE_REASONS]))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failing rows with all columns plus ``reasons``, passing rows unchanged)."""
    tagged = raw.withColumn("reasons", quarantine_reasons(raw))
    bad = tagged.where(F.size("reasons") > 0)
    good = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def late_landing_report(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per landing month: rows, rows landing more than ``late_days`` after their update, largest lag."""
    updated = strict_timestamp("resolution_action_updated_date")
    lag_micros = F.unix_micros("fetched_at") - F.unix_micros(updated)
    return (raw.groupBy(F.trunc("fetched_at", "month").alias("fetched_month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(lag_micros > F.lit(late_days * 86_400_000_000)).alias("n_late"),
                 F.max(elapsed_whole("DAY", updated, F.col("fetched_at"))).alias("max_lag_days")))


# DuckDB statements stating the same results (views raw_requests, case_details,
# case_location, case_complaint; session time zone UTC).

ROW_COUNT_PARITY_SQL = """
WITH c AS (
  SELECT 'case_details' AS table_name, count(*) AS n_rows FROM case_details
  UNION ALL SELECT 'case_location', count(*) FROM case_location
  UNION ALL SELECT 'case_complaint', count(*) FROM case_complaint)
SELECT table_name, n_rows, (min(n_rows) OVER () = max(n_rows) OVER ()) AS matches FROM c
"""

DUPLICATE_KEYS_SQL = """
SELECT unique_key, count(*) AS n_rows FROM raw_requests WHERE unique_key IS NOT NULL
GROUP BY unique_key HAVING count(*) > 1
"""

DATE_RANGE_SQL = f"""
SELECT min({_ts('created_date')}) AS min_date, max({_ts('created_date')}) AS max_date
FROM raw_requests WHERE unique_key IS NOT NULL
"""

VALUE_DOMAINS_SQL = """
WITH k AS (SELECT * FROM raw_requests WHERE unique_key IS NOT NULL)
SELECT DISTINCT 'address_type' AS column_name, coalesce(address_type, 'N/A') AS value FROM k
UNION SELECT DISTINCT 'location_type', coalesce(lower(location_type), 'N/A') FROM k
UNION SELECT DISTINCT 'status', status FROM k
UNION SELECT DISTINCT 'vehicle_type', coalesce(vehicle_type, 'N/A') FROM k
"""

OUTSIDE_BOUNDS_SQL = f"""
SELECT count(*) FILTER (WHERE {OUTSIDE_SQL.format(lat=_dbl('latitude'), lon=_dbl('longitude'))}) AS n_invalid
FROM raw_requests WHERE unique_key IS NOT NULL
"""

INVALID_ZIPS_SQL = f"""
SELECT count(*) FILTER (WHERE {INVALID_ZIP_SQL.format(z='incident_zip')}) AS n_invalid
FROM raw_requests WHERE unique_key IS NOT NULL
"""

INVALID_AGENCIES_SQL = f"""
SELECT count(*) FILTER (WHERE {INVALID_AGENCY_SQL.format(a='agency')}) AS n_invalid
FROM raw_requests WHERE unique_key IS NOT NULL
"""

PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND ({conv(c)}) IS NULL) AS n_failed "
    f"FROM raw_requests WHERE unique_key IS NOT NULL"
    for c, conv in [(d, _ts) for d in DATE_FIELDS] + [(c, _dbl) for c in COORD_FIELDS]
)

CURATED_KEY_CONSISTENCY_SQL = """
WITH k AS (
  SELECT unique_key FROM case_details UNION SELECT unique_key FROM case_location
  UNION SELECT unique_key FROM case_complaint)
SELECT k.unique_key,
       k.unique_key IN (SELECT unique_key FROM case_details) AS in_details,
       k.unique_key IN (SELECT unique_key FROM case_location) AS in_location,
       k.unique_key IN (SELECT unique_key FROM case_complaint) AS in_complaint
FROM k
WHERE NOT (k.unique_key IN (SELECT unique_key FROM case_details)
       AND k.unique_key IN (SELECT unique_key FROM case_location)
       AND k.unique_key IN (SELECT unique_key FROM case_complaint))
"""

QUALITY_REPORT_SQL = f"""
WITH k AS (SELECT * FROM raw_requests WHERE unique_key IS NOT NULL)
SELECT 'rows' AS "check", count(*) AS n FROM k
UNION ALL SELECT 'duplicate_keys', count(*) FROM (SELECT unique_key FROM k GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'outside_bounds', count(*) FILTER (WHERE {OUTSIDE_SQL.format(lat=_dbl('latitude'), lon=_dbl('longitude'))}) FROM k
UNION ALL SELECT 'invalid_zip', count(*) FILTER (WHERE {INVALID_ZIP_SQL.format(z='incident_zip')}) FROM k
UNION ALL SELECT 'invalid_agency', count(*) FILTER (WHERE {INVALID_AGENCY_SQL.format(a='agency')}) FROM k
UNION ALL SELECT 'bad_created_date', count(*) FILTER (WHERE created_date IS NOT NULL AND ({_ts('created_date')}) IS NULL) FROM k
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH r AS (
  SELECT unique_key, fetched_at,
    list_filter([
      CASE WHEN ({_ts('created_date')}) IS NULL THEN 'bad_created_date' END,
      CASE WHEN {INVALID_ZIP_SQL.format(z='incident_zip')} THEN 'invalid_zip' END,
      CASE WHEN unique_key IS NULL THEN 'missing_key' END,
      CASE WHEN {OUTSIDE_SQL.format(lat=_dbl('latitude'), lon=_dbl('longitude'))} THEN 'outside_bounds' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM raw_requests)
SELECT unique_key, fetched_at, reasons FROM r WHERE len(reasons) > 0
"""

LATE_LANDING_REPORT_SQL = f"""
WITH r AS (
  SELECT fetched_at, {_ts('resolution_action_updated_date')} AS upd FROM raw_requests)
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS fetched_month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(fetched_at) - epoch_us(upd) > 30 * 86400000000) AS n_late,
       max(date_sub('day', upd, fetched_at)) AS max_lag_days
FROM r GROUP BY 1
"""


def _null_profile_sql() -> str:
    from casework.schema import CURATED_TABLES

    parts = []
    for table, cols in CURATED_TABLES.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS n_nulls FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
