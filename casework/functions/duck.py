"""DuckDB spellings of the column functions, used to state expected results in SQL.

They mirror :mod:`casework.functions.columns` and serve the tests that compare
each job with an independent DuckDB statement over the same tables.
"""

from __future__ import annotations

from casework.schema import FILL_FIELDS, RAW_FIELDS

# Parsed times are zoned (an instant, like Spark's timestamp); the session time zone is UTC.
STRICT_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}') "
    "THEN CAST(try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%g') AS TIMESTAMPTZ) END"
)
DOUBLE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
OUTSIDE_SQL = (
    "coalesce(({lat}) < 40.4774 OR ({lat}) > 40.9176 OR ({lon}) < -74.2591 OR ({lon}) > -73.7002, false)"
)
INVALID_ZIP_SQL = (
    "(coalesce({z}, 'N/A') <> 'N/A' AND NOT coalesce(CASE WHEN regexp_full_match(trim(coalesce({z}, 'N/A'), ' \\t\\n\\r'), '[0-9]{{1,18}}') "
    "THEN TRY_CAST(trim(coalesce({z}, 'N/A'), ' \\t\\n\\r') AS BIGINT) BETWEEN 10001 AND 11699 END, false))"
)
INVALID_AGENCY_SQL = (
    "({a} IS NOT NULL AND {a} NOT IN ('DCWP', 'DEP', 'DHS', 'DOB', 'DOE', 'DOHMH', 'DOS', 'DOT', 'DPR', "
    "'DSNY', 'EDC', 'HPD', 'NYPD', 'OTI', 'TLC'))"
)


def ts(c: str) -> str:
    """Strict feed-date parsing of column ``c``."""
    return STRICT_TS_SQL.format(c=c)


def dbl(c: str) -> str:
    """Strict decimal parsing of column ``c``."""
    return DOUBLE_SQL.format(c=c)




def clean_select(source: str = "raw_requests", keep_fetched_at: bool = True) -> str:
    """SELECT of cleaned keyed rows: 33 cleaned columns (plus fetched_at) in raw order."""
    exprs = []
    for c in RAW_FIELDS:
        if c in ("created_date", "closed_date", "resolution_action_updated_date", "due_date"):
            e = ts(c)
        elif c in ("latitude", "longitude"):
            e = dbl(c)
        elif c == "location_type":
            e = "coalesce(lower(location_type), 'N/A')"
        elif c in FILL_FIELDS:
            e = f"coalesce({c}, 'N/A')"
        elif c == "borough":
            e = "coalesce(borough, 'Unspecified')"
        else:
            e = c
        exprs.append(f"{e} AS {c}")
    if keep_fetched_at:
        exprs.append("fetched_at")
    return f"SELECT {', '.join(exprs)} FROM {source} WHERE unique_key IS NOT NULL"


def payload_order(columns, skip=()) -> str:
    """Tie-breaking ORDER BY items: the remaining columns, greatest first, NULLs last."""
    return ", ".join(f"{c} DESC NULLS LAST" for c in columns if c not in skip)
