"""Choosing among the versions of a request.

Every re-fetch of an updated request lands as a new raw row, and landed files
may be appended twice. The newest version of a request is the one with the
latest ``resolution_action_updated_date``, then the latest ``closed_date``
(NULLs last in both), then the greatest ``status`` (NULL last).

The choice is a grouped ``max`` over a struct whose leading fields are the
ordering keys, not a ``row_number`` window: the aggregate combines map-side, so
a key holding very many copies is reduced before the shuffle instead of being
pulled whole into one task. Struct comparison puts NULL below any value, which
is exactly "NULLs last" for a maximum. Remaining payload fields make full ties
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import duck, strict_timestamp
from casework.operators.cleaning import clean_rows
from casework.schema import CASE_DETAILS_COLUMNS, COMPLAINT_COLUMNS, KEY, LOCATION_COLUMNS, RAW_FIELDS

ORDER_PREFIX = "__order_"


def pick_latest(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str] | None = None,
                extra: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key``: the row whose ``order`` values are greatest (NULL lowest).

    ``order`` holds expressions evaluated on ``df``; ties on them fall to the
    payload columns compared left to right. Output columns are ``payload`` (all
    columns of ``df`` by default) in their original order, followed by any
    ``extra`` aggregate columns computed over the same key groups in the same pass.
    """
    payload = list(payload or df.columns)
    ordered = [o.alias(f"{ORDER_PREFIX}{i}") for i, o in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in payload if c != key])
    winners = df.groupBy(key).agg(F.max(packed).alias("__best"), *extra)
    extra_names = [winners.columns[i + 2] for i in range(len(extra))]
    return winners.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in payload],
                          *extra_names)


def version_order_raw() -> list[Column]:
    """Version order on raw text: parsed update time, parsed close time, status, landing time."""
    return [
        strict_timestamp("resolution_action_updated_date"),
        strict_timestamp("closed_date"),
        F.col("status"),
        F.col("fetched_at"),
    ]


def version_order_clean(has_fetched_at: bool = True) -> list[Column]:
    """Version order on cleaned rows (dates already parsed)."""
    order = [F.col("resolution_action_updated_date"), F.col("closed_date"), F.col("status")]
    if has_fetched_at:
        order.append(F.col("fetched_at"))
    return order


def latest_per_key(raw: DataFrame, key: str = KEY) -> DataFrame:
    """The latest version of each keyed raw row, with all columns as sent.

    A stale version that landed after a newer one never wins, because landing
    time only breaks ties after the update and close times and the status.
    """
    keyed = raw.where(F.col(key).isNotNull())
    return pick_latest(keyed, key, version_order_raw(), payload=raw.columns)


def drop_exact_duplicates(raw: DataFrame) -> DataFrame:
    """Cleaned keyed rows with whole-row copies removed (the 33 cleaned columns)."""
    return clean_rows(raw).select(*RAW_FIELDS).dropDuplicates()


def curate(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The curated wide table: cleaned rows, one per non-NULL key, newest version kept.

    Exact copies need no separate pass: identical rows cannot change a maximum.
    ``columns`` restricts the output (and the payload carried through the
    shuffle) to one slice; only the version-order columns are added to it, so
    the scan reads just what the slice needs.
    """
    out = list(columns or RAW_FIELDS)
    order_cols = ["resolution_action_updated_date", "closed_date", "status"]
    needed = [c for c in RAW_FIELDS if c in out or c in order_cols]
    cleaned = clean_rows(raw).select(*needed, *(["fetched_at"] if "fetched_at" in raw.columns else []))
    has_fetched = "fetched_at" in cleaned.columns
    latest = pick_latest(cleaned, KEY, version_order_clean(has_fetched), payload=cleaned.columns)
    return latest.select(*out)


# DuckDB statements stating the same results over the raw_requests view.

_RAW_PAYLOAD = duck.payload_order(RAW_FIELDS, skip={KEY})
_CLEAN_ORDER = (
    "resolution_action_updated_date DESC NULLS LAST, closed_date DESC NULLS LAST, "
    "status DESC NULLS LAST, fetched_at DESC NULLS LAST, " + _RAW_PAYLOAD
)

DROP_EXACT_DUPLICATES_SQL = f"SELECT DISTINCT * EXCLUDE (fetched_at) FROM ({duck.clean_select()})"

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key
    ORDER BY {duck.ts('resolution_action_updated_date')} DESC NULLS LAST,
             {duck.ts('closed_date')} DESC NULLS LAST,
             status DESC NULLS LAST, fetched_at DESC NULLS LAST, {_RAW_PAYLOAD}) AS rn
  FROM raw_requests WHERE unique_key IS NOT NULL)
WHERE rn = 1
"""

CURATE_SQL = f"""
SELECT {', '.join(RAW_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_CLEAN_ORDER}) AS rn
  FROM ({duck.clean_select()}))
WHERE rn = 1
"""



def _slice_sql(columns) -> str:
    needed = [c for c in RAW_FIELDS if c in columns or c in ("resolution_action_updated_date", "closed_date", "status")]
    order = ("resolution_action_updated_date DESC NULLS LAST, closed_date DESC NULLS LAST, "
             "status DESC NULLS LAST, fetched_at DESC NULLS LAST, " + duck.payload_order(needed, skip={KEY}))
    return f"""
SELECT {', '.join(columns)} FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {order}) AS rn
  FROM ({duck.clean_select()}))
WHERE rn = 1
"""


CASE_DETAILS_TABLE_SQL = _slice_sql(CASE_DETAILS_COLUMNS)
LOCATION_TABLE_SQL = _slice_sql(LOCATION_COLUMNS)
COMPLAINT_TABLE_SQL = _slice_sql(COMPLAINT_COLUMNS)
