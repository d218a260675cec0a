"""Reading the paged JSON feed as tables.

A fetch run walks monthly windows of ``created_date`` with offset and limit.
Every HTTP page it fetched is one row of the pages table (``feed_pages``):
failed fetches (status other than 200) carry an error object and are retried
as new rows, and a slot (run, window, offset) may be fetched successfully more
than once. A successful body is a JSON array of records whose keys are sparse:
a missing value is absent or an explicit ``null``, key order varies, and rare
unknown fields appear.

Decoding uses the declared record schema with ``from_json``, so values land by
name, absent and ``null`` both give NULL, unknown fields are ignored and the
nested ``location`` record becomes a struct. Everything stays in the JVM.

The page walk (what a fetch run keeps) is expressed relationally: keep the
latest successful fetch of each slot, then, per window in offset order, stop
at the first empty page and keep at most ``row_cap`` records, trimming the page
that crosses the cap. Pages are partitioned once by (run, window); the
running sums are window functions over page rows (a handful per window),
computed from record counts measured without decoding the bodies.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.functions import strict_timestamp
from casework.operators.ranking import first_n
from casework.schema import RAW_FIELDS, RECORD_SCHEMA

log = logging.getLogger(__name__)

RECORDS_TYPE = T.ArrayType(RECORD_SCHEMA)
SLOT = ["run_id", "window_start", "page_offset"]
WINDOW = ["run_id", "window_start"]
DECLARED_FIELDS = RAW_FIELDS + ["location"]


def decode_body(body) -> Column:
    """The records of a page body as an array of structs (NULL when the body is not an array)."""
    return F.from_json(body if isinstance(body, Column) else F.col(body), RECORDS_TYPE)


def successful(pages: DataFrame) -> DataFrame:
    """Pages fetched with HTTP status 200."""
    return pages.where(F.col("http_status") == 200)


def decode_records(pages: DataFrame) -> DataFrame:
    """One row per record of every successful page, retried duplicates included; no cap."""
    return (successful(pages)
            .select("page_id", F.explode(decode_body("body")).alias("r"))
            .select("page_id", *[F.col(f"r.{c}").alias(c) for c in RAW_FIELDS], F.col("r.location").alias("location")))


def latest_successful_pages(pages: DataFrame, slot=SLOT, cluster=None, with_body: bool = True) -> DataFrame:
    """The latest successful fetch of each slot (ties to the larger page id), with its record count ``n``.

    ``cluster`` optionally names leading slot columns to hash-partition by
    first, so that later per-window steps need no further shuffle. The count
    is measured before any shuffle; without ``with_body`` the bodies are not
    carried at all.
    """
    n = F.coalesce(F.json_array_length("body"), F.lit(0)).cast("long").alias("n")
    body = ["body"] if with_body else []
    ok = successful(pages).select(*slot, "page_id", "fetched_at", "row_cap", "page_limit", *body, n)
    if cluster:
        ok = ok.repartition(*cluster)
    packed = F.struct(F.col("fetched_at").alias("__o0"), F.col("page_id").alias("__o1"),
                      *[F.col(c) for c in ok.columns if c not in slot])
    best = ok.groupBy(*slot).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(c) if c in slot else F.col(f"__best.{c}").alias(c) for c in ok.columns])


def fetch_counts(pages: DataFrame, page_size: int | None = None) -> DataFrame:
    """One row: the number of pages with records, and of records in them; a repeated fetch counts once.

    Where pages land as several rows, ``page_size`` tells the first row of each: only that one asks for so many records.
    """
    first = F.lit(True) if page_size is None else F.col("page_limit") == page_size
    return (latest_successful_pages(pages, with_body=False)
            .agg(F.count_if((F.col("n") > 0) & first).alias("pages"), F.coalesce(F.sum("n"), F.lit(0)).alias("records")))


def walk_plan(latest: DataFrame) -> DataFrame:
    """Add what the walk keeps of each page to the latest successful pages.

    Per slot: ``avail`` (records on earlier pages of the window), ``reached``
    (false once an earlier page was empty) and ``keep`` (records of this page
    kept), from the page record counts ``n``.
    """
    before = Window.partitionBy(*WINDOW).orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    walked = (latest
              .withColumn("avail", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))
              .withColumn("reached", F.coalesce(F.min((F.col("n") > 0)).over(before), F.lit(True))))
    room = F.greatest(F.lit(0), F.col("row_cap") - F.col("avail"))
    return walked.withColumn("keep", F.when(F.col("reached"), F.least(F.col("n"), room)).otherwise(F.lit(0)))


def walked_pages(pages: DataFrame) -> DataFrame:
    """Latest successful page per slot with what the walk keeps of it and its decoded records ``recs``.

    Pages are hash-partitioned once by (run, window): that single exchange
    serves both the per-slot choice and the per-window running sums, so page
    bodies are shuffled only once. A window holds at most ``row_cap`` records.
    """
    latest = latest_successful_pages(pages, cluster=WINDOW)
    return walk_plan(latest).withColumn("recs", decode_body("body")).drop("body")


def walk_records(pages: DataFrame, extra=("page_id",)) -> DataFrame:
    """Records the page walk keeps, in page order, with ``extra`` page columns in front."""
    walked = walked_pages(pages).where(F.col("keep") > 0)
    exploded = walked.select(*WINDOW, "page_offset", "page_id", "fetched_at", "keep",
                             F.posexplode("recs").alias("pos", "r"))
    kept = exploded.where(F.col("pos") < F.col("keep"))
    return kept.select(*[F.col(c) for c in extra],
                       *[F.col(f"r.{c}").alias(c) for c in RAW_FIELDS],
                       F.col("r.location").alias("location"))


def paged_scan(pages: DataFrame) -> DataFrame:
    """Every record the page walk keeps, with its page id and nested location."""
    return walk_records(pages)


def date_range_scan(pages: DataFrame, start: str, end: str) -> DataFrame:
    """Records of the page walk whose creation time lies in ``[start, end)``.

    The bounds are feed date text (``yyyy-MM-ddTHH:mm:ss.SSS``); unparseable or
    missing creation dates are excluded, as a server-side filter would do.
    """
    created = strict_timestamp("created_date")
    lo, hi = strict_timestamp(F.lit(start)), strict_timestamp(F.lit(end))
    return walk_records(pages).where((created >= lo) & (created < hi))


def window_audit(pages: DataFrame) -> DataFrame:
    """Per (run, window): fetches, failures, records kept, cap reached, ended by an empty page."""
    fetches = pages.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("http_status") != 200).alias("n_failed"))
    walked = walk_plan(latest_successful_pages(pages, cluster=WINDOW, with_body=False))
    read = walked.where("reached").groupBy(*WINDOW).agg(
        F.sum("n").alias("available"),
        F.sum("keep").alias("n_records"),
        F.max("row_cap").alias("row_cap"),
        F.max((F.col("n") == 0)).alias("ended_empty"))
    joined = fetches.join(read, WINDOW, "left")
    return joined.select(
        *WINDOW, "n_fetches", "n_failed",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"),
        F.coalesce(F.col("available") >= F.col("row_cap"), F.lit(False)).alias("cap_reached"),
        F.coalesce(F.col("ended_empty"), F.lit(False)).alias("ended_empty"))


def warn_capped_windows(audit: DataFrame) -> list[tuple[int, str]]:
    """Log a warning for every window whose records reached the run's row cap.

    Only capped windows come back to the driver: at most one row per window.
    """
    capped = [(r.run_id, r.window_start) for r in audit.where("cap_reached").select(*WINDOW).collect()]
    for run_id, window_start in capped:
        log.warning("fetch run %s reached its row cap in the window starting %s", run_id, window_start)
    return capped


def feed_schema_drift(pages: DataFrame) -> DataFrame:
    """Which top-level field names records carry, how often explicitly null, and whether declared."""
    as_maps = F.from_json(F.col("body"), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    entries = (successful(pages).select(F.explode(as_maps).alias("m"))
               .select(F.explode("m").alias("field", "value")))
    return (entries.groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_present"), F.count_if(F.col("value").isNull()).alias("n_null"))
            .withColumn("declared", F.col("field").isin(DECLARED_FIELDS)))


def union_batches(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed raw rows plus every decoded record (stamped with its page's fetch time), by name."""
    decoded = (successful(pages)
               .select("fetched_at", F.explode(decode_body("body")).alias("r"))
               .select(*[F.col(f"r.{c}").alias(c) for c in RAW_FIELDS],
                       F.col("r.location").alias("location"), "fetched_at"))
    return raw.unionByName(decoded, allowMissingColumns=True)


def numeric_key_order(key: str = "unique_key") -> list[Column]:
    """Order by the key read as a number, non-numeric keys last, then as text."""
    as_number = F.when(F.col(key).rlike(r"^\s*[0-9]{1,38}\s*$"), F.trim(F.col(key)).try_cast("decimal(38,0)"))
    return [as_number.asc_nulls_last(), F.col(key).asc_nulls_last()]


def bootstrap_records(pages: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records in numeric key order from the latest successful fetch of every slot.

    Computed eagerly with a distributed cut (:func:`casework.operators.ranking.first_n`),
    so no single task gathers the candidates.
    """
    latest = latest_successful_pages(pages)
    records = (latest.select(F.explode(decode_body("body")).alias("r"))
               .select(*[F.col(f"r.{c}").alias(c) for c in RAW_FIELDS], F.col("r.location").alias("location")))
    return first_n(records, numeric_key_order(), n)


# DuckDB statements stating the same results over the feed_pages view.

def _record_fields(alias: str = "r") -> str:
    cols = [f"{alias}.{c} AS {c}" for c in RAW_FIELDS]
    return ", ".join(cols) + f", {alias}.location AS location"


_RECORD_TYPE = json.dumps([
    {**{c: "VARCHAR" for c in RAW_FIELDS},
     "location": {"latitude": "VARCHAR", "longitude": "VARCHAR", "human_address": "VARCHAR"}}
])

DECODE_RECORDS_SQL = f"""
SELECT page_id, {_record_fields()} FROM (
  SELECT page_id, unnest(from_json(body, '{_RECORD_TYPE}')) AS r
  FROM feed_pages WHERE http_status = 200)
"""

_WALK_SQL = f"""
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, window_start, page_offset
                               ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM feed_pages WHERE http_status = 200),
latest AS (
  SELECT run_id, window_start, page_offset, page_id, fetched_at, row_cap,
         from_json(body, '{_RECORD_TYPE}') AS recs
  FROM ok WHERE rn = 1),
sized AS (SELECT *, coalesce(len(recs), 0) AS n FROM latest),
walked AS (
  SELECT *,
    coalesce(sum(n) OVER (PARTITION BY run_id, window_start ORDER BY page_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS avail,
    coalesce(bool_and(n > 0) OVER (PARTITION BY run_id, window_start ORDER BY page_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS reached
  FROM sized),
kept AS (
  SELECT *, CASE WHEN reached THEN least(n, greatest(0, row_cap - avail)) ELSE 0 END AS keep FROM walked),
recs AS (
  SELECT page_id, run_id, window_start, page_offset, fetched_at, keep,
         unnest(recs) AS r, generate_subscripts(recs, 1) AS pos
  FROM kept WHERE keep > 0)
"""

PAGED_SCAN_SQL = _WALK_SQL + f"SELECT page_id, {_record_fields()} FROM recs WHERE pos <= keep"

DATE_RANGE_SCAN_SQL = (
    _WALK_SQL
    + f"SELECT page_id, {_record_fields()} FROM recs WHERE pos <= keep "
    + "AND try_strptime(CASE WHEN regexp_full_match(r.created_date, "
    + "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}') THEN r.created_date END, '%Y-%m-%dT%H:%M:%S.%g') "
    + ">= TIMESTAMP '2024-01-01 00:00:00' "
    + "AND try_strptime(CASE WHEN regexp_full_match(r.created_date, "
    + "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}') THEN r.created_date END, '%Y-%m-%dT%H:%M:%S.%g') "
    + "< TIMESTAMP '2025-01-01 00:00:00'"
)

FETCH_YEAR_PAGES_SQL = (
    _WALK_SQL
    + "SELECT run_id, window_start, " + ", ".join(f"r.{c} AS {c}" for c in RAW_FIELDS)
    + " FROM recs WHERE pos <= keep"
)

PAGE_FETCH_AUDIT_SQL = (
    _WALK_SQL.replace("recs AS (", "unused AS (")
    + """
SELECT f.run_id, f.window_start, f.n_fetches, f.n_failed,
       coalesce(w.n_records, 0)::BIGINT AS n_records,
       coalesce(w.available >= w.row_cap, false) AS cap_reached,
       coalesce(w.ended_empty, false) AS ended_empty
FROM (SELECT run_id, window_start, count(*) AS n_fetches,
             count(*) FILTER (WHERE http_status <> 200) AS n_failed
      FROM feed_pages GROUP BY 1, 2) f
LEFT JOIN (SELECT run_id, window_start, sum(n) AS available, sum(keep) AS n_records,
                  max(row_cap) AS row_cap, bool_or(n = 0) AS ended_empty
           FROM kept WHERE reached GROUP BY 1, 2) w
USING (run_id, window_start)
"""
)

UNION_BATCHES_SQL = f"""
SELECT * FROM raw_requests
UNION ALL
SELECT {', '.join(f'r.{c} AS {c}' for c in RAW_FIELDS)}, r.location AS location, fetched_at FROM (
  SELECT fetched_at, unnest(from_json(body, '{_RECORD_TYPE}')) AS r
  FROM feed_pages WHERE http_status = 200)
"""

FEED_SCHEMA_DRIFT_SQL = """
WITH recs AS (SELECT unnest(from_json(body, '["json"]')) AS rec FROM feed_pages WHERE http_status = 200),
fields AS (SELECT rec, unnest(json_keys(rec)) AS field FROM recs)
SELECT field, count(*) AS n_present,
       count(*) FILTER (WHERE json_type(rec, '$."' || field || '"') = 'NULL') AS n_null,
       field IN (""" + ", ".join(f"'{c}'" for c in DECLARED_FIELDS) + """) AS declared
FROM fields GROUP BY field
"""

BOOTSTRAP_FETCH_SQL = f"""
SELECT {', '.join(f'r.{c} AS {c}' for c in RAW_FIELDS)}, r.location AS location FROM (
  SELECT unnest(from_json(body, '{_RECORD_TYPE}')) AS r FROM (
    SELECT body, row_number() OVER (PARTITION BY run_id, window_start, page_offset
                                    ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM feed_pages WHERE http_status = 200)
  WHERE rn = 1)
"""
