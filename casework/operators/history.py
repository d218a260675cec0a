"""What the fetched versions of a request say about its history.

Versions of one request are the distinct keyed raw rows with a parseable
``resolution_action_updated_date``, ordered by that time, then landing time,
then status (NULL first). Copies are removed first with a map-side-combined
distinct, so repeated landings of a file never lengthen a history. No step
gathers one request's whole history into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import duck, mean_hours, strict_timestamp
from casework.operators.versions import pick_latest
from casework.schema import KEY


def versions(raw: DataFrame) -> DataFrame:
    """Distinct versions (key, updated, fetched_at, status) of keyed raw rows with a parseable update time.

    Only these four columns matter to a history: rows equal in them are
    adjacent with the same status, so they can neither add a transition nor
    move a closing or reopening. The distinct therefore runs on the narrow
    projection, never on whole rows with their long text columns.
    """
    return (raw.where(F.col(KEY).isNotNull())
            .select(KEY, strict_timestamp("resolution_action_updated_date").alias("updated"), "fetched_at", "status")
            .where(F.col("updated").isNotNull())
            .dropDuplicates())


def _order() -> Column:
    """Version order inside a key as a struct: update time, landing time, status (NULL lowest)."""
    return F.struct("updated", "fetched_at", "status")


def status_transitions(raw: DataFrame) -> DataFrame:
    """Counts of consecutive version pairs whose status differs (NULL compares as a value).

    Versions are range-partitioned on (key, version order), so one request
    with a very long history is spread over several tasks instead of one.
    Pairs inside a slice come from a window over (slice, key); pairs that
    straddle two slices come from a small table holding each slice's first
    and last version.
    """
    v = versions(raw)
    sort = [F.col(KEY), F.col("updated"), F.col("fetched_at"), F.asc_nulls_first("status")]
    ranged = v.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("pid", F.spark_partition_id())
    w = Window.partitionBy("pid", KEY).orderBy("updated", "fetched_at", F.asc_nulls_first("status"))
    inside = (ranged.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                            F.row_number().over(w).alias("pos"))
              .where(F.col("pos") > 1).drop("pos"))
    edge = F.struct(KEY, "updated", "fetched_at", "status")
    ends = ranged.groupBy("pid").agg(F.min(edge).alias("first"), F.max(edge).alias("last"))
    prev_last = F.lag("last").over(Window.orderBy("pid"))
    across = (ends.select("first", prev_last.alias("prev"))
              .where(F.col("prev").isNotNull() & (F.col(f"prev.{KEY}") == F.col(f"first.{KEY}")))
              .select(F.col("prev.status").alias("from_status"), F.col("first.status").alias("to_status")))
    changed = inside.unionByName(across).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))


def reopened_requests(raw: DataFrame) -> DataFrame:
    """Requests with a Closed version followed later by a not-Closed one (NULL status included).

    ``closed_at`` is the update time of the first such closed version and
    ``reopened_at`` that of the first not-closed version after it. Built from
    grouped minima and maxima joined on the key, so no request's history has
    to fit one task: the last not-closed version bounds the closed versions
    that count, the first of those is the closing, and the first not-closed
    version after it is the reopening.
    """
    v = versions(raw).withColumn("o", _order())
    closed = F.coalesce(F.col("status") == "Closed", F.lit(False))
    last_open = v.where(~closed).groupBy(KEY).agg(F.max("o").alias("last_open"))
    first_closed = (v.where(closed).join(last_open.hint("merge"), KEY, "inner").where(F.col("o") < F.col("last_open"))
                    .groupBy(KEY).agg(F.min("o").alias("c")))
    reopen = (v.where(~closed).join(first_closed.hint("merge"), KEY, "inner").where(F.col("o") > F.col("c"))
              .groupBy(KEY).agg(F.min("o").alias("r")))
    return first_closed.join(reopen.hint("merge"), KEY, "inner").select(
        KEY, F.col("c.updated").alias("closed_at"), F.col("r.updated").alias("reopened_at"))


def _newest(raw: DataFrame, *cols: str) -> DataFrame:
    """Per keyed request, the given columns of its newest version (update, close, status, landing order)."""
    keyed = raw.where(F.col(KEY).isNotNull())
    order = [strict_timestamp("resolution_action_updated_date"), strict_timestamp("closed_date"),
             F.col("status"), F.col("fetched_at")]
    return pick_latest(keyed.select(KEY, "resolution_action_updated_date", "closed_date", "status", "fetched_at", *cols),
                       KEY, order, payload=[KEY, *cols])


def reopen_rate_by_type(raw: DataFrame) -> DataFrame:
    """Per complaint type (of the newest version): requests that reached Closed and the share later reopened.

    A type whose requests are often reopened may be closed too early.
    """
    closed_keys = versions(raw).where(F.col("status") == "Closed").select(KEY).distinct()
    reopened = reopened_requests(raw).select(KEY, F.lit(1).alias("again"))
    return (closed_keys.join(_newest(raw, "complaint_type").hint("merge"), KEY, "inner")
            .join(reopened.hint("merge"), KEY, "left")
            .groupBy("complaint_type")
            .agg(F.count(F.lit(1)).alias("n_closed"), F.count("again").alias("n_reopened"))
            .withColumn("reopen_pct", F.col("n_reopened") * 100 / F.col("n_closed")))


def first_response_hours_by_agency(raw: DataFrame) -> DataFrame:
    """Per agency (of the newest version): requests acted on and mean hours until the first action.

    The first action is the earliest version whose status is known and not
    Open; hours run from the newest version's creation time to that version's
    update time (negatives kept). Requests never acted on are left out.
    """
    acted = (versions(raw).where(F.col("status").isNotNull() & (F.col("status") != "Open"))
             .groupBy(KEY).agg(F.min(_order()).alias("first")))
    newest = _newest(raw, "agency", "created_date").withColumn("created", strict_timestamp("created_date"))
    return (acted.join(newest.hint("merge"), KEY, "inner").where(F.col("created").isNotNull())
            .groupBy("agency")
            .agg(F.count(F.lit(1)).alias("n_requests"), mean_hours(F.col("created"), F.col("first.updated")).alias("avg_hours")))


def late_cutoff_hourly_counts(raw: DataFrame, allowed_lateness_hours: int = 48) -> DataFrame:
    """Hourly creation counts accepting a row only if it landed within the lateness bound.

    A row of the clock hour starting at ``w`` counts when ``fetched_at`` is at
    most ``allowed_lateness_hours`` after ``w + 1 hour``; later rows are
    dropped and reported per window. Whole-row copies count once.
    """
    created = strict_timestamp("created_date")
    rows = (raw.where(F.col(KEY).isNotNull()).dropDuplicates()
            .select(F.date_trunc("hour", created).alias("window_start"), "fetched_at")
            .where(F.col("window_start").isNotNull()))
    deadline = F.col("window_start") + F.expr(f"INTERVAL {allowed_lateness_hours + 1} HOURS")
    on_time = F.col("fetched_at") <= deadline
    return rows.groupBy("window_start").agg(
        F.count_if(on_time).alias("n_rows"), F.count_if(~on_time).alias("n_dropped"))


# DuckDB statements stating the same results over the raw_requests view.

_VERSIONS_SQL = f"""
SELECT unique_key, {duck.ts('resolution_action_updated_date')} AS updated, fetched_at, status
FROM (SELECT DISTINCT * FROM raw_requests WHERE unique_key IS NOT NULL)
WHERE {duck.ts('resolution_action_updated_date')} IS NOT NULL
"""

STATUS_TRANSITIONS_SQL = f"""
WITH v AS (
  SELECT status AS to_status,
         lag(status) OVER w AS from_status, row_number() OVER w AS pos
  FROM ({_VERSIONS_SQL})
  WINDOW w AS (PARTITION BY unique_key ORDER BY updated, fetched_at, status ASC NULLS FIRST))
SELECT from_status, to_status, count(*) AS n FROM v
WHERE pos > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""

REOPENED_REQUESTS_SQL = f"""
WITH v AS (
  SELECT unique_key, updated, status,
         row_number() OVER (PARTITION BY unique_key ORDER BY updated, fetched_at, status ASC NULLS FIRST) AS pos
  FROM ({_VERSIONS_SQL})),
c AS (
  SELECT a.unique_key, a.pos, a.updated AS closed_at,
         (SELECT b.updated FROM v b WHERE b.unique_key = a.unique_key AND b.pos > a.pos
            AND b.status IS DISTINCT FROM 'Closed' ORDER BY b.pos LIMIT 1) AS reopened_at
  FROM v a WHERE a.status = 'Closed')
SELECT unique_key, arg_min(closed_at, pos) AS closed_at, arg_min(reopened_at, pos) AS reopened_at
FROM c WHERE reopened_at IS NOT NULL GROUP BY unique_key
"""

LATE_CUTOFF_HOURLY_COUNTS_SQL = f"""
WITH r AS (
  SELECT date_trunc('hour', {duck.ts('created_date')}) AS window_start, fetched_at
  FROM (SELECT DISTINCT * FROM raw_requests WHERE unique_key IS NOT NULL))
SELECT window_start,
       count(*) FILTER (WHERE fetched_at <= window_start + INTERVAL 49 HOUR) AS n_rows,
       count(*) FILTER (WHERE fetched_at > window_start + INTERVAL 49 HOUR) AS n_dropped
FROM r WHERE window_start IS NOT NULL GROUP BY 1
"""

_NEWEST_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key
    ORDER BY {duck.ts('resolution_action_updated_date')} DESC NULLS LAST, {duck.ts('closed_date')} DESC NULLS LAST,
             status DESC NULLS LAST, fetched_at DESC NULLS LAST, {{payload}}) AS rn
  FROM raw_requests WHERE unique_key IS NOT NULL)
WHERE rn = 1
"""

REOPEN_RATE_BY_TYPE_SQL = f"""
WITH closed AS (SELECT DISTINCT unique_key FROM ({_VERSIONS_SQL}) WHERE status = 'Closed'),
t AS ({_NEWEST_SQL.replace('{payload}', 'complaint_type DESC NULLS LAST')}),
reo AS ({REOPENED_REQUESTS_SQL})
SELECT t.complaint_type, count(*) AS n_closed, count(reo.unique_key) AS n_reopened,
       100.0 * count(reo.unique_key) / count(*) AS reopen_pct
FROM closed JOIN t USING (unique_key) LEFT JOIN reo USING (unique_key)
GROUP BY 1
"""

FIRST_RESPONSE_HOURS_BY_AGENCY_SQL = f"""
WITH acted AS (
  SELECT unique_key, arg_min(updated, (updated, fetched_at, status)) AS first_at
  FROM ({_VERSIONS_SQL}) WHERE status IS NOT NULL AND status <> 'Open' GROUP BY 1),
n AS ({_NEWEST_SQL.replace('{payload}', 'agency DESC NULLS LAST, created_date DESC NULLS LAST')})
SELECT n.agency, count(*) AS n_requests,
       CAST(sum(epoch_us(acted.first_at) - epoch_us({duck.ts('n.created_date')})) AS DOUBLE)
         / (count(*) * 3600000000.0) AS avg_hours
FROM acted JOIN n USING (unique_key)
WHERE {duck.ts('n.created_date')} IS NOT NULL
GROUP BY 1
"""
