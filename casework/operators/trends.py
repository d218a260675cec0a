"""Volumes over time: monthly series, anomalies, growth, weekly profiles and backlog.

All inputs are curated tables; time is the wall-clock ``created_date``. Work
on request rows is always an aggregate that combines map-side; windows run
only over the aggregated rows (one row per day, month or year and group),
whose size is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.schema import KEY


def _created(cd: DataFrame, *cols: str) -> DataFrame:
    return cd.where(F.col("created_date").isNotNull()).select(KEY, "created_date", *cols)


def _with_type(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    return _created(cd).join(cmp.select(KEY, "complaint_type").hint("merge"), KEY, "inner")


def monthly_volume_by_type(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Requests per (first day of creation month, complaint type)."""
    return (_with_type(cd, cmp)
            .groupBy(F.trunc("created_date", "month").alias("month"), "complaint_type")
            .agg(F.count(F.lit(1)).alias("n_requests")))


def volume_anomaly_days(cd: DataFrame, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose volume exceeds the trailing mean by more than ``sigmas`` population deviations.

    Every calendar day between the first and last creation day takes part, with
    0 for days without requests; a day needs ``window_days`` earlier days. Mean
    and variance come from exact integer sums over the trailing days.
    """
    daily = (_created(cd).groupBy(F.to_date("created_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n")))
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day"))
    full = calendar.join(daily, "day", "left").fillna(0, subset=["n"])
    trailing = Window.orderBy("day").rowsBetween(-window_days, -1)
    n = F.col("n").cast("long")
    moments = full.select(
        "day", "n",
        F.count(F.lit(1)).over(trailing).alias("k"),
        F.sum(n).over(trailing).alias("s1"),
        F.sum(n * n).over(trailing).alias("s2"))
    # Population variance from exact integer sums: (k * s2 - s1^2) / k^2.
    k = F.col("k")
    scored = moments.select(
        "day", "n", "k",
        (F.col("s1") / k).alias("baseline_mean"),
        F.sqrt((k * F.col("s2") - F.col("s1") * F.col("s1")) / (k * k)).alias("baseline_sd"))
    return (scored.where((F.col("k") == window_days)
                         & (F.col("n") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
                         & (F.col("n") > 0))
            .select("day", F.col("n").cast("long").alias("n"), "baseline_mean", "baseline_sd"))


def year_over_year_by_type(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Requests per (complaint type, creation year) with the previous year's count and growth."""
    yearly = (_with_type(cd, cmp).groupBy("complaint_type", F.year("created_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("complaint_type").orderBy("year")
    prev_year, prev_n = F.lag("year").over(w), F.lag("n").over(w)
    with_prev = yearly.withColumn(
        "prev_n", F.when(prev_year == F.col("year") - 1, prev_n).otherwise(F.lit(0)).cast("long"))
    growth = F.when(F.col("prev_n") != 0, (F.col("n") - F.col("prev_n")) * 100 / F.col("prev_n"))
    return with_prev.select("complaint_type", "year", "n", "prev_n", growth.alias("growth_pct"))


def weekday_hour_profile(cd: DataFrame) -> DataFrame:
    """Requests per (weekday 1 = Monday .. 7 = Sunday, hour of day)."""
    return (_created(cd)
            .groupBy((F.weekday("created_date") + 1).alias("weekday"), F.hour("created_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def channel_mix_by_year(cd: DataFrame) -> DataFrame:
    """Requests per (creation year, intake channel) and the channel's share of the year."""
    counts = (_created(cd, "open_data_channel_type")
              .groupBy(F.year("created_date").alias("year"), "open_data_channel_type")
              .agg(F.count(F.lit(1)).alias("n")))
    year_total = F.sum("n").over(Window.partitionBy("year"))
    return counts.withColumn("share_pct", F.col("n") * 100 / year_total)


def seasonal_share_by_type(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Per (calendar month 1..12, complaint type): requests over all years and their share of that month.

    Shows which problems are seasonal (heating in winter, noise in summer) for staffing plans.
    """
    counts = (_with_type(cd, cmp).groupBy(F.month("created_date").alias("month"), "complaint_type")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.withColumn("share_pct", F.col("n") * 100 / F.sum("n").over(Window.partitionBy("month")))


def open_backlog_by_month(cd: DataFrame, cmp: DataFrame,
                          first_end: dt.date = dt.date(2021, 2, 1),
                          last_end: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Requests open at each month end, per agency.

    A request is open at month start ``E`` when created before ``E`` and not
    closed before ``E``. Instead of pairing every request with every month, each
    request adds +1 at its first open month end and -1 after its last; the
    per-(agency, month) sums combine map-side, and a running sum over those few
    rows gives the backlog.
    """
    rows = (_created(cd, "closed_date").join(cmp.select(KEY, "agency").hint("merge"), KEY, "inner"))
    first_open = F.add_months(F.trunc("created_date", "month"), 1)
    last_open = F.coalesce(F.trunc("closed_date", "month"), F.lit(last_end))
    spans = rows.select(
        "agency",
        F.greatest(first_open, F.lit(first_end)).alias("lo"),
        F.least(last_open, F.lit(last_end)).alias("hi")).where(F.col("lo") <= F.col("hi"))
    deltas = (spans.select("agency", F.col("lo").alias("m"), F.lit(1).alias("d"))
              .unionByName(spans.select("agency", F.add_months("hi", 1).alias("m"), F.lit(-1).alias("d")))
              .groupBy("agency", "m").agg(F.sum("d").alias("d")))
    w = Window.partitionBy("agency").orderBy("m")
    levels = (deltas.withColumn("n_open", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_m", F.lead("m").over(w))
              .where((F.col("n_open") > 0) & F.col("next_m").isNotNull()))
    months = F.sequence("m", F.add_months("next_m", -1), F.expr("interval 1 month"))
    return levels.select(F.explode(months).alias("month_end"), "agency", F.col("n_open").cast("long"))


# DuckDB statements stating the same results (curated views, session time zone UTC).

MONTHLY_VOLUME_BY_TYPE_SQL = """
SELECT CAST(date_trunc('month', d.created_date) AS DATE) AS month, c.complaint_type, count(*) AS n_requests
FROM case_details d JOIN case_complaint c USING (unique_key)
WHERE d.created_date IS NOT NULL GROUP BY 1, 2
"""

VOLUME_ANOMALY_DAYS_SQL = """
WITH daily AS (
  SELECT CAST(created_date AS DATE) AS day, count(*) AS n FROM case_details
  WHERE created_date IS NOT NULL GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
full_days AS (SELECT cal.day, coalesce(daily.n, 0) AS n FROM cal LEFT JOIN daily USING (day)),
moments AS (
  SELECT day, n, count(*) OVER w AS k, sum(n) OVER w AS s1, sum(n * n) OVER w AS s2
  FROM full_days
  WINDOW w AS (ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
scored AS (
  SELECT day, n, k, CAST(s1 AS DOUBLE) / k AS baseline_mean,
         sqrt(CAST(k * s2 - s1 * s1 AS DOUBLE) / (k * k)) AS baseline_sd
  FROM moments)
SELECT day, n::BIGINT AS n, baseline_mean, baseline_sd FROM scored
WHERE k = 28 AND n > baseline_mean + 3 * baseline_sd AND n > 0
"""

YEAR_OVER_YEAR_BY_TYPE_SQL = """
WITH y AS (
  SELECT c.complaint_type, CAST(extract(year FROM d.created_date) AS INTEGER) AS year, count(*) AS n
  FROM case_details d JOIN case_complaint c USING (unique_key)
  WHERE d.created_date IS NOT NULL GROUP BY 1, 2)
SELECT a.complaint_type, a.year, a.n, coalesce(b.n, 0)::BIGINT AS prev_n,
       CASE WHEN coalesce(b.n, 0) = 0 THEN NULL ELSE (a.n - b.n) * 100.0 / b.n END AS growth_pct
FROM y a LEFT JOIN y b ON a.complaint_type IS NOT DISTINCT FROM b.complaint_type AND b.year = a.year - 1
"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(created_date) AS INTEGER) AS weekday, CAST(extract(hour FROM created_date) AS INTEGER) AS hour,
       count(*) AS n
FROM case_details WHERE created_date IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_MIX_BY_YEAR_SQL = """
WITH c AS (
  SELECT CAST(extract(year FROM created_date) AS INTEGER) AS year, open_data_channel_type, count(*) AS n
  FROM case_details WHERE created_date IS NOT NULL GROUP BY 1, 2)
SELECT year, open_data_channel_type, n, n * 100.0 / sum(n) OVER (PARTITION BY year) AS share_pct FROM c
"""

OPEN_BACKLOG_BY_MONTH_SQL = """
WITH ends AS (
  SELECT unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS e),
r AS (
  SELECT c.agency, d.created_date, d.closed_date
  FROM case_details d JOIN case_complaint c USING (unique_key) WHERE d.created_date IS NOT NULL)
SELECT CAST(e AS DATE) AS month_end, r.agency, count(*) AS n_open
FROM ends JOIN r ON r.created_date < ends.e AND (r.closed_date IS NULL OR r.closed_date >= ends.e)
GROUP BY 1, 2
"""

SEASONAL_SHARE_BY_TYPE_SQL = """
WITH c AS (
  SELECT CAST(extract(month FROM d.created_date) AS INTEGER) AS month, c.complaint_type, count(*) AS n
  FROM case_details d JOIN case_complaint c USING (unique_key)
  WHERE d.created_date IS NOT NULL GROUP BY 1, 2)
SELECT month, complaint_type, n, n * 100.0 / sum(n) OVER (PARTITION BY month) AS share_pct FROM c
"""
