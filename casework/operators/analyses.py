"""The twenty analyses over the curated tables.

Inputs are the curated slices ``case_details`` (lifecycle), ``case_location``
(place) and ``case_complaint`` (classification); two inputs are always paired by
an inner equi-join on ``unique_key``. Definitions are kept as analysts use them,
including the odd ones, and spelled out per function:

* ``count(x)`` counts non-NULL ``x``, so a NULL group of ``x`` reports 0.
* "Unresolved" means a status other than Closed, Open and Started in
  :func:`unresolved_by_borough`, but exactly Open in :func:`open_rate_by_type`.
* The clearance rate is a share of the grand total, not a rate within a type.

Every aggregate is a partial/final hash aggregate (map-side combine), so hot
groups such as one very large agency or ZIP code are reduced before the
shuffle. Windows only ever run over already aggregated rows. Sort orders add
the group keys as tie-breakers so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import elapsed_whole, round_half_up_share
from casework.schema import KEY, MISSING_TEXT, SETTLED_STATUSES


def _join(left: DataFrame, right: DataFrame, left_cols, right_cols) -> DataFrame:
    """Inner join on the key after projecting each side to what the query needs."""
    return left.select(KEY, *left_cols).join(right.select(KEY, *right_cols).hint("merge"), KEY, "inner")


def complaints_by_borough(loc: DataFrame) -> DataFrame:
    """Requests per borough (``count(borough)``), largest first."""
    return (loc.groupBy("borough").agg(F.count("borough").alias("count_complaints"))
            .orderBy(F.desc("count_complaints"), F.asc_nulls_first("borough")))


def borough_zip_codes(loc: DataFrame) -> DataFrame:
    """Requests per borough with its sorted set of distinct ZIP codes ('N/A' included)."""
    return (loc.groupBy("borough")
            .agg(F.count("borough").alias("cnt_complaints"),
                 F.array_sort(F.collect_set("incident_zip")).alias("zipcodes_borough"))
            .orderBy(F.desc("cnt_complaints"), F.asc_nulls_first("borough")))


def top_complaint_types(cmp: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` complaint types with the largest ``count(complaint_type)``."""
    return (cmp.groupBy("complaint_type").agg(F.count("complaint_type").alias("complaint_count"))
            .orderBy(F.desc("complaint_count"), F.asc_nulls_first("complaint_type"))
            .limit(k))


def complaint_types_by_zip(cmp: DataFrame, loc: DataFrame) -> DataFrame:
    """Joined rows per (borough, ZIP code, complaint type), largest first."""
    keys = ["borough", "incident_zip", "complaint_type"]
    return (_join(cmp, loc, ["complaint_type"], ["borough", "incident_zip"])
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("complaint_count"))
            .orderBy(F.desc("complaint_count"), *[F.asc_nulls_first(k) for k in keys]))


def top_type_per_borough(loc: DataFrame, cmp: DataFrame) -> DataFrame:
    """Per borough every complaint type with the borough's highest count; ties are all kept."""
    counts = (_join(loc, cmp, ["borough"], ["complaint_type"])
              .groupBy("borough", "complaint_type").agg(F.count("complaint_type").alias("n")))
    w = Window.partitionBy("borough").orderBy(F.desc("n"))
    return (counts.withColumn("rk", F.rank().over(w)).where("rk = 1")
            .select("borough", "complaint_type")
            .orderBy(F.asc_nulls_first("borough"), F.asc_nulls_first("complaint_type")))


def yearly_volume(cd: DataFrame) -> DataFrame:
    """Requests per creation year (NULL dates form a NULL year), latest year first."""
    return (cd.groupBy(F.year("created_date").cast("long").alias("year"))
            .agg(F.count(F.lit(1)).alias("total_complaints"))
            .orderBy(F.desc_nulls_last("year")))


def hourly_volume(cd: DataFrame) -> DataFrame:
    """Requests per wall-clock creation hour, largest first."""
    return (cd.groupBy(F.hour("created_date").cast("long").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("total_complaints"))
            .orderBy(F.desc("total_complaints"), F.asc_nulls_first("hour_of_day")))


def peak_month_per_type(cd: DataFrame, cmp: DataFrame, k: int = 10) -> DataFrame:
    """Each type's busiest creation (year, month), one row per type; then the ``k`` largest peaks.

    Ties inside a type go to the earliest year, then month, NULL first.
    """
    counts = (_join(cd, cmp, ["created_date"], ["complaint_type"])
              .groupBy("complaint_type",
                       F.year("created_date").cast("long").alias("yr"),
                       F.month("created_date").cast("long").alias("month_yr"))
              .agg(F.count("complaint_type").alias("cnt")))
    w = Window.partitionBy("complaint_type").orderBy(
        F.desc("cnt"), F.asc_nulls_first("yr"), F.asc_nulls_first("month_yr"))
    return (counts.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("complaint_type", "month_yr", "yr", "cnt")
            .orderBy(F.desc("cnt"), F.asc_nulls_first("complaint_type"))
            .limit(k))


def hotspots(cmp: DataFrame, loc: DataFrame) -> DataFrame:
    """Joined rows per (complaint type, descriptor, borough, ZIP code), largest first, no limit."""
    keys = ["complaint_type", "descriptor", "borough", "incident_zip"]
    return (_join(cmp, loc, ["complaint_type", "descriptor"], ["borough", "incident_zip"])
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("total_complaints"))
            .orderBy(F.desc("total_complaints"), *[F.asc_nulls_first(k) for k in keys]))


def agency_workload(cmp: DataFrame) -> DataFrame:
    """Requests per agency code and name, largest first."""
    return (cmp.groupBy("agency", "agency_name").agg(F.count(F.lit(1)).alias("total_complaints"))
            .orderBy(F.desc("total_complaints"), F.asc_nulls_first("agency"), F.asc_nulls_first("agency_name")))


def agency_complaint_types(cmp: DataFrame) -> DataFrame:
    """Per agency name: sorted distinct complaint types and ``count(agency_name)``."""
    return (cmp.groupBy("agency_name")
            .agg(F.array_sort(F.collect_set("complaint_type")).alias("complaints_handles_by_agency"),
                 F.count("agency_name").alias("complaint_count"))
            .orderBy(F.desc("complaint_count"), F.asc_nulls_first("agency_name")))


def agency_resolution_time(cd: DataFrame, cmp: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agencies with the shortest mean time to close, over Closed requests.

    Days and hours are whole elapsed units per request, truncated toward zero
    (negative durations stay), then averaged.
    """
    closed = cd.where(F.col("status") == "Closed")
    return (_join(closed, cmp, ["created_date", "closed_date"], ["agency_name", "complaint_type"])
            .groupBy("agency_name")
            .agg(F.array_sort(F.collect_set("complaint_type")).alias("complaints_handles_by_agency"),
                 F.avg(elapsed_whole("DAY", "created_date", "closed_date")).alias("avg_days_to_resolve"),
                 F.avg(elapsed_whole("HOUR", "created_date", "closed_date")).alias("avg_hours_to_resolve"))
            .orderBy(F.asc_nulls_first("avg_days_to_resolve"), F.asc_nulls_first("agency_name"))
            .limit(k))


def clearance_rate(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Share of the grand total per (status, complaint type), rounded half up to 2 decimals."""
    counts = (_join(cd, cmp, ["status"], ["complaint_type"])
              .groupBy("status", "complaint_type").agg(F.count("status").alias("cnt_status")))
    total = F.sum("cnt_status").over(Window.partitionBy())
    return (counts.withColumn("clearance_rate", round_half_up_share(F.col("cnt_status"), total))
            .orderBy(F.desc("cnt_status"), F.asc_nulls_first("status"), F.asc_nulls_first("complaint_type")))


def status_frequency(cd: DataFrame) -> DataFrame:
    """``count(status)`` per status."""
    return cd.groupBy("status").agg(F.count("status").alias("complaint_count"))


def unresolved_by_borough(loc: DataFrame, cd: DataFrame, settled=SETTLED_STATUSES) -> DataFrame:
    """Percentage of a borough's requests whose status is known and none of Closed, Open, Started."""
    status = F.col("status")
    unresolved = F.count_if(status.isNotNull() & ~status.isin(list(settled)))
    return (_join(loc, cd, ["borough"], ["status"]).groupBy("borough")
            .agg((unresolved * 100 / F.count(F.lit(1))).alias("unresolved_complaints_perct"))
            .orderBy(F.asc("unresolved_complaints_perct"), F.asc_nulls_first("borough")))


def _closed_with_date(cd: DataFrame) -> DataFrame:
    return cd.where((F.col("status") == "Closed") & F.col("closed_date").isNotNull())


def closures_by_month(cd: DataFrame) -> DataFrame:
    """Closed requests per calendar month of closing, all years pooled."""
    return (_closed_with_date(cd).groupBy(F.month("closed_date").cast("long").alias("month"))
            .agg(F.count(F.lit(1)).alias("resolved_cases"))
            .orderBy(F.desc("resolved_cases"), F.asc("month")))


def closures_by_year(cd: DataFrame) -> DataFrame:
    """Closed requests per calendar year of closing (placeholder years appear as they are)."""
    return (_closed_with_date(cd).groupBy(F.year("closed_date").cast("long").alias("yr"))
            .agg(F.count(F.lit(1)).alias("resolved_cases"))
            .orderBy(F.desc("resolved_cases"), F.asc("yr")))


def open_rate_by_type(cmp: DataFrame, cd: DataFrame) -> DataFrame:
    """Percentage of requests whose status is exactly Open, per (complaint type, agency)."""
    rate = F.count_if(F.col("status") == "Open") * 100 / F.count(F.lit(1))
    return (_join(cmp, cd, ["complaint_type", "agency"], ["status"])
            .groupBy("complaint_type", "agency").agg(rate.alias("unresolved_rate"))
            .orderBy(F.desc("unresolved_rate"), F.asc_nulls_first("complaint_type"), F.asc_nulls_first("agency")))


def resolution_time_by_area(loc: DataFrame, cd: DataFrame) -> DataFrame:
    """Mean whole hours to close per (borough, ZIP code, creation month), any status."""
    closed = cd.where(F.col("closed_date").isNotNull())
    keys = ["borough", "incident_zip", "month"]
    return (_join(loc, closed, ["borough", "incident_zip"], ["created_date", "closed_date"])
            .groupBy("borough", "incident_zip", F.month("created_date").cast("long").alias("month"))
            .agg(F.avg(elapsed_whole("HOUR", "created_date", "closed_date")).alias("avg_resolution_time_hours"))
            .orderBy(F.desc_nulls_last("avg_resolution_time_hours"), *[F.asc_nulls_first(k) for k in keys]))


def vehicle_cases(cmp: DataFrame) -> DataFrame:
    """Requests per named vehicle type (not NULL and not 'N/A')."""
    v = F.col("vehicle_type")
    return (cmp.where(v.isNotNull() & (v != MISSING_TEXT))
            .groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("vehicle_count"))
            .select("vehicle_count", "vehicle_type"))


# DuckDB statements that state the same results over the curated tables
# (views case_details, case_location, case_complaint; session time zone UTC).
# The tests compare each analysis with its statement.

COMPLAINTS_BY_BOROUGH_SQL = """
SELECT borough, count(borough) AS count_complaints
FROM case_location GROUP BY borough
"""

BOROUGH_ZIP_CODES_SQL = """
SELECT borough, count(borough) AS cnt_complaints,
       list_sort(list_distinct(array_agg(incident_zip))) AS zipcodes_borough
FROM case_location GROUP BY borough
"""

TOP_COMPLAINT_TYPES_SQL = """
SELECT complaint_type, count(complaint_type) AS complaint_count
FROM case_complaint GROUP BY complaint_type
ORDER BY complaint_count DESC, complaint_type ASC NULLS FIRST LIMIT 7
"""

COMPLAINT_TYPES_BY_ZIP_SQL = """
SELECT l.borough, l.incident_zip, c.complaint_type, count(*) AS complaint_count
FROM case_complaint c JOIN case_location l USING (unique_key)
GROUP BY l.borough, l.incident_zip, c.complaint_type
"""

TOP_TYPE_PER_BOROUGH_SQL = """
WITH counts AS (
  SELECT l.borough, c.complaint_type, count(c.complaint_type) AS n
  FROM case_location l JOIN case_complaint c USING (unique_key)
  GROUP BY l.borough, c.complaint_type)
SELECT borough, complaint_type FROM (
  SELECT *, rank() OVER (PARTITION BY borough ORDER BY n DESC) AS rk FROM counts)
WHERE rk = 1
"""

YEARLY_VOLUME_SQL = """
SELECT CAST(extract(year FROM created_date) AS BIGINT) AS year, count(*) AS total_complaints
FROM case_details GROUP BY 1
"""

HOURLY_VOLUME_SQL = """
SELECT CAST(extract(hour FROM created_date) AS BIGINT) AS hour_of_day, count(*) AS total_complaints
FROM case_details GROUP BY 1
"""

PEAK_MONTH_PER_TYPE_SQL = """
WITH counts AS (
  SELECT c.complaint_type,
         CAST(extract(year FROM d.created_date) AS BIGINT) AS yr,
         CAST(extract(month FROM d.created_date) AS BIGINT) AS month_yr,
         count(c.complaint_type) AS cnt
  FROM case_details d JOIN case_complaint c USING (unique_key)
  GROUP BY 1, 2, 3),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_type
                               ORDER BY cnt DESC, yr ASC NULLS FIRST, month_yr ASC NULLS FIRST) AS rn
  FROM counts)
SELECT complaint_type, month_yr, yr, cnt FROM peaks WHERE rn = 1
ORDER BY cnt DESC, complaint_type ASC NULLS FIRST LIMIT 10
"""

HOTSPOTS_SQL = """
SELECT c.complaint_type, c.descriptor, l.borough, l.incident_zip, count(*) AS total_complaints
FROM case_complaint c JOIN case_location l USING (unique_key)
GROUP BY 1, 2, 3, 4
"""

AGENCY_WORKLOAD_SQL = """
SELECT agency, agency_name, count(*) AS total_complaints FROM case_complaint GROUP BY 1, 2
"""

AGENCY_COMPLAINT_TYPES_SQL = """
SELECT agency_name, list_sort(list_distinct(array_agg(complaint_type))) AS complaints_handles_by_agency,
       count(agency_name) AS complaint_count
FROM case_complaint GROUP BY agency_name
"""

AGENCY_RESOLUTION_TIME_SQL = """
SELECT c.agency_name,
       list_sort(list_distinct(array_agg(c.complaint_type))) AS complaints_handles_by_agency,
       avg(date_sub('day', d.created_date, d.closed_date)) AS avg_days_to_resolve,
       avg(date_sub('hour', d.created_date, d.closed_date)) AS avg_hours_to_resolve
FROM case_details d JOIN case_complaint c USING (unique_key)
WHERE d.status = 'Closed'
GROUP BY c.agency_name
ORDER BY avg_days_to_resolve ASC NULLS FIRST, c.agency_name ASC NULLS FIRST LIMIT 10
"""

CLEARANCE_RATE_SQL = """
WITH counts AS (
  SELECT d.status, c.complaint_type, count(d.status) AS cnt_status
  FROM case_details d JOIN case_complaint c USING (unique_key) GROUP BY 1, 2),
tot AS (SELECT sum(cnt_status)::BIGINT AS t FROM counts)
SELECT status, complaint_type, cnt_status,
       CASE WHEN t = 0 THEN NULL ELSE ((20000 * cnt_status + t) // (2 * t)) / 100.0 END AS clearance_rate
FROM counts, tot
"""

STATUS_FREQUENCY_SQL = """
SELECT status, count(status) AS complaint_count FROM case_details GROUP BY status
"""

UNRESOLVED_BY_BOROUGH_SQL = """
SELECT l.borough,
       100.0 * count(*) FILTER (WHERE d.status IS NOT NULL AND d.status NOT IN ('Closed', 'Open', 'Started'))
       / count(*) AS unresolved_complaints_perct
FROM case_location l JOIN case_details d USING (unique_key)
GROUP BY l.borough
"""

CLOSURES_BY_MONTH_SQL = """
SELECT CAST(extract(month FROM closed_date) AS BIGINT) AS month, count(*) AS resolved_cases
FROM case_details WHERE status = 'Closed' AND closed_date IS NOT NULL GROUP BY 1
"""

CLOSURES_BY_YEAR_SQL = """
SELECT CAST(extract(year FROM closed_date) AS BIGINT) AS yr, count(*) AS resolved_cases
FROM case_details WHERE status = 'Closed' AND closed_date IS NOT NULL GROUP BY 1
"""

OPEN_RATE_BY_TYPE_SQL = """
SELECT c.complaint_type, c.agency,
       100.0 * count(*) FILTER (WHERE d.status = 'Open') / count(*) AS unresolved_rate
FROM case_complaint c JOIN case_details d USING (unique_key)
GROUP BY 1, 2
"""

RESOLUTION_TIME_BY_AREA_SQL = """
SELECT l.borough, l.incident_zip, CAST(extract(month FROM d.created_date) AS BIGINT) AS month,
       avg(date_sub('hour', d.created_date, d.closed_date)) AS avg_resolution_time_hours
FROM case_location l JOIN case_details d USING (unique_key)
WHERE d.closed_date IS NOT NULL
GROUP BY 1, 2, 3
"""

VEHICLE_CASES_SQL = """
SELECT count(*) AS vehicle_count, vehicle_type FROM case_complaint
WHERE vehicle_type IS NOT NULL AND vehicle_type <> 'N/A' GROUP BY vehicle_type
"""
