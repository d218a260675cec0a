"""Reports that compare service: by borough, by intake channel, repeat reporting, and all subtotals for dashboards.

Closing times count whole hours, truncated toward zero; negative ones stay. NULL
is a group of its own everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import elapsed_whole
from casework.schema import KEY, MISSING_TEXT


def _closed(cd: DataFrame) -> DataFrame:
    """Closed requests with both dates, and their hours."""
    known = F.col("created_date").isNotNull() & F.col("closed_date").isNotNull()
    return (cd.where((F.col("status") == "Closed") & known)
            .withColumn("hours", elapsed_whole("HOUR", "created_date", "closed_date")))


def borough_response_gap(cd: DataFrame, loc: DataFrame, cmp: DataFrame) -> DataFrame:
    """Mean hours to close per borough and complaint type, against the mean of the type in the whole city."""
    groups = (_closed(cd).select(KEY, "hours").join(cmp.select(KEY, "complaint_type").hint("merge"), KEY)
              .join(loc.select(KEY, "borough").hint("merge"), KEY)
              .groupBy("borough", "complaint_type").agg(F.count(F.lit(1)).alias("n_closed"), F.sum("hours").alias("total")))
    city = Window.partitionBy("complaint_type")
    return (groups.select("borough", "complaint_type", "n_closed", (F.col("total") / F.col("n_closed")).alias("avg_hours"),
                          (F.sum("total").over(city) / F.sum("n_closed").over(city)).alias("city_avg_hours"))
            .withColumn("gap_hours", F.col("avg_hours") - F.col("city_avg_hours")))


def channel_resolution_time(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Mean and median hours to close per intake channel and agency.

    Requests are first counted per number of hours, so the window that finds the
    median sees one row per distinct value, however large the agency is.
    """
    group = ["open_data_channel_type", "agency"]
    counts = _closed(cd).join(cmp.hint("merge"), KEY).groupBy(*group, "hours").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy(*group)
    counts = (counts.withColumn("so_far", F.sum("n").over(own.orderBy("hours")))
              .withColumn("all", F.sum("n").over(own)))
    return counts.groupBy(*group).agg(
        F.sum("n").alias("n_closed"), (F.sum(F.col("hours") * F.col("n")) / F.sum("n")).alias("avg_hours"),
        F.min(F.when(2 * F.col("so_far") >= F.col("all"), F.col("hours"))).cast("double").alias("median_hours"))


def duplicate_report_share(cd: DataFrame, loc: DataFrame, cmp: DataFrame, minutes: int = 60) -> DataFrame:
    """Share of each type's requests with another one of that type and address at most ``minutes`` away.

    Requests are summed per place and time slot of that length. Two in one slot
    are near each other; a single one is compared with the last request of the
    slot before and the first of the slot after. No pairs are built, and a place
    that reports all the time has one row per slot.
    """
    span = minutes * 60_000_000
    place = ["complaint_type", "incident_address", "incident_zip"]
    rows = (cd.select(KEY, F.unix_micros("created_date").alias("at")).join(cmp.select(KEY, "complaint_type").hint("merge"), KEY)
            .join(loc.select(KEY, "incident_address", "incident_zip").hint("merge"), KEY))
    placed = (F.col("complaint_type").isNotNull() & (F.col("incident_address") != MISSING_TEXT)
              & (F.col("incident_zip") != MISSING_TEXT))
    slots = (rows.withColumn("slot", F.when(placed, F.floor(F.col("at") / span)))
             .groupBy(*place, "slot")
             .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    order = Window.partitionBy(*place).orderBy("slot")
    near = ((F.col("n") > 1) | F.coalesce(F.col("first") - F.lag("last").over(order) <= span, F.lit(False))
            | F.coalesce(F.lead("first").over(order) - F.col("last") <= span, F.lit(False)))
    slots = slots.withColumn("n_near", F.when(F.col("slot").isNotNull() & near, F.col("n")).otherwise(0))
    return (slots.groupBy("complaint_type").agg(F.sum("n").alias("n_requests"), F.sum("n_near").alias("n_duplicated"))
            .withColumn("duplicate_pct", 100 * F.col("n_duplicated") / F.col("n_requests")))


def subtotals(cd: DataFrame, loc: DataFrame, cmp: DataFrame) -> DataFrame:
    """Requests, closed ones and mean hours to close for every subtotal by month, borough, agency and complaint type.

    A dimension that is summed over is NULL and has its flag set. Requests are
    summed per finest group first, so only those sums are repeated per subtotal.
    """
    flags = {"month": "all_months", "borough": "all_boroughs", "agency": "all_agencies", "complaint_type": "all_types"}
    closed = F.col("status") == "Closed"
    finest = (cd.select(KEY, F.trunc("created_date", "month").alias("month"), closed.alias("closed"),
                        F.when(closed, elapsed_whole("HOUR", "created_date", "closed_date")).alias("hours"))
              .join(loc.select(KEY, "borough").hint("merge"), KEY).join(cmp.select(KEY, "agency", "complaint_type").hint("merge"), KEY)
              .groupBy(*flags).agg(F.count(F.lit(1)).alias("n"), F.count_if("closed").alias("closed"),
                                   F.count("hours").alias("timed"), F.sum("hours").alias("hours")))
    return (finest.cube(*flags)
            .agg(*[(F.grouping(c) == 1).alias(flag) for c, flag in flags.items()], F.sum("n").alias("n_requests"),
                 F.sum("closed").alias("n_closed"),
                 F.try_divide(F.sum("hours"), F.sum("timed")).alias("avg_hours_to_resolve")))


# DuckDB statements stating the same results (curated views, session time zone UTC).

_HOURS_SQL = "CAST(trunc((epoch_us(d.closed_date) - epoch_us(d.created_date)) / 3600000000.0) AS BIGINT)"
_CLOSED_SQL = "d.status = 'Closed' AND d.created_date IS NOT NULL AND d.closed_date IS NOT NULL"

BOROUGH_RESPONSE_GAP_SQL = f"""
WITH h AS (SELECT l.borough, c.complaint_type, {_HOURS_SQL} AS hours
           FROM case_details d JOIN case_location l USING (unique_key) JOIN case_complaint c USING (unique_key)
           WHERE {_CLOSED_SQL}),
city AS (SELECT complaint_type, avg(hours) AS city_avg_hours FROM h GROUP BY 1)
SELECT h.borough, h.complaint_type, count(*) AS n_closed, avg(h.hours) AS avg_hours,
       any_value(city.city_avg_hours) AS city_avg_hours, avg(h.hours) - any_value(city.city_avg_hours) AS gap_hours
FROM h JOIN city ON h.complaint_type IS NOT DISTINCT FROM city.complaint_type GROUP BY 1, 2
"""

CHANNEL_RESOLUTION_TIME_SQL = f"""
SELECT open_data_channel_type, agency, count(*) AS n_closed, avg({_HOURS_SQL}) AS avg_hours,
       CAST(quantile_disc({_HOURS_SQL}, 0.5) AS DOUBLE) AS median_hours
FROM case_details d JOIN case_complaint c USING (unique_key) WHERE {_CLOSED_SQL} GROUP BY 1, 2
"""

DUPLICATE_REPORT_SHARE_SQL = """
WITH r AS (SELECT unique_key, complaint_type, incident_address AS address, incident_zip AS zip,
                  epoch_us(created_date) AS at, row_number() OVER () AS i
           FROM case_details JOIN case_location USING (unique_key) JOIN case_complaint USING (unique_key)),
near AS (SELECT DISTINCT a.i FROM r a JOIN r b
         ON a.complaint_type = b.complaint_type AND a.address = b.address AND a.zip = b.zip AND a.i <> b.i
         WHERE a.address <> 'N/A' AND a.zip <> 'N/A' AND abs(a.at - b.at) <= 3600000000)
SELECT complaint_type, count(*) AS n_requests, count(near.i) AS n_duplicated,
       100.0 * count(near.i) / count(*) AS duplicate_pct
FROM r LEFT JOIN near USING (i) GROUP BY 1
"""

DASHBOARD_EXTRACT_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', d.created_date) AS DATE) AS month, borough, agency, complaint_type,
                  d.status = 'Closed' AS closed, {_HOURS_SQL} AS hours
           FROM case_details d JOIN case_location USING (unique_key) JOIN case_complaint USING (unique_key))
SELECT month, borough, agency, complaint_type, grouping(month) = 1 AS all_months, grouping(borough) = 1 AS all_boroughs,
       grouping(agency) = 1 AS all_agencies, grouping(complaint_type) = 1 AS all_types, count(*) AS n_requests,
       count(*) FILTER (WHERE closed) AS n_closed, avg(hours) FILTER (WHERE closed) AS avg_hours_to_resolve
FROM r GROUP BY CUBE (month, borough, agency, complaint_type)
"""
