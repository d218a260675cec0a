"""How long requests stay open, with open requests counted as not closed yet.

A mean over closed requests alone looks better than it is: whatever takes long
is still open. The product-limit estimate uses open requests for as long as they
have been watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import elapsed_whole
from casework.schema import KEY


def closing_time_survival(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """(agency, hours, n_at_risk, n_closed, share_open): share of requests still open after so many hours.

    One row per agency and duration at which a request closed. Requests that
    aren't closed have lasted until the latest date in ``cd``; closed ones
    without a closing date are left out.
    """
    end = cd.agg(F.max(F.greatest("created_date", "closed_date")).alias("watched_until"))
    closed = F.coalesce(F.col("status") == "Closed", F.lit(False))
    lasted = (cd.where(F.col("created_date").isNotNull() & (~closed | F.col("closed_date").isNotNull()))
              .select(KEY, closed.alias("is_closed"), "created_date", "closed_date")
              .join(F.broadcast(end))  # a single row
              .select(KEY, "is_closed", elapsed_whole("HOUR", "created_date", F.when(F.col("is_closed"), F.col("closed_date"))
                                                      .otherwise(F.col("watched_until"))).alias("hours")))
    # Requests are counted per number of hours first, so an agency's window has one row per duration.
    per_hour = (lasted.join(cmp.select(KEY, "agency").hint("merge"), KEY)
                .groupBy("agency", "hours").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_closed").alias("n_closed")))
    from_here = Window.partitionBy("agency").orderBy(F.desc("hours"))
    until_here = Window.partitionBy("agency").orderBy("hours")
    return (per_hour.withColumn("n_at_risk", F.sum("n").over(from_here)).where("n_closed > 0")
            .withColumn("share_open", F.product(1 - F.col("n_closed") / F.col("n_at_risk")).over(until_here))
            .select("agency", "hours", "n_at_risk", "n_closed", "share_open"))


def median_closing_time(survival: DataFrame) -> DataFrame:
    """(agency, median_hours): when half of the requests are closed; NULL if that hasn't happened yet."""
    return survival.groupBy("agency").agg(F.min(F.when(F.col("share_open") <= 0.5, F.col("hours"))).alias("median_hours"))


CLOSING_TIME_SURVIVAL_SQL = """
WITH lasted AS (
    SELECT agency, coalesce(status = 'Closed', false) AS is_closed,
           CAST(trunc((epoch_us(CASE WHEN coalesce(status = 'Closed', false) THEN closed_date
                                ELSE (SELECT greatest(max(created_date), max(closed_date)) FROM case_details) END)
                       - epoch_us(created_date)) / 3600000000.0) AS BIGINT) AS hours
    FROM case_details JOIN case_complaint USING (unique_key) WHERE created_date IS NOT NULL),
  counted AS (SELECT agency, hours, count(*) AS n, count(*) FILTER (is_closed) AS n_closed FROM lasted WHERE hours IS NOT NULL GROUP BY 1, 2),
  risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY agency ORDER BY hours DESC) AS BIGINT) AS n_at_risk FROM counted)
SELECT agency, hours, n_at_risk, n_closed,
       product(1 - n_closed / n_at_risk) OVER (PARTITION BY agency ORDER BY hours) AS share_open
FROM risk WHERE n_closed > 0
"""
