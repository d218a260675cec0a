"""Forecast of monthly requests per complaint type, for staffing.

Single types are too rare to show their own trend from month to month. The
trend and the seasons of all requests together are therefore estimated first:
a straight line through the last years' months, and each calendar month's ratio
to it. A forecast month is then dealt out to the types by their shares of that
calendar month in the same years. Shares of small types lean towards the type's
share of the whole year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.schema import KEY
from casework.session import checkpoint_root

#: Requests that a type's share of the whole year weighs in its share of one calendar month.
PRIOR_REQUESTS = 50


def _trend(months: DataFrame, value, known) -> DataFrame:
    """Add ``trend``: the line through ``value`` of the known months, at least a small positive number."""
    everything = Window.partitionBy()  # a few years of months
    value = F.when(known, value).cast("double")
    slope = F.regr_slope(value, F.col("t").cast("double")).over(everything)
    start = F.regr_intercept(value, F.col("t").cast("double")).over(everything)
    return months.withColumn("trend", F.greatest(start + slope * F.col("t"), F.lit(1e-9)))


def demand_forecast(cd: DataFrame, cmp: DataFrame, start: dt.date = dt.date(2025, 1, 1), n_months: int = 6,
                    years: int = 4, prior: float = PRIOR_REQUESTS) -> DataFrame:
    """(complaint_type, month, n_forecast) for ``n_months`` from ``start``, learnt from requests created before it.

    Every type seen before ``start`` gets a row per month; NULL is a type of its
    own. Trend and seasons come from the last ``years`` years, in which a type
    without requests is expected to have none.
    """
    spark = cd.sparkSession
    checkpoint_root(spark)
    first = F.lit(start)
    t = (F.months_between(F.trunc("created_date", "month"), first) + 12 * years).cast("int")
    counts = (cd.where(F.col("created_date") < first.cast("timestamp")).select(KEY, t.alias("t"))
              .join(cmp.select(KEY, "complaint_type").hint("merge"), KEY)
              .groupBy("complaint_type", "t").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    recent = counts.where("t >= 0")

    known = F.col("t") < 12 * years
    per_month = recent.groupBy("t").agg(F.sum("n").alias("total"))
    months = (spark.range(12 * years + n_months).select(F.col("id").cast("int").alias("t")).join(per_month, "t", "left")
              .withColumn("total", F.coalesce("total", F.lit(0))))
    season = Window.partitionBy(F.col("t") % 12)
    ratio = lambda: F.sum(F.when(known, F.col("total"))).over(season) / F.sum(F.when(known, F.col("trend"))).over(season)
    months = _trend(months, F.col("total"), known).withColumn("season", F.greatest(ratio(), F.lit(1e-9)))
    # Seasons tilt the first line a little; the second one goes through the months without them.
    months = _trend(months, F.col("total") / F.col("season"), known).withColumn("season", ratio())
    ahead = months.where(~known).select("t", (F.col("t") % 12).alias("calendar"), (F.col("trend") * F.col("season")).alias("expected"))

    month_totals = recent.groupBy((F.col("t") % 12).alias("calendar")).agg(F.sum("n").alias("n_month"))
    in_years = lambda condition: F.coalesce(F.sum(F.when((F.col("t") >= 0) & condition, F.col("n"))), F.lit(0))
    types = counts.groupBy("complaint_type").agg(
        in_years(F.lit(True)).alias("n_type"),
        F.array(*[in_years(F.col("t") % 12 == month % 12) for month in range(n_months)]).alias("same_month"))
    share = F.coalesce(F.col("n_type") / F.sum("n_type").over(Window.partitionBy()), F.lit(0.0))
    return (types.select("complaint_type", share.alias("share"), F.posexplode("same_month").alias("ahead", "n"))
            .withColumn("t", F.col("ahead") + 12 * years)
            .join(ahead.join(month_totals, "calendar", "left"), "t")
            .select("complaint_type", F.add_months(first, F.col("ahead")).alias("month"),
                    (F.coalesce("expected", F.lit(0.0)) * (F.col("n") + prior * F.col("share"))
                     / (F.coalesce("n_month", F.lit(0)) + prior)).alias("n_forecast")))
