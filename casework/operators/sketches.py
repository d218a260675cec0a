"""Small daily summaries that answer questions about any period.

A summary holds, for one creation day and agency, the number of requests and two
sketches: one of the distinct addresses, one of the hours to close. Sketches of
many days merge into one of the whole period, so a report reads a few kilobytes
a day and never the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.schema import KEY, MISSING_TEXT

#: Base-2 logarithm of the registers of an address sketch: a standard error of 0.8 %.
ADDRESS_REGISTERS = 14
#: Size of a sketch of hours: ranks are off by about 0.4 % of all values.
HOURS_KEPT = 800
SUMMARY_SCHEMA = "agency string, n_requests bigint, n_closed bigint, addresses binary, hours binary, created_day date, stored_at timestamp"


def daily_summaries(cd: DataFrame, loc: DataFrame, cmp: DataFrame) -> DataFrame:
    """One summary per creation day and agency; requests without a creation time are left out."""
    address = F.when((F.col("incident_address") != MISSING_TEXT) & (F.col("incident_zip") != MISSING_TEXT),
                     F.xxhash64("incident_address", "incident_zip"))
    hours = F.when(F.col("status") == "Closed", (F.unix_micros("closed_date") - F.unix_micros("created_date")) / 3_600_000_000)
    return (cd.where("created_date IS NOT NULL").select(KEY, "created_date", hours.alias("took"))
            .join(loc.select(KEY, address.alias("address")).hint("merge"), KEY).join(cmp.select(KEY, "agency").hint("merge"), KEY)
            .groupBy("agency", F.to_date("created_date").alias("created_day"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count("took").alias("n_closed"),
                 F.hll_sketch_agg("address", ADDRESS_REGISTERS).alias("addresses"),
                 F.kll_sketch_agg_double("took", HOURS_KEPT).alias("hours")))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Add summaries to the store at ``path``. Earlier files stay as they are; a day that was stored before now counts as given here."""
    summaries.withColumn("stored_at", F.current_timestamp()).hint("rebalance").write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summaries of every stored day."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    newest = stored.groupBy("created_day").agg(F.max("stored_at").alias("stored_at"))
    return stored.join(newest, ["created_day", "stored_at"], "left_semi").drop("stored_at")


def period_sketches(summaries: DataFrame, periods: tuple[str, ...] = ("month", "quarter", "year")) -> DataFrame:
    """(period, period_start, agency, n_requests, approx_addresses, p50_hours) for every calendar period that has requests."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("created_day", p).alias("period_start")) for p in periods]))
    merged = (summaries.withColumn("of", starts).groupBy("of.period", "of.period_start", "agency")
              .agg(F.sum("n_requests").alias("n_requests"), F.sum("n_closed").alias("n_closed"),
                   F.hll_union_agg("addresses").alias("addresses"), F.kll_merge_agg_double("hours").alias("hours")))
    return merged.select("period", "period_start", "agency", "n_requests", F.hll_sketch_estimate("addresses").alias("approx_addresses"),
                         F.when(F.col("n_closed") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(0.5))).alias("p50_hours"))
