"""How fast agencies close requests: means, exact and approximate percentiles, due dates.

Closing time is ``closed_date - created_date`` in fractional hours (negative
durations stay). Percentiles per agency are computed without gathering an
agency's values into one task: one agency may hold a large share of all
requests.

* Approximate quantiles use Spark's mergeable ``percentile_approx`` sketch.
* Exact nearest-rank quantiles use a distributed selection: range-partition
  (agency, hours) so large agencies spread over many tasks, number rows inside
  each sorted partition, count rows per (partition, agency), turn the wanted
  ranks into (partition, position) targets on that small table, and pick the
  target rows with one join (a broadcast only after counting the targets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.functions import elapsed_hours, mean_hours
from casework.schema import KEY
from casework.session import checkpoint_root


def closed_rows(cd: DataFrame, cmp: DataFrame, group: str = "agency") -> DataFrame:
    """(group, created_date, closed_date) for Closed requests with both dates, joined to their agency."""
    closed = cd.where((F.col("status") == "Closed") & F.col("created_date").isNotNull()
                      & F.col("closed_date").isNotNull())
    return closed.select(KEY, "created_date", "closed_date").join(cmp.select(KEY, group).hint("merge"), KEY, "inner")


def closed_hours(cd: DataFrame, cmp: DataFrame, group: str = "agency") -> DataFrame:
    """(group, created_date, hours) for Closed requests with both dates, joined to their agency."""
    return closed_rows(cd, cmp, group).select(
        group, "created_date", elapsed_hours("created_date", "closed_date").alias("hours"))


def agency_monthly_resolution(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Closed requests and mean hours to close per (agency, creation month)."""
    return (closed_rows(cd, cmp)
            .groupBy("agency", F.trunc("created_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_closed"), mean_hours("created_date", "closed_date").alias("avg_hours")))


def sla_breach_by_agency(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Share of requests with a due date that were not closed by it, per agency."""
    due = cd.where(F.col("due_date").isNotNull()).select(KEY, "due_date", "closed_date")
    breached = F.col("closed_date").isNull() | (F.col("closed_date") > F.col("due_date"))
    return (due.join(cmp.select(KEY, "agency").hint("merge"), KEY, "inner").groupBy("agency")
            .agg(F.count(F.lit(1)).alias("n_due"), F.count_if(breached).alias("n_breached"))
            .withColumn("breach_pct", F.col("n_breached") * 100 / F.col("n_due")))


def approx_resolution_quantiles(cd: DataFrame, cmp: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact closed count with approximate median and 90th percentile of hours per agency.

    With ``accuracy`` A the returned values lie within rank error n/A of the exact ranks.
    """
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (closed_hours(cd, cmp).groupBy("agency")
            .agg(F.count(F.lit(1)).alias("n_closed"), q.alias("q"))
            .select("agency", "n_closed", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")))


def exact_quantiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per ``group``: the smallest v with at least p% of values <= v.

    ``percents`` are whole percentages. Returns (group, n, q<p> ...), already
    computed (eager). Rows with a NULL value are ignored.

    The numbered rows are persisted (memory and disk) so that every use, and
    any recomputation after a lost executor, sees the same range partitions
    and row numbers. The targets table has one row per group and percentile;
    how it meets the numbered rows is left to adaptive execution.
    """
    checkpoint_root(df.sparkSession)
    values = df.where(F.col(value).isNotNull()).select(group, value)
    ordered = (values.repartitionByRange(group, value).sortWithinPartitions(group, value)
               .withColumn("pid", F.spark_partition_id())
               .withColumn("rid", F.monotonically_increasing_id())
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        blocks = ordered.groupBy("pid", group).agg(F.count(F.lit(1)).alias("cnt"), F.min("rid").alias("first_rid"))
        w = Window.partitionBy(group).orderBy("pid")
        blocks = (blocks
                  .withColumn("before", F.coalesce(F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                   F.lit(0)))
                  .withColumn("n", F.sum("cnt").over(Window.partitionBy(group))))
        wanted = blocks.select("*", F.explode(F.array(*[F.lit(p) for p in percents])).alias("p"))
        # Rank ceil(p * n / 100) in exact integer arithmetic, at least 1.
        pn = F.col("p") * F.col("n") + 99
        rank = F.greatest(F.lit(1), (pn - pn % 100) / 100).cast("long")
        targets = (wanted.withColumn("rank", rank)
                   .where((F.col("rank") > F.col("before")) & (F.col("rank") <= F.col("before") + F.col("cnt")))
                   .select(group, "n", "p", (F.col("first_rid") + F.col("rank") - F.col("before") - 1).alias("rid"))
                   .checkpoint(eager=True))
        picked = ordered.select("rid", value).join(targets, "rid", "inner")
        result = picked.groupBy(group, "n").agg(
            *[F.max(F.when(F.col("p") == p, F.col(value))).alias(f"q{p}") for p in percents])
        return result.checkpoint(eager=True)
    finally:
        ordered.unpersist()


def resolution_time_percentiles(cd: DataFrame, cmp: DataFrame) -> DataFrame:
    """Closed count with exact nearest-rank median and 90th percentile of hours per agency."""
    q = exact_quantiles(closed_hours(cd, cmp), "agency", "hours", [50, 90])
    return q.select("agency", F.col("n").cast("long").alias("n_closed"),
                    F.col("q50").alias("p50_hours"), F.col("q90").alias("p90_hours"))


# DuckDB statements stating the same results (curated views, session time zone UTC).

_CLOSED_HOURS_SQL = """
SELECT c.agency, d.created_date,
       (epoch_us(d.closed_date) - epoch_us(d.created_date)) / 3600000000.0 AS hours
FROM case_details d JOIN case_complaint c USING (unique_key)
WHERE d.status = 'Closed' AND d.created_date IS NOT NULL AND d.closed_date IS NOT NULL
"""

AGENCY_MONTHLY_RESOLUTION_SQL = """
SELECT c.agency, CAST(date_trunc('month', d.created_date) AS DATE) AS month, count(*) AS n_closed,
       CAST(sum(epoch_us(d.closed_date) - epoch_us(d.created_date)) AS DOUBLE) / (count(*) * 3600000000.0)
         AS avg_hours
FROM case_details d JOIN case_complaint c USING (unique_key)
WHERE d.status = 'Closed' AND d.created_date IS NOT NULL AND d.closed_date IS NOT NULL
GROUP BY 1, 2
"""

SLA_BREACH_BY_AGENCY_SQL = """
SELECT c.agency, count(*) AS n_due,
       count(*) FILTER (WHERE d.closed_date IS NULL OR d.closed_date > d.due_date) AS n_breached,
       100.0 * count(*) FILTER (WHERE d.closed_date IS NULL OR d.closed_date > d.due_date) / count(*) AS breach_pct
FROM case_details d JOIN case_complaint c USING (unique_key)
WHERE d.due_date IS NOT NULL GROUP BY 1
"""

RESOLUTION_TIME_PERCENTILES_SQL = f"""
WITH h AS (SELECT agency, hours FROM ({_CLOSED_HOURS_SQL})),
r AS (SELECT agency, hours, row_number() OVER (PARTITION BY agency ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY agency) AS n FROM h)
SELECT agency, any_value(n) AS n_closed,
       min(hours) FILTER (WHERE rn = greatest(1, (50 * n + 99) // 100)) AS p50_hours,
       min(hours) FILTER (WHERE rn = greatest(1, (90 * n + 99) // 100)) AS p90_hours
FROM r GROUP BY agency
"""
