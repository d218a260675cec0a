"""Places where a complaint type is more frequent than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.places import in_city
from casework.schema import KEY


def significant_hotspots(loc: DataFrame, cmp: DataFrame, cells_per_degree: int = 100, false_alarms: float = 0.05) -> DataFrame:
    """(complaint_type, lat_idx, lon_idx, n_area, n_expected, score) of cells with too many requests of a type.

    An area is a grid cell with its eight neighbours. A type is expected there
    as often as the area's share of all requests says; the score is the log
    likelihood ratio against that. The limit grows with the number of types and
    cells, so that chance alone reports anything in at most ``false_alarms`` of all runs.
    """
    index = lambda c: F.floor(F.col(c) * cells_per_degree).cast("long")
    counts = (in_city(loc).select(KEY, index("latitude").alias("lat_idx"), index("longitude").alias("lon_idx"))
              .join(cmp.where("complaint_type IS NOT NULL").select(KEY, "complaint_type").hint("merge"), KEY)
              .groupBy("complaint_type", "lat_idx", "lon_idx").agg(F.count(F.lit(1)).alias("n")))
    cell = ["lat_idx", "lon_idx"]
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    # From here on there is one row per type and cell, however many requests a cell has.
    areas = (counts.withColumn("lat_idx", F.explode(F.transform(steps, lambda d: F.col("lat_idx") + d)))
             .withColumn("lon_idx", F.explode(F.transform(steps, lambda d: F.col("lon_idx") + d)))
             .groupBy("complaint_type", *cell).agg(F.sum("n").alias("n_area")))
    types = counts.groupBy("complaint_type").agg(F.sum("n").alias("n_type"))
    everything = Window.partitionBy()
    types = types.withColumn("total", F.sum("n_type").over(everything)).withColumn("types", F.count(F.lit(1)).over(everything))
    cells = counts.select(*cell).distinct().withColumn("cells", F.count(F.lit(1)).over(everything))
    found = (areas.withColumn("n_all", F.sum("n_area").over(Window.partitionBy(*cell))).join(cells, cell).join(types, "complaint_type")
             .withColumn("n_expected", F.col("n_type") * F.col("n_all") / F.col("total")))
    rest, rest_expected = F.col("n_type") - F.col("n_area"), F.col("n_type") - F.col("n_expected")
    score = F.col("n_area") * F.log(F.col("n_area") / F.col("n_expected")) + F.when(rest > 0, rest * F.log(rest / rest_expected)).otherwise(0.0)
    return (found.where("n_area > n_expected").withColumn("score", score)
            .where(F.col("score") >= F.log(F.col("types") * F.col("cells") / F.lit(false_alarms)))
            .select("complaint_type", *cell, "n_area", "n_expected", "score"))


SIGNIFICANT_HOTSPOTS_SQL = """
WITH r AS (SELECT complaint_type AS t, CAST(floor(latitude * 100) AS BIGINT) AS y, CAST(floor(longitude * 100) AS BIGINT) AS x
           FROM case_location JOIN case_complaint USING (unique_key)
           WHERE complaint_type IS NOT NULL AND latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7002),
     cells AS (SELECT DISTINCT y, x FROM r),
     a AS (SELECT c.y, c.x, count(*) AS a FROM cells c JOIN r ON abs(r.y - c.y) <= 1 AND abs(r.x - c.x) <= 1 GROUP BY ALL),
     v AS (SELECT r.t, c.y, c.x, count(*) AS n FROM cells c JOIN r ON abs(r.y - c.y) <= 1 AND abs(r.x - c.x) <= 1 GROUP BY ALL),
     e AS (SELECT v.*, k.m, k.m * a.a / (SELECT count(*) FROM r) AS e
           FROM v JOIN a USING (y, x) JOIN (SELECT t, count(*) AS m FROM r GROUP BY 1) k USING (t)),
     s AS (SELECT *, n * ln(n / e) + CASE WHEN m > n THEN (m - n) * ln((m - n) / (m - e)) ELSE 0 END AS score FROM e WHERE n > e)
SELECT t AS complaint_type, y AS lat_idx, x AS lon_idx, n AS n_area, e AS n_expected, score FROM s
WHERE score >= ln(20 * (SELECT count(DISTINCT t) FROM r) * (SELECT count(*) FROM cells))
"""
