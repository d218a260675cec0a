"""Where requests happen: grid hotspots, clusters, repeat addresses and near-duplicate reports.

Address-level work never pairs every request of an address with every other:
a few buildings report again and again. Near-duplicate pairs are found with an
equi-join on (type, address, ZIP, hour bucket) against the same and the next
bucket, so only requests less than two hours apart ever meet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.schema import CITY_BOUNDS, KEY, MISSING_TEXT
from casework.session import checkpoint_root

log = logging.getLogger(__name__)


def in_city(loc: DataFrame, bounds=CITY_BOUNDS) -> DataFrame:
    """Rows whose latitude and longitude are both known and inside the city box (edges included)."""
    lat_min, lat_max, lon_min, lon_max = bounds
    return loc.where(F.col("latitude").between(lat_min, lat_max) & F.col("longitude").between(lon_min, lon_max))


def geo_grid_hotspots(loc: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Requests per grid cell of 1/``cells_per_degree`` degree (about one kilometre at 100)."""
    return (in_city(loc)
            .groupBy(F.floor(F.col("latitude") * cells_per_degree).cast("long").alias("lat_idx"),
                     F.floor(F.col("longitude") * cells_per_degree).cast("long").alias("lon_idx"))
            .agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_zips(loc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ZIP codes other than 'N/A' per borough (HyperLogLog++)."""
    z = F.col("incident_zip")
    return (loc.groupBy("borough")
            .agg(F.approx_count_distinct(F.when(z != MISSING_TEXT, z), rsd).cast("long").alias("approx_zips")))


def _addressed(loc: DataFrame, cmp: DataFrame, cd: DataFrame) -> DataFrame:
    joined = (loc.select(KEY, "incident_address", "incident_zip")
              .join(cmp.select(KEY, "complaint_type").hint("merge"), KEY, "inner")
              .join(cd.select(KEY, "created_date").hint("merge"), KEY, "inner"))
    return joined.where((F.col("incident_address") != MISSING_TEXT) & (F.col("incident_zip") != MISSING_TEXT)
                        & F.col("complaint_type").isNotNull() & F.col("created_date").isNotNull())


def repeat_address_requests(loc: DataFrame, cmp: DataFrame, cd: DataFrame, min_requests: int = 5) -> DataFrame:
    """(address, ZIP, type) groups with at least ``min_requests`` requests and their first and last time."""
    return (_addressed(loc, cmp, cd)
            .groupBy("incident_address", "incident_zip", "complaint_type")
            .agg(F.count(F.lit(1)).alias("n"), F.min("created_date").alias("first_created"),
                 F.max("created_date").alias("last_created"))
            .where(F.col("n") >= min_requests))


def near_duplicate_requests(loc: DataFrame, cmp: DataFrame, cd: DataFrame, minutes: int = 60) -> DataFrame:
    """Pairs of requests with equal type, address and ZIP created at most ``minutes`` apart.

    Requests fall into buckets of ``minutes``; a pair within the limit lies in
    the same or adjacent buckets. Each request meets its own bucket (keeping
    only key_a < key_b there) and the following bucket, so every pair is
    produced exactly once and no group is paired wholesale.
    """
    span = minutes * 60 * 1_000_000
    rows = _addressed(loc, cmp, cd).select(
        KEY, "incident_address", "incident_zip", "complaint_type",
        F.unix_micros("created_date").alias("t"))
    rows = rows.withColumn("bucket", F.floor(F.col("t") / F.lit(span)))
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    # Each request also stands in the bucket before its own, flagged as shifted.
    shifted = F.explode(F.array(
        F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("shifted")),
        F.struct((F.col("bucket") - 1).alias("bucket"), F.lit(True).alias("shifted"))))
    b = (rows.select(*[F.col(c).alias(f"b_{c}") for c in rows.columns if c != "bucket"], shifted.alias("s"))
         .select("*", F.col("s.bucket").alias("b_bucket"), F.col("s.shifted").alias("b_shifted")).drop("s"))
    same_place = ((F.col("a_incident_address") == F.col("b_incident_address"))
                  & (F.col("a_incident_zip") == F.col("b_incident_zip"))
                  & (F.col("a_complaint_type") == F.col("b_complaint_type"))
                  & (F.col("a_bucket") == F.col("b_bucket")))
    pairs = a.join(b, same_place, "inner").where(F.col("b_shifted") | (F.col(f"a_{KEY}") < F.col(f"b_{KEY}")))
    gap = F.abs(F.col("a_t") - F.col("b_t"))
    return (pairs.where(gap <= F.lit(span))
            .select(F.least(f"a_{KEY}", f"b_{KEY}").alias("key_a"), F.greatest(f"a_{KEY}", f"b_{KEY}").alias("key_b"),
                    (gap / F.lit(60_000_000.0)).alias("minutes_apart")))


def hotspot_kmeans(loc: DataFrame, k: int = 8, seed: int = 7, max_rounds: int = 1_000, tol: float = 1e-9) -> DataFrame:
    """k geographic clusters of in-city request locations, refined until a fixed point.

    Spark ML's k-means (k-means|| start) gives the initial centres; Lloyd
    rounds as DataFrame aggregates then run until no centre moves more than
    ``tol`` degrees, so every point belongs to its nearest centre (ties to the
    lower id) and every centre is the mean of its points. Each round is one
    scan with a map-side combined aggregate; only the k centres reach the
    driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_root(loc.sparkSession)
    points = in_city(loc).select("latitude", "longitude")
    if points.isStreaming:
        raise ValueError("hotspot_kmeans needs a batch input")
    checkpointed = points.checkpoint(eager=True)
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(checkpointed)
    model = KMeans(k=k, seed=seed, maxIter=20, tol=0.0, featuresCol="features").fit(features)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]

    for _ in range(max_rounds):
        stats = _assign(checkpointed, centres).groupBy("cluster_id").agg(
            F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"), F.count(F.lit(1)).alias("n"))
        rows = {r.cluster_id: (r.lat, r.lon) for r in stats.collect()}
        moved = [rows.get(i, centres[i]) for i in range(len(centres))]
        empty = [i for i in range(len(centres)) if i not in rows]
        if empty:
            moved = _reseed(checkpointed, centres, moved, empty)
        shift = max(abs(a[0] - b[0]) + abs(a[1] - b[1]) for a, b in zip(moved, centres))
        centres = moved
        if shift <= tol and not empty:
            break
    else:
        raise RuntimeError(f"k-means did not reach a fixed point in {max_rounds} rounds; allow more")

    spark = loc.sparkSession
    centre_df = spark.createDataFrame(
        [(i, lat, lon) for i, (lat, lon) in enumerate(centres)], "cluster_id int, latitude double, longitude double")
    counts = _assign(checkpointed, centres).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_points"))
    return centre_df.join(counts, "cluster_id", "left").fillna(0, subset=["n_points"]).orderBy("cluster_id")


def _reseed(points: DataFrame, centres, moved, empty):
    """Move each empty cluster's centre to the point farthest from its assigned centre."""
    assigned = _assign(points, centres)
    dist = None
    for i, (clat, clon) in enumerate(centres):
        d = (F.col("latitude") - F.lit(clat)) ** 2 + (F.col("longitude") - F.lit(clon)) ** 2
        dist = F.when(F.col("cluster_id") == i, d) if dist is None else dist.when(F.col("cluster_id") == i, d)
    far = (assigned.withColumn("d", dist)
           .orderBy(F.desc("d"), "latitude", "longitude").limit(len(empty)).collect())
    moved = list(moved)
    for i, row in zip(empty, far):
        moved[i] = (row.latitude, row.longitude)
    return moved


def _assign(points: DataFrame, centres) -> DataFrame:
    """Nearest centre per point by squared Euclidean distance in degrees; ties to the lower id."""
    best = None
    for i, (clat, clon) in enumerate(centres):
        d = (F.col("latitude") - F.lit(clat)) ** 2 + (F.col("longitude") - F.lit(clon)) ** 2
        cand = F.struct(d.alias("d"), F.lit(i).alias("id"))
        best = cand if best is None else F.least(best, cand)
    return points.withColumn("cluster_id", best["id"])


# DuckDB statements stating the same results (curated views, session time zone UTC).

GEO_GRID_HOTSPOTS_SQL = """
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_idx, CAST(floor(longitude * 100) AS BIGINT) AS lon_idx,
       count(*) AS n
FROM case_location
WHERE latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7002
GROUP BY 1, 2
"""

_ADDRESSED_SQL = """
SELECT l.unique_key, l.incident_address, l.incident_zip, c.complaint_type, d.created_date
FROM case_location l JOIN case_complaint c USING (unique_key) JOIN case_details d USING (unique_key)
WHERE l.incident_address <> 'N/A' AND l.incident_zip <> 'N/A'
  AND c.complaint_type IS NOT NULL AND d.created_date IS NOT NULL
"""

REPEAT_ADDRESS_REQUESTS_SQL = f"""
SELECT incident_address, incident_zip, complaint_type, count(*) AS n,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM ({_ADDRESSED_SQL}) GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

NEAR_DUPLICATE_REQUESTS_SQL = f"""
WITH r AS ({_ADDRESSED_SQL})
SELECT a.unique_key AS key_a, b.unique_key AS key_b,
       abs(epoch_us(a.created_date) - epoch_us(b.created_date)) / 60000000.0 AS minutes_apart
FROM r a JOIN r b
  ON a.complaint_type = b.complaint_type AND a.incident_address = b.incident_address
 AND a.incident_zip = b.incident_zip AND a.unique_key < b.unique_key
WHERE abs(epoch_us(a.created_date) - epoch_us(b.created_date)) <= 3600000000
"""
