"""Incidents: requests of one type that lie close together in space and time.

A request with two or more neighbours is central; central requests that are
neighbours belong to one incident, and a request with a single neighbour joins
that one's incident if it is central.

The city is cut into cells so small that all requests of one type, cell and day
are neighbours. Three of them are central without a comparison, however many a
busy building sends. Only requests of cells with one or two are compared with
those around them. Cells are then linked through their places: requests of one
place and day act as one, from the first to the last.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.operators.groups import connected_groups
from casework.operators.locate import EARTH_KM, distance_km
from casework.operators.places import in_city
from casework.schema import CITY_BOUNDS, KEY
from casework.session import stored

DEGREE_KM = EARTH_KM * math.pi / 180
CELL = ["complaint_type", "row", "col", "day"]
BLOCK = ["complaint_type", "block_row", "block_col", "day"]


def _cell(km: float) -> tuple[Column, Column]:
    """Cells whose corners are less than ``km`` apart everywhere in the city."""
    side = 0.999 * km / math.sqrt(2) / DEGREE_KM
    narrowest = math.cos(math.radians(min(abs(b) for b in CITY_BOUNDS[:2])))
    return F.floor(F.col("latitude") / side).alias("row"), F.floor(F.col("longitude") / (side / narrowest)).alias("col")


def _in_blocks(df: DataFrame, km: float, reach: bool) -> DataFrame:
    """Place rows in blocks twice ``km`` wide; with ``reach``, in every block and day that holds neighbours of theirs."""
    margin = 1.001 * km / DEGREE_KM
    # Joins of such rows name their method: Spark judges the size before the rows multiply, and could broadcast too many.
    widest = math.cos(math.radians(max(abs(b) for b in CITY_BOUNDS[:2])))
    for name, column, m in (("block_row", F.col("latitude"), margin), ("block_col", F.col("longitude"), margin / widest)):
        block = lambda c: F.floor(c / (2 * m))
        df = df.withColumn(name, F.explode(F.sequence(block(column - m), block(column + m))) if reach else block(column))
    return df.withColumn("day", F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1))) if reach else df


def _near(km: float) -> Column:
    return distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= km


def incident_clusters(cd: DataFrame, loc: DataFrame, cmp: DataFrame, km: float = 0.5, hours: int = 24) -> DataFrame:
    """(unique_key, incident_id, n_requests) for every request in an incident, named after its smallest central request.

    Requests without a type, a creation time or a place in the city take no part.
    """
    span = hours * 3_600_000_000
    requests = stored(
        in_city(loc).select(KEY, "latitude", "longitude")
        .join(cmp.where("complaint_type IS NOT NULL").select(KEY, "complaint_type").hint("merge"), KEY)
        .join(cd.where("created_date IS NOT NULL").select(KEY, F.unix_micros("created_date").alias("at")).hint("merge"), KEY)
        .select("*", *_cell(km), F.floor(F.col("at") / span).alias("day")), "located")
    request = F.struct(KEY, "latitude", "longitude", "at")
    cells = stored(requests.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"), F.min(request).alias("first"), F.max(request).alias("last")), "cells")
    crowded = cells.where("n > 2").select(*CELL, F.col(f"first.{KEY}").alias("node"))

    # The first and the last are all that a cell of one or two requests holds.
    few = cells.where("n <= 2").select(*CELL, F.explode(F.array_distinct(F.array("first", "last"))).alias("own")).select(*CELL, "own.*")
    around = _in_blocks(requests, km, reach=False).select(
        *BLOCK, F.col(KEY).alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("at").alias("other_at"))
    neighbours = (_in_blocks(few, km, reach=True).join(around.hint("merge"), BLOCK)
                  .where(_near(km) & (F.abs(F.col("at") - F.col("other_at")) <= span) & (F.col(KEY) != F.col("other")))
                  .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("neighbour")))
    judged = stored(few.join(neighbours, KEY), "judged")
    central = (judged.where("n_near > 1").groupBy(*CELL).agg(F.min(KEY).alias("node"), F.collect_list(request).alias("own"))
               .select(*CELL, "node", F.inline("own")))  # at most two a cell

    places = (requests.groupBy(*CELL, "latitude", "longitude").agg(F.min("at").alias("since"), F.max("at").alias("until"))
              .join(crowded, CELL)
              .unionByName(central.withColumns({"since": F.col("at"), "until": F.col("at")}).drop(KEY, "at")))
    places = stored(places, "places")
    beside = _in_blocks(places, km, reach=False).select(
        *BLOCK, F.col("node").alias("b"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.col("since").alias("b_since"), F.col("until").alias("b_until"))
    links = (_in_blocks(places, km, reach=True).withColumnRenamed("node", "a").join(beside.hint("merge"), BLOCK)
             .where((F.col("a") < F.col("b")) & _near(km)
                    & (F.greatest(F.col("b_since") - F.col("until"), F.col("since") - F.col("b_until")) <= span))
             .select("a", "b"))
    groups = stored(connected_groups(links), "incidents")

    def named(df: DataFrame) -> DataFrame:
        return (df.join(groups, "node", "left").withColumn("incident_id", F.coalesce("group_id", "node")).drop("node", "group_id"))

    inside = stored(requests.join(stored(named(crowded), "crowded"), CELL).select(KEY, "incident_id")
                    .unionByName(named(central).select(KEY, "incident_id")), "central")
    beside_one = (judged.where("n_near = 1").select(KEY, "neighbour")
                  .join(inside.withColumnRenamed(KEY, "neighbour"), "neighbour").select(KEY, "incident_id"))
    members = stored(inside.unionByName(beside_one), "members")
    sizes = stored(members.groupBy("incident_id").agg(F.count(F.lit(1)).alias("n_requests")), "sizes")
    return members.join(sizes, "incident_id").select(KEY, "incident_id", "n_requests")


INCIDENT_CLUSTERS_SQL = """
WITH RECURSIVE r AS (
    SELECT unique_key AS k, complaint_type AS t, epoch_us(created_date) AS at, latitude AS lat, longitude AS lon
    FROM case_details JOIN case_complaint USING (unique_key) JOIN case_location USING (unique_key)
    WHERE complaint_type IS NOT NULL AND created_date IS NOT NULL
      AND latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7002),
  near AS (
    SELECT a.k AS a, b.k AS b FROM r a JOIN r b ON a.t = b.t AND a.k <> b.k AND abs(a.at - b.at) <= 86400000000
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((radians(b.lat) - radians(a.lat)) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin((radians(b.lon) - radians(a.lon)) / 2) ** 2))) <= 0.5),
  central AS (SELECT a AS k FROM near GROUP BY a HAVING count(*) >= 2),
  reach AS (SELECT k, k AS c FROM central
            UNION SELECT reach.k, near.b FROM reach JOIN near ON near.a = reach.c JOIN central ON central.k = near.b),
  core AS (SELECT k, min(c) AS incident_id FROM reach GROUP BY k),
  member AS (SELECT * FROM core
             UNION ALL SELECT a, arg_min(incident_id, b) FROM near JOIN core ON core.k = b WHERE a NOT IN (SELECT k FROM central) GROUP BY a)
SELECT k AS unique_key, incident_id, count(*) OVER (PARTITION BY incident_id) AS n_requests FROM member
"""
