"""Fill in missing boroughs and ZIP codes from the nearest located request.

Requests meet in grid cells. The first pass uses small cells, so a request in a
dense part of the city is compared with few others; only requests without an
answer there go on to larger cells. A donor at most one cell's width away lies in
the request's own cell or one next to it, so a distance below that is final.

Many requests come from the same place. Donors are reduced to one per place
and value before they meet anything, and requests of one place are answered once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.operators.places import in_city
from casework.schema import CITY_BOUNDS, KEY, MISSING_BOROUGH, MISSING_TEXT, ZIP_RANGE
from casework.session import checkpoint_root

EARTH_KM = 6371.0
#: Widths of the cells of each pass; the last one is the largest distance that counts.
CELLS_KM = (0.06, 0.25, 1.0)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    chord = half(lat_a, lat_b) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(km: float) -> tuple[Column, Column]:
    """Grid cell of a point, at least ``km`` wide everywhere in the city."""
    degree = EARTH_KM * math.pi / 180
    widest = max(abs(b) for b in CITY_BOUNDS[:2])
    lat_step, lon_step = 1.001 * km / degree, 1.001 * km / (degree * math.cos(math.radians(widest)))
    return F.floor(F.col("latitude") / lat_step).alias("row"), F.floor(F.col("longitude") / lon_step).alias("col")


def _known(loc: DataFrame) -> tuple[Column, Column]:
    return loc["borough"] != MISSING_BOROUGH, loc["incident_zip"] != MISSING_TEXT


def locate_requests(loc: DataFrame, cells_km: tuple[float, ...] = CELLS_KM) -> DataFrame:
    """(unique_key, borough, incident_zip, filled_from): missing places taken from the nearest donor.

    A donor has a borough and a valid ZIP code, and agrees with the request in
    whichever of the two the request has. Equal distances go to the smallest
    key as text. Only values that were there before serve as donors.
    """
    checkpoint_root(loc.sparkSession)
    has_borough, has_zip = _known(loc)
    lo, hi = ZIP_RANGE
    # What a donor has to agree in: either nothing, the borough or the ZIP code.
    either, borough, zip_code = (F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("either", F.lit("")), ("borough", F.col("borough")), ("zip", F.col("incident_zip"))))
    needs = (F.when(~has_borough & ~has_zip, either).when(has_borough & ~has_zip, borough)
             .when(~has_borough & has_zip, zip_code))
    rows = loc.select(KEY, "borough", "incident_zip", "latitude", "longitude", needs.alias("needs"))
    place = ["kind", "value", "latitude", "longitude"]

    valid = loc["incident_zip"].rlike("^[0-9]{5}$") & F.substring("incident_zip", 1, 5).try_cast("int").between(lo, hi)
    donors = (in_city(loc).where(has_borough & valid)
              .select(KEY, "borough", "incident_zip", "latitude", "longitude", F.inline(F.array(either, borough, zip_code)))
              .groupBy(*place).agg(F.min(F.struct(KEY, "borough", "incident_zip")).alias("donor"))
              .checkpoint())
    open_places = in_city(rows.where("needs IS NOT NULL")).select("needs.*", "latitude", "longitude").distinct().checkpoint()

    answers = []
    for km in cells_km:
        row, col = _cell(km)
        around = F.array(*map(F.lit, (-1, 0, 1)))
        asked = (open_places.select(*place, row, col)
                 .withColumn("row", F.explode(F.transform(around, lambda d: F.col("row") + d)))
                 .withColumn("col", F.explode(F.transform(around, lambda d: F.col("col") + d))))
        near = donors.select("kind", "value", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "donor", row, col)
        km_away = distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        found = (asked.join(near, ["kind", "value", "row", "col"]).withColumn("km", km_away).where(F.col("km") <= km)
                 .groupBy(*place).agg(F.min(F.struct("km", "donor")).alias("best")).checkpoint())
        answers.append(found)
        open_places = open_places.join(found, place, "left_anti").checkpoint()

    best = reduce(DataFrame.unionByName, answers).select(*place, "best.donor")
    missing = (rows.where("needs IS NOT NULL").select(KEY, "borough", "incident_zip", "latitude", "longitude", "needs.*")
               .join(best, place, "left")
               .select(KEY, F.when(F.col("borough") == MISSING_BOROUGH, F.coalesce("donor.borough", "borough")).otherwise(F.col("borough")).alias("borough"),
                       F.when(F.col("incident_zip") == MISSING_TEXT, F.coalesce("donor.incident_zip", "incident_zip")).otherwise(F.col("incident_zip")).alias("incident_zip"),
                       F.col(f"donor.{KEY}").alias("filled_from")))
    whole = rows.where("needs IS NULL").select(KEY, "borough", "incident_zip", F.lit(None).cast("string").alias("filled_from"))
    return whole.unionByName(missing)


LOCATE_REQUESTS_SQL = """
WITH inside AS (SELECT * FROM case_location WHERE latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7002),
     donor AS (SELECT * FROM inside WHERE borough <> 'Unspecified' AND regexp_full_match(incident_zip, '[0-9]{5}')
               AND TRY_CAST(incident_zip AS INTEGER) BETWEEN 10001 AND 11699),
     pair AS (SELECT a.unique_key AS k, b.unique_key AS d, b.borough, b.incident_zip,
                     2 * 6371 * asin(sqrt(least(1, sin((radians(b.latitude) - radians(a.latitude)) / 2) ** 2
                       + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin((radians(b.longitude) - radians(a.longitude)) / 2) ** 2))) AS km
              FROM inside a JOIN donor b ON (a.borough = 'Unspecified' OR a.borough = b.borough)
                                        AND (a.incident_zip = 'N/A' OR a.incident_zip = b.incident_zip)
              WHERE a.borough = 'Unspecified' OR a.incident_zip = 'N/A'),
     best AS (SELECT * FROM pair WHERE km <= 1 QUALIFY row_number() OVER (PARTITION BY k ORDER BY km, d) = 1)
SELECT l.unique_key, CASE WHEN l.borough = 'Unspecified' THEN coalesce(best.borough, l.borough) ELSE l.borough END AS borough,
       CASE WHEN l.incident_zip = 'N/A' THEN coalesce(best.incident_zip, l.incident_zip) ELSE l.incident_zip END AS incident_zip,
       best.d AS filled_from
FROM case_location l LEFT JOIN best ON l.unique_key = best.k
"""
