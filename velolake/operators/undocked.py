"""Rides that ended away from any station, and the station nearest to each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.trips import EARTH_RADIUS_M, distance_m
from velolake.operators.planning import station_places
from velolake.operators.sql_common import DISTANCE_M
from velolake.operators.stations import REPAIR_STATION_IDS_SQL
from velolake.plans.sizing import materialize

# Cells around the globe at each step of the search: about one kilometre wide at first, then 16 times wider each.
CELLS_AROUND = (2**15, 2**11, 2**7)


def nearest_stations(points: DataFrame, places: DataFrame) -> DataFrame:
    """``points`` (lat, lng) with the ``station_id`` of the nearest of ``places`` and its ``distance_m``; ties go to the smallest id.

    Stations are looked up in the point's grid cell and the eight around it. What is
    found there is final if nothing outside these cells can be as near; the other
    points go on to wider cells, and those far from everything meet all stations.
    Points without any station are left out.
    """
    best = F.min(F.struct("distance_m", "station_id")).alias("_best")
    stations = places.select("station_id", F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
    found = []
    for around in CELLS_AROUND:
        degrees = 360 / around
        row, column = (lambda c: F.floor(F.col(c) / degrees)), (lambda c: F.floor((F.col(c) + 180) / degrees))
        steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
        # Each station is listed in all nine cells from which it is seen; columns meet again behind the date line.
        seen = stations.select("*", F.inline(steps)).select(
            "station_id", "_lat", "_lng", (row("_lat") + F.col("y")).alias("_row"), F.pmod(column("_lng") + F.col("x"), F.lit(around)).alias("_column")
        )
        cells = points.select("lat", "lng", row("lat").alias("_row"), F.pmod(column("lng"), F.lit(around)).alias("_column"))
        near = cells.join(seen, ["_row", "_column"], "left").withColumn("distance_m", distance_m("lat", "lng", "_lat", "_lng"))
        near = near.groupBy("lat", "lng").agg(F.min(F.when(F.col("station_id").isNotNull(), F.struct("distance_m", "station_id"))).alias("_best"))
        # The nearest place that is a whole cell away, less what rounding to metres can hide.
        outside = EARTH_RADIUS_M * F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(F.lit(degrees)))) - 1
        judged = materialize(near.withColumn("_final", F.coalesce(F.col("_best.distance_m") <= outside, F.lit(False))))
        found.append(judged.where("_final").select("lat", "lng", "_best"))
        points = judged.where("not _final").select("lat", "lng")
    far = points.withColumn("_all", F.lit(1)).join(stations.withColumn("_all", F.lit(1)), "_all")
    nearest = far.withColumn("distance_m", distance_m("lat", "lng", "_lat", "_lng")).groupBy("lat", "lng").agg(best)
    for part in found:
        nearest = nearest.unionByName(part)
    return nearest.select("lat", "lng", "_best.station_id", "_best.distance_m")


def locate_undocked_ends(trips: DataFrame) -> DataFrame:
    """Every ride that ended at a known point but at no station, with the nearest station and its distance in metres.

    Rides keep repeats. Each end point is searched once, however many rides ended there.
    Both new columns are null only if no station has a position.
    """
    known = F.col("end_lat").between(-90, 90) & F.col("end_lng").between(-180, 180) & (F.col("end_lat") != 0) & (F.col("end_lng") != 0)
    rides = trips.where(F.col("end_station_id").isNull() & known).select("source_file", "ride_id", "ended_at", F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"))
    nearest = nearest_stations(rides.select("lat", "lng").distinct(), materialize(station_places(trips)))
    return rides.join(nearest, ["lat", "lng"], "left").select(
        "source_file", "ride_id", "ended_at", F.col("station_id").alias("nearest_station_id"), "distance_m"
    )


LOCATE_UNDOCKED_ENDS_SQL = f"""
WITH t AS ({REPAIR_STATION_IDS_SQL}),
o AS (SELECT start_station_id AS id, start_lat AS lat, start_lng AS lng FROM t UNION ALL SELECT end_station_id, end_lat, end_lng FROM t),
s AS (SELECT id, quantile_disc(lat, 0.5) FILTER (lat <> 0) AS start_lat, quantile_disc(lng, 0.5) FILTER (lng <> 0) AS start_lng
      FROM o WHERE id IS NOT NULL GROUP BY id),
p AS (SELECT DISTINCT end_lat, end_lng FROM t WHERE end_station_id IS NULL AND end_lat BETWEEN -90 AND 90 AND end_lng BETWEEN -180 AND 180
      AND end_lat <> 0 AND end_lng <> 0),
d AS (SELECT end_lat, end_lng, id, {DISTANCE_M} AS distance_m FROM p, s WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL),
n AS (SELECT end_lat, end_lng, first(id ORDER BY distance_m, id) AS nearest_station_id, min(distance_m) AS distance_m FROM d GROUP BY ALL)
SELECT source_file, ride_id, ended_at, nearest_station_id, distance_m
FROM t JOIN p USING (end_lat, end_lng) LEFT JOIN n USING (end_lat, end_lng) WHERE end_station_id IS NULL
"""
