"""The nearest station to points anywhere on the globe, against trying every station."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from velolake.functions.trips import distance_m
from velolake.operators.undocked import nearest_stations


def test_nearest_stations_equals_trying_all(spark):
    # Made-up places: a dense town, both sides of the date line, and the poles.
    chance = random.Random(5)
    town = lambda: (40.7 + chance.uniform(-0.05, 0.05), -74 + chance.uniform(-0.05, 0.05))
    places = [(f"s{i}", *town()) for i in range(40)] + [("east", 10.0, 179.999), ("west", 10.0, -179.99), ("pole", 89.9, 20.0), ("twin", 10.0, 179.999)]
    points = [town() for _ in range(40)] + [(10.0, -179.999), (10.0, 180.0), (89.9, -160.0), (-90.0, 5.0), (40.9, -74.3), (-33.0, 151.0), (45.0, -60.0)]
    places = spark.createDataFrame(places, "station_id string, lat double, lng double")
    points = spark.createDataFrame(points, "lat double, lng double")
    every = points.crossJoin(places.select("station_id", F.col("lat").alias("a"), F.col("lng").alias("b")))
    every = every.groupBy("lat", "lng").agg(F.min(F.struct(distance_m("lat", "lng", "a", "b").alias("m"), "station_id")).alias("best"))
    expected = {tuple(r) for r in every.select("lat", "lng", "best.station_id", "best.m").collect()}
    assert {tuple(r) for r in nearest_stations(points, places).collect()} == expected and len(expected) == 47
    assert nearest_stations(points, places.limit(0)).count() == 0
