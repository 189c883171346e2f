"""Column expressions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from velolake.functions.text import csv_fields, normalize_name, parse_trip_time
from velolake.functions.trips import distance_m, duration_category, duration_ms, iso_day_of_week


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_trip_time_forms(spark):
    values = [
        "2025-02-03 08:00:00.123",
        "2025-02-03 08:00:00",
        "2025-02-03T08:00:00",
        "2025-02-03 08:00:00.123456",
        "02/03/2025 08:00",
        "2025-02-30 08:00:00",
        "junk",
        " 2025-02-03 08:00:00",
        "2025-02-03 08:00:00 ",
        "2025-02-03 24:00:00",
        "2025-02-03 08:00:00.1234567",
        "13/03/2025 08:00",
        "2025-02-03",
        None,
    ]
    got = _one(spark, parse_trip_time(F.col("v")), values)
    assert got == [
        dt.datetime(2025, 2, 3, 8, 0, 0, 123000),
        dt.datetime(2025, 2, 3, 8),
        dt.datetime(2025, 2, 3, 8),
        dt.datetime(2025, 2, 3, 8, 0, 0, 123456),
        dt.datetime(2025, 2, 3, 8),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_csv_fields(spark):
    lines = ['a,b,c', 'a,,c', ',a', 'a,', '', '"r8, ""x""",2025', '"",x', 'a,"b,c",d,"e"']
    got = _one(spark, csv_fields(F.col("v")), lines)
    assert got == [
        ["a", "b", "c"],
        ["a", "", "c"],
        ["", "a"],
        ["a", ""],
        [""],
        ['r8, "x"', "2025"],
        ["", "x"],
        ["a", "b,c", "d", "e"],
    ]


def test_normalize_name(spark):
    names = [" Started At ", "Ride-ID", "END--LAT", "member casual", "ride_id", "Start\tLat"]
    got = _one(spark, normalize_name(F.col("v")), names)
    assert got == ["started_at", "ride_id", "end__lat", "member_casual", "ride_id", "start\tlat"]


def test_duration_and_category_boundaries(spark):
    base = dt.datetime(2025, 1, 5, 8)
    rows = [
        (base, base + dt.timedelta(milliseconds=599999)),
        (base, base + dt.timedelta(minutes=10)),
        (base, base + dt.timedelta(minutes=30)),
        (base, base - dt.timedelta(seconds=30)),
        (base, base),
        (None, base),
    ]
    df = spark.createDataFrame(rows, "started_at timestamp_ntz, ended_at timestamp_ntz")
    got = df.select(duration_ms().alias("d")).select("d", duration_category("d")).collect()
    assert [tuple(r) for r in got] == [
        (599999, "short"),
        (600000, "medium"),
        (1800000, "long"),
        (-30000, "unknown"),
        (0, "unknown"),
        (None, "unknown"),
    ]


def test_distance_matches_haversine(spark):
    pts = [(40.701, -73.999, 40.764, -73.974), (40.7, -74.0, 40.7, -74.0), (None, -74.0, 40.7, -74.0), (0.0, 0.0, 0.0, 180.0)]
    df = spark.createDataFrame(pts, "start_lat double, start_lng double, end_lat double, end_lng double")
    got = [r[0] for r in df.select(distance_m()).collect()]

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return math.floor(2 * 6371000 * math.asin(math.sqrt(min(h, 1.0))) + 0.5)

    assert got == [hav(*pts[0]), 0, None, hav(*pts[3])]


def test_iso_day_of_week(spark):
    days = [dt.date(2024, 12, 30), dt.date(2025, 1, 4), dt.date(2025, 1, 5)]
    assert _one(spark, iso_day_of_week(F.col("v")), days, "v date") == [1, 6, 7]


def test_sort_columns_keeps_rows(spark):
    from velolake.sources.lake import sort_columns

    df = spark.createDataFrame([(1, "x", 2.0)], "started_at int, `end lat` string, ride_id double")
    out = sort_columns(df)
    assert out.columns == ["end lat", "ride_id", "started_at"]
    assert tuple(out.first()) == ("x", 2.0, 1)


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from conftest import data_dir

    from velolake.__main__ import job_names, main

    names = job_names()
    assert "daily_trip_volume" in names and "refresh_trip_warehouse" in names and "trips" not in names
    assert main(["total_trips", data_dir("sf0.001"), "--show", "1"]) == 0
    assert "trip_count" in capsys.readouterr().out
