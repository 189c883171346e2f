"""Moved bikes, ingests that keep every column, re-delivered members and times in mixed formats, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from velolake import jobs
from velolake.functions.text import parse_trip_time
from velolake.operators.fleet import bike_relocations
from velolake.plans.ingest import ingest_into_table
from velolake.schema import INGEST_COLUMNS
from velolake.session import new_database, new_run_folder


def test_bike_relocations(spark):
    at = lambda hour: dt.datetime(2025, 2, 1, hour)
    rides = [("7", "r1", at(1), at(2), "A", "B"), ("7", "r1", at(1), at(2), "A", "B"), ("7", "r2", at(3), None, "C", "C"),
             ("7", "r3", at(4), at(5), None, "D"), ("7", "r4", at(6), at(7), "D", "A"), ("8", "r5", at(6), at(7), "E", "A"), (None, "r6", at(8), at(9), "Z", "A")]
    df = spark.createDataFrame(rides, "bike_number string, ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, start_station_id string, end_station_id string")
    assert [tuple(r) for r in bike_relocations(df).collect()] == [("7", "B", at(2), "C", at(3))]


def test_all_columns_hold_the_same_rows(spark):
    got, plain = (job(spark, data_dir("sf0.001")) for job in (jobs.ingest_all_columns, jobs.ingest_trip_archives))
    bikes = F.filter("extra_columns", lambda c: c["name"] == "bike_number")
    same = got.withColumn("bike_number", F.try_element_at(bikes, F.lit(1))["value"]).select(*INGEST_COLUMNS)
    assert same.exceptAll(plain).isEmpty() and plain.exceptAll(same).isEmpty() and not plain.isEmpty()


def test_a_member_without_rows_replaces_its_older_version_and_extra_columns_stay_text(spark):
    db = new_database(spark, new_run_folder(spark, "test"), "test")
    landed = dt.datetime(2025, 2, 1)
    listing = lambda d, *names: [(d, "a.zip", landed + dt.timedelta(d), n, False, 1, 1, landed) for n in names]
    columns = "delivery_id long, archive_name string, landed_at timestamp_ntz, member_path string, is_directory boolean, uncompressed_bytes long, compressed_bytes long, modified_at timestamp_ntz"
    lines = [(1, "x.csv", 1, "ride_id,Zone No,dock"), (1, "x.csv", 2, "r1,007,NA"), (1, "y.csv", 1, "ride_id,lock"), (1, "y.csv", 2, "r2"), (2, "x.csv", 1, "ride_id")]
    lines = spark.createDataFrame(lines, "delivery_id long, member_path string, line_no long, line string")
    rows = listing(1, "x.csv", "y.csv")
    read = lambda: {r[0]: [tuple(c) for c in r[1]] for r in spark.table(f"{db}.raw").select("ride_id", "extra_columns").collect()}
    ingest = lambda: ingest_into_table(spark.createDataFrame(rows, columns), lines, f"{db}.raw", f"{db}.report", all_columns=True)
    ingest()
    assert read() == {"r1": [("dock", None), ("zone_no", "007")], "r2": [("lock", None)]}
    rows += listing(2, "x.csv")
    ingest()
    assert read() == {"r2": [("lock", None)]} and spark.table(f"{db}.report").count() == 2


def test_times_in_listed_formats(spark):
    texts = ["2025-01-05 20:00:00", "05/01/2025 20:00:00", "1/5/2025 8:00:00 PM", "TBD", "1/5/2025", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_trip_time(F.col("t"), ("dd/MM/yyyy HH:mm:ss", "M/d/yyyy h:mm:ss a"))).collect()]
    assert got == [dt.datetime(2025, 1, 5, 20)] * 3 + [None] * 3
