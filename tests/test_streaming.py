"""Streams fed in phases through a landing folder, restarted on one checkpoint between phases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from velolake.operators import reports
from velolake.plans import warehouse
from velolake.schema import INGEST_COLUMNS, LAKE_COLUMNS
from velolake.session import new_database, new_run_folder
from velolake.sources.lake import read_lake, read_table
from velolake.streaming import deliveries
from velolake.streaming import volume as sv
from velolake.streaming.sinks import finish


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _phases(trips):
    files = sorted(r[0] for r in trips.select("source_file").distinct().collect())
    half = len(files) // 2
    return trips.where(F.col("source_file").isin(*files[:half])), trips.where(F.col("source_file").isin(*files[half:]))


def test_daily_volume_restarts_and_counts_late_rows(spark, folder):
    run = new_run_folder(spark, "ts-daily")
    db = new_database(spark, run, "tsdaily")
    landing, ck, table = f"{run}/landing", f"{run}/ck", f"{db}.daily"
    trips = read_table(spark, folder, "trips_raw")
    early, late = _phases(trips)
    early.write.parquet(landing)
    finish(spark, sv.stream_daily_volume(sv.lake_stream(spark, landing, max_files=1), table, ck), table)
    assert _sorted(spark.table(table)) == _sorted(reports.daily_trip_volume(early))
    late.write.mode("append").parquet(landing)
    finish(spark, sv.stream_daily_volume(sv.lake_stream(spark, landing, max_files=1), table, ck), table)
    finish(spark, sv.stream_daily_volume(sv.lake_stream(spark, landing, max_files=1), table, ck), table)
    assert _sorted(spark.table(table)) == _sorted(reports.daily_trip_volume(trips))


def test_station_windows_restart(spark, folder):
    run = new_run_folder(spark, "ts-win")
    db = new_database(spark, run, "tswin")
    landing, ck, table = f"{run}/landing", f"{run}/ck", f"{db}.windows"
    trips = read_table(spark, folder, "trips_raw")
    early, late = _phases(trips)
    early.write.parquet(landing)
    finish(spark, sv.stream_station_window_counts(sv.lake_stream(spark, landing), table, ck), table)
    late.write.mode("append").parquet(landing)
    finish(spark, sv.stream_station_window_counts(sv.lake_stream(spark, landing), table, ck), table)
    expected = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("start_station_id", F.window("started_at", "15 minutes").start.cast("timestamp_ntz").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    assert _sorted(spark.table(table).select("start_station_id", "window_start", "trip_count")) == _sorted(expected)


def test_upsert_stream_ignores_older_versions(spark, folder):
    run = new_run_folder(spark, "ts-up")
    db = new_database(spark, run, "tsup")
    landing, ck, lake = f"{run}/landing", f"{run}/ck", f"{run}/raw"
    trips, updates = read_table(spark, folder, "trips_raw"), read_table(spark, folder, "trip_updates")
    warehouse.publish_raw_zone(trips, lake)
    newest = warehouse.latest_versions(updates)
    older = updates.join(newest.select("source_file", "delivered_at").distinct(), ["source_file", "delivered_at"], "left_anti")
    # Several files per version, so one version spans several micro-batches.
    newest.repartition(3).write.parquet(landing)

    def run_stream():
        finish(spark, deliveries.stream_upsert_latest_delivery(deliveries.updates_stream(spark, landing, max_files=1), lake, f"{db}.staged", ck))

    run_stream()
    once = _sorted(read_lake(spark, lake))
    older.select(*updates.columns).write.mode("append").parquet(landing)
    run_stream()
    run_stream()
    assert _sorted(read_lake(spark, lake)) == once
    kept = trips.join(updates.select("source_file").distinct(), "source_file", "left_anti")
    assert once == _sorted(kept.unionByName(newest.select(*LAKE_COLUMNS)).select(*LAKE_COLUMNS))


MEMBER_COLS = "delivery_id bigint, archive_name string, landed_at timestamp_ntz, member_path string, is_directory boolean, uncompressed_bytes bigint, compressed_bytes bigint, modified_at timestamp_ntz"
HEADER = "ride_id,started_at,member_casual"


def test_ingest_stream_replaces_and_drops_members(spark):
    # Made-up deliveries: the second lands a bad newer version of m1 and a new m3.
    run = new_run_folder(spark, "ts-ing")
    db = new_database(spark, run, "tsing")
    landing, ck = f"{run}/landing", f"{run}/ck"
    t0 = dt.datetime(2025, 3, 1)
    a = "202502-tripdata-r09.zip"
    lines = spark.createDataFrame(
        [
            (1, "m1.csv", 1, HEADER), (1, "m1.csv", 2, "A,2025-02-03 08:00:00,member"),
            (1, "m2.csv", 1, HEADER), (1, "m2.csv", 2, "B,2025-02-04 08:00:00,casual"),
            (2, "m1.csv", 1, HEADER), (2, "m1.csv", 2, "C,2025-02-05 08:00:00,member,surplus"),
            (2, "m3.csv", 1, HEADER), (2, "m3.csv", 2, "D,2025-02-06 08:00:00,member"),
        ],
        "delivery_id bigint, member_path string, line_no bigint, line string",
    )

    def listing(d, paths):
        return spark.createDataFrame([(d, a, t0 + dt.timedelta(days=d), p, False, 1, 1, t0) for p in paths], MEMBER_COLS)

    def run_stream():
        finish(spark, 
            deliveries.stream_ingest_trip_files(
                deliveries.members_stream(spark, landing, max_files=1), lines, f"{db}.raw", f"{db}.applied", f"{db}.report", ck
            ),
            f"{db}.raw",
            f"{db}.report",
        )

    listing(1, ["m1.csv", "m2.csv"]).write.parquet(landing)
    run_stream()
    assert sorted(r.ride_id for r in spark.table(f"{db}.raw").collect()) == ["A", "B"]
    listing(2, ["m1.csv", "m3.csv"]).write.mode("append").parquet(landing)
    run_stream()
    run_stream()
    assert sorted(r.ride_id for r in spark.table(f"{db}.raw").select(*INGEST_COLUMNS).collect()) == ["B", "D"]
    report = {(r.delivery_id, r.source_file): r.status for r in spark.table(f"{db}.report").distinct().collect()}
    assert report[(2, f"{a}/m1.csv")] == "failed" and report[(1, f"{a}/m1.csv")] == "ok"


def test_quarantine_stream_restarts(spark, folder):
    from velolake.operators.quality import quarantine_invalid_trips

    run = new_run_folder(spark, "ts-quar")
    db = new_database(spark, run, "tsquar")
    landing, ck = f"{run}/landing", f"{run}/ck"
    clean, held = f"{db}.clean", f"{db}.held"
    trips = read_table(spark, folder, "trips_raw")
    early, late = _phases(trips)

    def run_stream():
        finish(spark, sv.stream_quarantine_trips(sv.lake_stream(spark, landing, max_files=1), clean, held, ck), clean, held)

    # Several input files per phase, so one source file spans several micro-batches.
    early = early.repartition(3)
    early.write.parquet(landing)
    run_stream()
    late.write.mode("append").parquet(landing)
    run_stream()
    run_stream()
    got = spark.table(clean).select(*LAKE_COLUMNS).withColumn("reason", F.lit(None).cast("string")).unionByName(
        spark.table(held).select(*LAKE_COLUMNS, "reason")
    )
    assert _sorted(got) == _sorted(quarantine_invalid_trips(trips))
