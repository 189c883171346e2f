"""Warehouse tables: partition layout, clustering, reruns, external tables, refreshes and views."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from velolake import jobs
from velolake.operators import quality, reports
from velolake.plans import versions, warehouse
from velolake.plans.refresh import publish_report_views
from velolake.schema import LAKE_SCHEMA, TRIP_COLUMNS
from velolake.session import new_database, new_run_folder
from velolake.sources.lake import read_lake, read_table, table_path


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def _rows(df):
    return sorted((tuple(str(v) for v in r) for r in df.select(*TRIP_COLUMNS).collect()))


def _location(spark, table):
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1].replace("file:", "")


def _files_by_date(spark, table):
    """The data files of each date, null among them."""
    folders = versions.partition_folders(spark, versions.current_version(spark, table))
    return {d: sorted(f for f in os.listdir(path.replace("file:", "")) if f.endswith(".parquet")) for d, path in folders.items()}


def test_partitioned_table_layout_and_rerun(spark, folder):
    run = new_run_folder(spark, "t-part")
    db = new_database(spark, run, "tpart")
    ext = warehouse.create_external_trip_table(spark, f"{db}.ext", table_path(folder, "trips_raw"))
    first = _rows(warehouse.load_partitioned_trips(ext, f"{db}.trips"))
    second = _rows(warehouse.load_partitioned_trips(ext, f"{db}.trips"))
    assert first == second
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {versions.current_version(spark, f'{db}.trips')}").collect()}
    dates = {r[0] for r in read_table(spark, folder, "trips_raw").select("started_at_date").distinct().collect()}
    assert len(parts) == len(dates)
    assert "started_at_date=__HIVE_DEFAULT_PARTITION__" in parts


def test_period_filter_prunes_partitions(spark, folder):
    run = new_run_folder(spark, "t-prune")
    db = new_database(spark, run, "tprune")
    warehouse.load_partitioned_trips(read_table(spark, folder, "trips_raw"), f"{db}.trips")
    q = reports.daily_trip_volume(spark.table(f"{db}.trips"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(started_at_date" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_full_rebuild_drops_vanished_dates(spark, folder):
    run = new_run_folder(spark, "t-vanish")
    db = new_database(spark, run, "tvanish")
    trips = read_table(spark, folder, "trips_raw")
    warehouse.load_partitioned_trips(trips, f"{db}.trips")
    warehouse.load_partitioned_trips(trips.where("started_at_date <> DATE'2025-01-05'"), f"{db}.trips")
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {versions.current_version(spark, f'{db}.trips')}").collect()}
    assert "started_at_date=2025-01-05" not in parts
    assert "2025-01-05" not in _files_by_date(spark, f"{db}.trips")


def test_clustered_files_are_sorted(spark, folder):
    df = jobs.create_clustered_trip_table(spark, folder)
    assert df.count() == read_table(spark, folder, "trips_raw").count()
    loc = None
    for db in spark.catalog.listDatabases():
        if db.name.startswith("velolake_clustered_"):
            loc = _location(spark, versions.current_version(spark, f"{db.name}.trips_clustered"))
    assert loc is not None
    checked = 0
    for root, _, files in os.walk(loc):
        for f in files:
            if f.endswith(".parquet"):
                t = pq.ParquetFile(os.path.join(root, f)).read(columns=["start_station_id", "started_at"]).to_pylist()
                keys = [(r["start_station_id"] is not None, r["start_station_id"] or "", r["started_at"] is not None, r["started_at"] or 0) for r in t]
                assert keys == sorted(keys)
                checked += 1
    assert checked > 0


def test_external_table_drop_keeps_files_and_refresh_sees_new_files(spark, folder):
    run = new_run_folder(spark, "t-ext")
    db = new_database(spark, run, "text")
    lake = f"{run}/raw"
    trips = read_table(spark, folder, "trips_raw")
    first_file = sorted(r[0] for r in trips.select("source_file").distinct().collect())[0]
    warehouse.publish_raw_zone(trips.where(F.col("source_file") == first_file), lake)
    ext = warehouse.create_external_trip_table(spark, f"{db}.lake", lake, partitioned_by_file=True)
    n_first = ext.count()
    warehouse.publish_raw_zone(trips.where(F.col("source_file") != first_file), lake)
    warehouse.refresh_external_table(spark, f"{db}.lake", partitioned_by_file=True)
    assert spark.table(f"{db}.lake").count() == trips.count() > n_first
    spark.sql(f"DROP TABLE {db}.lake")
    assert read_lake(spark, lake).count() == trips.count()


def test_upsert_is_idempotent_and_keeps_other_files(spark, folder):
    run = new_run_folder(spark, "t-upsert")
    lake = f"{run}/raw"
    trips, updates = read_table(spark, folder, "trips_raw"), read_table(spark, folder, "trip_updates")
    warehouse.publish_raw_zone(trips, lake)
    warehouse.upsert_raw_zone(updates, lake)
    once = _rows(read_lake(spark, lake))
    warehouse.upsert_raw_zone(updates, lake)
    assert _rows(read_lake(spark, lake)) == once
    changed = {r[0] for r in updates.select("source_file").distinct().collect()}
    untouched = trips.where(~F.col("source_file").isin(*changed))
    assert _rows(read_lake(spark, lake).where(~F.col("source_file").isin(*changed))) == _rows(untouched)


def test_incremental_refresh_equals_full_rebuild_and_keeps_untouched_files(spark, folder):
    run = new_run_folder(spark, "t-incr")
    db = new_database(spark, run, "tincr")
    lake = f"{run}/raw"
    trips, updates = read_table(spark, folder, "trips_raw"), read_table(spark, folder, "trip_updates")
    warehouse.publish_raw_zone(trips, lake)
    warehouse.load_partitioned_trips(read_lake(spark, lake), f"{db}.trips")
    before = _files_by_date(spark, f"{db}.trips")
    touched = warehouse.incremental_partition_refresh(spark, f"{db}.trips", lake, updates)
    after = _files_by_date(spark, f"{db}.trips")
    names = {None if d is None else str(d) for d in touched}
    assert set(before) - names
    for d, files in before.items():
        if d not in names:
            assert after.get(d) == files
    assert _rows(spark.table(f"{db}.trips")) == _rows(read_lake(spark, lake))


def test_views_read_the_saved_table(spark, folder):
    run = new_run_folder(spark, "t-views")
    db = new_database(spark, run, "tviews")
    trips = read_table(spark, folder, "trips_raw")
    warehouse.load_partitioned_trips(trips, f"{db}.trips")
    counts = {r[0]: r[1] for r in publish_report_views(spark, f"{db}.trips", db).collect()}
    assert counts["total_trips"] == 1 and counts["top_start_stations"] <= 10
    table = spark.table(f"{db}.trips")
    pairs = {
        "total_trips": reports.total_trips(table),
        "top_start_stations": reports.top_start_stations(table),
        "ride_efficiency": reports.ride_efficiency(table),
        "duration_distribution": reports.duration_distribution(table),
        "daily_trip_volume": reports.daily_trip_volume(table),
        "member_vs_casual": reports.member_vs_casual(table),
    }
    for name, df in pairs.items():
        view = spark.table(f"{db}.{name}")
        assert sorted(map(tuple, view.collect()), key=str) == sorted(map(tuple, df.collect()), key=str), name
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {db}.total_trips").where("col_name = 'Type'").first()[1]
    assert info == "VIEW"


def test_refresh_rerun_changes_nothing_and_no_members_keeps_tables(spark, folder):
    from velolake.plans.refresh import refresh_trip_warehouse

    run = new_run_folder(spark, "t-refresh")
    db = new_database(spark, run, "trefresh")
    lake = f"{db}.raw_zone"
    warehouse.create_raw_zone(read_table(spark, folder, "trips_raw"), lake)
    inputs = dict(
        updates=read_table(spark, folder, "trip_updates"),
        members=read_table(spark, folder, "archive_members"),
        lines=read_table(spark, folder, "trip_lines"),
    )
    report = refresh_trip_warehouse(spark, lake, db, **inputs)
    stages = {r[0] for r in report.collect()}
    assert stages == {"ingest", "upsert", "table", "view"}
    first = _rows(spark.table(f"{db}.trips"))
    views = {n: sorted(map(str, spark.table(f"{db}.{n}").collect())) for n in ("total_trips", "daily_trip_volume")}
    again = {(r.stage, r.status) for r in refresh_trip_warehouse(spark, lake, db, **inputs).collect()}
    assert ("table", "unchanged") in again and not any(stage in ("ingest", "upsert") for stage, _ in again)
    assert _rows(spark.table(f"{db}.trips")) == first
    assert {n: sorted(map(str, spark.table(f"{db}.{n}").collect())) for n in views} == views
    no_members = inputs["members"].where("false")
    refresh_trip_warehouse(spark, lake, db, updates=inputs["updates"], members=no_members, lines=inputs["lines"])
    assert _rows(spark.table(f"{db}.trips")) == first


def test_date_by_date_refresh_equals_full_rebuild(spark, folder):
    from velolake.plans.refresh import refresh_trip_warehouse

    run = new_run_folder(spark, "t-refresh-inc")
    db = new_database(spark, run, "trefinc")
    lake = f"{db}.raw_zone"
    warehouse.create_raw_zone(read_table(spark, folder, "trips_raw"), lake)
    updates = read_table(spark, folder, "trip_updates")
    members = read_table(spark, folder, "archive_members")
    lines = read_table(spark, folder, "trip_lines")
    first_delivery = members.agg(F.min("delivery_id")).first()[0]
    refresh_trip_warehouse(
        spark, lake, db, updates=updates.where("false"), members=members.where(F.col("delivery_id") == first_delivery), lines=lines
    )
    before = _files_by_date(spark, f"{db}.trips")
    refresh_trip_warehouse(spark, lake, db, updates=updates, members=members, lines=lines, incremental=True)
    assert _rows(spark.table(f"{db}.trips")) == _rows(spark.table(lake))
    after = _files_by_date(spark, f"{db}.trips")
    assert any(after.get(d) == files for d, files in before.items())


def test_trips_are_not_sorted_before_rides_meet(spark):
    """One sort, of the rows that share a task with their ride, keeps large input splits off the disk."""
    rides = [{"source_file": f, "ride_id": r, "ended_at": dt.datetime(2025, 1, day)} for f, r, day in (("a", "1", 1), ("b", "1", 2), ("c", "1", 2), ("a", None, 1), ("a", None, 1))]
    kept = quality.one_row_per_ride(spark.createDataFrame(rides, LAKE_SCHEMA))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [ride_id") == 1 and plan.index("Sort [ride_id") < plan.index("Exchange hashpartitioning(ride_id")
    assert sorted((r.source_file, str(r.ride_id)) for r in kept.collect()) == [("a", "None"), ("b", "1")]
