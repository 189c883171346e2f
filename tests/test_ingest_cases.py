"""Ingest on small hand-built archive listings and member lines, with odd members.

Every archive, member and trip line below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from velolake.plans.ingest import ingest_trip_archives
from velolake.schema import INGEST_COLUMNS
from velolake.session import checkpoint_root
from velolake.sources.archives import expand_archive_members
from velolake.sources.lake import read_lake

HEADER = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
ROW = "R{n},classic_bike,2025-02-0{d} 08:00:00,2025-02-0{d} 08:10:00,Station A,5329.10,Station B,0042,40.70,-74.00,40.71,-74.01,member"

MEMBER_COLS = "delivery_id bigint, archive_name string, landed_at timestamp_ntz, member_path string, is_directory boolean, uncompressed_bytes bigint, compressed_bytes bigint, modified_at timestamp_ntz"
LINE_COLS = "delivery_id bigint, member_path string, line_no bigint, line string"


def _members(spark, entries):
    t = dt.datetime(2025, 3, 1)
    rows = [(d, a, t + dt.timedelta(days=d), p, p.endswith("/"), 10, 5, t) for d, a, p in entries]
    return spark.createDataFrame(rows, MEMBER_COLS)


def _lines(spark, members):
    rows = []
    for (d, p), text in members.items():
        for i, line in enumerate(text):
            rows.append((d, p, i + 1, line))
    return spark.createDataFrame(rows, LINE_COLS)


@pytest.fixture
def lake(spark):
    return os.path.join(checkpoint_root(spark).replace("file:", ""), f"ingest-case-{uuid.uuid4().hex}")


def _status(report):
    return {r.source_file: (r.status, r.row_count, r.reason) for r in report.collect()}


def test_odd_members(spark, lake):
    a = "202502-tripdata-r01.zip"
    content = {
        (1, "good.csv"): ["\ufeff" + HEADER + "\r", ROW.format(n=1, d=3) + "\r", ROW.format(n=2, d=4) + "\r"],
        (1, "reordered.csv"): [
            " Member Casual ,Ride-ID,Started At,bike_number",
            'member,"R3, ""q""",02/05/2025 07:30,77',
            "casual,R4,2025-02-30 08:00:00",
        ],
        (1, "dup.csv"): ["ride_id,Ride ID", "x,y"],
        (1, "surplus.csv"): ["ride_id,member_casual", "R9,member,extra"],
        (1, "trailing_empty.csv"): ["ride_id,member_casual", "R10,member,"],
        (1, "header_only.csv"): [HEADER],
        (1, "../escape.csv"): [HEADER, ROW.format(n=5, d=6)],
        (1, "sub/nested.csv"): [HEADER, ROW.format(n=6, d=6)],
        (1, "UPPER.CSV"): [HEADER, ROW.format(n=7, d=6)],
        (1, "notes.txt"): ["hello"],
        (1, "nulls.csv"): ["ride_id,start_station_id,end_station_id,start_lat", "R11,NA,,N/A", "R12,None,null,NaN"],
    }
    entries = [(d, a, p) for (d, p) in content] + [(1, a, "empty.csv"), (1, a, "sub/")]
    members, lines = _members(spark, entries), _lines(spark, content)
    report = _status(ingest_trip_archives(members, lines, lake))
    assert report == {
        f"{a}/good.csv": ("ok", 2, None),
        f"{a}/reordered.csv": ("ok", 2, None),
        f"{a}/dup.csv": ("failed", 0, "duplicate_column"),
        f"{a}/surplus.csv": ("failed", 0, "surplus_value"),
        f"{a}/trailing_empty.csv": ("ok", 1, None),
        f"{a}/header_only.csv": ("ok", 0, None),
        f"{a}/nulls.csv": ("ok", 2, None),
        f"{a}/empty.csv": ("failed", 0, "empty"),
    }
    rows = {r.ride_id: r for r in read_lake(spark, lake, INGEST_COLUMNS).collect()}
    assert set(rows) == {"R1", "R2", 'R3, "q"', "R4", "R10", "R11", "R12"}
    assert rows["R1"].started_at == dt.datetime(2025, 2, 3, 8) and rows["R1"].member_casual == "member"
    assert rows["R1"].start_station_id == "5329.10" and rows["R1"].end_station_id == "0042"
    assert rows['R3, "q"'].started_at == dt.datetime(2025, 2, 5, 7, 30) and rows['R3, "q"'].bike_number == "77"
    assert rows['R3, "q"'].started_at_date == dt.date(2025, 2, 5) and rows['R3, "q"'].start_lat is None
    assert rows["R4"].started_at is None and rows["R4"].started_at_date is None and rows["R4"].ended_at is None
    assert rows["R11"].start_station_id is None and rows["R11"].end_station_id is None and rows["R11"].start_lat is None
    assert rows["R12"].start_station_id is None and rows["R12"].end_station_id is None and rows["R12"].start_lat is None


def test_rerun_and_redelivery_replace(spark, lake):
    a = "202502-tripdata-r02.zip"
    first = {(1, "m1.csv"): [HEADER, ROW.format(n=1, d=3), ROW.format(n=1, d=3)], (1, "m2.csv"): [HEADER, ROW.format(n=2, d=3)]}
    members, lines = _members(spark, [(1, a, "m1.csv"), (1, a, "m2.csv")]), _lines(spark, first)
    ingest_trip_archives(members, lines, lake)
    ingest_trip_archives(members, lines, lake)
    got = sorted(r.ride_id for r in read_lake(spark, lake, INGEST_COLUMNS).collect())
    assert got == ["R1", "R1", "R2"]
    second = dict(first)
    second[(2, "m1.csv")] = [HEADER, ROW.format(n=3, d=4)]
    members2 = _members(spark, [(1, a, "m1.csv"), (1, a, "m2.csv"), (2, a, "m1.csv")])
    ingest_trip_archives(members2, _lines(spark, second), lake)
    got = sorted(r.ride_id for r in read_lake(spark, lake, INGEST_COLUMNS).collect())
    assert got == ["R2", "R3"]


def test_expand_marks_entries(spark):
    a = "202502-tripdata-r03.zip"
    entries = [(1, a, "x.csv"), (1, a, "../up.csv"), (1, a, "/abs.csv"), (1, a, "d/"), (2, a, "x.csv"), (1, a, "a/../b.csv"), (1, a, "..x.csv")]
    got = {(r.delivery_id, r.member_path): (r.status, r.staged_path) for r in expand_archive_members(_members(spark, entries)).collect()}
    assert got == {
        (1, "x.csv"): ("superseded", f"{a}/x.csv"),
        (2, "x.csv"): ("extracted", f"{a}/x.csv"),
        (1, "../up.csv"): ("rejected", None),
        (1, "/abs.csv"): ("rejected", None),
        (1, "d/"): ("directory", None),
        (1, "a/../b.csv"): ("rejected", None),
        (1, "..x.csv"): ("extracted", f"{a}/..x.csv"),
    }


def test_table_ingest_drops_member_whose_newest_version_is_bad(spark):
    from velolake.plans.ingest import ingest_into_table
    from velolake.schema import INGEST_SCHEMA
    from velolake.session import new_database, new_run_folder
    from velolake.streaming.sinks import create_table_like

    run = new_run_folder(spark, "t-ingest-table")
    db = new_database(spark, run, "tingest")
    table = f"{db}.raw"
    create_table_like(spark, table, INGEST_SCHEMA, "source_file")
    a = "202502-tripdata-r04.zip"
    first = {(1, "it's.csv"): [HEADER, ROW.format(n=1, d=3)], (1, "m2.csv"): [HEADER, ROW.format(n=2, d=3)]}
    ingest_into_table(_members(spark, [(1, a, "it's.csv"), (1, a, "m2.csv")]), _lines(spark, first), table)
    assert sorted(r.ride_id for r in spark.table(table).collect()) == ["R1", "R2"]
    second = dict(first)
    second[(2, "it's.csv")] = [HEADER, ROW.format(n=3, d=4) + ",surplus"]
    members = _members(spark, [(1, a, "it's.csv"), (1, a, "m2.csv"), (2, a, "it's.csv")])
    report = {r.source_file: r.reason for r in ingest_into_table(members, _lines(spark, second), table).collect()}
    assert report[f"{a}/it's.csv"] == "surplus_value"
    spark.catalog.refreshTable(table)
    assert sorted(r.ride_id for r in spark.table(table).collect()) == ["R2"]


@pytest.mark.parametrize("second", [[HEADER], [HEADER, ROW.format(n=3, d=4) + ",surplus"]])
def test_refresh_drops_rows_whose_newest_version_has_none(spark, second):
    from velolake.plans.refresh import refresh_trip_warehouse
    from velolake.plans.warehouse import create_raw_zone
    from velolake.schema import LAKE_SCHEMA, TRIP_COLUMNS
    from velolake.session import new_database, new_run_folder

    db = new_database(spark, new_run_folder(spark, "t-refresh-drop"), "trefreshdrop")
    create_raw_zone(spark.createDataFrame([], LAKE_SCHEMA), f"{db}.raw")
    updates = spark.createDataFrame([], "delivered_at timestamp_ntz").join(spark.createDataFrame([], LAKE_SCHEMA))
    a = "202502-tripdata-r05.zip"
    lines = {(1, "m1.csv"): [HEADER, ROW.format(n=1, d=3)], (1, "m2.csv"): [HEADER, ROW.format(n=2, d=3)]}
    entries = [(1, a, "m1.csv"), (1, a, "m2.csv")]
    refresh_trip_warehouse(spark, f"{db}.raw", db, updates, _members(spark, entries), _lines(spark, lines))
    assert sorted(r.ride_id for r in spark.table(f"{db}.trips").collect()) == ["R1", "R2"]
    lines[(2, "m1.csv")] = second
    refresh_trip_warehouse(spark, f"{db}.raw", db, updates, _members(spark, [*entries, (2, a, "m1.csv")]), _lines(spark, lines))
    assert sorted(r.ride_id for r in spark.table(f"{db}.trips").select(*TRIP_COLUMNS).collect()) == ["R2"]


def test_only_plain_numbers_are_coordinates(spark, lake):
    texts = {"40.7": 40.7, "-74": -74.0, "4.07e1": 40.7, ".5": 0.5, "40.7d": None, "40.7f": None, "Infinity": None, "0x10": None, " 40.7": None}
    lines = _lines(spark, {(1, "m.csv"): ["ride_id,start_lat", *(f"R{i},{t}" for i, t in enumerate(texts))]})
    ingest_trip_archives(_members(spark, [(1, "202502-tripdata-r06.zip", "m.csv")]), lines, lake)
    got = {r.ride_id: r.start_lat for r in read_lake(spark, lake, INGEST_COLUMNS).collect()}
    assert got == {f"R{i}": v for i, v in enumerate(texts.values())}


def test_load_log_follows_versions_and_repeats_nothing(spark):
    from velolake.plans.ingest import load_with_log
    from velolake.session import new_database, new_run_folder

    db = new_database(spark, new_run_folder(spark, "t-log"), "tlog")
    a = "202502-tripdata-r08.zip"
    lines = {
        (1, "m1.csv"): [HEADER, ROW.format(n=1, d=3), ROW.format(n=2, d=3)], (1, "m2.csv"): [HEADER, ROW.format(n=3, d=3)],
        (2, "m1.csv"): [HEADER, ROW.format(n=4, d=4)], (3, "m1.csv"): [HEADER], (3, "m2.csv"): [HEADER, ROW.format(n=5, d=4) + ",surplus"],
        (4, "m1.csv"): [HEADER, ROW.format(n=6, d=4)],
    }

    def load(*deliveries):
        entries = [(d, a, p) for d, p in lines if d in deliveries] + [(d, a, "notes.txt") for d in deliveries]
        log = load_with_log(_members(spark, entries), _lines(spark, lines), f"{db}.raw", f"{db}.log").collect()
        assert len(log) == len({(r.delivery_id, r.member_path) for r in log})
        spark.catalog.refreshTable(f"{db}.raw")
        return {(r.delivery_id, r.member_path): (r.status, r.row_count, r.replaced_rows, r.is_current) for r in log}, sorted(r.ride_id for r in spark.table(f"{db}.raw").collect())

    log, rides = load(1, 2)
    assert log == {(1, "m1.csv"): ("ok", 2, 0, False), (1, "m2.csv"): ("ok", 1, 0, True), (2, "m1.csv"): ("ok", 1, 2, True)} and rides == ["R3", "R4"]
    assert load(1, 2) == (log, rides)
    # The fourth delivery arrives before the third, which then is no longer the latest of m1.csv.
    assert load(4)[1] == ["R3", "R6"]
    log, rides = load(1, 2, 3, 4)
    assert rides == ["R6"] and log[3, "m1.csv"] == ("ok", 0, 1, False) and log[3, "m2.csv"] == ("failed", 0, 1, True) and log[4, "m1.csv"] == ("ok", 1, 0, True)
