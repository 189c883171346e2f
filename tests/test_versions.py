"""Tables replaced in one step: stopped publishes, earlier states and partitions taken over."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from velolake.plans import versions, warehouse
from velolake.plans.compaction import compact
from velolake.schema import LAKE_SCHEMA, TRIP_COLUMNS
from velolake.session import new_database, new_run_folder
from velolake.sources.lake import read_table


@pytest.fixture()
def table(spark):
    return new_database(spark, new_run_folder(spark, "t-versions"), "tversions") + ".t"


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.select("i", "p").collect()))


def _frame(spark, *rows):
    return spark.createDataFrame(rows, "i long, p string")


def test_a_rebuild_stopped_halfway_leaves_the_table_readable(spark, table, monkeypatch):
    versions.publish(_frame(spark, (1, "a"), (2, None)), table, "p")
    failing = _frame(spark, (3, "a"), (4, "b")).selectExpr("if(i = 4, raise_error('stopped'), i) AS i", "p")
    with pytest.raises(Exception, match="stopped"):
        versions.publish(failing, table, "p")
    assert _rows(spark.table(table)) == [("1", "a"), ("2", "None")]
    # Stopped after writing, just before the switch.
    with monkeypatch.context() as m:
        m.setattr(versions, "_show", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.publish(_frame(spark, (5, "a")), table, "p")
    assert _rows(spark.table(table)) == [("1", "a"), ("2", "None")] and len(versions.history(spark, table)) == 1
    versions.publish(_frame(spark, (5, "a")), table, "p")
    assert _rows(spark.table(table)) == [("5", "a")]


def test_readers_of_the_old_state_can_finish(spark, table):
    versions.publish(_frame(spark, (1, "a")), table, "p")
    reader = spark.table(table)
    versions.publish(_frame(spark, (2, "b")), table, "p")
    assert _rows(reader) == [("1", "a")] and _rows(spark.table(table)) == [("2", "b")]


def test_replaced_partitions_only_and_new_columns(spark, table):
    odd = "x y%/='\u00e9"
    versions.publish(_frame(spark, (1, "a"), (2, odd), (3, None), (4, "gone")), table, "p")
    more = spark.createDataFrame([(9, "a", 1.5)], "i long, p string, added double")
    versions.publish(more, table, "p", replaced=["a", "gone"])
    got = {(r.i, r.p, r.added) for r in spark.table(table).collect()}
    assert got == {(9, "a", 1.5), (2, odd, None), (3, None, None)}
    versions.publish(_frame(spark).limit(0), table, "p", replaced=[None])
    assert _rows(spark.table(table)) == sorted([("9", "a"), ("2", odd)])


def test_restore_follows_moments_and_changes_nothing_twice(spark, table):
    day = lambda n: dt.datetime(2025, 2, n)
    for n in (1, 3, 5):
        versions.publish(_frame(spark, (n, "a")), table, "p", as_of=day(n))
    for moment, expected in ((day(4), 3), (day(4), 3), (day(3), 3), (day(1), 1), (day(9), 5)):
        assert _rows(versions.restore(spark, table, moment)) == [(str(expected), "a")]
    assert [v.number for v in versions.history(spark, table)] == [1, 2, 3]
    with pytest.raises(ValueError):
        versions.restore(spark, table, dt.datetime(2024, 1, 1))


def test_deliveries_can_be_undone(spark):
    db = new_database(spark, new_run_folder(spark, "t-undo"), "tundo")
    lake, updates = (read_table(spark, data_dir("odd"), t) for t in ("trips_raw", "trip_updates"))
    warehouse.publish_deliveries(f"{db}.trips", lake, updates)
    rows = lambda df: sorted(tuple(map(str, r)) for r in df.select(*TRIP_COLUMNS).collect())
    newest = warehouse.latest_versions(updates)
    upserted = lake.join(newest.select("source_file"), "source_file", "left_anti").select(*TRIP_COLUMNS).unionAll(newest.select(*TRIP_COLUMNS))
    assert rows(spark.table(f"{db}.trips")) == rows(upserted)
    assert rows(versions.restore(spark, f"{db}.trips", dt.datetime(2020, 1, 1))) == rows(lake)


def _deliveries(spark, moments):
    """A lake of two files and new versions of one of them, one for each moment; made up for these tests."""
    row = lambda file, ride, day: {"source_file": file, "ride_id": ride, "started_at_date": None if day is None else dt.date(2025, 1, day)}
    lake = [row("a", "a0", 1), row("a", "a0", 2), row("b", "b0", 1), row("b", "b0", None)]
    updates = [row("a", f"a{n}", day) | {"delivered_at": dt.datetime(2025, 2, n)} for n in range(1, moments + 1) for day in (2, None)]
    return (spark.createDataFrame(r, s) for r, s in ((lake, LAKE_SCHEMA), (updates, StructType([*LAKE_SCHEMA, StructField("delivered_at", TimestampNTZType())]))))


def _rides(df):
    return sorted((r.ride_id, r.started_at_date.day if r.started_at_date else 0) for r in df.collect())


def test_deliveries_write_each_row_once_however_many_moments(spark):
    db = new_database(spark, new_run_folder(spark, "t-often"), "toften")
    warehouse.publish_deliveries(f"{db}.trips", *_deliveries(spark, 8))
    past = versions.history(spark, f"{db}.trips")
    files = {f for v in past for f in spark.table(v.table).inputFiles()}
    assert len(past) == 9 and spark.read.parquet(*files).count() == 4 + 8 * 2
    for day in (8, 3, 1):
        assert _rides(versions.restore(spark, f"{db}.trips", dt.datetime(2025, 2, day))) == [(f"a{day}", 0), (f"a{day}", 2), ("b0", 0), ("b0", 1)]


def test_a_state_of_many_can_be_changed_by_date_and_compacted(spark):
    db = new_database(spark, new_run_folder(spark, "t-after"), "tafter")
    table = f"{db}.trips"
    lake, updates = _deliveries(spark, 3)
    warehouse.publish_deliveries(table, lake, updates)
    versions.restore(spark, table, dt.datetime(2025, 2, 2))
    counts = {r.started_at_date: r.row_count for r in compact(spark, table, "started_at_date").collect()}
    assert counts == {None: 2, dt.date(2025, 1, 1): 1, dt.date(2025, 1, 2): 1}
    versions.restore(spark, table, dt.datetime(2025, 2, 3))
    warehouse.rewrite_dates(table, lake, [dt.date(2025, 1, 2)])
    assert _rides(spark.table(table)) == [("a0", 2), ("a3", 0), ("b0", 0), ("b0", 1)]
    assert _rides(versions.restore(spark, table, dt.datetime(2025, 2, 2))) == [("a2", 0), ("a2", 2), ("b0", 0), ("b0", 1)]
