"""Merging small files: same rows, fewer files, nothing to do a second time."""

from __future__ import annotations

import pytest

from velolake.plans import compaction
from velolake.plans.versions import current_version, publish
from velolake.session import new_database, new_run_folder


@pytest.fixture()
def table(spark):
    name = new_database(spark, new_run_folder(spark, "t-compact"), "tcompact") + ".t"
    publish(_part(spark, 0), name, "p")
    for i in (1, 2):
        _part(spark, i).write.insertInto(current_version(spark, name))
    return name


def _part(spark, i):
    rows = spark.range(300).selectExpr("id % 50 AS n", "repeat(uuid(), 3) AS text", f"if(id % 3 = 0, null, concat('p', id % (3 - {i}))) AS p")
    return rows.coalesce(1)


def _rows(spark, table):
    return sorted(map(str, spark.table(table).collect()))


def test_files_are_merged_once_and_no_row_changes(spark, table):
    before = _rows(spark, table)
    got = {r.p: tuple(r)[1:] for r in compaction.compact(spark, table, "p").collect()}
    assert {p: (b, a) for p, (_, b, a) in got.items()} == {None: (3, 1), "p0": (2, 1), "p1": (2, 1), "p2": (1, 1)}
    assert sum(n for n, *_ in got.values()) == 900 and _rows(spark, table) == before
    files = sorted(spark.table(current_version(spark, table)).inputFiles())
    assert {(r.files_before, r.files_after) for r in compaction.compact(spark, table, "p").collect()} == {(1, 1)}
    assert sorted(spark.table(current_version(spark, table)).inputFiles()) == files


def test_large_partitions_keep_several_files(spark, table):
    before = _rows(spark, table)
    # So small that adaptive execution would join these files' tasks.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    got = compaction.compact(spark, table, "p", file_bytes=12_000).collect()
    spark.conf.set(setting, "true")
    assert all(r.files_after <= r.files_before for r in got) and max(r.files_after for r in got) > 1
    assert _rows(spark, table) == before


def test_a_copy_that_differs_replaces_nothing(spark, table, monkeypatch):
    before, files = _rows(spark, table), spark.table(table).inputFiles()
    monkeypatch.setattr(compaction, "materialize", lambda df: df.limit(50) if "_file" in df.columns else df)
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compaction.compact(spark, table, "p")
    assert _rows(spark, table) == before and spark.table(table).inputFiles() == files
