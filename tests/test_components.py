"""Connected components against known shapes, and streams over tables stored as folders."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from velolake import jobs
from velolake.functions.text import csv_fields, normalize_name, strip_line_end
from velolake.operators.components import connected_components


def test_long_chain_star_and_lone_node(spark):
    chain = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    star = spark.range(300).selectExpr("5000L as a", "5001 + id as b")
    alone = spark.range(1).selectExpr("9000L as a", "9000L as b").union(spark.range(1).selectExpr("null", "3L"))
    got = connected_components(chain.union(star).union(alone)).groupBy("component").count().collect()
    assert {tuple(r) for r in got} == {(0, 1001), (5000, 301), (9000, 1)}


def test_no_links(spark):
    assert connected_components(spark.range(0).selectExpr("id as a", "id as b")).count() == 0


def test_streams_read_tables_stored_as_folders(spark):
    folder, source = tempfile.mkdtemp(prefix="velolake-folder-"), data_dir("sf0.001")
    spark.read.parquet(os.path.join(source, "trips_raw.parquet")).repartition(3).write.parquet(f"{folder}/trips_raw.parquet")
    got = jobs.stream_daily_volume(spark, folder)
    assert got.exceptAll(jobs.stream_daily_volume(spark, source)).count() == 0 and got.count() > 0


def test_csv_fields_of_any_length_and_odd_quotes(spark):
    long = "x" * 100_000
    rows = [(f'"{long}",b',), ('"abc"def,x',), ('"a ""b"", c",',), ('"open,x',)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(csv_fields(F.col("line"))).collect()]
    assert got == [[long, "b"], ["abcdef", "x"], ['a "b", c', ""], ['"open', "x"]]


def test_one_carriage_return_and_all_white_space(spark):
    df = spark.createDataFrame([("a\r\r", "\u00a0Ride Id\u2003")], "line string, name string")
    assert tuple(df.select(strip_line_end(F.col("line")), normalize_name(F.col("name"))).first()) == ("a\r", "ride_id")
