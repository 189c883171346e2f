"""Tables that gain typed columns as files bring them. All texts are made up here."""

from __future__ import annotations

import itertools

import pytest
from test_ingest_cases import _lines, _members

from velolake.plans.growing import column_types, load_files, text_types
from velolake.plans.versions import history
from velolake.session import new_database, new_run_folder
from velolake.sources.archives import scan_members

FILES = {
    "a.csv": [{"n": "1", "k_id": "7", "flag": "True", "code": "12"}, {"n": "-20", "k_id": None, "flag": "false", "code": "007"}],
    "b.csv": [{"n": "2.50", "k_id": "8", "new": "9223372036854775807"}, {"n": None, "k_id": "9", "new": None}],
    "c.csv": [{"n": "3", "k_id": "x", "new": "9223372036854775808", "empty": None}],
}


def _rows(spark, *names):
    return spark.createDataFrame([(n, texts) for n in names for texts in FILES[n]], "source_file string, texts map<string,string>")


@pytest.fixture()
def table(spark):
    return new_database(spark, new_run_folder(spark, "t-grow"), "tgrow") + ".t"


def _state(df):
    return {f.name: f.dataType.simpleString() for f in df.schema}, sorted(tuple(str(r[c]) for c in sorted(df.columns)) for r in df.collect())


def test_columns_and_types_grow_and_order_does_not_matter(spark, table):
    load_files(_rows(spark, "a.csv"), table)
    assert _state(spark.table(table))[0] == {"source_file": "string", "n": "bigint", "k_id": "string", "flag": "boolean", "code": "string"}
    load_files(_rows(spark, "b.csv"), table)
    types, _ = _state(spark.table(table))
    assert types["n"] == "double" and types["new"] == "bigint"
    load_files(_rows(spark, "c.csv"), table)
    done = _state(spark.table(table))
    assert done[0]["new"] == "string" and done[0]["empty"] == "string"
    got = {(r.source_file, r.k_id): r for r in spark.table(table).collect()}
    assert got["a.csv", "7"].n == 1.0 and got["a.csv", "7"].new is None and got["b.csv", "8"].new == "9223372036854775807"
    load_files(_rows(spark, "b.csv"), table)
    assert _state(spark.table(table)) == done
    for i, order in enumerate(itertools.permutations(FILES)):
        if i % 2:
            other = f"{table}{i}"
            for name in order:
                load_files(_rows(spark, name), other)
            assert _state(spark.table(other)) == done


def test_new_columns_leave_stored_files_alone(spark, table):
    first = spark.createDataFrame([("a", {"n": "1"})], "source_file string, texts map<string,string>")
    second = spark.createDataFrame([("b", {"n": "2", "more": "x"})], "source_file string, texts map<string,string>")
    load_files(first, table)
    before = set(spark.table(table).inputFiles())
    load_files(second, table)
    assert before < set(spark.table(table).inputFiles()) and len(history(spark, table)) == 2
    assert sorted((r.source_file, r.n, r.more) for r in spark.table(table).collect()) == [("a", 1, None), ("b", 2, "x")]


def test_members_of_archives_get_typed_columns(spark):
    a = "202502-tripdata-r07.zip"
    lines = {(1, "m1.csv"): ["ride_id,bike_id,battery", "R1,0042,7", "R2,17,NA"], (1, "m2.csv"): ["ride_id,Battery,is_new", "R3,7.5,true", "R4"]}
    scan = scan_members(_members(spark, [(1, a, "m1.csv"), (1, a, "m2.csv")]), _lines(spark, lines))
    assert column_types(text_types(scan.texts())) == {"ride_id": "string", "bike_id": "string", "battery": "double", "is_new": "boolean"}
