"""Property checks: exact CSV round trips of generated fields, and plan shapes of the jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velolake import jobs
from velolake.functions.text import csv_fields

# Field texts with the characters that matter to CSV: commas, quotes, blanks and non-ASCII letters.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é-1')), max_size=8)


def _encode(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=50, max_size=80))
def test_csv_fields_round_trip(spark, rows):
    lines = [_encode(r) for r in rows]
    # The csv module writes a row of one empty field as "", which must read back as [''].
    got = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string").select(
        "i", csv_fields(F.col("line")).alias("f")
    )
    parsed = {r.i: list(r.f) for r in got.collect()}
    for i, fields in enumerate(rows):
        assert parsed[i] == fields, (lines[i], parsed[i], fields)


PLAN_JOBS = [
    "total_trips",
    "ride_efficiency",
    "top_start_stations",
    "station_directory",
    "avg_speed_by_hour",
    "duration_percentiles",
    "station_net_flow",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_reports_push_filters_and_stay_in_the_jvm(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "FileScan parquet" in plan or "Scan parquet" in plan or "ReadSchema" in plan
    physical = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    if name not in ("station_directory", "station_net_flow"):
        assert "GreaterThanOrEqual(started_at_date,2024-12-30)" in physical
    for line in physical.splitlines():
        if line.startswith("ReadSchema:"):
            assert "props" not in line and len(line.split(",")) <= 15


def test_member_parsing_plan_has_no_python(spark):
    df = jobs.bad_file_report(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)),
            st.sampled_from(["space", "T", "fraction", "us"]),
        ),
        min_size=40,
        max_size=60,
    )
)
def test_trip_times_parse_back_exactly(spark, stamps):
    from velolake.functions.text import parse_trip_time

    def render(ts, form):
        if form == "us":
            return ts.strftime("%m/%d/%Y %H:%M"), ts.replace(second=0, microsecond=0)
        if form == "fraction":
            return ts.strftime("%Y-%m-%d %H:%M:%S.%f"), ts
        sep = " " if form == "space" else "T"
        return ts.strftime(f"%Y-%m-%d{sep}%H:%M:%S"), ts.replace(microsecond=0)

    # Plus an impossible date and a leap day.
    cases = [render(ts, form) for ts, form in stamps] + [("2025-02-29 08:00:00", None), ("2024-02-29 08:00:00", dt.datetime(2024, 2, 29, 8))]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_trip_time(F.col("t")).alias("p")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


@settings(max_examples=3, deadline=None)
@given(
    st.lists(st.integers(min_value=-5, max_value=5000), min_size=1, max_size=300),
    st.lists(st.integers(min_value=1, max_value=3_000_000), min_size=1, max_size=40),
)
def test_exact_percentiles_match_sorting(spark, hot, small):
    from velolake.operators.quantiles import exact_percentiles

    # One hot group with many repeated small values, one sparse group, and a null group key.
    rows = [("hot", v) for v in hot] + [("sparse", v) for v in small] + [(None, v) for v in small[:5]]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in exact_percentiles(df, ["g"], "v", {"p50": 50, "p90": 90, "p99": 99}).collect()}

    def nearest_rank(values, pct):
        values = sorted(values)
        k = (len(values) * pct + 99) // 100
        return values[k - 1]

    for g in ("hot", "sparse", None):
        values = [v for key, v in rows if key == g]
        assert got[g] == (len(values), nearest_rank(values, 50), nearest_rank(values, 90), nearest_rank(values, 99))


def test_repeated_rides_tell_rows_apart_by_where_their_nulls_stand(spark):
    from velolake.operators.quality import duplicate_ride_ids
    from velolake.schema import LAKE_COLUMNS

    kinds = {"started_at": "timestamp_ntz", "ended_at": "timestamp_ntz", "started_at_date": "date"}
    ddl = ", ".join(f"{c} {kinds.get(c, 'double' if c.endswith(('lat', 'lng')) else 'string')}" for c in LAKE_COLUMNS)
    made = [("r1", "a", None), ("r1", None, "a"), ("r1", None, "a"), ("r2", "a", "a"), (None, "a", "a"), (None, "a", "a")]
    rows = [{"ride_id": r, "source_file": "f", "start_station_id": s, "end_station_id": e} for r, s, e in made]
    df = spark.createDataFrame([tuple(r.get(c) for c in LAKE_COLUMNS) for r in rows], ddl)
    assert [tuple(r) for r in duplicate_ride_ids(df).collect()] == [("r1", 3, 2, 1)]


def test_flows_push_the_period_into_the_scan(spark, tmp_path):
    from velolake.operators.flows import station_net_flow

    path = str(tmp_path / "trips")
    spark.sql(
        "select 'a' start_station_id, 'b' end_station_id, d started_at_date, cast(d as timestamp_ntz) + interval 23 hours ended_at "
        "from values (date'2024-12-29'), (date'2024-12-30'), (date'2025-01-31'), (date'2025-02-01') t(d)"
    ).write.parquet(path)
    flow = station_net_flow(spark.read.parquet(path))
    plan = flow._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(started_at_date" in plan.split("PushedFilters")[1]
    assert flow.count() == 4
