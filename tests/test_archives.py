"""Archive jobs against a plain-Python reading of the same rules, on the given small tables."""

from __future__ import annotations

import collections

import pandas as pd
import pytest
from conftest import data_dir

import archive_reference as R
from velolake import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    members = pd.read_parquet(f"{folder}/archive_members.parquet")
    lines = pd.read_parquet(f"{folder}/trip_lines.parquet")
    return R.scan(members, lines)


def test_bad_file_report(spark, folder, expected):
    report, _, _ = expected
    got = sorted(tuple(r) for r in jobs.bad_file_report(spark, folder).collect())
    assert got == sorted(report)


def _key(rec, cols):
    return tuple("" if rec[c] is None else str(rec[c]) for c in cols)


def test_ingest_rows(spark, folder, expected):
    _, _, good = expected
    df = jobs.ingest_trip_archives(spark, folder)
    cols = df.columns
    got = collections.Counter(_key(r.asDict(), cols) for r in df.collect())
    want = collections.Counter(_key(r, cols) for r in R.trip_rows(good))
    assert got == want


def test_stream_ingest_equals_batch_ingest(spark, folder, expected):
    _, _, good = expected
    df = jobs.stream_ingest_trip_files(spark, folder)
    cols = df.columns
    got = collections.Counter(_key(r.asDict(), cols) for r in df.collect())
    want = collections.Counter(_key(r, cols) for r in R.trip_rows(good))
    assert got == want


def test_normalize_header_names(spark, folder, expected):
    _, headers, _ = expected
    want = set()
    for sf, (raw, names) in headers.items():
        ordered = sorted(names)
        for i, (r, n) in enumerate(zip(raw, names)):
            want.add((sf, i + 1, r, n, ordered.index(n) + 1))
    assert set(tuple(r) for r in jobs.normalize_header_names(spark, folder).collect()) == want


def test_null_token_census(spark, folder, expected):
    _, _, good = expected
    want = collections.Counter()
    for sf, (names, data) in good.items():
        for fields in data:
            for i, n in enumerate(names):
                if i >= len(fields):
                    want[(sf, n, "<missing>")] += 1
                elif fields[i] in R.NULL_TOKENS:
                    want[(sf, n, fields[i])] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.null_token_census(spark, folder).collect()}
    assert got == dict(want)


def test_parse_trip_timestamps(spark, folder, expected):
    _, _, good = expected
    uses = collections.Counter()
    for names, data in good.values():
        for fields in data:
            for c in ("started_at", "ended_at"):
                if c in names and names.index(c) < len(fields) and fields[names.index(c)] not in R.NULL_TOKENS:
                    uses[fields[names.index(c)]] += 1
    got = {r[0]: (r[1], r[2]) for r in jobs.parse_trip_timestamps(spark, folder).collect()}
    assert got == {k: (R.parse_time(k), v) for k, v in uses.items()}


def test_schema_drift_and_layouts(spark, folder, expected):
    _, headers, good = expected
    drift = {r[0]: (r[1], list(r[2]), list(r[3])) for r in jobs.schema_drift_by_file(spark, folder).collect()}
    assert drift == {
        sf: (len(n), sorted(set(R.STANDARD) - set(n)), sorted(set(n) - set(R.STANDARD))) for sf, (_, n) in headers.items()
    }
    layouts = collections.defaultdict(lambda: [0, 0, []])
    for sf, (names, data) in good.items():
        entry = layouts[",".join(names)]
        entry[0] += 1
        entry[1] += len(data)
        entry[2].append(sf)
    got = {r[0]: (r[1], r[2], list(r[3])) for r in jobs.header_layouts(spark, folder).collect()}
    assert got == {k: (v[0], v[1], sorted(v[2])) for k, v in layouts.items()}


def test_refresh_is_upsert_plus_ingest(spark, folder, expected):
    _, _, good = expected
    lake = pd.read_parquet(f"{folder}/trips_raw.parquet")
    upd = pd.read_parquet(f"{folder}/trip_updates.parquet")
    latest = upd.groupby("source_file").delivered_at.transform("max") == upd.delivered_at
    kept = lake[~lake.source_file.isin(upd.source_file.unique())]
    final = pd.concat([kept, upd[latest].drop(columns=["delivered_at"])])
    df = jobs.refresh_trip_warehouse(spark, folder)
    cols = df.columns
    want = collections.Counter(_key(r, cols) for r in final.to_dict("records"))
    want.update(_key(r, cols) for r in R.trip_rows(good))
    got = collections.Counter(_key(r.asDict(), cols) for r in df.collect())
    norm = lambda c: collections.Counter({tuple(x.replace("NaT", "").replace("nan", "").replace("None", "") for x in k): v for k, v in c.items()})
    assert norm(got) == norm(want)


def test_load_log_covers_every_version_and_agrees_with_the_ingest(spark, folder):
    log = jobs.archive_load_log(spark, folder).toPandas()
    members = pd.read_parquet(f"{folder}/archive_members.parquet")
    csv = members[~members.is_directory & ~members.member_path.str.contains("/", regex=False) & members.member_path.str.endswith(".csv")]
    assert len(log) == len(csv) and not log.duplicated(["delivery_id", "member_path"]).any()
    report = jobs.bad_file_report(spark, folder).toPandas().set_index("source_file")
    current = log[log.is_current].set_index("source_file")
    assert current.row_count.sort_index().equals(report.row_count.sort_index()) and current.status.sort_index().equals(report.status.sort_index())
    assert current.row_count.sum() == jobs.ingest_trip_archives(spark, folder).count()
