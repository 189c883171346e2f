"""Sketch estimates against exact answers, and graph jobs against plain-Python graph algorithms."""

from __future__ import annotations

import collections
import math

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir

from velolake import jobs

FIRST, LAST = pd.Timestamp("2024-12-30").date(), pd.Timestamp("2025-01-31").date()


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def period(folder):
    t = pd.read_parquet(f"{folder}/trips_raw.parquet")
    d = t.started_at_date
    return t[d.notna() & (d >= FIRST) & (d <= LAST)]


def test_approx_distinct_stations(spark, folder, period):
    exact = period.groupby("started_at_date").start_station_id.nunique()
    got = {r[0]: r[1] for r in jobs.approx_distinct_stations(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_approx_distinct_station_pairs(spark, folder, period):
    p = period.dropna(subset=["start_station_id", "end_station_id"])
    exact = len(set(zip(p.start_station_id, p.end_station_id)))
    est = jobs.approx_distinct_station_pairs(spark, folder).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_duration_quantiles(spark, folder, period):
    d = (period.ended_at - period.started_at).dt.total_seconds() * 1000
    t = period.assign(d=d)[d > 0]
    got = {r[0]: r for r in jobs.approx_duration_quantiles(spark, folder).collect()}
    for kind, g in t.groupby(t.rideable_type.fillna("<null>")):
        values = np.sort(g.d.round().astype("int64").to_numpy())
        n = len(values)
        row = got[None if kind == "<null>" else kind]
        assert row.trip_count == n
        for p, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            target = math.ceil(p * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n


def test_approx_top_stations(spark, folder, period):
    s = period.start_station_id.dropna()
    counts, n = s.value_counts(), len(s)
    got = {r[0]: r[1] for r in jobs.approx_top_stations(spark, folder).collect()}
    for sid, c in counts.items():
        if c >= 0.01 * n:
            assert sid in got
        if c < 0.008 * n:
            assert sid not in got
    for sid, est in got.items():
        assert abs(est - counts[sid]) <= 0.05 * counts[sid]


def test_station_components(spark, folder):
    t = pd.read_parquet(f"{folder}/trips_raw.parquet")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(t.start_station_id, t.end_station_id):
        for v in (a, b):
            if v is not None:
                parent.setdefault(v, v)
        if a is not None and b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.station_components(spark, folder).collect()}
    assert got == want


def test_station_flow_rank(spark, folder, period):
    p = period.dropna(subset=["start_station_id", "end_station_id"])
    nodes = sorted(set(p.start_station_id) | set(p.end_station_id))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in zip(p.start_station_id, p.end_station_id):
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (share @ w + r[out == 0].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    got = {row[0]: row[1] for row in jobs.station_flow_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v, i in idx.items():
        assert math.isclose(got[v], r[i], rel_tol=1e-6, abs_tol=1e-12)
