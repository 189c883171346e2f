"""Periodic runs against a search that tries every period, on random words made up here."""

from __future__ import annotations

import random
import re

import numpy as np

from velolake.llm import periodic_runs


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_every_period_tried():
    rng = random.Random(6)
    for i in range(3000):
        n = rng.randint(1, 60)
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(n)]
        if i % 3 == 0 and n > 5:
            period = rng.randint(1, n // 2)
            words = [words[j % period] for j in range(n)]
            words[rng.randrange(n)] = rng.choice([0, 9])
        least = rng.choice([2, 4, 12])
        got = periodic_runs.find_runs(np.array(words, np.int64), least).tolist()
        assert list(map(tuple, got)) == all_runs(words, least), (words, least)


def test_collapsed_texts_and_odd_rows(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "one", "go on " * 20, "say it again now " * 4 + "then stop", " ".join(rng.choices("abc", k=400)), "la " * 50_000]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(30)]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "no id", 1, "x"), (4, texts[4], 1, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs int, key string")
    got = periodic_runs.periodic_runs(df).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text, *_ in rows:
        if text and len(text) > 10_000:
            assert [tuple(r) for r in by_id[i].runs] == [(0, 50_000, 1)] and by_id[i].collapsed == "la"
            continue
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = all_runs(words, periodic_runs.LEAST_WORDS)
        repeated = {j for s, n, p in runs for j in range(s + p, s + n)}
        assert [tuple(r) for r in by_id[i].runs] == runs and by_id[i].n_words == len(words)
        assert by_id[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in repeated)
    report = {r.doc_id: r for r in periodic_runs.run_report(df).collect()}
    assert (report[5].n_runs, report[5].start, report[5].length, report[5].period, report[5].exponent_milli) == (1, 0, 16, 4, 4000)
    assert report[0].n_runs == 0 and report[0].start is None and report[0].runs_sha256 is not None
    assert periodic_runs.run_report(df.limit(0)).collect() == []
