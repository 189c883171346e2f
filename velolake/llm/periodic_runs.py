"""Periodic runs: stretches of words that repeat themselves at least twice in a row, such as looping text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from velolake.llm.exchange import numbering, text_blocks

LEAST_WORDS = 12
_WORD = re.compile("[^\x20\x09-\x0d]+")


def factor_names(words: np.ndarray) -> list[np.ndarray]:
    """The dictionary of basic factors: for each power of two, a number per position for the factor that starts there.

    Equal factors have equal numbers. A factor that occurs once has -1, and so do
    all longer ones that begin with it, so each level looks only at what is left.
    """

    def renumber(at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        _, names, counts = np.unique(keys, return_inverse=True, return_counts=True)
        level = np.full(len(words), -1, np.int64)
        twice = counts[names] > 1
        level[at[twice]] = names[twice]
        return level

    levels = [renumber(np.arange(len(words)), words)]
    while True:
        half, step = levels[-1], 1 << (len(levels) - 1)
        at = np.flatnonzero(half[: max(len(words) - step, 0)] >= 0)
        at = at[half[at + step] >= 0]
        if not len(at):
            return levels
        levels.append(renumber(at, half[at] * len(words) + half[at + step]))


def _candidates(names: np.ndarray, length: int, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of equal factors that are ``length`` to twice that apart with unequal words before them.

    A factor's occurrences within twice its length form few arithmetic
    progressions. Inside one, the words before are equal, so that only a
    progression's first factor is compared with all of the next ones; from every
    other the search steps over runs of equal words before.
    """
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    if not len(at):
        return at, at
    span = len(names) + 2 * length + 1
    place, word = names[at] * span + at, before[at]
    first, end = np.searchsorted(place, place + length), np.searchsorted(place, place + 2 * length)
    x = np.flatnonzero(first < end)
    progression_start = word[x] != word[np.minimum(x + 1, len(word) - 1)]
    whole, rest = x[progression_start], x[~progression_start]
    many = end[whole] - first[whole]
    i = np.repeat(whole, many)
    j = np.arange(many.sum()) + np.repeat(first[whole] - (np.cumsum(many) - many), many)
    found = [(i[word[i] != word[j]], j[word[i] != word[j]])]
    # The next entry with another word before it.
    changes = np.flatnonzero(np.r_[word[1:] != word[:-1], True]) + 1
    other = changes[np.searchsorted(changes, np.arange(len(word)), side="right")]
    i, j = rest, first[rest]
    while len(i):
        j = np.where(word[j] != word[i], j, other[j])
        inside = j < end[i]
        i, j = i[inside], j[inside]
        found.append((i, j))
        j = j + 1
        inside = j < end[i]
        i, j = i[inside], j[inside]
    i, j = (np.concatenate(c) for c in zip(*found, strict=True))
    return at[i], at[j] - at[i]


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in ``words`` (a number per word) as rows of start, length and period, by start, then period.

    A run is a stretch whose words equal those one period further on, with its
    smallest period, at least two periods and ``least`` words long, that no
    neighbouring word extends. Where a period q lies between a power of two and
    its double, the run's first factor of that length occurs again q later with
    another word before it. Each such pair proposes a run; it is extended to the
    right by the longest factors in common, and of equal stretches the one with the
    smallest period stays.
    """
    levels = factor_names(words)
    before = np.r_[-1, words[:-1]]
    found = [np.empty((0, 3), np.int64)]
    for k, names in enumerate(levels):
        start, period = _candidates(names, 1 << k, before)
        a, b = start.copy(), start + period
        for j in range(len(levels) - 1, -1, -1):
            at = np.flatnonzero(b < len(words))
            same = at[(levels[j][a[at]] >= 0) & (levels[j][a[at]] == levels[j][b[at]])]
            a[same] += 1 << j
            b[same] += 1 << j
        length = b - start
        good = (length >= least) & (length >= 2 * period)
        found.append(np.stack([start[good], length[good], period[good]], axis=1))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(texts: list[str | None], least: int) -> list[tuple[list[dict], int, str]]:
    """Runs, number of words and collapsed text of each text; all texts are searched together.

    A word counts as another word in each text, and texts are kept apart by one
    word that occurs nowhere else, so no run crosses from one text to the next.
    """
    found = [_WORD.findall(t or "") for t in texts]
    numbers, base = [], 0
    for words in found:
        index = numbering()
        numbers.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)) + base)
        numbers.append(np.array([base + len(index)]))
        base += len(index) + 1
    runs = find_runs(np.concatenate(numbers), least) if texts else np.empty((0, 3), np.int64)
    offsets = np.cumsum([0, *(len(w) + 1 for w in found)])
    cuts = np.searchsorted(runs[:, 0], offsets)
    out = []
    for i, words in enumerate(found):
        own = runs[cuts[i] : cuts[i + 1]] - (offsets[i], 0, 0)
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            kept = [words[j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        else:
            kept = words
        rows = [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()]
        out.append((rows, len(words), " ".join(kept)))
    return out


def periodic_runs(documents: DataFrame, text: str = "text", key: str = "doc_id", least: int = LEAST_WORDS) -> DataFrame:
    """Each document with its periodic runs and its text without their repeats.

    Columns: ``key``, ``n_words``, ``runs`` (start, length and period in words, by
    start, then period) and ``collapsed``: the words joined by one blank, where of
    each run only the first period stays. Texts are read in blocks of bounded size
    and nothing is shuffled. A null or empty text has no words and no runs,
    repeated rows give repeated results, other columns are not carried along, and a
    very long text is a block of its own.
    """
    kept = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = to_arrow_type(kept.schema["key"].dataType)
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches):
        for rows in text_blocks(batches):
            runs, counts, texts = zip(*_runs_of_texts([t for _, t in rows], least), strict=True)
            columns = [pa.array([k for k, _ in rows], key_type), pa.array(counts, pa.int64()), pa.array(runs, run_type), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n_words", "runs", "collapsed"])

    schema = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    done = kept.mapInArrow(run, f"key {kept.schema['key'].dataType.simpleString()}, {schema}")
    return done.select(F.col("key").alias(key), "n_words", "runs", "collapsed")


def run_report(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Each document's number of runs, its longest one (then the first, then the shortest period) and digests of all runs and of the collapsed text."""
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"], r["period"]))), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(documents, least=least).withColumn("_longest", longest)
    length = -F.col("_longest.n")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        length.alias("length"),
        F.col("_longest.period").alias("period"),
        F.expr("1000 * -_longest.n div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
