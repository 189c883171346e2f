"""Guess the language of texts by comparing their most frequent character n-grams with each language's."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.exchange import pack, unpack

# N-grams of one to three characters; this many of the most frequent make a profile.
LONGEST, PROFILE = 3, 400
# Labelled texts per language that a profile is learned from, at most. More change its ranks very little.
SAMPLE_PER_LANGUAGE = 5000
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each code point, its lower-case form if it is a letter, else a blank."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text's words, as numbers, and their counts."""
    codes = letters[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[(codes != 32) | (np.roll(codes, 1) != 32)].astype(np.uint64)
    grams = [codes[codes != 32]]
    for n in range(2, LONGEST + 1):
        joined = sum(codes[i : len(codes) - n + 1 + i] << np.uint64(21 * i) for i in range(n)) if len(codes) >= n else codes[:0]
        # A blank may open or end an n-gram, not lie inside it.
        grams.append(joined[codes[1 : len(joined) + 1] != 32] if n > 2 else joined)
    return np.unique(np.concatenate(grams), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by the n-gram itself."""
    if len(grams) > 4 * PROFILE:
        least = np.partition(counts, -PROFILE)[-PROFILE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:PROFILE]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The ranked n-grams of each ``lang``, from a hashed sample of at most about SAMPLE_PER_LANGUAGE texts each.

    Rows without a language or a text do not count. The profiles are one short
    list per language.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).cast("double") * F.col("_size") < float(SAMPLE_PER_LANGUAGE * (1 << 30))

    def count(batches):
        letters, seen = letter_table(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen.setdefault(lang, []).append(ngrams(text.as_py(), letters))
                if len(seen[lang]) >= 200:
                    seen[lang] = [_added(seen[lang])]
        out = [(lang, pack(_added(found))) for lang, found in seen.items()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.binary())], names=["lang", "data"])

    def profile(pdf):
        grams, counts = _added([unpack(d) for d in pdf["data"]])
        return pd.DataFrame({"lang": pdf["lang"].iloc[:1], "data": [pack(ranked(grams, counts))]})

    kind = "lang string, data binary"
    # One row per language, as many as the driver then gets profiles; so no text is shuffled.
    found = rows.join(F.broadcast(sizes), "lang").where(draw).select("lang", "text").mapInArrow(count, kind).groupBy("lang").applyInPandas(profile, kind)
    return {r["lang"]: unpack(r["data"]) for r in found.collect()}


def _added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)


def identify(documents: DataFrame, profiles: dict[str, np.ndarray], into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with the language and its score in the columns ``into``, from ``text`` alone.

    For each of a text's most frequent n-grams, a profile is charged the
    distance between the two ranks, or the full length where it lacks the
    n-gram. The language charged least wins, ties going to the first by name;
    the score is one less the share of the highest charge. A null text, one
    without letters, and any text when nothing was learned are ``und``, score 0.
    Very long texts are read whole. Columns named as ``into`` are replaced.
    """
    names = sorted(profiles)
    sorted_profiles = [(p[o := np.argsort(p)], o) for p in (profiles[n] for n in names)]

    def best(text: str | None, letters: np.ndarray) -> tuple[str, float]:
        grams = ranked(*ngrams(text, letters)) if text else ()
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        places, charges = np.arange(len(grams)), []
        for profile, rank in sorted_profiles:
            at = np.minimum(np.searchsorted(profile, grams), len(profile) - 1)
            there = np.abs(rank[at] - places) if len(profile) else places
            charges.append(np.where(profile[at] == grams, there, PROFILE).sum() if len(profile) else PROFILE * len(grams))
        least = int(np.argmin(charges))
        return names[least], 1 - float(charges[least]) / (PROFILE * len(grams))

    def predict(batches):
        letters = letter_table()
        for batch in batches:
            found = [best(x.as_py(), letters) for x in batch.column(at)]
            added = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *into])

    rows = documents.drop(*into)
    at = rows.columns.index("text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(predict, f"{kept}, `{into[0]}` string, `{into[1]}` double")


def held_out(parts: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == 2


def language_predictions(documents: DataFrame) -> DataFrame:
    """A prediction for every document, learned from three quarters of the labelled ones."""
    profiles = learn_profiles(documents.where(~held_out(4)))
    return identify(documents.select("doc_id", "text"), profiles).select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")
