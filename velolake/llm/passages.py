"""Find and cut passages that repeat across documents, by content-defined chunks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.exchange import exchange, from_planes, home_count, planes

# A chunk ends where the rolling hash of the last 16 bytes is the least within REACH bytes on either side: every 25 bytes on average.
REACH = 12
# Repeated chunks in a row that hold this many words are a passage.
LEAST_WORDS = 25
# So do chunks of as many characters as these words have: some scripts put no blanks between words.
WORD_CHARACTERS = 6

_random = np.random.default_rng(2024)
GEAR = _random.integers(0, 1 << 16, 256, dtype=np.uint16)
_BYTE_CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def cut(data: np.ndarray) -> np.ndarray:
    """The start of every chunk of ``data``.

    The gear hash doubles and adds a random number per byte, so a byte leaves it
    after 16 more; summing spans of 1, 2, 4 and 8 bytes gives it for all places at
    once. An insertion moves only the cuts beside it. Words repeated over and over
    are cut once a repeat, as equal hashes are all the least.
    """
    rolling = GEAR[data]
    for width in (1, 2, 4, 8):
        rolling = np.concatenate([rolling[:width], rolling[width:] + (rolling[:-width] << np.uint16(width))])
    least, width = rolling, 1
    while width < 2 * REACH + 1:
        step = min(width, 2 * REACH + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    ends = np.flatnonzero(rolling[REACH : REACH + len(least)] == least) + REACH + 1
    ends = ends[np.diff(ends, prepend=0) > 1]  # not within one character repeated
    ends = ends[data[ends] & 0xC0 != 0x80]  # not inside a character
    return np.concatenate([[0], ends]).astype(np.int64)


def digests(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk."""
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    summed = np.add.reduceat(_BYTE_CODES[data] * powers[place], starts)
    summed = (summed ^ (summed >> np.uint64(32))) * _STEP
    return summed ^ (summed >> np.uint64(29))


def by_first_holder(start: int, end: int, first: np.ndarray, own: int, enough) -> list[tuple[int, int, int]]:
    """The chunks from ``start`` to ``end`` as (start, end, holder), split where the ``first`` holder changes.

    Neighbouring chunks of earlier documents that are not ``enough`` together go to ``own``.
    """
    edges = np.flatnonzero(np.diff((first < own).astype(np.int8), prepend=np.int8(0), append=np.int8(0)))
    for a, b in zip(edges[::2], edges[1::2]):
        if not enough(start + a, start + b):
            first[a:b] = own
    borders = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), end - start]
    return [(start + a, start + b, int(first[a])) for a, b in zip(borders, borders[1:])]


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that share a passage with another one, with their ``passages``.

    A run of chunks that other documents hold too, with ``least_words`` words or
    more, or as many characters as such words have, gives a passage for each first holder in it, as (start, end, first_doc):
    byte offsets into the UTF-8 text, and the smallest ``doc_id`` that holds all its
    chunks. What earlier documents hold of a run counts as the document's own where it
    is too short for a passage, so that a first copy keeps the phrases it shares. The ends are those of whole
    chunks, so a few words at either end of a repeat stay outside. Repeats within one
    document alone do not count. Null and empty texts have no passages; a repeated
    row is the same document.
    """
    homes = home_count(documents)

    def split(rows):
        info, chunks, owners, key_of = [], [], [], []
        for key, text in rows:
            data = np.frombuffer((text or "").encode(), np.uint8)
            if not len(data):
                continue
            # White space counts as one blank, so that wrapped lines still match.
            spaces = (data == 32) | ((data >= 9) & (data <= 13))
            plain = np.flatnonzero(~(spaces & np.roll(spaces, 1)) | (np.arange(len(data)) == 0))
            even = np.where(spaces, np.uint8(32), data)[plain]
            starts = cut(even)
            found = digests(even, starts)
            words = np.add.reduceat(even == 32, starts, dtype=np.int64)
            characters = np.add.reduceat(even & 0xC0 != 0x80, starts, dtype=np.int64)
            starts = plain[starts]
            info.append((key, len(data), planes(np.diff(starts, append=len(data))), planes(words), planes(characters)))
            chunks.append(found)
            owners.append(np.full(len(found), len(key_of)))
            key_of.append(key)
        flat = np.concatenate([np.empty(0, np.uint64), *chunks])
        distinct, at = np.unique(flat, return_inverse=True)
        # Each document counts once for a chunk.
        pairs = np.unique(at * np.int64(len(key_of) + 1) + np.concatenate([np.empty(0, np.int64), *owners]))
        at_pair, keys = pairs // (len(key_of) + 1), np.array(key_of, np.int64)[pairs % (len(key_of) + 1)]
        low, high = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), np.iinfo(np.int64).min)
        np.minimum.at(low, at_pair, keys)
        np.maximum.at(high, at_pair, keys)
        home = distinct % np.uint64(homes)
        order = np.argsort(home, kind="stable")
        present, start = np.unique(home[order], return_index=True)
        places = dict(zip(present.tolist(), np.split(order, start[1:])))
        kept = (info, planes(at), len(distinct), {h: planes(p) for h, p in places.items()})
        return kept, {h: (distinct[p], low[p], high[p] - low[p]) for h, p in places.items()}

    def answer(blocks):
        found, at = np.unique(np.concatenate([b[0] for b in blocks]), return_inverse=True)
        low, high = np.full(len(found), np.iinfo(np.int64).max), np.full(len(found), np.iinfo(np.int64).min)
        np.minimum.at(low, at, np.concatenate([b[1] for b in blocks]))
        np.maximum.at(high, at, np.concatenate([b[1] + b[2] for b in blocks]))
        out, end = [], 0
        for held, _, _ in blocks:
            mine = at[end : end + len(held)]
            end += len(held)
            shared = np.flatnonzero(low[mine] < high[mine])
            out.append((planes(shared), low[mine[shared]]))
        return out

    def join(kept, answers):
        info, at, distinct, places = kept
        shared, first = np.zeros(distinct, bool), np.zeros(distinct, np.int64)
        for home, (where, low) in answers.items():
            where = from_planes(places[home])[from_planes(where)]
            shared[where], first[where] = True, low
        at, out, end = from_planes(at), [], 0
        for key, size, *counts in info:
            lengths, words, characters = (from_planes(c).astype(np.int64) for c in counts)
            mine = at[end : end + len(lengths)]
            end += len(lengths)
            edges = np.flatnonzero(np.diff(shared[mine].astype(np.int8), prepend=np.int8(0), append=np.int8(0)))
            starts = np.append(np.cumsum(lengths) - lengths, size)
            words, characters = np.append(0, np.cumsum(words)), np.append(0, np.cumsum(characters))
            enough = lambda a, b: words[b] - words[a] >= least_words or characters[b] - characters[a] >= least_words * WORD_CHARACTERS
            spans = [
                {"start": int(starts[a]), "end": int(starts[b]), "first_doc": holder}
                for run in zip(edges[::2], edges[1::2])
                if enough(*run)
                for a, b, holder in by_first_holder(*run, first[mine[run[0] : run[1]]], key, enough)
            ]
            if spans:
                out.append((key, spans))
        return pd.DataFrame(out, columns=["doc_id", "passages"])

    return exchange(documents.select("doc_id", "text"), split, answer, join, "doc_id long, passages array<struct<start long, end long, first_doc long>>")


def cut_repeats(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` without the passages that a document with a smaller ``doc_id`` holds too; all rows stay."""
    found = repeated_passages(documents, least_words).select("doc_id", F.filter("passages", lambda p: p["first_doc"] < F.col("doc_id")).alias("_cut")).dropDuplicates(["doc_id"])
    data = F.col("text").cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("_cut", lambda p: p["end"]))
    starts = F.concat(F.transform("_cut", lambda p: p["start"]), F.array(F.octet_length("text").cast("long")))
    pieces = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda s: F.substring(data, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")))
    joined = F.aggregate(pieces, F.lit("").cast("binary"), lambda whole, piece: F.concat(whole, piece))
    rest = F.when(F.size("_cut") > 0, F.decode(joined, "UTF-8")).otherwise(F.col("text"))
    return documents.join(found, "doc_id", "left").withColumn("text", rest).select(*documents.columns)


def passage_report(documents: DataFrame) -> DataFrame:
    """Each document that shares passages: how many, their bytes, how many of those a dedup cuts, and the documents that hold them first."""
    spans = repeated_passages(documents)
    length = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return spans.select(
        "doc_id",
        F.size("passages").alias("n_passages"),
        length(F.col("passages")).alias("shared_bytes"),
        length(F.filter("passages", lambda p: p["first_doc"] < F.col("doc_id"))).alias("cut_bytes"),
        F.array_distinct(F.transform("passages", lambda p: p["first_doc"])).alias("first_docs"),
    )
