"""Look up every distinct key of a corpus once, without moving the rows that use it.

Rows are read in blocks of bounded size. Each block sends its distinct keys
(words, chunk digests, shingles) to the keys' home groups, where equal keys of
all blocks meet and are answered together, and the answers return to the block.
What travels is packed: one row per block and home group, so a key that a third
of all rows hold costs one entry per block, never one per row.
"""

from __future__ import annotations

import itertools
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Bytes of text in one block. A block and its distinct keys fit a Python worker's memory.
BLOCK_BYTES = 8_000_000

_PARCEL = "home long, block long, part int, data binary"


def pack(value) -> bytes:
    return zstandard.compress(pickle.dumps(value, protocol=5), 3)


def unpack(data: bytes):
    return pickle.loads(zstandard.decompress(data))


def planes(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers with equal-rank bytes side by side, which compresses small numbers well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def numbering() -> defaultdict:
    """A dictionary that numbers its keys from 0 as they are first looked up.

    It does not refer to itself, so a block's words are freed with it, not at some later garbage collection.
    """
    return defaultdict(itertools.count().__next__)


def by_home(words: np.ndarray, homes: int) -> dict[int, tuple[np.ndarray, list]]:
    """Distinct strings or byte strings by home group, with their places in ``words``."""
    if not len(words):
        return {}
    hashed = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words)) % np.uint32(homes)
    order = np.argsort(hashed, kind="stable")
    present, start = np.unique(hashed[order], return_index=True)
    return {int(h): (at, words[at].tolist()) for h, at in zip(present, np.split(order, start[1:]), strict=True)}


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The rows of Arrow batches as lists of tuples; a list ends once its second column's texts reach ``limit``."""
    rows, size = [], 0
    for batch in batches:
        columns = batch.columns
        for i in range(batch.num_rows):
            row = tuple(c[i].as_py() for c in columns)
            rows.append(row)
            size += len(row[1] or "") + 100
            if size >= limit:
                full, rows, size = [rows], [], 0
                # Whoever takes the list alone holds it, and can so free it.
                yield full.pop()
    if rows:
        yield rows


def home_count(df: DataFrame) -> int:
    """Home groups for the keys: a few for each shuffle partition, so that they grow with the cluster's setting."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def exchange(
    df: DataFrame,
    split: Callable[[list[tuple]], tuple[object, dict[int, object]]],
    answer: Callable[[list[object]], list[object]],
    join: Callable[[object, dict[int, object]], pd.DataFrame],
    schema: str,
    limit: int = BLOCK_BYTES,
    again: bool = False,
) -> DataFrame:
    """Send the keys of each block of ``df`` home, answer them there and finish each block with the answers.

    ``split(rows)`` gives what the block keeps and its keys by home group,
    ``answer(keys of every block)`` gives one answer per block, and
    ``join(kept, answers by home group)`` gives the block's result rows in ``schema``.
    Blocks are numbered by partition and order, so ``df`` must come from a source
    that a repeated task reads in the same order, such as stored files. What a block
    keeps travels along with the keys; with ``again`` the blocks are split a second
    time instead, which takes more computing and less disk.
    """

    def send(batches, own=True, keyed=True):
        task = TaskContext.get().partitionId() if TaskContext.get() else 0
        block = (task << 24) - 1
        for rows in text_blocks(batches, limit):
            block += 1
            kept, keys = split(rows)
            del rows
            out = [(-1 - block, block, -1, pack(kept))] if own else []
            out += [(home, block, home, pack(k)) for home, k in keys.items()] if keyed else []
            del kept, keys
            if not out:
                continue
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                names=["home", "block", "part", "data"],
            )

    def at_home(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["home"].iloc[0] >= 0:
            pdf = pdf.sort_values("block")
            pdf["data"] = [pack(a) for a in answer([unpack(d) for d in pdf["data"]])]
        return pdf

    def back(pdf: pd.DataFrame, more: pd.DataFrame | None = None) -> pd.DataFrame:
        parts = dict(zip(pdf["part"], pdf["data"], strict=True))
        if more is not None:
            parts[-1] = more["data"].iloc[0]
        del pdf
        kept = unpack(parts.pop(-1))
        return join(kept, {home: unpack(d) for home, d in parts.items()})

    if again:
        answered = df.mapInArrow(lambda b: send(b, own=False), _PARCEL).groupBy("home").applyInPandas(at_home, _PARCEL)
        kept = df.mapInArrow(lambda b: send(b, keyed=False), _PARCEL)
        return answered.groupBy("block").cogroup(kept.groupBy("block")).applyInPandas(lambda a, k: back(a, k), schema)
    parcels = df.mapInArrow(send, _PARCEL)
    answered = parcels.groupBy("home").applyInPandas(at_home, _PARCEL)
    return answered.groupBy("block").applyInPandas(lambda a: back(a), schema)
