"""Byte-level BPE: encode texts by a public rank file and decode ids back to bytes."""

from __future__ import annotations

import base64
import re
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.exchange import by_home, exchange, from_planes, home_count, numbering, planes

# The split pattern published with the rank files; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space other than the blank and the line feed, and the mark that _units() puts between units.
_RARE_SPACE = re.compile("[\x00\t\r\x0b\x0c\x85\xa0  -     　]")


def read_ranks(file: bytes) -> dict[bytes, int]:
    """The ranks by token of a file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines()) if token}


def token_table(file: bytes) -> np.ndarray:
    """The token bytes by id."""
    ranks = read_ranks(file)
    table = np.full(max(ranks.values()) + 1, b"", dtype=object)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _units(text: str, pattern) -> list[str]:
    """Pieces that the split pattern treats alike alone and in the text: blanks open a piece, line feeds are pieces.

    Where white space runs together, the pattern's own matches are the pieces.
    """
    if "  " in text or "\n\n" in text or "\n " in text or " \n" in text or text[-1:].isspace() or _RARE_SPACE.search(text):
        return pattern.findall(text)
    return text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")


def encode(documents: DataFrame, ranks_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document with its token ids: ``key``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit).

    Every block of documents keeps the order of its words by position and sends
    its distinct words to their home groups; there each distinct word of the
    corpus is encoded once, and the ids return to the positions. A null or empty
    text has no tokens, repeated rows give repeated results, and other columns
    are not carried along. ``ranks_file`` is a local path that the driver reads.
    """
    with open(ranks_file, "rb") as f:
        file = documents.sparkSession.sparkContext.broadcast(f.read())
    homes = home_count(documents)
    coder: list[tiktoken.Encoding] = []  # made once in each task

    def split(rows):
        pattern, index = regex.compile(SPLIT_PATTERN), numbering()
        found = [array("I", map(index.__getitem__, _units(t, pattern))) if t else array("I") for _, t in rows]
        order = np.frombuffer(b"".join(found), np.uint32)
        # Frequent words get small numbers, which pack well.
        by_use = np.argsort(-np.bincount(order, minlength=len(index)), kind="stable")
        rank = np.empty(len(index), np.uint32)
        rank[by_use] = np.arange(len(index), dtype=np.uint32)
        sent = by_home(np.array(list(index), object)[by_use], homes)
        kept = ([r[0] for r in rows], [len(f) for f in found], planes(rank[order]), {h: planes(at) for h, (at, _) in sent.items()})
        return kept, {h: words for h, (_, words) in sent.items()}

    def answer(blocks):
        if not coder:
            coder.append(tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(file.value), special_tokens={}))
        encode_word = coder[0].encode_ordinary
        known: dict[str, list[int]] = {}
        out = []
        for words in blocks:
            ids, counts = array("I"), array("I")
            for word in words:
                got = known.get(word)
                if got is None:
                    got = known[word] = encode_word(word)
                ids.extend(got)
                counts.append(len(got))
            out.append((planes(np.frombuffer(ids, np.uint32)), planes(np.frombuffer(counts, np.uint32))))
        return out

    def join(kept, answers):
        keys, lengths, order, numbers = kept
        order = from_planes(order)
        n = int(order.max()) + 1 if len(order) else 0
        start, count = np.zeros(n, np.int64), np.zeros(n, np.int64)
        pieces, base = [np.empty(0, np.uint32)], 0
        for home, (ids, counts) in answers.items():
            ids, counts, at = from_planes(ids), from_planes(counts).astype(np.int64), from_planes(numbers[home])
            start[at], count[at] = base + np.cumsum(counts) - counts, counts
            pieces.append(ids)
            base += len(ids)
        flat, out, end = np.concatenate(pieces).astype("<u4"), [], 0
        for length in lengths:
            words = order[end : end + length]
            end += length
            many = count[words]
            shift = start[words] - (np.cumsum(many) - many)
            out.append(flat[np.repeat(shift, many) + np.arange(many.sum())].tobytes())
        return pd.DataFrame({key: keys, "n_tokens": [len(x) // 4 for x in out], "token_ids": out})

    kind = documents.schema[key].dataType.simpleString()
    return exchange(documents.select(key, text), split, answer, join, f"{key} {kind}, n_tokens long, token_ids binary", again=True)


def decode(encoded: DataFrame, ranks_file: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ids stand for, looked up in the token table.

    Null ids give no bytes; an earlier column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    with open(ranks_file, "rb") as f:
        file = encoded.sparkSession.sparkContext.broadcast(f.read())

    def lookup(batches):
        table = token_table(file.value)
        at = None
        for batch in batches:
            at = batch.schema.get_field_index(ids) if at is None else at
            texts = [b"".join(table[np.frombuffer(x.as_py() or b"", "<u4")].tolist()) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lookup, f"{fields}, decoded binary")


def token_digests(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Each document's token count with digests of its ids and of the bytes decoded from them."""
    return decode(encode(documents, ranks_file), ranks_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
