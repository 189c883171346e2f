"""SentencePiece BPE: encode texts by a published model in vectorised merge rounds, and decode ids back to text."""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.exchange import BLOCK_BYTES, numbering, text_blocks

BLANK = "▁"  # stands for a blank in pieces
NO_PAIR = np.int64(1) << 60
MERGED_AT_ONCE = 200_000  # characters of distinct words in one flat array, which bounds its memory
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class MergeTable:
    """The pieces of a BPE model as arrays: which symbols merge, into what, and in which order.

    A symbol is a piece id, or the number of pieces plus the code point for a
    character that is no piece. Pieces with one score share one rank.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = size = processor.get_piece_size()
        plain = [i for i in range(size) if not (processor.is_unknown(i) or processor.is_control(i) or processor.is_byte(i))]
        pieces = {processor.id_to_piece(i): i for i in plain}
        if processor.normalize("Ａ  b ") != f"{BLANK}Ａ{BLANK * 2}b{BLANK}":
            raise ValueError("only models that keep texts as they are and put a blank before them are supported")
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("a piece that spans words cannot be found word by word")
        self.byte = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        if not all(processor.is_byte(int(i)) for i in self.byte):
            raise ValueError("the model needs a piece for every byte")
        scores = np.array([processor.get_score(i) for i in plain])
        order = {i: int(r) for i, r in zip(plain, np.unique(-scores, return_inverse=True)[1], strict=True)}
        self.chars = np.arange(0x110000, dtype=np.int64) + size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        symbol = lambda s: pieces.get(s, size + ord(s) if len(s) == 1 else None)
        pairs = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = symbol(piece[:cut]), symbol(piece[cut:])
                if a is not None and b is not None:
                    pairs[self.key(a, b)] = (order[i], i)
        self.keys = np.array(sorted(pairs), np.int64)
        found = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2)
        self.ranks, self.merged = found[:, 0], found[:, 1]
        # Neighbours that stand together in no piece never end up in one.
        used = sorted({ord(c) for p in pieces if len(p) > 1 for c in p})
        self.kind = np.zeros(0x110000, np.uint16)
        self.kind[used] = np.arange(1, len(used) + 1)
        self.joined = np.zeros((len(used) + 1, len(used) + 1), bool)
        for p in pieces:
            codes = self.kind[[ord(c) for c in p]]
            self.joined[codes[:-1], codes[1:]] = True
        # Where nothing better is ever made of the last rank's pieces, its merges run from left to right.
        self.last = int(self.ranks.max(initial=0))
        last = {p for p, i in pieces.items() if order[i] == self.last and len(p) > 1}
        self.last_is_closed = not any(q in p for p, i in pieces.items() if order[i] < self.last and len(p) > 1 for q in last)

    def key(self, a, b):
        return a * (self.size + 0x110000) + b

    def look_up(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NO_PAIR`` where the two do not merge."""
        wanted = self.key(a, b)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        hit = self.keys[at] == wanted
        return np.where(hit, self.ranks[at], NO_PAIR), np.where(hit, self.merged[at], -1)


def _run_left_to_right(symbols: list[int], merges: dict[int, int], table: MergeTable) -> list[int]:
    """Merge the leftmost pair until none is left, for symbols whose pairs all have one rank."""
    done: list[int] = []
    for symbol in symbols:
        done.append(symbol)
        while len(done) > 1 and (made := merges.get(table.key(done[-2], done[-1]))) is not None:
            done[-2:] = [made]
    return done


def merge_words(words: list[str], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all ``words`` in a row, and how many each word has.

    All words stand in one flat array. Each round finds every word's best
    rank, merges its occurrences from the left, and drops words without a pair.
    The library takes one pair at a time, best rank first, leftmost among
    equals. Where a merge makes a pair at least as good as itself, that pair
    comes before the word's further occurrences, so those wait for a later round.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    if not len(codes):
        return np.empty(0, np.int64), lengths
    # A part ends with its word or between characters that no piece holds together.
    kind = table.kind[codes]
    cut = np.r_[True, (owner[1:] != owner[:-1]) | ~table.joined[kind[:-1], kind[1:]]]
    part, symbol, place = np.cumsum(cut) - 1, table.chars[codes], np.arange(len(codes))
    rank, made = np.full(len(codes), NO_PAIR), np.full(len(codes), -1)
    inside = np.flatnonzero(~cut[1:])
    rank[inside], made[inside] = table.look_up(symbol[inside], symbol[inside + 1])
    finished: list[tuple[np.ndarray, np.ndarray]] = []
    last_merges = None
    while len(symbol):
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sizes = np.diff(np.r_[starts, len(part)])
        best = np.minimum.reduceat(rank, starts)
        if table.last_is_closed and (best == table.last).any():
            if last_merges is None:
                of_last = table.ranks == table.last
                last_merges = dict(zip(table.keys[of_last].tolist(), table.merged[of_last].tolist(), strict=True))
            for s, n in zip(starts[best == table.last], sizes[best == table.last], strict=True):
                left = _run_left_to_right(symbol[s : s + n].tolist(), last_merges, table)
                finished.append((place[s : s + len(left)], np.array(left, np.int64)))
            best[best == table.last] = -1
        out = np.repeat(best == NO_PAIR, sizes)
        if out.any():
            finished.append((place[out], symbol[out]))
        keep = ~(out | np.repeat(best == -1, sizes))
        if not keep.all():
            part, symbol, place, rank, made = (x[keep] for x in (part, symbol, place, rank, made))
            best = np.repeat(best, sizes)[keep]
        else:
            best = np.repeat(best, sizes)
        if not len(symbol):
            break
        at = np.flatnonzero(rank == best)
        # Of occurrences that overlap in a row, every second one is taken, from the left.
        row_start = np.r_[True, np.diff(at) != 1]
        at = at[(np.arange(len(at)) - np.flatnonzero(row_start)[np.cumsum(row_start) - 1]) % 2 == 0]
        new = made[at]
        follows = np.r_[False, np.diff(at) == 2] & (part[at] == part[at - 2])
        before = np.where(follows, np.r_[-1, new[:-1]], symbol[at - 1])
        has_before, has_after = (at > 0) & (part[at - 1] == part[at]), np.zeros(len(at), bool)
        after = np.minimum(at + 2, len(part) - 1)
        has_after = (at + 2 < len(part)) & (part[after] == part[at])
        left_rank, left_made = np.full(len(at), NO_PAIR), np.full(len(at), -1)
        right_rank, right_made = left_rank.copy(), left_made.copy()
        left_rank[has_before], left_made[has_before] = table.look_up(before[has_before], new[has_before])
        right_rank[has_after], right_made[has_after] = table.look_up(new[has_after], symbol[after][has_after])
        better = np.minimum(left_rank, right_rank) <= best[at]
        if better.any():
            seen = np.cumsum(better) - better
            first = np.r_[True, part[at][1:] != part[at][:-1]]
            ok = seen == seen[np.flatnonzero(first)][np.cumsum(first) - 1]
            at, new, left_rank, left_made, right_rank, right_made, has_before = (
                x[ok] for x in (at, new, left_rank, left_made, right_rank, right_made, has_before)
            )
        symbol[at], rank[at], made[at] = new, right_rank, right_made
        # The pair to the left of a merged one; a merged neighbour's own symbol stands one place further left.
        previous = at - 1
        merged_before = np.r_[False, np.diff(at) == 2]
        previous = np.where(merged_before, at - 2, previous)[has_before]
        rank[previous], made[previous] = left_rank[has_before], left_made[has_before]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        part, symbol, place, rank, made = (x[keep] for x in (part, symbol, place, rank, made))
    places = np.concatenate([p for p, _ in finished])
    symbols = np.concatenate([s for _, s in finished])
    order = np.argsort(places)
    places, symbols = places[order], symbols[order]
    owner = owner[places]
    unknown = symbols >= table.size
    if unknown.any():
        texts = [chr(s - table.size).encode() for s in symbols[unknown].tolist()]
        many = np.ones(len(symbols), np.int64)
        many[unknown] = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols, owner, spelled = np.repeat(symbols, many), np.repeat(owner, many), np.repeat(unknown, many)
        symbols[spelled] = table.byte[np.frombuffer(b"".join(texts), np.uint8)]
    return symbols, np.bincount(owner, minlength=len(words))


def encode_texts(texts: list[str | None], table: MergeTable) -> list[np.ndarray]:
    """The piece ids of each text, where every distinct word of ``texts`` is merged once."""
    index = numbering()
    orders = [array("q", map(index.__getitem__, _WORD.findall(BLANK + t.replace(" ", BLANK)))) if t else array("q") for t in texts]
    words = list(index)
    group = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // MERGED_AT_ONCE
    cuts = np.flatnonzero(np.diff(group)) + 1
    found = [merge_words(words[a:b], table) for a, b in zip([0, *cuts], [*cuts, len(words)], strict=True)]
    ids, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    del words, index, found
    starts, out = np.cumsum(counts) - counts, []
    for order in orders:
        words = np.frombuffer(order, np.int64)
        many = counts[words]
        out.append(ids[np.repeat(starts[words] - (np.cumsum(many) - many), many) + np.arange(many.sum())].astype(np.int32))
    return out


def encode(documents: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document with its piece ids: ``key`` and ``piece_ids``, without begin or end ids.

    Texts are read in blocks of bounded size, and a block's distinct words are
    merged side by side; nothing is shuffled. A null or empty text has no ids,
    repeated rows give repeated results, other columns are not carried along,
    and a very long text is a block of its own. ``model_file`` is a local path
    that the driver reads; the model goes to every task.
    """
    with open(model_file, "rb") as f:
        model = documents.sparkSession.sparkContext.broadcast(f.read())
    kept = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches):
        table = MergeTable(model.value)
        for rows in text_blocks(batches, BLOCK_BYTES // 2):
            ids = encode_texts([t for _, t in rows], table)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], key_type), lists], names=["key", "piece_ids"])

    key_type = _arrow_type(kept)
    done = kept.mapInArrow(run, f"key {kept.schema['key'].dataType.simpleString()}, piece_ids array<int>")
    return done.select(F.col("key").alias(key), "piece_ids")


def _arrow_type(kept: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kept.schema["key"].dataType)


def decode(encoded: DataFrame, model_file: str, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids stand for in the column ``into``, which replaces one of that name.

    Null ids give an empty text.
    """
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def text_of(column):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        return column.map(lambda x: processor.decode(x.tolist()) if x is not None and len(x) else "")

    return encoded.withColumn(into, text_of(F.col(ids)))


def piece_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Each document's number of pieces with digests of its ids and of the text decoded from them."""
    return decode(encode(documents, model_file), model_file).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
