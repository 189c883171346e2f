"""Group texts whose word shingles overlap almost wholly."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.exchange import exchange, from_planes, home_count, planes
from velolake.operators.components import connected_components
from velolake.plans.sizing import materialize, with_temporary_tables

# A shingle in this many texts or more is frequent: it is indexed together with another one only.
FREQUENT = 32
_SALT = np.uint64(0x9E3779B97F4A7C15)


# A number for each byte; A to Z have those of a to z, and blanks, which separate words, have none.
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTES = np.where(_BLANK, 0, np.frombuffer(bytes(range(256)).lower(), np.uint8) + np.uint64(1)) * _SALT
_BYTES ^= _BYTES >> np.uint64(32)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2 to the 64."""
    factor = 0xD1342543DE82EF95
    return tuple(np.cumprod(np.full(length, f, np.uint64)) for f in (factor, pow(factor, -1, 1 << 64)))


_POWERS = _powers(1 << 17)


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word: words are what ASCII white space separates, after lower-casing A to Z."""
    letters = np.frombuffer((text or "").encode(), np.uint8)
    blank = np.concatenate([[True], _BLANK[letters]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    codes = [np.empty(0, np.uint64)]
    for i in range(0, len(starts), 1 << 14):
        some, after = starts[i : i + (1 << 14)], starts[i + (1 << 14) : i + (1 << 14) + 1]
        piece = _BYTES[letters[some[0] : after[0] if len(after) else None]]
        up, down = _POWERS if len(piece) <= len(_POWERS[0]) else _powers(len(piece))
        some = some - some[0]
        codes.append(np.add.reduceat(piece * up[: len(piece)], some) * down[some])
    return np.concatenate(codes)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes: runs of ``size`` words, or all words where there are fewer."""
    codes = word_codes(text)
    if not len(codes):
        return codes
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    size = min(size, len(codes))
    joined = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[i : len(codes) - size + 1 + i]
    joined = (joined ^ (joined >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    joined = np.sort(joined ^ (joined >> np.uint64(29)))
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


def _missing(n: int, percent: int) -> int:
    """How many of ``n`` shingles a text of that similarity can lack."""
    return n - -(-n * percent // 100)


def _levels(n: int, percent: int) -> set[int]:
    """Size classes of a set of ``n`` and of the largest set that may link with it; linked sets share one."""
    return {n.bit_length(), (n * 100 // percent).bit_length()}


def _classes(level: int, percent: int) -> int:
    return max(1, _missing(1 << (level - 1), percent) // 3)


def index_keys(shared: np.ndarray, counts: np.ndarray, missing: int, classes: int | None) -> tuple[list[int], bool]:
    """Keys under which a set is indexed, from its candidate shingles and the number of sets that hold each.

    Rare shingles come first and are keys by themselves. Where they are too few,
    frequent ones follow, dealt into classes by hash, and two of one class make a
    key. The prefix ends once a set that lacks ``missing`` of its shingles must
    still share a key: a class of n frequent shingles resists n - 1 losses.
    Without ``classes`` only rare shingles are used, and the second result tells
    whether they were too few.
    """
    order = np.lexsort((shared, counts))
    shared, counts = shared[order], counts[order]
    rare = int((counts < FREQUENT).sum())
    single = shared[: min(rare, missing + 1)]
    keys = single[counts[: len(single)] > 1].view(np.int64).tolist()
    need, groups = missing + 1 - rare, defaultdict(list)
    for shingle in shared[rare:].tolist() if need > 0 and classes else ():
        group = groups[(shingle >> 20) % classes]
        keys += [xxhash.xxh3_64_intdigest(f"{min(s, shingle)} {max(s, shingle)}") - (1 << 63) for s in group]
        need -= bool(group)
        group.append(shingle)
        if need <= 0:
            break
    return keys, need > 0


def part_count(level: int, percent: int) -> tuple[int, int]:
    """In how many parts the sets of a level are cut, and how many of these differ at most between linked sets.

    A shingle that only one of two sets holds changes one part. A quarter more
    parts than needed leave each set a choice among those it shares.
    """
    differ = 2 * ((1 << level) - 1) * (100 - percent) // (100 + percent)
    return differ + 1 + -(-differ // 4), differ


def part_codes(found: np.ndarray, parts: int) -> np.ndarray:
    """A code for each part of a sorted set of hashes, cut at equal distances; equal parts have equal codes."""
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found, dtype=np.uint64)])
    at = np.concatenate([[0], np.searchsorted(found, edges), [len(found)]])
    return sums[at[1:]] - sums[at[:-1]] + np.arange(parts, dtype=np.uint64) * _SALT


def _index(documents: DataFrame, size: int, percent: int, whole: bool = False) -> DataFrame:
    """Each document's set size, a digest of its set, its index keys, and whether it needs more keys.

    A set is cut into a few parts more than it can differ in from a linked set,
    so linked sets have equal parts, and each is indexed by its rarest ones. A part
    holds several shingles, so texts that are not alike hardly ever share one.
    Only the parts' codes are counted over the corpus. Sets that have too few rare
    parts are linked with others through the others' rare parts, and among themselves
    by a second index of the ``whole`` sets, where frequent shingles are paired.
    """
    homes = home_count(documents)

    def offer(found):
        """The codes under which a set may be indexed, by level, and how many of them a linked set can lack."""
        n = len(found)
        most = n * 100 // percent - n
        for level in sorted(_levels(n, percent)) if n and (most or _missing(n, percent)) else ():
            if whole:
                yield level, _missing(n, percent), found
            else:
                parts, differ = part_count(level, percent)
                if differ and most:
                    yield level, min(differ, most), part_codes(found, parts)

    def split(rows):
        offered, info, digests = [np.empty(0, np.uint64)], [], hashlib.blake2b(digest_size=8)
        for key, text in rows:
            found, sizes = shingles(text, size), []
            for level, lacking, codes in offer(found):
                with np.errstate(over="ignore"):
                    offered.append((codes ^ (codes >> np.uint64(31))) * (_SALT | np.uint64(1)) + np.uint64(level) * _SALT)
                sizes.append((level, lacking, len(codes)))
            digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
            digests.update(f"{key} ".encode() + digest)
            info.append((key, len(found), digest, sizes))
        codes, owner = np.concatenate(offered), np.repeat(np.arange(len(offered)), [len(o) for o in offered])
        codes ^= codes >> np.uint64(29)
        home = (codes >> np.uint64(32)) % np.uint64(homes)
        order = np.argsort(home, kind="stable")
        present, start = np.unique(home[order], return_index=True)
        block = int.from_bytes(digests.digest(), "little")
        # Owners grow, so their steps are small numbers.
        return info, {
            int(h): (int(h), block, codes[p].astype(np.uint32), planes(np.diff(owner[p], prepend=0)))
            for h, p in zip(present, np.split(order, start[1:]))
        }

    def answer(blocks):
        _, at, counts = np.unique(np.concatenate([b[2] for b in blocks]), return_inverse=True, return_counts=True)
        owners = [np.cumsum(from_planes(b[3])) for b in blocks]
        if not whole:
            # Parts with the same owners are one key, named by the sum of the owners' hashes.
            named = np.concatenate([(o.astype(np.uint64) * _SALT) ^ np.uint64(b[1]) for o, b in zip(owners, blocks)])
            named = (named ^ (named >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            named = (named ^ (named >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            order = np.argsort(at, kind="stable")
            names = np.add.reduceat(named[order], np.cumsum(counts) - counts)
        out, end = [], 0
        for (home, _, codes, _), owner in zip(blocks, owners):
            mine = at[end : end + len(codes)]
            end += len(codes)
            again = np.flatnonzero(counts[mine] > 1)
            keys = codes[again].astype(np.int64) + (home << 32) if whole else names[mine[again]].view(np.int64)
            out.append((owner[again], counts[mine[again]], keys))
        return out

    def join(info, answers):
        owner, counts, shared = (np.concatenate([np.empty(0, np.int64), *c]) for c in zip(*answers.values())) if answers else [np.empty(0, np.int64)] * 3
        order = np.argsort(owner, kind="stable")
        owner, counts, shared = owner[order], counts[order], shared[order]
        out, number = [], 0
        for key, n, digest, sizes in info:
            keys, more = [], False
            for level, lacking, length in sizes:
                number += 1
                mine = slice(*np.searchsorted(owner, (number, number + 1)))
                # Codes of one set only are the rarest, come first and link nothing.
                if (left := lacking - (length - (mine.stop - mine.start))) >= 0:
                    found, short = index_keys(shared[mine], counts[mine], left, _classes(level, percent) if whole else None)
                    keys, more = keys + found, more or short
            out.append((key, n, digest, list(set(keys)), more))
        return pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "keys", "more"])

    return exchange(documents.select("doc_id", "text"), split, answer, join, "doc_id long, n_shingles long, digest binary, keys array<long>, more boolean")


def _texts_of(documents: DataFrame, ids: DataFrame, slots: int = 1 << 24) -> DataFrame:
    """The texts of the documents in ``ids``, hardly moving any others.

    Every task first gets a bitmap of the hashed ids, of 2 MB at most, and drops the
    texts whose bit is not set; the join then drops those that share a bit by chance.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(slots))
    bits = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    rows = documents.select("doc_id", "text", F.bitmap_bucket_number(slot).alias("_bucket"), place.alias("_place")).join(F.broadcast(bits), "_bucket")
    rows = rows.where("getbit(cast(conv(hex(substring(_bits, cast(_place div 8 as int) + 1, 1)), 16, 10) as bigint), cast(_place % 8 as int)) = 1")
    return rows.select("doc_id", "text").join(ids.select("doc_id"), "doc_id", "left_semi")


def _sets(documents: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the documents in ``ids``."""

    def read(batches):
        for batch in batches:
            found = [shingles(t.as_py(), size).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    rows = documents.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text")
    return materialize(rows.mapInArrow(read, "doc_id long, shingles binary"))


def _linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the similarity."""

    def compare(batches):
        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                union = len(np.union1d(x, y))
                alike.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(alike, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])

    first, second = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"_{k}")) for k in "ab")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "_a", "_b").mapInArrow(compare, "a long, b long")


def links_within(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """One link from each set to each other group that it links with, from all overlaps at once."""
    sizes = np.array([len(s) for s in sets])
    found, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), counts[at] > 1
    at, owner = (np.cumsum(counts > 1) - 1)[at[shared]], owner[shared]
    order = np.argsort(at, kind="stable")
    at, owner, overlap = at[order], owner[order], np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        a, b = np.searchsorted(at, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], at[a:b] - low] = 1
        overlap += held @ held.T
    union = sizes[:, None] + sizes[None, :] - overlap
    x, y = np.nonzero((100 * overlap >= percent * union) & (groups[:, None] != groups[None, :]))
    return list({(int(ids[i]), int(groups[j])): (int(ids[i]), int(ids[j])) for i, j in zip(x, y)}.values())


def _linked_members(members: DataFrame, sets: DataFrame, percent: int, tile: int = 400) -> DataFrame:
    """Links between members (``key``, ``doc_id``, ``_group``) of one key that are in different groups.

    A key with many members is cut into tiles by hash, and each two tiles meet in
    a task of their own, so no task holds more than about two tiles.
    """
    tiles = F.ceil(F.col("_many") / tile).cast("int")
    rows = members.withColumn("_tile", F.pmod(F.xxhash64("doc_id"), tiles).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    rows = rows.select("key", F.least("_tile", "_other").alias("_low"), F.greatest("_tile", "_other").alias("_high"), "doc_id", "_group")

    def compare(pdf):
        if pdf["_group"].nunique() < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        held = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
        return pd.DataFrame(links_within(pdf["doc_id"].to_numpy(), pdf["_group"].to_numpy(), held, percent), columns=["a", "b"], dtype="int64")

    return rows.join(sets, "doc_id").groupBy("key", "_low", "_high").applyInPandas(compare, "a long, b long")


def near_text_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that it reaches by links.

    Two documents link when their sets of ``size``-word shingles share ``percent``
    hundredths or more of their union. Equal sets link by digest. Other links
    share an index key (see ``index_keys``): each key's members are first compared
    with the first of them, so that a large group of copies costs one comparison
    each. Where a key's members are then still in different components, all are
    compared, so no link between different texts is lost. A text without words has no
    shingles and links with nothing; repeated rows are one document, kept twice.
    """
    return with_temporary_tables(lambda: _groups(documents, size, percent))


def _groups(documents: DataFrame, size: int, percent: int) -> DataFrame:
    index = materialize(_index(documents, size, percent))
    same = index.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("_first"))
    copies = index.join(same, "digest").select(F.col("doc_id").alias("a"), F.col("_first").alias("b")).where("a <> b")
    links = materialize(copies.distinct())
    first = same.select(F.col("_first").alias("doc_id"))
    one = materialize(index.where("size(keys) > 0 or more").join(first, "doc_id", "left_semi"))
    # Only texts that may link are compared, so all later steps read these and not the whole corpus again.
    documents = materialize(_texts_of(documents, one))
    common = materialize(documents.join(one.where("more").select("doc_id"), "doc_id", "left_semi"))
    one = one.union(_index(common, size, percent, whole=True))
    members = materialize(one.select("doc_id", "n_shingles", F.explode("keys").alias("key")).distinct())
    leaders = members.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("_first"))
    pairs = members.join(leaders, "key").where("doc_id <> _first.doc_id")
    pairs = pairs.where(f"100 * least(n_shingles, _first.n_shingles) >= {percent} * greatest(n_shingles, _first.n_shingles)")
    pairs = materialize(pairs.select(F.col("doc_id").alias("a"), F.col("_first.doc_id").alias("b")).distinct())
    sets = _sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    links = materialize(links.union(_linked_pairs(pairs, sets, percent)))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    members = members.join(groups, "doc_id", "left").withColumn("_group", F.coalesce("component", "doc_id"))
    # A passage that many texts share gives them many keys in common. Keys with the same members, told by two sums of hashes, are one.
    digest = [F.sum(F.xxhash64("doc_id", F.lit(i)).cast("decimal(38,0)")).alias(f"_sum{i}") for i in (0, 1)]
    mixed = members.groupBy("key").agg(F.count(F.lit(1)).alias("_many"), F.min("_group").alias("_low"), F.max("_group").alias("_high"), *digest)
    # A key of two members has had its only comparison.
    mixed = mixed.where("_low < _high and _many > 2").groupBy("_many", "_sum0", "_sum1").agg(F.min("key").alias("key"))
    unsettled = materialize(members.join(mixed.select("key", "_many"), "key"))
    few = unsettled.where(F.col("_many") <= FREQUENT)
    other = few.select("key", F.col("doc_id").alias("b"), F.col("n_shingles").alias("_n"), F.col("_group").alias("_other"))
    rest = few.join(other, "key").where("doc_id > b and _group <> _other")
    rest = rest.where(f"100 * least(n_shingles, _n) >= {percent} * greatest(n_shingles, _n)").select(F.col("doc_id").alias("a"), "b").distinct()
    rest = materialize(rest.join(pairs, ["a", "b"], "left_anti"))
    links = links.union(_linked_pairs(rest, _sets(documents, rest.select(F.explode(F.array("a", "b")).alias("doc_id")), size), percent))
    crowds = unsettled.where(F.col("_many") > FREQUENT)
    links = materialize(links.union(_linked_members(crowds, _sets(documents, crowds, size), percent)))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    return index.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
