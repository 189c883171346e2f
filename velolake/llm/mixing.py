"""Score texts with a byte-level model that mixes several context predictors bit by bit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.exchange import by_home, exchange, from_planes, home_count, numbering, planes
from velolake.plans.sizing import materialize

# Bytes of context of each predictor.
ORDERS = (1, 2, 3, 5)
# The mixing weights are refined after every STEP bytes of a text.
STEP = 64
FIRST_WEIGHTS = (0.05, 0.15, 0.3, 0.55)
LEARNING_RATE = 0.02
# Texts scored side by side.
_LANES = 32
_END = 0xFF  # no byte of UTF-8: it opens and ends a text


def _flat(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, each after enough end marks to fill its first contexts, with their starts and lengths."""
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(lengths + max(ORDERS)) - lengths
    return np.frombuffer(b"".join(b"\xff" * max(ORDERS) + t + b"\xff" for t in texts), np.uint8), starts, lengths


def _events(flat: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Every distinct event (a predictor's context, hashed to 56 bits, and the byte after it), and for each predictor the event at each byte."""
    packed, seen, found, many = np.zeros(len(flat), np.uint64), [], [], 0
    for back in range(1, max(ORDERS) + 1):
        packed[back:] += flat[:-back].astype(np.uint64) << np.uint64(8 * back - 8)
        if back in ORDERS:
            hashed = (packed + np.uint64(back << 56)) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(32)
            hashed *= np.uint64(0xD6E8FEB86659FD93)
            codes, events = pd.factorize(hashed & np.uint64(0xFFFFFFFFFFFFFF00) | flat, size_hint=1 << 12)
            seen.append((codes + many).astype(np.int32))
            found.append(events)
            many += len(events)
    return seen, np.concatenate(found)


def _log_odds(events: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the sorted ``events``, the log odds in sixteenths that its context gives the byte's eight bits, as one 64-bit number."""
    out = np.empty((len(events), 8), np.int8)
    held = counts.astype(np.float64)
    for bit in range(7, -1, -1):
        # The events that share the context and the bits before this one.
        first = np.flatnonzero(np.diff(events >> np.uint64(8 - bit), prepend=~events[:1]))
        above = np.repeat(np.add.reduceat(counts, first), np.diff(first, append=len(events))).astype(np.float64)
        out[:, bit] = np.clip(np.rint(16 * np.log((held + 0.02) / (above - held + 0.02))), -127, 127)
        held = above
    return out.view(np.uint64).ravel()


def _wide(numbers: np.ndarray) -> bytes:
    """64-bit numbers with equal-rank bytes side by side, which compresses well."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_wide(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def text_log10(starts: np.ndarray, lengths: np.ndarray, seen: list[np.ndarray], odds: np.ndarray) -> np.ndarray:
    """The model's log10 probability of each text and its end.

    For every bit, the predictors' log odds are weighted and added. The weights
    are gated by the bit's place in the byte and follow the coding error through
    the whole text. ``seen`` comes from ``_events``, ``odds`` from ``_log_odds``.
    """
    out = np.zeros(len(lengths))
    order = np.argsort(-lengths, kind="stable")
    # Buffers of a processor cache's size, used again for every step.
    given, mixed, surprise = (np.empty((*n, 8, STEP), np.float32) for n in ((len(ORDERS), _LANES), (_LANES,), (_LANES,)))
    for at in range(0, len(order), _LANES):
        some = order[at : at + _LANES]
        weights = np.tile(np.array(FIRST_WEIGHTS, np.float32)[:, None, None] / 16, (1, len(some), 8))
        for step in range(0, int(lengths[some[0]]), STEP):
            n = int((lengths[some] > step).sum())
            some, x, o, m, w = some[:n], given[:, :n], mixed[:n], surprise[:n], weights[:, :n]
            place = starts[some, None] + np.arange(step, step + STEP)
            for k, events in enumerate(seen):
                x[k] = odds[events.take(place, mode="clip")].view(np.int8).reshape(n, STEP, 8).transpose(0, 2, 1)
            np.einsum("kobs,kob->obs", x, w, out=o)
            np.clip(o, -12, 12, out=o)
            np.exp(np.negative(o, out=o), out=o)
            if lengths[some[-1]] < step + STEP:
                o *= (np.arange(step, step + STEP) < lengths[some, None])[:, None]
            o += 1
            out[some] -= np.log(o, out=m).sum((1, 2), dtype=np.float64) / np.log(10)
            # The chance that the model gave to the other bit moves the weights.
            np.subtract(1, np.reciprocal(o, out=o), out=o)
            w += LEARNING_RATE / 16 / STEP * np.einsum("kobs,obs->kob", x, o)
    return out


def score(documents: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of each text under a mixed context model and under word frequencies.

    Both learn from every document where ``training`` is true: each context and
    each word of the corpus has its own counts, which are summed where all blocks'
    counts of it meet. Returns ``doc_id``, ``n_tokens`` (words of the lower-cased
    text and one end), ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (add-one word frequencies) and ``score`` (the mixed model). A null
    text is scored as an empty one, a very long one whole; repeated rows give
    repeated results.
    """
    rows = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("_training"))
    homes = home_count(documents)

    def read(rows):
        """The block's texts as events and as words, with each home's places among them."""
        texts = [(r[1] or "").encode() for r in rows]
        flat, starts, lengths = _flat(texts)
        seen, events = _events(flat)
        order = np.argsort(events)
        # Equal shares of the hashes, so that a context's events share a home.
        ends = np.searchsorted(events[order] >> np.uint64(32), -(-(np.arange(homes + 1) << 32) // homes).astype(np.uint64))
        index = numbering()
        # The line feed stands for the end: no word holds it.
        words = [np.fromiter(map(index.__getitem__, [b"\n", *t.lower().split()]), np.int64) for t in texts]
        return (starts, lengths, seen), events, [order[a:b] for a, b in zip(ends, ends[1:])], words, by_home(np.array(list(index), object), homes)

    def split(rows):
        (starts, lengths, seen), events, places, words, sent = read(rows)
        trained = np.zeros(len(seen[0]), bool)
        for row, start, length in zip(rows, starts, lengths):
            trained[start : start + length] = row[2]
        counts = sum(np.bincount(s[trained], minlength=len(events)) for s in seen)
        used = np.bincount(np.concatenate([w for w, r in zip(words, rows) if r[2]] or [np.empty(0, np.int64)]), minlength=sum(len(w) for _, w in sent.values()))
        return rows, {
            home: (sent[home][1] if home in sent else [], planes(used[sent[home][0]]) if home in sent else b"", _wide(np.diff(events[at], prepend=np.uint64(0))), planes(counts[at]))
            for home, at in enumerate(places)
            if len(at) or home in sent
        }

    def answer(blocks):
        total = defaultdict(int)
        for words, used, _, _ in blocks:
            for word, n in zip(words, from_planes(used).tolist()):
                total[word] += n
        known = [n for n in total.values() if n]
        asked = [np.cumsum(_from_wide(events), dtype=np.uint64) for _, _, events, _ in blocks]
        events, at = np.unique(np.concatenate(asked), return_inverse=True)
        odds = _log_odds(events, np.bincount(at, np.concatenate([from_planes(b[3]) for b in blocks]), len(events)))
        # The first block also carries the group's share of the corpus totals.
        shares = [(len(known), sum(known))] + [(0, 0)] * (len(blocks) - 1)
        own = np.split(odds[at], np.cumsum([len(a) for a in asked])[:-1])
        return [(planes(np.array([total[w] for w in b[0]], np.int64)), _wide(o), share) for b, o, share in zip(blocks, own, shares)]

    def join(rows, answers):
        mixing, events, places, words, sent = read(rows)
        odds, counts = np.zeros(len(events), np.uint64), np.zeros(sum(len(w) for _, w in sent.values()), np.int64)
        for home, (used, given, _) in answers.items():
            odds[places[home]] = _from_wide(given)
            if home in sent:
                counts[sent[home][0]] = from_planes(used)
        logs = np.log10(counts + 1.0)
        scores = text_log10(*mixing, odds)
        out = [(r[0], len(w), int((counts[w] > 0).sum()), float(logs[w].sum()), float(s), 0, 0) for r, w, s in zip(rows, words, scores)]
        vocabulary, tokens = np.sum([share for _, _, share in answers.values()], axis=0).tolist()
        out.append((None, 0, 0, 0.0, 0.0, vocabulary, tokens))
        return pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_known", "logs", "score", "vocabulary", "tokens"]).astype({"doc_id": "Int64"})

    found = materialize(exchange(rows, split, answer, join, "doc_id long, n_tokens long, n_known long, logs double, score double, vocabulary long, tokens long"))
    vocabulary, tokens = found.agg(F.coalesce(F.sum("vocabulary"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1))
    return found.where("n_tokens > 0").select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
