"""Find secrets in texts: known shapes, and values near credential words that would take many guesses."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known shapes: the pattern, the group that must be long enough, and its least length.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_WORD = r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[ _-]?key|credentials?|bearer|login|pin)(?:[_-][a-z0-9]++|[0-9]++)*+"
# A credential word, also as part of a longer name, what joins it to its value, and the value. The search resumes after the name,
# as the value may be another credential word with the real value behind it.
CONTEXT = re.compile(
    _WORD + r"""(?![a-z0-9_])(?=["']?(?:\x20+(?:is|was))?[\x20\t]*(=>|:=|==|[:=]|[\x20\t])[\x20\t]*["']?([^\s"'<>,;]+))""",
    re.A | re.I,
)
_NAMED = re.compile(r"[a-z0-9_.-]*?" + _WORD + r"""["']?[:=]["']?[^\s"'<>,;]""", re.A | re.I)
_CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "api", "credential", "bearer", "login", "pin")

# Values that take at least this many guesses (as a power of ten) count as secrets.
LEAST_LOG10_GUESSES = 10.0
# Behind a blank alone, prose is likelier than a value, so a secret there must take more.
LEAST_LOG10_GUESSES_IN_PROSE = 15.0

# Words that guessers try first, most common first.
COMMON_WORDS = (
    "password pass admin welcome login master dragon monkey letmein qwerty secret hello freedom shadow sunshine princess football "
    "baseball superman batman michael jordan summer winter spring autumn love money test user root guest default changeme example "
    "demo temp access system server database backup oracle mysql postgres manager office company internet computer samsung google "
    "token key value your my the and for here insert replace sample dummy none null true false public private"
).split()
COMMON_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}

# A word of the corpus is ranked if it makes up at least this share of all words, so at most a million words are.
LEAST_WORD_SHARE = 1e-6
LONGEST_WORD = 24
# Rows of texts that are searched and returned together.
SCANNED_AT_ONCE = 500
_LEET = str.maketrans("013457@$!", "oleastasi")
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
KEY_WALKS = {line[i:j] for row in _KEY_ROWS for line in (row, row[::-1]) for i in range(len(row)) for j in range(i + 3, len(row) + 1)}
_LONGEST_PIECE = max(LONGEST_WORD, *map(len, _KEY_ROWS))
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _count_words(text: str, counts: Counter[str]) -> None:
    """Add the blank-separated parts of ``text`` to ``counts``, but for those where a credential would stand."""
    lower, end = text.lower(), 0
    if any(h in lower for h in _CONTEXT_HINTS):
        for m in CONTEXT.finditer(text):
            counts.update(text[end : m.start(2)].lower().split())
            end = max(end, m.end(2))
        lower = text[end:].lower()
    counts.update(lower.split())


def learn_word_ranks(documents: DataFrame) -> dict[str, int]:
    """How soon a guesser tries each word: the common passwords first, then the words of ``documents`` by how often they occur.

    All texts are counted. What stands where a credential would is no word, so that a
    secret does not make itself known. Equally frequent words go by code points.
    """

    def count(batches):
        for batch in batches:
            parts, words = Counter(), Counter()
            for text in batch.column(0):
                _count_words(text.as_py() or "", parts)
            for part, n in parts.items():
                word = part.strip("\"'().,;:!?")
                if 3 <= len(word) <= LONGEST_WORD and word.isalpha():
                    words[word] += n
            yield pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= counts.agg(F.sum("n") * LEAST_WORD_SHARE).scalar()).collect()
    learned = [r.word for r in sorted(frequent, key=lambda r: (-r.n, r.word)) if r.word not in COMMON_RANKS]
    return COMMON_RANKS | {word: rank for rank, word in enumerate(learned, len(COMMON_RANKS) + 1)}


def _alphabet(value: str) -> float:
    """log10 of the number of characters that a brute-force guesser tries at each place of ``value``."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    size = sum(n for test, n in kinds if any(map(test, value))) + (33 if not value.isalnum() else 0)
    return math.log10(max(size, 10))


def log10_guesses(value: str, ranks: dict[str, int] = COMMON_RANKS) -> float:
    """log10 of the fewest guesses over all ways to cut ``value`` into pieces.

    A piece is a word (by its rank, more for capitals and digit letters), a date,
    one to four characters repeated for as long as they go on, a walk along a row
    of keys, or brute force. Pieces multiply, so their logarithms add; the best cut
    ending at each place follows from the best cuts before it. The time grows in
    proportion to the length of the value.
    """
    n, lower = len(value), value.lower()
    if len(lower) != n:
        lower = value
    plain = lower.translate(_LEET)
    brute = _alphabet(value)
    best = [0.0] + [math.inf] * n
    repeated_until = [0] * 5

    def offer(start: int, end: int, cost: float) -> None:
        # Each further piece doubles what a guesser has to order.
        best[end] = min(best[end], best[start] + cost + (0.3 if start else 0.0))

    for i in range(n):
        best[i + 1] = min(best[i + 1], best[i] + brute)
        for j in range(i + 3, min(n, i + _LONGEST_PIECE) + 1):
            if (rank := ranks.get(plain[i:j])) is not None:
                changed = (value[i:j] != lower[i:j]) + (lower[i:j] != plain[i:j])
                offer(i, j, math.log10(rank + 1) + 0.6 * changed)
            if lower[i:j] in KEY_WALKS:
                offer(i, j, math.log10(50 * (j - i)))
        if value[i].isdigit():
            for j in range(i + 4, min(n, i + 10) + 1):
                if DATE.fullmatch(value, i, j):
                    offer(i, j, math.log10(365 * 120))
        for unit in range(1, 5):
            end = max(repeated_until[unit], i + unit)
            while end < n and value[end] == value[end - unit]:
                end += 1
            repeated_until[unit] = end
            if end - i >= max(3, 2 * unit):
                offer(i, end, unit * brute + math.log10(end - i))
    return best[n]


def text_secrets(text: str, ranks: dict[str, int] = COMMON_RANKS) -> list[tuple[str, int, int]]:
    """The secrets of one text as (kind, start, end) in code points, by start; ``ranks`` says how soon words are guessed."""
    lower, found = text.lower(), []
    for order, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        if kind == "assign" and not any(h in lower for h in _ASSIGN_HINTS) or kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    if any(h in lower for h in _CONTEXT_HINTS):
        taken = [(start, end) for start, _, _, end in found]
        for m in CONTEXT.finditer(text):
            start, end = m.span(2)
            if m[1].isspace() and _NAMED.match(text, start, end):
                continue
            inside = sorted((a, b) for a, b in taken if a < end and start < b)
            # What a span covers in part is a secret as a whole.
            if not inside and log10_guesses(m[2], ranks) < (LEAST_LOG10_GUESSES_IN_PROSE if m[1].isspace() else LEAST_LOG10_GUESSES):
                continue
            for a, b in [*inside, (end, end)]:
                if text[start:a].strip(".:?()[]{}"):
                    found.append((start, len(SHAPES), "guess", a))
                    taken.append((start, a))
                start = max(start, b)
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _with_secrets(documents: DataFrame, make, kind: pa.DataType, schema: str, name: str) -> DataFrame:
    """``documents`` with the column ``text`` replaced by ``name``, which holds ``make(text, secrets)`` for every text whole."""
    at, ranks = documents.columns.index("text"), learn_word_ranks(documents)

    def scan(batches):
        # In short slices, so that few texts are held twice.
        for batch in (b.slice(i, SCANNED_AT_ONCE) for b in batches for i in range(0, b.num_rows, SCANNED_AT_ONCE)):
            made = pa.array([make(t, text_secrets(t or "", ranks)) for t in (x.as_py() for x in batch.column(at))], kind)
            yield batch.set_column(at, name, made)

    fields = [f"`{name}` {schema}" if f.name == "text" else f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return documents.mapInArrow(scan, ", ".join(fields))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Each ``doc_id`` with its ``secrets``: an array of (kind, start, end), in code points.

    Kinds ``assign``, ``access`` and ``hex`` are known shapes; ``guess`` is a value
    beside a credential word that would take many guesses, or what a shape leaves
    of it. Words are guessed in the order of their frequency in ``documents``. A null or
    empty text has none; repeated rows give repeated results; a text of any length is
    searched whole.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return _with_secrets(
        documents.select("doc_id", "text"),
        lambda text, found: [{"kind": k, "start": a, "end": b} for k, a, b in found],
        spans, "array<struct<kind: string, start: int, end: int>>", "secrets",
    )


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; all columns and rows stay, null texts too."""

    def masked(text, found):
        if not found:
            return text
        parts, end = [], 0
        for _, start, stop in found:
            if stop > end:
                # Spans that touch or overlap are one secret.
                parts += [text[end:start], mask] if start > end or not parts else []
                end = stop
        return "".join([*parts, text[end:]])

    return _with_secrets(documents, masked, pa.string(), "string", "text")


def secret_counts(documents: DataFrame) -> DataFrame:
    """Counts of the known shapes per document, a digest of their places, and the list of all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def many(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return find_secrets(documents).select(
        "doc_id", *map(many, SHAPES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
