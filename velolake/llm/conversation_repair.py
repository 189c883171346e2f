"""Repair conversations whose turns were lost, cut off, repeated or given the wrong role, with as few edits as possible."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from velolake.plans.sizing import materialize

# A conversation travels in stretches of at most so many turns and bytes of text.
STRETCH_TURNS = 2_000
STRETCH_BYTES = 4_000_000

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1  # costs of the edits, and of a cut-off turn that stays
START, SYSTEM, USER, ASSISTANT = range(4)  # what was said last
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = ("su", "ua", "au")  # first letters of roles that may follow each other
MUST_GO = "x"


class Edits:
    """Edit sequences that share their beginnings: each is a node with its last letter and a link to the node before.

    Nodes also link to their ancestors at distances of powers of two and hold a
    rolling hash of their whole sequence, so that two sequences are compared by a
    search for their longest common beginning.
    """

    def __init__(self):
        self.letter, self.depth, self.hash, self.up = [""], [0], [0], [[]]
        self.next: dict[tuple[int, str], int] = {}

    def add(self, node: int, letter: str) -> int:
        new = self.next.get((node, letter))
        if new is None:
            new = self.next[node, letter] = len(self.letter)
            links = [node]
            while len(links) <= len(self.up[links[-1]]):
                links.append(self.up[links[-1]][len(links) - 1])
            self.letter.append(letter)
            self.depth.append(self.depth[node] + 1)
            self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % ((1 << 61) - 1))
            self.up.append(links)
        return new

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def _at_depth(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` come before those of ``b`` in ASCII order."""
        shorter = min(self.depth[a], self.depth[b])
        x, y = self._at_depth(a, shorter), self._at_depth(b, shorter)
        if x == y:
            return self.depth[a] < self.depth[b]
        for k in range(len(self.up[x]) - 1, -1, -1):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self.up[x][0] != self.up[y][0]:  # unequal beginnings with one hash
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y]


def _offer(edits: Edits, found: dict, state: int, cost: int, node: int, letter: str) -> None:
    known = found.get(state)
    if known is None or cost <= known[0]:
        new = edits.add(node, letter)
        if known is None or cost < known[0] or edits.less(new, known[1]):
            found[state] = (cost, new)


def _with_inserts(edits: Edits, live: dict) -> dict:
    # Two turns at most: a third would bring back the state after the first.
    for _ in range(2):
        for state, (cost, node) in list(live.items()):
            _offer(edits, live, NEXT[state], cost + INSERT, node, "I")
    return live


def _with_turn(edits: Edits, live: dict, turn: str) -> dict:
    found: dict[int, tuple[int, int]] = {}
    extra, kind = (CUT_OFF if turn.isupper() else 0), turn.lower()
    for state, (cost, node) in _with_inserts(edits, live).items():
        _offer(edits, found, state, cost + DELETE, node, "D")
        if kind == MUST_GO:
            continue
        _offer(edits, found, NEXT[state], cost + REROLE + extra, node, "R")
        if kind == ROLES[NEXT[state]][0]:
            _offer(edits, found, NEXT[state], cost + KEEP + extra, node, "K")
        elif kind == "s" and state == START:
            _offer(edits, found, SYSTEM, cost + KEEP + extra, node, "K")
    return found


def cheapest_edits(stretches: Iterable[str]) -> tuple[int, str]:
    """The cost of the cheapest repair of a conversation, and its edits in order.

    ``stretches`` hold one letter per turn: s, u, a or o for a system, user,
    assistant or other turn, a capital where it is cut off, and x where it must go.
    Edits are K(eep), R(erole), D(elete) and I(nsert). What stays is nothing, or
    pairs of a user and an assistant turn, which a system turn may lead. Among
    equally cheap repairs the one whose letters come first in ASCII order wins.
    After each stretch, the edits with which all open sequences begin are settled,
    so that only what still differs is kept as nodes.
    """
    settled, live = [], {START: (0, "")}

    def nodes(edits: Edits) -> dict:
        found = {}
        for state, (cost, letters) in live.items():
            node = 0
            for letter in letters:
                node = edits.add(node, letter)
            found[state] = (cost, node)
        return found

    for turns in stretches:
        edits = Edits()
        best = nodes(edits)
        for turn in turns:
            best = _with_turn(edits, best, turn)
        live = {state: (cost, edits.text(node)) for state, (cost, node) in best.items()}
        shared = os.path.commonprefix([letters for _, letters in live.values()])
        settled.append(shared)
        live = {state: (cost, letters[len(shared) :]) for state, (cost, letters) in live.items()}
    edits = Edits()
    best = _with_inserts(edits, nodes(edits))
    cost, letters = min((best[state][0], edits.text(best[state][1])) for state in (START, ASSISTANT) if state in best)
    return cost, "".join(settled) + letters


def _said_after(said: int, edit: str, role: str) -> int:
    """What was said last after one edit; ``role`` is that of the edited turn."""
    if edit == "D":
        return said
    return SYSTEM if edit == "K" and role[:1] == "s" else NEXT[said]


def turn_faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its first ``fault``: blank, duplicate (said before by the same role), truncated (no full stop) or null.

    Equal rows are counted first, so that a turn repeated very often stays one row
    until the end; ``_copy`` numbers them again.
    """
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.withColumn("_said", F.sha2(F.concat("role", F.lit("\n"), "text"), 256)).withColumn("_at", F.struct(F.col("turn").isNotNull(), "turn"))
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("_said").alias("_what")).agg(F.min("_at").alias("_first"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_said") == F.col("_what")))
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when((F.col("_copy") > 1) | ~F.col("_at").eqNullSafe(F.col("_first")), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.select("conv_id", "turn", "role", "text", "_copy", fault.alias("fault"))


def _letter(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return MUST_GO
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema, many: int) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(itertools.islice(rows, many)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def _stream(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, many: int = 1000) -> DataFrame:
    """``df`` with each partition's rows passed through ``work`` in order, ``many`` results at a time."""
    schema = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches(work(_rows(batches)), arrow, many), schema)


def _by_conversation(stretches: DataFrame) -> DataFrame:
    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", "task", "place")


def _stretches(faults: DataFrame) -> DataFrame:
    """The turns in order, packed into rows of bounded size; a long conversation spans many rows and tasks.

    With them go what the whole conversation needs of them: a letter for each turn
    (see ``cheapest_edits``), the roles at both ends, fault counts and turn numbers.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    rows = faults.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text", "_copy")

    def packed(turns, place):
        conv, numbers, roles, texts, faults = zip(*turns, strict=True)
        begin = [r[:1] or " " for r in roles]
        known = {n for n in numbers if n is not None}
        return (
            conv[0], TaskContext.get().partitionId(), place, "".join(map(_letter, roles, faults)), begin[0], begin[-1],
            sum(a + b not in LEGAL for a, b in zip(begin, begin[1:])), *map(faults.count, ("blank", "duplicate", "truncated")),
            min(known, default=None), max(known, default=None), len(known), roles, texts,
        )

    def pack(rows):
        turns, size, place = [], 0, 0
        for row in rows:
            if turns and (row[0] != turns[0][0] or len(turns) == STRETCH_TURNS or size >= STRETCH_BYTES):
                yield packed(turns, place)
                turns, size, place = [], 0, place + 1
            turns.append(row)
            size += len(row[3])
        if turns:
            yield packed(turns, place)

    schema = (
        "task int, place long, letters string, first_role string, last_role string, illegal long, blank long, duplicate long, truncated long,"
        " low long, high long, numbers long, roles array<string>, texts array<string>"
    )
    return _stream(rows.select("conv_id", F.col("turn").cast("long"), "role", "text", "fault"), pack, schema, many=20)


def _whole_conversations(stretches: DataFrame) -> DataFrame:
    """Each conversation's counts, cheapest repair and the part of its edits that falls on each stretch."""

    def repair(rows):
        seen: dict[str, tuple[int, str]] = {}  # short conversations are often alike
        for conv, group in itertools.groupby(rows, lambda row: row[0]):
            _, task, place, letters, first, last, illegal, blank, duplicate, truncated, low, high, numbers = zip(*group, strict=True)
            if len(letters) == 1 and len(letters[0]) <= 12:
                if letters[0] not in seen:
                    seen[letters[0]] = cheapest_edits(letters)
                cost, audit = seen[letters[0]]
            else:
                cost, audit = cheapest_edits(letters)
            wrong = sum(illegal) + sum(a + b not in LEGAL for a, b in zip(last, first[1:]))
            twice = sum(a is not None and a == b for a, b in zip(high, low[1:]))
            lows, highs = [n for n in low if n is not None], [n for n in high if n is not None]
            gaps = max(highs) - min(lows) + 1 - sum(numbers) + twice if lows else 0
            pieces, edits, said = [], iter(audit), START
            for t, p, turns in zip(task, place, letters, strict=True):
                before, part = said, []
                for turn in turns:
                    for edit in edits:
                        part.append(edit)
                        said = _said_after(said, edit, turn.lower())
                        if edit != "I":
                            break
                if p == place[-1] and t == task[-1]:
                    part.extend(edits)
                pieces.append({"task": t, "place": p, "edits": "".join(part), "said": before})
            yield conv, gaps, sum(blank), sum(duplicate), sum(truncated), wrong, cost, audit, pieces

    narrow = _by_conversation(stretches.drop("roles", "texts"))
    schema = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _stream(narrow, repair, f"{schema}, pieces array<struct<task: int, place: long, edits: string, said: int>>")


def _edited(stretches: DataFrame) -> DataFrame:
    def edit(rows):
        for conv, task, place, roles, texts, edits, said in rows:
            turns, at = [], 0
            for letter in edits:
                role, text = ("", "") if letter == "I" else (roles[at], texts[at])
                at += letter != "I"
                said = _said_after(said, letter, role)
                if letter != "D":
                    turns.append({"role": role if letter == "K" else ROLES[said], "text": text})
            yield conv, task, place, turns

    return _stream(stretches, edit, "task int, place long, turns array<struct<role: string, text: string>>", many=20)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired conversations.

    The report has one row per ``conv_id``: ``gaps`` (turn numbers missing between
    the first and the last), how many turns are ``blank``, ``duplicate`` and
    ``truncated``, ``illegal`` (neighbours whose roles may not follow each other),
    and the ``cost`` and edits (``audit``) of the cheapest repair, see
    ``cheapest_edits``. The repaired conversations are rows of ``turns`` (role,
    text), of which a long conversation has several, in the order of ``task`` and
    ``place``.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role
    or text is empty, repeated rows are duplicates, a null ``conv_id`` is a
    conversation of its own, and other columns are not carried along. Of a whole
    conversation only a letter per turn meets in one task; its texts stay spread,
    and a very long text has a row of its own.
    """
    stretches = materialize(_stretches(turn_faults(conversations)))
    report = materialize(_whole_conversations(stretches))
    edits = report.select(F.inline("pieces"))
    texts = stretches.select("conv_id", "task", "place", "roles", "texts").join(edits, ["task", "place"])
    return report.drop("pieces"), _edited(texts.select("conv_id", "task", "place", "roles", "texts", "edits", "said"))


def _digests(repaired: DataFrame) -> DataFrame:
    """A digest of each repaired conversation's lines ``role:text``, which are read in order and never held together."""

    def digest(rows):
        for conv, group in itertools.groupby(rows, lambda row: row[0]):
            found, mark = hashlib.sha256(), ""
            for *_, turns in group:
                for turn in turns:
                    found.update(f"{mark}{turn['role']}:{turn['text']}".encode())
                    mark = "\n"
            yield conv, found.hexdigest()

    return _stream(_by_conversation(repaired), digest, "repaired_sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The report on every conversation named in ``conv_ids``, with a digest of its repaired lines.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    report, repaired = repair_conversations(conversations)
    digests = _digests(repaired).withColumnRenamed("conv_id", "_digested")
    report = report.withColumnRenamed("conv_id", "_reported").join(digests, F.col("_reported").eqNullSafe(F.col("_digested")))
    found = conv_ids.select("conv_id").distinct().join(report, F.col("conv_id").eqNullSafe(F.col("_reported")), "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
