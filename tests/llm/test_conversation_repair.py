"""Conversation repair against a search through all edits. All turns are made up here."""

from __future__ import annotations

import hashlib
import random

from velolake.llm import conversation_repair as repair


def every_repair(turns: str) -> tuple[int, str]:
    """The cheapest edits of ``turns``, found by trying all of them; what was said last is "", s, u or a."""
    found = []

    def go(i: int, said: str, cost: int, edits: str, inserted: int):
        if found and cost > min(found)[0]:
            return
        if i == len(turns) and said in ("", "a"):
            found.append((cost, edits))
        following = "a" if said == "u" else "u"
        if inserted < 3:
            go(i, following, cost + 2, edits + "I", inserted + 1)
        if i < len(turns):
            kind, cut_off = turns[i].lower(), turns[i].isupper()
            go(i + 1, said, cost + 3, edits + "D", 0)
            if kind != "x":
                if kind == following or (kind == "s" and not said):
                    go(i + 1, kind, cost + cut_off, edits + "K", 0)
                go(i + 1, following, cost + 2 + cut_off, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits_match_every_repair():
    rng = random.Random(8)
    for i in range(600):
        turns = "".join(rng.choices("suaoSUAOxuaua", k=i % 7))
        cut = rng.randint(0, len(turns))
        assert repair.cheapest_edits([turns]) == every_repair(turns), turns
        assert repair.cheapest_edits([turns[:cut], turns[cut:]]) == every_repair(turns), turns


def test_equal_hashes_are_told_apart():
    edits = repair.Edits()
    a, b = edits.add(edits.add(edits.add(0, "K"), "D"), "K"), edits.add(edits.add(edits.add(0, "K"), "I"), "D")
    assert edits.less(a, b) and not edits.less(b, a)
    edits.hash = [0] * len(edits.hash)
    assert edits.less(a, b) and not edits.less(b, a)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 3, "assistant", "Yes, and"), (2, 4, "user", " "),
        (3, None, None, None),
        (None, 5, "user", "No id."), (None, 6, "assistant", "None."),
        (4, 0, "user", "Same."), (4, 0, "user", "Same."), (4, 1, "assistant", "Same."),
    ]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, fault string, place int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(df, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hello.", "assistant:Hi!")),
        2: (1, 1, 1, 1, 1, 7, "KDKD", digest("user:One?", "assistant:Yes, and")),
        3: (0, 1, 0, 0, 0, 3, "D", digest()),
        4: (0, 0, 1, 0, 1, 3, "KDK", digest("user:Same.", "assistant:Same.")),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.", "assistant:None.")),
    }
    assert repair.repair_report(df.limit(0), ids.limit(0)).collect() == []


def test_long_conversations_travel_in_stretches(spark, monkeypatch):
    rng = random.Random(9)
    turns = [(c, i, rng.choice(["user", "assistant"]), rng.choice(["Yes.", "No!", "Well", f"Turn {i}."])) for c in (1, 2) for i in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {tuple(r) for r in repair.repair_report(df, df).collect()}
    monkeypatch.setattr(repair, "STRETCH_TURNS", 7)
    _, repaired = repair.repair_conversations(df)
    assert repaired.count() > 80
    assert {tuple(r) for r in repair.repair_report(df, df).collect()} == whole
