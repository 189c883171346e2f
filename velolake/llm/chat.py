"""Format conversations for training: checked turn order, marked turns, and flags for what the loss counts."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written, and which roles may follow each other.

    A turn is ``start``, role, ``middle``, text, ``end``. These marks, and the
    ``reserved`` control strings of other formats, never stand in a role or text:
    a backslash after their first character breaks them, and reading removes it.
    """

    start: str = "<|turn|>"
    middle: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)
    # The roles that may follow a role; "" is the start. A conversation may end after a role of ``last``.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls():
            if len(control) < 2 or control[0] in control[1:] or "\\" in control:
                raise ValueError(f"a control string needs two characters or more, the first only once, and no backslash: {control!r}")

    def controls(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        broken = "|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls())
        return F.regexp_replace(text, broken, r"$0\\")

    def unescape(self, text: Column) -> Column:
        marks = "|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in self.controls())
        return F.regexp_replace(text, marks, "")


def valid_order(roles: Column, template: ChatTemplate) -> Column:
    """Whether a finite-state machine over the roles accepts them: the state is the last role, or null after a wrong turn."""
    steps = [F.lit(f"{a}\n{b}") for a, following in template.follows.items() for b in following]
    allowed = F.array(*steps)
    end = F.aggregate(roles, F.lit(""), lambda state, role: F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role))
    return F.coalesce(end.isin(*template.last), F.lit(False))


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Each ``conv_id`` with ``segments`` (text, loss), whose texts in a row are the ``formatted`` conversation, and ``valid``.

    Rows are ordered by ``turn``, then role and text where turns tie; repeated rows
    stay repeated turns. A null text or role is empty. Conversations with a wrong
    turn order are formatted too and have ``valid`` false. One conversation's turns
    meet in one row, as its formatted text does.
    """
    rows = conversations.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("_turn"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escape(turn["role"]), F.lit(template.middle))
        return F.array(
            segment(head, F.lit(False)), segment(template.escape(turn["text"]), turn["role"].isin(*template.loss_roles)), segment(F.lit(template.end), F.lit(False))
        )

    segments = turns.select("conv_id", F.flatten(F.transform("_turns", written)).alias("segments"), valid_order(F.transform("_turns", lambda t: t["role"]), template).alias("valid"))
    return segments.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, re.escape(template.start))
    turns = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    cut = lambda turn, mark, place: F.get(F.split(turn, re.escape(mark)), F.lit(place))
    return F.transform(turns, lambda t: F.struct(
        template.unescape(cut(t, template.middle, 0)).alias("role"), template.unescape(cut(cut(t, template.middle, 1), template.end, 0)).alias("text")
    ))


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What the formatted conversations say when read back: turns, text under the loss, and digests of both."""
    done = format_conversations(conversations, template)
    read = done.select("conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("_turns"), F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])), "").alias("_loss"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
