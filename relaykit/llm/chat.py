"""Chat transcripts as training text, from a declarative template.

A template states the markers around a turn, which roles are trained on, and a
finite-state machine of the roles that may follow each other.  Formatting yields segments
with a loss flag each; joined, they are the training text.  Markers that occur inside
a text are broken up reversibly, so nobody can write a turn into another one's text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, WRONG = "start", "wrong"


@dataclass(frozen=True)
class Template:
    """``<s>[INST] role [/INST]text</s>`` for each turn, unless told otherwise.

    ``follows`` maps each state (``start`` or the last role) to the roles allowed next;
    a transcript is complete in a role of ``ends``.  Markers hold no backslash, and none
    begins as another one ends.
    """

    opening: str = "<s>[INST] "
    middle: str = " [/INST]"
    closing: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for a in self.controls:
            if len(a) < 2 or "\\" in a or any(a.endswith(b[:k]) for b in self.controls for k in range(1, len(b)) if b[:k] != a):
                raise ValueError(f"marker {a!r} is too short, has a backslash or overlaps another marker")
        if not all(any(c in part for c in self.controls) for part in (self.opening, self.middle, self.closing)):
            raise ValueError("opening, middle and closing need a marker each")


def escaped(text: Column, template: Template) -> Column:
    """Backslashes become ``\\e``, and each marker gets ``\\z`` after its first character."""
    text = F.replace(text, F.lit("\\"), F.lit("\\e"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\z{c[1:]}")), template.controls, text)


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\z"), F.lit("")), F.lit("\\e"), F.lit("\\"))


def formatted_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) -> one row per conversation: ``conv_id``,
    ``segments`` (array of text and loss), ``formatted`` (their texts joined) and ``in_order``
    (the state machine accepts the roles).

    Turns go by number, equal numbers by role and text; repeated rows are turns of their
    own.  Null roles and texts count as empty, null turn numbers come first.  A
    conversation with roles out of order is formatted all the same.  Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.opening), escaped(turn["role"], template), F.lit(template.middle))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"], template).alias("text"), turn["role"].isin(*template.trained).alias("loss")),
            F.struct(F.lit(template.closing).alias("text"), F.lit(False).alias("loss")))

    def step(state: Column, turn: Column) -> Column:
        allowed = [(state == s) & turn["role"].isin(*roles) for s, roles in template.follows.items()]
        return F.when(reduce(lambda a, b: a | b, allowed), turn["role"]).otherwise(WRONG)

    return chats.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", F.lit(START), step).isin(*template.ends).alias("in_order"),
    ).select("conv_id", "segments", F.array_join("segments.text", "").alias("formatted"), "in_order")


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format ``turns`` and read the result back: how many turns and trained characters each
    text holds, with digests to compare it with its source."""
    chats = formatted_chats(turns, template)
    parts = F.split("formatted", "\\Q" + template.closing + "\\E", -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def read(part: Column) -> Column:
        body = F.substring(part, F.lit(len(template.opening) + 1), F.length(part))
        role = F.substring_index(body, template.middle, 1)
        text = F.substring(body, F.length(role) + F.lit(len(template.middle) + 1), F.length(body))
        return F.concat(unescaped(role), F.lit("\n"), unescaped(text), F.lit("\n"))

    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    return chats.select(
        "conv_id", F.size(parts).cast("long").alias("n_turns"), F.sha2(F.array_join(F.transform(parts, read), ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
