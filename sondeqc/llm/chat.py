"""Chat formatting: conversations to training text with a loss mask, from a declarative template.

A finite-state machine over roles says which turn may follow which. Every turn becomes three segments: its header,
its text and its end; the loss mask covers the texts of the roles that are learned. Texts that hold the template's own
control strings are escaped, so the formatted conversation can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands around a turn, which roles are learned, and which may follow a role ("" is the start)."""

    header: str = "### "
    colon: str = ": "
    end: str = "</turn>\n"
    learned: frozenset = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str) -> str:
        """Part every control string in ``text`` by a backslash; backslashes are doubled."""
        text = text.replace("\\", "\\\\")
        for mark in (self.header, self.colon, self.end.strip()):
            text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
        return text

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of a turn, each with its loss flag."""
        return [(f"{self.header}{self.escape(role)}{self.colon}", False), (self.escape(text), role in self.learned), (self.end, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of a formatted turn without its end."""
        role, _, text = turn.removeprefix(self.header).partition(self.colon)
        return unescape(role), unescape(text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


SEGMENT = "conv_id long, turn long, segment int, text string, loss boolean, in_order boolean"


def segments(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, turn, segment, text, loss, in_order``: three segments a turn, in order within each partition.

    ``turn`` counts from 0 in the order of the column ``turn``; equal ones go by role and text. ``in_order`` is false
    where the role may not follow the one before it; such turns are formatted all the same. Null roles and
    texts count as empty, and rows without ``conv_id`` are left out. A conversation is read once, turn by turn, so
    its length takes no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, number = None, "", 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    now, state, number = conv, "", 0
                fits = role in template.follows.get(state, ())
                rows += [(conv, number, i, t, loss, fits) for i, (t, loss) in enumerate(template.turn(role, text))]
                state, number = role, number + 1
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["conv_id", "turn", "segment", "text", "loss", "in_order"])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENT)


def digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back, one row each, as digests of their turns and of the text to learn.

    ``formatted`` is what ``segments`` returns, in its order. ``turns_sha256`` is taken over role, line break, text and
    line break of each turn, and ``loss_sha256`` over all text under the loss mask.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        now, n, turns, learned, size, chars, valid, parts = None, 0, sha256(), sha256(), 0, 0, True, []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["conv_id"] != now:
                    if now is not None:
                        done.append((now, n, turns.hexdigest(), size, learned.hexdigest(), chars, valid))
                    now, n, turns, learned, size, chars, valid, parts = row["conv_id"], 0, sha256(), sha256(), 0, 0, True, []
                parts.append(row["text"])
                chars += len(row["text"])
                valid &= row["in_order"]
                if row["loss"]:
                    text = unescape(row["text"])
                    size += len(text)
                    learned.update(text.encode())
                if row["text"].endswith(template.end):
                    role, text = template.read("".join(parts).removesuffix(template.end))
                    turns.update(f"{role}\n{text}\n".encode())
                    n, parts = n + 1, []
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if now is not None:
            last = (now, n, turns.hexdigest(), size, learned.hexdigest(), chars, valid)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in last], names)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean")
