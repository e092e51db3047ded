"""Write conversations as training text from a declarative template.

A template says how a turn of each role is written, which parts of it a model
learns from, and in which order roles may speak.  That order is a finite-state
machine: each role leads from one state to the next, and a turn that the
current state does not foresee breaks the conversation's order.

Markers such as ``[INST]`` that occur inside a text would read as markers of the
template.  They get a backslash after their first character; where one stands
there already, one more.  Removing one backslash gives the text back, and texts
without markers stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

#: Slots of a turn's parts; every other part is a marker.
TEXT, ROLE = "{text}", "{role}"

SEGMENT = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
FORMATTED = "conv_id long, position long, state string, segments array<struct<text: string, loss: boolean>>"
DESCRIBED = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean, complete boolean"
)


@dataclass(frozen=True)
class Template:
    """How turns are written and in which order they come.

    turns: for each role its parts, pairs of (marker or slot, learn from it?).
    other: the parts of a turn whose role ``turns`` does not name.
    order: for each state the roles that may speak and the state each leads to.
    start, complete: the first state, and those in which a conversation may end.
    """

    turns: dict[str, tuple[tuple[str, bool], ...]]
    other: tuple[tuple[str, bool], ...]
    order: dict[str, dict[str, str]]
    start: str
    complete: frozenset[str]

    def __post_init__(self):
        firsts = {m[0] for m in self.markers}
        if any(len(m) < 2 or "\\" in m or firsts & set(m[1:]) for m in self.markers):
            raise ValueError("a marker needs two characters, no backslash, and a first character that none has further on")
        if any(a != b and a.startswith(b) for a in self.markers for b in self.markers):
            raise ValueError("no marker may begin with another")
        if len(self._layouts) <= len(self.turns):
            raise ValueError("every role needs markers of its own")

    @cached_property
    def markers(self) -> list[str]:
        parts = [p for turn in (*self.turns.values(), self.other) for p, _ in turn]
        return sorted(set(parts) - {TEXT, ROLE})

    @cached_property
    def _layouts(self) -> dict[tuple[str, ...], tuple[str | None, int, int | None]]:
        """For the markers of a turn: its role, and how many markers stand before the text and the role."""
        found = {}
        for role, turn in [*self.turns.items(), (None, self.other)]:
            parts = [p for p, _ in turn]
            before = lambda slot: sum(p not in (TEXT, ROLE) for p in parts[: parts.index(slot)])
            key = tuple(p for p in parts if p not in (TEXT, ROLE))
            found[key] = (role, before(TEXT), before(ROLE) if role is None else None)
        return found

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern, re.Pattern]:
        first = "[" + "".join(re.escape(c) for c in sorted({m[0] for m in self.markers})) + "]"
        rest = r"(?=\\*(?:" + "|".join(re.escape(m[1:]) for m in self.markers) + "))"
        markers = "(" + "|".join(map(re.escape, self.markers)) + ")"
        return re.compile(first + rest), re.compile(f"({first})" + r"\\" + rest), re.compile(markers)

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as it is written, in pieces that are learned from or not."""
        slots = {TEXT: text, ROLE: role}
        return [
            (self.escape(slots[part]) if part in slots else part, loss)
            for part, loss in self.turns.get(role, self.other)
        ]

    def parse(self, written: str) -> tuple[str, str]:
        """Role and text of a turn as it was written."""
        bits = self._patterns[2].split(written)
        role, text, other = self._layouts[tuple(bits[1::2])]
        return self.unescape(bits[2 * other]) if role is None else role, self.unescape(bits[2 * text])


#: Instructions in brackets; a model learns the assistant's texts only.
INSTRUCTIONS = Template(
    turns={
        "system": (("[SYSTEM_PROMPT]", False), (TEXT, False), ("[/SYSTEM_PROMPT]", False)),
        "user": (("[INST]", False), (TEXT, False), ("[/INST]", False)),
        "assistant": ((TEXT, True), ("</s>", False)),
    },
    other=(("[ROLE]", False), (ROLE, False), ("[/ROLE]", False), (TEXT, False), ("</s>", False)),
    order={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    start="start",
    complete=frozenset({"answered"}),
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Write every turn of ``turns`` (conv_id, turn, role, text).

    Returns one row per turn: conv_id, position (from 0), state and segments,
    pieces of text with a flag that says whether a model learns from them.  All
    segments of a conversation in a row are its formatted text.  ``state`` is the
    machine's state after the turn, and null from the turn on that breaks the
    order; such turns are written all the same.

    A null role or text reads as the empty string.  Turns with equal numbers are
    ordered by role and text, null numbers first; repeated rows are turns of their
    own; rows without conv_id form one conversation.  An empty table gives no rows.

    The rows of a conversation lie together and in order.  A task takes them one
    by one, so its memory does not grow with a conversation's length.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position, state = object(), 0, None
        for batch in batches:
            positions, states, ends, texts, losses = [], [], [0], [], []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != last:
                    last, position, state = conv_id, 0, template.start
                state = template.order.get(state, {}).get(role)
                for piece, loss in template.segments(role, text):
                    texts.append(piece)
                    losses.append(loss)
                positions.append(position)
                states.append(state)
                ends.append(len(texts))
                position += 1
            pieces = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(losses, pa.bool_())], fields=list(SEGMENT))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    pa.array(positions, pa.int64()),
                    pa.array(states, pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces),
                ],
                ["conv_id", "position", "state", "segments"],
            )

    ordered = (
        turns.selectExpr("cast(conv_id as long) conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(write, FORMATTED)


def describe_conversations(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Read formatted conversations back, in the row order that ``format_conversations`` gives them.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of each turn's role
    and text, a line break after either), loss_chars and loss_sha256 (of all that a
    model learns from, markers inside texts restored), formatted_chars, in_order and
    complete (in order up to a state in which a conversation may end).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        held = None  # [conv_id, turns, digest of turns, learned characters, their digest, all characters, state]

        def close():
            if held is not None:
                conv_id, n, turns, n_loss, loss, n_chars, state = held
                done.append(
                    (conv_id, n, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars, state is not None, state in template.complete)
                )

        for batch in batches:
            for conv_id, position, state, segments in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if position == 0:
                    close()
                    held = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, None]
                if held is None or held[:2] != [conv_id, position]:
                    raise ValueError("the turns of a conversation are not in order")
                written = "".join(s["text"] for s in segments)
                role, text = template.parse(written)
                held[1] += 1
                held[2].update(f"{role}\n{text}\n".encode())
                for segment in segments:
                    if segment["loss"]:
                        learned = template.unescape(segment["text"])
                        held[3] += len(learned)
                        held[4].update(learned.encode())
                held[5] += len(written)
                held[6] = state
            if done:
                yield _rows(done)
                done.clear()
        close()
        yield _rows(done)

    return formatted.mapInArrow(read, DESCRIBED)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.bool_()]
    columns = zip(*found) if found else [()] * len(kinds)
    names = [c.split()[0] for c in DESCRIBED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
