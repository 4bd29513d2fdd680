"""Formatting conversations for training: a state machine over roles, and text segments with loss flags.

A template declares, for each role, the marks around its turns and whether the
model learns to write them, and which role may follow in which state. Control
strings inside turns are escaped, so the formatted text can be read back
exactly. Tasks pass over sorted turns one at a time: a conversation of any
length takes the memory of one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPE = "\\"


@dataclass(frozen=True)
class Marks:
    """What stands before and behind a turn's text, and whether the text counts towards the loss."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """How turns are written, and their order.

    ``moves`` gives, for each state, the roles that may come and the states
    they lead to. Roles without marks of their own are written between those of
    ``role_name`` and then like a turn of ``other``.
    """

    turns: dict[str, Marks]
    role_name: Marks
    other: Marks
    start: str
    moves: dict[str, dict[str, str]]
    complete: tuple[str, ...]

    def __post_init__(self) -> None:
        controls = self._controls
        firsts = {c[0] for c in controls}
        if any(set(c[1:]) & (firsts | {_ESCAPE}) for c in controls):
            raise ValueError("the first character of a control string must not occur inside one")
        openings = [m.opening for m in (*self.turns.values(), self.role_name)]
        if any(a != b and a.startswith(b) for a in openings for b in openings) or len(set(openings)) < len(openings):
            raise ValueError("no opening may begin with another one")
        if any(not m.closing.strip() for m in (*self.turns.values(), self.role_name, self.other)):
            raise ValueError("every closing needs a control string")

    @cached_property
    def _controls(self) -> list[str]:
        marks = [text for m in (*self.turns.values(), self.role_name, self.other) for text in (m.opening, m.closing)]
        return sorted({text.strip() for text in marks} - {""})

    @cached_property
    def _escapable(self) -> str:
        """What follows the first character of a control string, escaped ones included."""
        return rf"(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in self._controls)}))"

    @cached_property
    def _patterns(self) -> tuple[re.Pattern[str], re.Pattern[str]]:
        firsts = "".join(re.escape(c) for c in sorted({c[0] for c in self._controls}))
        return re.compile(f"([{firsts}]){self._escapable}"), re.compile(rf"([{firsts}])\\{self._escapable}")

    def escape(self, text: str) -> str:
        """Part every control string in the text behind its first character."""
        return self._patterns[0].sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's text in segments, each with its loss flag. Empty segments are left out."""
        marks, opening = self.turns.get(role), ""
        if marks is None:
            marks, opening = self.other, self.role_name.opening + self.escape(role) + self.role_name.closing
        parts = [(opening + marks.opening, False), (self.escape(text), marks.loss), (marks.closing, False)]
        return [part for part in parts if part[0]]

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The turns (role, text) of a formatted text."""
        at = 0

        def up_to(closing: str) -> str:
            nonlocal at
            begin, at = at, formatted.index(closing, at) + len(closing)
            return formatted[begin : at - len(closing)]

        while at < len(formatted):
            if formatted.startswith(self.role_name.opening, at):
                at += len(self.role_name.opening)
                role, marks = self.unescape(up_to(self.role_name.closing)), self.other
            else:
                role, marks = next((r, m) for r, m in self.turns.items() if formatted.startswith(m.opening, at))
            at += len(marks.opening)
            yield role, self.unescape(up_to(marks.closing))

    def next_state(self, state: str, role: str) -> tuple[str, bool]:
        """The state after a turn, and whether it was in order. A misplaced turn leads where its role leads elsewhere."""
        if role in self.moves.get(state, {}):
            return self.moves[state][role], True
        return next((to[role] for to in self.moves.values() if role in to), state), False


#: Instructions between [INST] marks; answers, which alone count towards the loss, end with </s>.
INSTRUCTIONS = Template(
    turns={
        "system": Marks("[SYS] ", " [/SYS]"),
        "user": Marks("[INST] ", " [/INST]"),
        "assistant": Marks(" ", " </s>", loss=True),
    },
    role_name=Marks("[ROLE] ", " [/ROLE]"),
    other=Marks(" ", " [/TURN]"),
    start="new",
    moves={
        "new": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    complete=("answered",),
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """A row per turn: conv_id, position (from 0), segments (text, loss), in_order and complete.

    A conversation's formatted text is that of its segments in order;
    ``complete`` tells whether it could end with this turn. Turns are taken in
    the order of ``turn``, nulls first, then by role and text; repeated rows
    are turns of their own, and rows without an id form one conversation. Null
    roles and texts count as empty. Turns out of order are formatted too. A
    conversation's rows stand together and in order in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state = object(), 0, template.start
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != current:
                    current, position, state = conv_id, 0, template.start
                state, in_order = template.next_state(state, role)
                segments = [{"text": t, "loss": loss} for t, loss in template.segments(role, text)]
                rows.append({"conv_id": conv_id, "position": position, "segments": segments, "in_order": in_order, "complete": state in template.complete})
                position += 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("segments", pa.list_(segment)), ("in_order", pa.bool_()), ("complete", pa.bool_())])
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *texts).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(write, "conv_id long, position long, segments array<struct<text string, loss boolean>>, in_order boolean, complete boolean")


class _Reading:
    """Checksums of one conversation, read from its formatted text turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.misplaced = 0
        self.complete = False

    def add(self, template: Template, segments: list[dict], in_order: bool, complete: bool) -> None:
        text = "".join(s["text"] for s in segments)
        for role, said in template.read_turns(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for segment in segments:
            if segment["loss"]:
                learned = template.unescape(segment["text"])
                self.learned.update(learned.encode())
                self.loss_chars += len(learned)
        self.formatted_chars += len(text)
        self.misplaced += not in_order
        self.complete = complete

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.learned.hexdigest(),
            "formatted_chars": self.formatted_chars,
            "misplaced_turns": self.misplaced,
            "complete": self.complete,
        }


def conversation_checksums(formatted: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per conversation, what a reader of the formatted text gets, to compare with the source.

    Columns: conv_id, n_turns, turns_sha256 (role, line end, text, line end for
    each turn), loss_chars and loss_sha256 (all text that counts towards the
    loss, unescaped), formatted_chars, misplaced_turns and complete. Expects
    the rows in the order in which ``format_conversations`` returns them.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]
        + [("formatted_chars", pa.int64()), ("misplaced_turns", pa.int64()), ("complete", pa.bool_())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reading = None
        for batch in batches:
            done = []
            for conv_id, segments, in_order, complete in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order", "complete"))):
                if reading is None or conv_id != reading.conv_id:
                    done += [reading.row()] if reading else []
                    reading = _Reading(conv_id)
                reading.add(template, segments, in_order, complete)
            yield pa.RecordBatch.from_pylist(done, schema)
        if reading:
            yield pa.RecordBatch.from_pylist([reading.row()], schema)

    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, misplaced_turns long, complete boolean"
    return formatted.select("conv_id", "segments", "in_order", "complete").mapInArrow(read, columns)
