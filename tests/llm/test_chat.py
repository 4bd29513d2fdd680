"""Formatted conversations read back exactly, and their turn order is judged by the template's state machine."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidelog.llm.chat import INSTRUCTIONS, Marks, Template, conversation_checksums, format_conversations

# Pieces that form control strings, whole, escaped or cut.
PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "[", "INST]", "/s>", "<", "\\", " ", "[ROLE] ", " [/TURN]", "é", "\n", "ok"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]) | PIECES, PIECES), max_size=5))
def test_any_turns_read_back(turns):
    segments = [s for role, text in turns for s in INSTRUCTIONS.segments(role, text)]
    assert list(INSTRUCTIONS.read_turns("".join(text for text, _ in segments))) == turns
    learned = "".join(INSTRUCTIONS.unescape(text) for text, loss in segments if loss)
    assert learned == "".join(text for role, text in turns if role == "assistant")


def test_a_template_that_could_not_be_read_back_is_refused():
    marks = {"user": Marks("[A]", "[/A]"), "assistant": Marks("[A]", "[/A]")}
    with pytest.raises(ValueError):
        Template(marks, Marks("[R]", "[/R]"), Marks("", "[/T]"), "new", {}, ())
    with pytest.raises(ValueError):
        Template({"user": Marks("[[A]]", "[/A]")}, Marks("[R]", "[/R]"), Marks("", "[/T]"), "new", {}, ())


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Chat turns made up for the test: in order, out of order, with nulls, repeated rows and control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (2, 5, "assistant", "first"), (2, 7, "user", None), (2, 7, "user", None),
    (3, None, None, "no role"), (3, 1, "tool", "[/TURN]"), (3, 0, "user", "a\\b"),
    (None, 0, "user", "x"), (None, 1, "assistant", ""),
]


def test_conversations_read_back_and_are_judged(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as segments")
    rows = {r.conv_id: r for r in conversation_checksums(format_conversations(frame)).collect()}
    assert rows.keys() == {1, 2, 3, None}
    for conv_id, row in rows.items():
        own = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: (-1 if t[1] is None else t[1], t[2] or "", t[3] or ""))
        said = [(t[2] or "", t[3] or "") for t in own]
        learned = "".join(text for role, text in said if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))
    assert {c: (r.misplaced_turns, r.complete) for c, r in rows.items()} == {1: (0, True), 2: (2, False), 3: (2, False), None: (0, True)}


def test_segments_and_flags(spark):
    frame = spark.createDataFrame(TURNS[1:3], "conv_id long, turn long, role string, text string")
    first, second = format_conversations(frame).collect()
    assert [tuple(s) for s in first.segments] == [("[INST] ", False), ("Hello", False), (" [/INST]", False)]
    assert [tuple(s) for s in second.segments] == [(" ", False), ("<\\/s>[\\INST] ok [\\/INST]", True), (" </s>", False)]
    assert format_conversations(frame.limit(0)).count() == 0
