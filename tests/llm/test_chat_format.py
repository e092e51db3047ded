"""Conversations as training text, read back; every chat turn is made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from usagelens.llm.chat_format import INSTRUCTIONS, ROLE, TEXT, Template, describe_conversations, format_conversations

TURNS = "conv_id long, turn long, role string, text string, segments string, position int"


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 9) for r in rows], TURNS)


def described(spark, rows):
    return {r.conv_id: r for r in describe_conversations(format_conversations(turns(spark, rows))).collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_comes_back_from_its_formatted_turn():
    rng = random.Random(1)
    pieces = [*INSTRUCTIONS.markers, *[m[0] + "\\" + m[1:] for m in INSTRUCTIONS.markers], "\\", "[", "<", "/s>", "INST]", "a", "é\n"]
    for _ in range(5000):
        text, role = "".join(rng.choices(pieces, k=rng.randint(0, 6))), rng.choice(["system", "user", "assistant", "tool", "[INST]", ""])
        segments = INSTRUCTIONS.segments(role, text)
        assert INSTRUCTIONS.parse("".join(s for s, _ in segments)) == (role, text)
        assert [INSTRUCTIONS.unescape(s) for s, loss in segments if loss] == ([text] if role == "assistant" else [])


def test_plain_text_is_written_as_it_is():
    assert INSTRUCTIONS.segments("user", r"a < b [0] \n") == [("[INST]", False), (r"a < b [0] \n", False), ("[/INST]", False)]


def test_templates_that_cannot_be_read_back_are_refused():
    other = (("<r>", False), (ROLE, False), ("<t>", False), (TEXT, False))
    make = lambda turn: Template({"user": turn}, other, {}, "start", frozenset())
    make((("<u>", False), (TEXT, False)))
    for turn in [(("<r>", False), (TEXT, False), ("<t>", False)), (("<u<", False), (TEXT, False)), (("<r>x", False), (TEXT, False))]:
        with pytest.raises(ValueError):
            make(turn)


def test_conversations_are_described_from_their_output(spark):
    marked = "</s>[INST] ok [/INST]"
    rows = [
        (1, 1, "assistant", marked), (1, 0, "user", "hi"), (1, 3, "assistant", None), (1, 2, "user", marked),
        (2, 0, "user", "no answer"),
        (3, 0, "assistant", "first"), (3, 1, "user", "late"),
        (4, None, None, "x"), (4, 5, "tool", "y"), (4, 5, "tool", "y"),
        (None, 0, "user", "without a conversation"),
    ]
    got = described(spark, rows)
    assert {k: (r.n_turns, r.in_order, r.complete) for k, r in got.items()} == {
        1: (4, True, True), 2: (1, True, False), 3: (2, False, False), 4: (3, False, False), None: (1, True, False),
    }
    assert got[1].turns_sha256 == sha(f"user\nhi\nassistant\n{marked}\nuser\n{marked}\nassistant\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(marked), sha(marked))
    assert got[4].turns_sha256 == sha("\nx\ntool\ny\ntool\ny\n")
    assert got[2].formatted_chars == len("[INST]no answer[/INST]")


def test_a_conversation_of_many_batches_and_an_empty_table(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(i % 3, i, ["user", "assistant"][i // 3 % 2], f"t{i}" * (i % 40)) for i in range(300)]
        got = described(spark, rows)
        for k in range(3):
            mine = [r for r in rows if r[0] == k]
            assert got[k].turns_sha256 == sha("".join(f"{r[2]}\n{r[3]}\n" for r in mine)) and got[k].complete
            assert got[k].loss_sha256 == sha("".join(r[3] for r in mine if r[2] == "assistant"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert described(spark, []) == {}
