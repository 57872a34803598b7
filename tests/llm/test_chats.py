"""Chat logs are folded and written as training text.  All conversations are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paysight.llm.chats import escaped, final_messages, formatted_chats, read_learned, read_turns, unescaped

LOG = "conv_id long, seq long, turn long, kind string, role string, text string, span string, said string"


def log(spark, *events):
    return spark.createDataFrame([(*e, "x", "y") for e in events], LOG)


def messages(events):
    found = {}
    for m in final_messages(events).orderBy("conv_id", "turn").collect():
        found.setdefault(m.conv_id, []).append((m.role, m.text))
    return found


def test_pieces_edits_and_new_answers(spark):
    events = [
        (1, 1, 0, "delta", "user", "Hel"),
        (1, 2, 0, "delta", "user", "lo"),
        (1, 3, 1, "delta", "assistant", "first"),
        (1, 4, 1, "regenerate", "assistant", None),
        (1, 5, 1, "delta", "assistant", "sec"),
        (1, 6, 1, "delta", None, "ond"),
        (1, 7, 2, "delta", "user", "withdrawn"),
        (1, 8, 1, "edit", "assistant", "third"),
        (2, 1, 0, "delta", "user", "a question"),
        (2, 2, 1, "delta", "assistant", "an answer"),
        (2, 3, 0, "edit", "user", "another question"),
    ]
    expected = {1: [("user", "Hello"), ("assistant", "third")], 2: [("user", "another question")]}
    assert messages(log(spark, *events)) == expected
    assert messages(log(spark, *reversed(events), *events)) == expected


def test_nulls_and_no_events(spark):
    events = [
        (None, 1, 0, "delta", "user", "nobody's"),
        (3, None, None, None, None, None),
        (3, 2, 1, "delta", "assistant", "text"),
        (3, None, 1, "delta", "tool", "before "),
    ]
    assert messages(log(spark, *events)) == {3: [("", ""), ("tool", "before text")]}
    assert formatted_chats(final_messages(log(spark))).count() == 0


def test_control_strings_come_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> [\\INST]", "<", "</s", "", " [/INST] ", "日本 😀 é", "\\", "x" * 300_000 + "<s>"]
    rows = [(7, i, i, "delta", "assistant" if i % 2 else "user[/INST] </s>", t) for i, t in enumerate(texts)]
    chats = formatted_chats(final_messages(log(spark, *rows)))
    found = chats.select("formatted", read_turns(F.col("formatted")).alias("t"), read_learned(F.col("formatted"), F.col("loss")).alias("l")).first()
    assert [(t.role, t.text) for t in found.t] == [(r[4], r[5]) for r in rows]
    assert found.l == "".join(texts[1::2])
    assert found.formatted.count("</s>") == found.formatted.count("[INST]") == len(texts)


@pytest.fixture(scope="module")
def both_ways(spark):
    def run(texts):
        rows = spark.createDataFrame([(t,) for t in texts], "t string")
        return [tuple(r) for r in rows.select("t", escaped(F.col("t")), unescaped(escaped(F.col("t")))).collect()]

    return run


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="<[/sINT]>\\ a", max_size=30), min_size=1, max_size=40))
def test_escaping_is_reversible(both_ways, texts):
    for text, hidden, back in both_ways(texts):
        assert back == text
        assert not any(c in hidden for c in ("<s>", "</s>", "[INST]", "[/INST]"))
