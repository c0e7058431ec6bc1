"""Formatted conversations read back to the turns that went in."""

import hashlib
import random

from pyspark.sql import functions as F

from conform.llm.chat_format import conversation_digests, format_conversations, read_learnt, read_turns


def made_up_turns():
    """Turns made up for the test, full of text that looks like marks and escapes."""
    rng = random.Random(2)
    parts = ["<|end|>\n", "<|", "\\", "|>", "<", "|", "turn", "é", "\n", " ", "<|start|>assistant<|text|>", "\\|", "$1"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "<|x|>\\", ""]), "".join(rng.choices(parts, k=rng.randint(0, 6))))
            for c in range(12) for t in range(rng.randint(1, 9))]
    return rows + [(50, None, None, None), (50, 1, "assistant", None), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice"),
                   (None, 3, "user", "no id")]


def expected_turns(rows):
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    return {c: [(r, x) for _, r, x in sorted(t)] for c, t in talks.items()}


def test_turns_and_learnt_texts_read_back(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id int, turn int, role string, text string, formatted string")
    out = format_conversations(turns)
    got = out.select("*", read_turns(F.col("formatted")).alias("turns"),
                     read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()
    expected = expected_turns(rows)
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got} == expected
    assert {r.conv_id: r.learnt for r in got} == {c: [x for r, x in t if r == "assistant"] for c, t in expected.items()}
    for r in got:
        changes = sum(a != b for (a, _), (b, _) in zip(expected[r.conv_id], expected[r.conv_id][1:]))
        assert r.formatted.count("<|end|>\n") == changes + 1


def test_digests_of_stored_conversations(spark, small):
    turns = spark.read.parquet(f"{small}/conversations.parquet").select("conv_id", "turn", "role", "text")
    expected = expected_turns([tuple(r) for r in turns.collect()])
    got = conversation_digests(turns).collect()
    assert len(got) == len(expected)
    for r in got:
        own = expected[r.conv_id]
        learnt = "".join(x for role, x in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(learnt))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_no_turns(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).collect() == []


def test_learnt_texts_of_a_long_conversation(spark):
    """Turns made up for the test; some are longer than the pieces that texts are cut from."""
    texts = ["é😀\\<|" * (i % 7) + "long " * (3000 * (i % 100 == 1)) + str(i) for i in range(600)]
    turns = spark.createDataFrame([(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)],
                                  "conv_id int, turn int, role string, text string")
    learnt = format_conversations(turns).select(read_learnt(F.col("formatted"), F.col("loss_spans")).alias("texts")).first().texts
    assert learnt == texts[1::2]
