"""Exact round trip of conversations. All turns here are made up for tests."""

import random

from mycoflow.llm.chat_format import format_conversations, parse

KINDS = "conv_id long, turn long, role string, text string"


def read(spark, rows):
    found = format_conversations(spark.createDataFrame(rows, KINDS))
    return {r.conv_id: r for r in found.select("*", parse(found["formatted"]).alias("turns")).collect()}


def test_round_trip(spark):
    rng = random.Random(12)
    parts = ["[INST]", "[/INST]", "</s>", "[\\INST]", "<\\\\/s>", "\\", "[", "</", "s>", "\n", " ", "é😀", "$1", "hello"]
    rows = [(c, t, rng.choice(["user", "assistant", "a [/INST] b", "", None]), rng.choice([None, "".join(rng.choices(parts, k=rng.randrange(7)))]))
            for c in range(80) for t in range(rng.randrange(1, 6))]
    found = read(spark, rows)
    for c in range(80):
        source = [(r or "", x or "") for i, _, r, x in rows if i == c]
        row = found[c]
        assert [(t.role, t.text) for t in row.turns] == source
        assert row.formatted.count("</s>") == len(source) and row.formatted.count("[INST]") == len(source)
        assert len(row.loss_spans) == sum(role == "assistant" for role, _ in source)


def test_plain_text_is_not_changed(spark):
    row = read(spark, [(1, 2, "assistant", "a \\ [b] <s>"), (1, 1, "user", "hi")])[1]
    assert row.formatted == "[INST] user [/INST]hi</s>[INST] assistant [/INST]a \\ [b] <s></s>"
    (span,) = row.loss_spans
    assert row.formatted[span.start:span.end] == "a \\ [b] <s>"


def test_order_repeats_and_missing_keys(spark):
    found = read(spark, [(None, None, "b", "2"), (None, 1, "a", "1"), (None, 1, "a", "1")])
    assert [t.text for t in found[None].turns] == ["2", "1", "1"]
    assert read(spark, []) == {}


def test_broken_text_does_not_parse(spark):
    broken = ["[INST] a [/INST]b", "x[INST] a [/INST]b</s>", "[INST] a b</s>", "[INST] a [/INST]b[INST]</s>"]
    rows = spark.createDataFrame([(t,) for t in broken], "t string")
    assert all(r[0] is None for r in rows.select(parse(rows["t"])).collect())
