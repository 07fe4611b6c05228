import json
import random

from pyspark.sql import functions as F

from meteolake.llm import chat

# Made-up chat turns.
CONTROL = ["<|turn:user|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "|", "a", "\n", "é😀"]


def test_any_text_survives_formatting():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(CONTROL, k=rng.randrange(8)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(c in escaped for c in CONTROL[:8])
    turns = [("user", "".join(rng.choices(CONTROL, k=30))), ("assistant", ""), ("assistant", "<|end|>\n" * 1000)]
    formatted, spans = chat.write_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[s["begin"] : s["end"]]) for s in spans] == [t for _, t in turns[1:]]


def test_layouts_give_the_same_turns(spark):
    asked, told = "</s>[INST] ok [/INST]", "yes"
    same = [
        {"messages": [{"role": "user", "content": asked}, {"role": "assistant", "content": told}]},
        {"conversations": [{"from": "human", "value": asked}, {"from": "gpt", "value": told}]},
        {"prompt": asked, "response": told},
        {"output": told, "instruction": asked},
    ]
    others = [None, "", "{", "[]", '{"messages": []}', '{"messages": 3}', '{"prompt": {"a": 1}, "response": "x"}', '{"prompt": [], "response": 2}']
    records = [json.dumps(s) for s in same] + others
    frame = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    done = frame.withColumn("f", chat.format_conversations(F.col("record"))).withColumn("b", chat.read_back(F.col("f.formatted"), F.col("f.loss_spans")))
    got = sorted(done.collect())
    for row in got[: len(same)]:
        assert [tuple(t) for t in row.b.turns] == [("user", asked), ("assistant", told)]
        assert row.b.loss_texts == [told] and row.f.problem is None
    assert all(row.f.problem and row.f.formatted is None for row in got[len(same) :])
    assert len({row.f.layout for row in got[: len(same)]}) == len(same)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, None, None), (2, 0, "user", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in chat.gather_turns(frame).collect()}
    assert got == {1: [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")], 2: [("user", "")]}
    assert chat.gather_turns(frame.limit(0)).collect() == []
