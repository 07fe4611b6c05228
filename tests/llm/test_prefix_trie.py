import hashlib

import pytest

from meteolake.llm.prefix_trie import prefix_trie


def plain_trie(conversations):
    """All nodes by walking every pair of openings; ``conversations`` maps ids to lists of (role, text)."""
    openings = {tuple(said[:depth]) for said in conversations.values() for depth in range(len(said) + 1)}
    members = {o: sorted(c for c, said in conversations.items() if tuple(said[: len(o)]) == o) for o in openings}
    children = {o: [k for k in openings if len(k) == len(o) + 1 and k[: len(o)] == o] for o in openings}
    rows = set()
    for o in openings:
        below = [k for k in openings if k[: len(o)] == o]
        ends = ",".join(str(c) for c in members[o] if len(conversations[c]) == len(o))
        rows.add((
            members[o][0], len(o), members[o[:-1]][0] if o else None, len(members[o]), len(children[o]),
            sum(not children[k] for k in below),
            sum((len(members[k]) - 1) * len(k[-1][1].encode()) for k in below if k),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


# Chat turns made up for the test.
LONG = [("user" if i % 2 == 0 else "assistant", f"step {i}") for i in range(40)]
CASES = {
    "branches and copies": {
        3: [("user", "a"), ("assistant", "b")], 1: [("user", "a"), ("assistant", "b"), ("user", "é" * 3)],
        7: [("user", "a"), ("assistant", "b")], 20: [("user", "a")], 5: [("user", "z")], 100: [("users", "")], 101: [("user", "s")],
    },
    "long chains": {1: LONG, 2: LONG[:25] + [("user", "else")], 3: LONG[:25] + [("user", "else")] * 9, 4: LONG[1:], 9: LONG},
    "one text over and over": {k: [("user", "same")] * k for k in range(1, 12)},
}


@pytest.mark.parametrize("case", CASES)
def test_equals_plain_trie(spark, case):
    said = CASES[case]
    rows = [(text, c, role, turn, "x") for c, turns in said.items() for turn, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows[::-1], "text string, conv_id long, role string, turn long, depth string")
    assert {tuple(r) for r in prefix_trie(frame).collect()} == plain_trie(said)


def test_odd_rows(spark):
    """NULL turns first, NULL texts empty, repeated rows kept, ties by role and text, conversations without turns."""
    rows = [
        (1, 0, "user", "b"), (1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 0, "user", "lost"),
        (2, 5, "", ""), (2, 6, "user", "a" * 100_000),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    every = spark.createDataFrame([(1,), (2,), (8,), (8,)], "conv_id long")
    said = {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a" * 100_000)], 8: []}
    assert {tuple(r) for r in prefix_trie(frame, every).collect()} == plain_trie(said)
    assert prefix_trie(frame.where("false")).collect() == []
