"""The prefix trie against one built turn by turn; all conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from countywise.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(own, key=lambda t: t[:3])) for c, own in talks.items()}
    members = defaultdict(list)
    for c, own in talks.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
    out, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        children = [x for x in members if len(x) == len(node) + 1 and x[: len(node)] == node]
        words = len(node[-1][1].split()) if node else 0
        leaves = sum(below[x][0] for x in children) or 1
        saved = (len(members[node]) - 1) * words + sum(below[x][1] for x in children)
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if talks[c] == node)
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children), leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_random_conversations_equal_a_plain_trie(spark, seed):
    rng = random.Random(seed)
    rows = [
        (c, t, rng.choice(["user", "assistant", None]), rng.choice(["hello there", "a b c", "", None]))
        for c in rng.sample(range(1000), 80) for t in range(rng.randrange(6))
    ]
    silent = [5000, 5001]
    df = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    assert found(prefix_trie(df, ids)) == plain_trie(rows, silent)


def test_a_conversation_with_very_many_copies_crosses_all_ranges(spark):
    talk = [(0, "user", "how are you"), (1, "assistant", "fine thanks " * 2000), (2, "user", "good")]
    rows = [(c, *turn) for c in range(300) for turn in talk[: 2 if c % 10 == 0 else 3]]
    rows += [(1000 + c, 0, "user", f"question {c}") for c in range(40)]
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS))) == plain_trie(rows)


def test_unnumbered_and_repeated_turns_and_names_in_use(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, None, "user", "first"), (None, 1, "user", "nobody")]
    df = spark.createDataFrame([(*r, "k", 9) for r in rows], f"{TURNS}, key string, part int")
    assert found(prefix_trie(df)) == plain_trie(rows)


def test_role_and_text_are_told_apart(spark):
    rows = [(1, 0, "ab", "c"), (2, 0, "a", "bc")]
    assert prefix_trie(spark.createDataFrame(rows, TURNS)).where("depth = 1").count() == 2


def test_only_silent_conversations_and_none_at_all(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert found(prefix_trie(nothing)) == []
    ids = spark.createDataFrame([(7,), (3,)], "conv_id long")
    assert found(prefix_trie(nothing, ids)) == plain_trie([], [7, 3])
