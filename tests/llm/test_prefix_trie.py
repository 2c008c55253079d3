"""The conversation trie against a trie built turn by turn.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from meteoform.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, depth string, member int"


def expected(conversations: list[tuple]) -> list[tuple]:
    members = defaultdict(list)
    paths = {(i, tuple((role or "", text or "") for role, text in turns or [])) for i, turns in conversations if i is not None}
    for i, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append((i, path))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        ends = ",".join(str(i) for i, path in sorted(own) if path == node)
        rows.append((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), len(children[node]),
                     sum(not children[x] for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_conversations(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    roots = [[("user", rng.choice(["hi", "hello 東京", "", None]) if rng.random() < 0.3 else f"say {rng.randrange(5)}") for _ in range(14)] for _ in range(4)]
    found = []
    for i in range(150):
        path = list(rng.choice(roots))[:rng.randrange(15)]
        if path and rng.random() < 0.5:
            path[rng.randrange(len(path)):] = [(None, f"own {rng.randrange(3)}")] * rng.randrange(7)
        found.append((i, path))
    found += found[:5] + [(7, [("user", "other turns under a known id")]), (None, [("user", "no id")]), (900, None), (901, [])]
    return found + [(i, [("user", "the same")] * 9) for i in range(1000, 1040)]


@pytest.mark.parametrize("block_turns", [1, 2, 4, 50])
def test_equals_a_trie_built_turn_by_turn(spark, block_turns):
    made = made_conversations(block_turns)
    rows = [(i, turns, "x", 1) for i, turns in made]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), block_turns=block_turns).collect()
    assert sorted(map(tuple, found), key=repr) == expected(made)


def test_many_ends_of_one_node(spark, monkeypatch):
    made = [(i, [("user", "same")]) for i in range(5_000)] + [(5_000, [("user", "same"), ("assistant", "more")])]
    rows = [(i, turns, "x", 1) for i, turns in made]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(made)


def test_no_rows_and_a_long_conversation(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    long = [(1, [("user", str(i)) for i in range(3_000)], "x", 1), (2, [("user", str(i)) for i in range(2_000)] + [("user", "z" * 100_000)], "x", 1)]
    found = prefix_trie(spark.createDataFrame(long, SCHEMA)).collect()
    assert len(found) == 3_002
    assert {r.n_leaves for r in found if r.depth <= 2_000} == {2}
