"""The trie of conversations against one built from Python dictionaries, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerflow.llm.prefix_trie import Slots, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Expected rows from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(m[:-1] == node for m in members if m), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_rows", [1_000_000, 12, 1])
def test_equals_brute_force(spark, shard_rows):
    rng = random.Random(9)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no no", "a  b\tc"])) for _ in range(rng.randint(0, 5))]
                     for c in range(60)}
    conversations |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(100, 130)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS), ids, shard_rows)
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "word " * 100_000), (2, None, "", ""), (2, 3, "user", "word " * 100_000)]
    found = prefix_trie(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_tokens) for r in found) == [(0, 1, 2, 100_000), (1, 1, 2, 100_000), (2, 1, 2, 100_000)]
    nothing = spark.createDataFrame([], COLUMNS)
    assert prefix_trie(nothing).count() == 0 and prefix_trie(nothing, nothing).count() == 0


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    root, = prefix_trie(nothing, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 50, 3000), np.arange(3000)
    table = Slots(a, b)
    assert sorted(table.find(a, b)) == list(range(3000))
    assert (table.find(a, b + 3000) == -1).all()
