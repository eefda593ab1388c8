"""The trie of conversations against one built turn by turn. All turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from windledger.llm import prefix_trie


def _plain(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by walking every beginning."""
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * words
    found = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append((own[0], len(node), parent, len(own), children[node], leaves[node], saved[node],
                      sha256(ends.encode()).hexdigest()))
    return sorted(found)


def _trie(spark, conversations):
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(ids, prefix_trie.numbered(turns)).collect()))


@pytest.mark.parametrize("height", [2, 16])
def test_trie_equals_the_plain_one(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_trie, "HEIGHT", height)
    pick = random.Random(3)
    conversations = {
        c: [("user" if i % 2 == 0 else "assistant", pick.choice(["yes", "no no", ""])) for i in range(pick.randint(0, 5))]
        for c in range(60)
    }
    conversations[70] = conversations[71] = [("user", f"turn {i}") for i in range(40)]
    assert _trie(spark, conversations) == _plain(conversations)


def test_turns_are_ordered_and_nulls_count_as_empty(spark):
    rows = [(1, 5, "user", "last"), (1, None, None, "first"), (1, 2, "user", None), (None, 1, "user", "x"),
            (1, 2, "assistant", "b"), (1, 5, "user", "last")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r.conv_id, r.depth, r.words) for r in prefix_trie.numbered(turns).orderBy("depth").collect()]
    assert got == [(1, 1, 1), (1, 2, 1), (1, 3, 0), (1, 4, 1), (1, 5, 1)]


def test_long_conversations_are_numbered_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_TURNS", 8)
    conversations = {c: [("user", str(i if i < 30 else c * i)) for i in range(35)] for c in range(3)}
    assert _trie(spark, conversations) == _plain(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns.select("conv_id"), prefix_trie.numbered(turns)).count() == 0
