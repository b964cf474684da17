"""Prefix tree of conversations against one built directly in Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from quarry.llm.prefixes import conversation_paths, prefix_tree


def brute_force(conversations):
    """Nodes of made-up conversations, given as id and list of turns."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    expected = []
    for node, convs in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        children = [other for other in subtree if len(other) == len(node) + 1]
        leaves = [x for x in subtree if not any(len(y) > len(x) and y[: len(x)] == x for y in subtree)]
        saved = sum((len(members[x]) - 1) * len((x[-1][1] or "").encode()) for x in subtree if x)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        expected.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(expected, key=str)


@pytest.mark.parametrize("shard_turns", [1, 12, 100_000])
def test_nodes_equal_brute_force(spark, shard_turns):
    random.seed(3)
    texts = ["", "é", "hello", "a longer answer"]
    # Made-up conversations with many common beginnings; some have no turns, many are copies.
    conversations = {
        conv: [(random.choice(["user", ""]), random.choice(texts[: 2 + conv % 3])) for _ in range(random.choice([0, 1, 2, 3, 6]))]
        for conv in range(-5, 120)
    }
    conversations |= {conv: [("user", "copy")] * 30 for conv in range(200, 230)}
    rows = [(c, n, role or None, text or None, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 0)], "conv_id long, turn long, role string, text string, n long")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes = prefix_tree(conversation_paths(turns, ids), shard_turns).collect()
    assert sorted(map(tuple, nodes), key=str) == brute_force(conversations)


def test_an_empty_table_has_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(conversation_paths(turns)).count() == 0
