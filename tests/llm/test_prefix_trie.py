"""The tree of shared beginnings against a plain one built turn by turn. All chat turns are made up."""

import random

import pytest

from logloom.llm import prefix_trie as module
from logloom.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string"


def plain_trie(conversations):
    """Figures of each node by its tuple of turns."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        out.append((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids),
                    sum(other[:-1] == node and len(other) == len(node) + 1 for other in below),
                    sum(other not in inner for other in below), saved))
    return sorted(out, key=repr)


def found(spark, rows, ids=None):
    nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA),
                              ids and spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    return sorted((tuple(row[c] for c in columns) for row in nodes.collect()), key=repr), ends


def random_conversations(seed, number, longest):
    """Conversations that often take over the beginning of an earlier one."""
    rng = random.Random(seed)
    made = {}
    for conv_id in rng.sample(range(100), number):
        start = rng.choice(list(made.values()))[:rng.randrange(longest)] if made and rng.random() < 0.8 else []
        made[conv_id] = start + [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "zoë", "x" * 50]))
                                 for _ in range(rng.randrange(longest - len(start) + 1))]
    return made


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_trie_equals_plain_one(spark, monkeypatch, block_turns):
    monkeypatch.setattr(module, "BLOCK_TURNS", block_turns)
    conversations = random_conversations(block_turns, 40, 12)
    rows = [(conv_id, number, *turn, "clash") for conv_id, turns in conversations.items()
            for number, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    nodes, ends = found(spark, rows, list(conversations))
    assert nodes == plain_trie(conversations)
    assert sorted(row.conv_id for row in ends.collect()) == sorted(conversations)


def test_growing_copies_of_one_conversation(spark):
    """Every conversation continues the one before, as when a chat is saved after each turn."""
    turns = [("user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(20)]
    conversations = {i: turns[:i] for i in range(1, 21)}
    rows = [(conv_id, number, *turn, None) for conv_id, part in conversations.items()
            for number, turn in enumerate(part)]
    assert found(spark, rows)[0] == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first", ""), (1, 0, "user", None, ""), (2, 5, "", "first", ""),
            (2, 6, "user", "", ""), (None, 1, "user", "left out", "")]
    same = [("", "first"), ("user", "")]
    assert found(spark, rows)[0] == plain_trie({1: same, 2: same})
    assert found(spark, [])[0] == []
    assert found(spark, [], [3, 3])[0] == [(0, 3, None, 1, 0, 1, 0)]
