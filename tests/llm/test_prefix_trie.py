"""The prefix trie against a plain one, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import prefix_trie

CHATS = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = conversations[conv]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(children[node]), leaves[node], saved[node], ends(node)) for node, m in members.items()}


@pytest.mark.parametrize("width", [prefix_trie.LEAST_WIDTH, None])
def test_trie_equals_plain_one(spark, monkeypatch, width):
    if width is None:  # cells so few that many single prefixes can't be told from shared ones
        monkeypatch.setattr(prefix_trie, "PIECE", 64)
        monkeypatch.setattr(prefix_trie, "MOST_WIDTH", 64)
    rng = random.Random(3)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "hello"), ("userhello", ""), ("user", "é😀")]
    conversations = {i: [rng.choice(turns[: 1 + i % 6]) for _ in range(rng.randrange(7))] for i in range(300)}
    conversations |= {i: conversations[0] + [("user", "the same")] * 3 for i in range(1000, 1200)}
    conversations |= {2000 + i: [("user", f"own {i}"), ("assistant", "yes")] for i in range(200)} | {-5: [turns[0]] * 400}
    rows = [(c, i, role or None, text or None, "old") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "old")], CHATS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie.prefix_trie(df, ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)


def test_odd_turns(spark):
    df = spark.createDataFrame([(1, None, "user", "a", ""), (1, 0, "user", "b", ""), (1, 0, "user", "b", ""), (2, 5, "user", "a", "")], CHATS)
    assert {tuple(r) for r in prefix_trie.prefix_trie(df).collect()} == plain_trie({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})
    assert prefix_trie.prefix_trie(df.where("false")).count() == 0
