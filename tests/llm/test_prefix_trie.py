"""The prefix trie against a plain dictionary of prefixes, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from touchline.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, shard string"


def plain_nodes(conversations: dict[int, list[tuple]]) -> set[tuple]:
    """All nodes by listing every prefix of every conversation."""
    members, ended = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ended[tuple(turns)].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def sums(prefix):
        size = len(prefix[-1][1].encode()) if prefix else 0
        parts = [sums(c) for c in children[prefix]]
        return sum(p[0] for p in parts) or 1, (len(members[prefix]) - 1) * size + sum(p[1] for p in parts)

    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *sums(p),
         hashlib.sha256(",".join(map(str, sorted(ended[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


def nodes_of(rows: list[tuple], spark, ids=None) -> list[tuple]:
    return [tuple(r) for r in trie.node_summary(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)).collect()]


@pytest.mark.parametrize("shard_turns", [3, 250_000])
def test_nodes_equal_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(trie, "IDS_A_ROW", 4)
    rng = random.Random(5)
    words = ["", "yes", "no", "où ça?", "a" * 3000]
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(words)) for _ in range(rng.randrange(5))] for c in range(-3, 60)}
    conversations |= {c: [("user", "hello"), ("bot", "hi")] for c in range(100, 140)}  # a third are copies
    conversations[200] = [("user", "yes")] * 300
    rows = [(c, i, r or None, t or None, "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 7]], "conv_id long")
    found = nodes_of(rows, spark, ids)
    assert len(found) == len(set(found))
    assert set(found) == plain_nodes(conversations)


def test_order_of_turns_and_rows_without_a_conversation(spark):
    rows = [(1, 2, "b", "second", ""), (1, None, "a", "first", ""), (1, 2, "b", "second", ""), (None, 1, "a", "lost", "")]
    assert set(nodes_of(rows, spark)) == plain_nodes({1: [("a", "first"), ("b", "second"), ("b", "second")]})
    assert nodes_of([], spark) == []


def test_medians_come_before_their_halves():
    assert sorted(trie.medians_first(10)) == list(range(10))
    assert next(trie.medians_first(9)) == 4
