"""The trie of conversations against a plain dictionary of all beginnings."""

import random
from hashlib import sha256

import pytest

from decimal_analytics.llm.prefix_trie import SpillingQueue, collect_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    turns = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
            sum(not any(m[:-1] == n for m in members if m) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            sha256(",".join(map(str, sorted(c for c in ids if paths[c] == node))).encode()).hexdigest(),
        ))
    return sorted(found, key=repr)


@pytest.mark.parametrize("shards", ["1", "8", "40"])
def test_trie_equals_plain_version(spark, shards):
    # Made-up chats: few different turns, so that many conversations begin alike or are equal.
    chance = random.Random(3)
    rows = [
        (conv_id, turn, "user" if turn % 2 == 0 else None, chance.choice(["hi", "é" * 5, "", None, "so"][: 2 + turn]))
        for conv_id in range(120)
        for turn in range(chance.choice([1, 2, 3, 6]))
    ]
    rows += [(500 + i, turn, "user", "same") for i in range(60) for turn in range(3)]
    rows += [(7, None, "system", "before all"), (None, 0, "user", "of no conversation")]
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = prefix_trie(collect_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, got), key=repr) == plain_trie(rows)


def test_no_turns_and_no_conversations(spark):
    empty = spark.createDataFrame([(3, []), (2, [])], "conv_id long, turns array<struct<key:string,length:int>>")
    assert [tuple(r)[:7] for r in prefix_trie(empty).collect()] == [(2, 0, None, 2, 0, 1, 0)]
    assert prefix_trie(empty.limit(0)).collect() == []


def test_very_long_conversation_and_clashing_columns(spark):
    rows = spark.range(20_000).selectExpr("1L conv_id", "id turn", "'user' role", "'x' text", "1 node", "2 edge", "3 depth")
    found = prefix_trie(collect_turns(rows)).selectExpr("count(*)", "max(depth)", "max(n_leaves)", "sum(saved_tokens)").first()
    assert tuple(found) == (20_001, 20_000, 1, 0)


def test_queue_spills_and_keeps_its_order():
    queue, items = SpillingQueue(limit=10), [(i * 37 % 101, i) for i in range(101)]
    for item in items:
        queue.push(item)
    assert queue.pop_if((5,)) is None
    assert [queue.pop_if(()) for _ in items] == sorted(items) and queue.pop_if(()) is None
