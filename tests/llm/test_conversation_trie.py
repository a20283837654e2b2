"""The trie of conversation beginnings, held against one built from all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for number, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    leaves, saved = {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        if prefix:
            below[prefix[:-1]].append(prefix)
        leaves[prefix] = sum(leaves[x] for x in below[prefix]) or 1
        saved[prefix] = sum(saved[x] for x in below[prefix]) + (len(members[prefix]) - 1) * (len(prefix[-1][1].encode()) if prefix else 0)
    for prefix, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        yield own[0], len(prefix), parent, len(own), len(below[prefix]), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_nodes_are_those_of_all_prefixes(spark, parts):
    draw = random.Random(parts)
    # Made-up turns: few different ones, so that conversations share beginnings, some of them long.
    conversations = {k: [(draw.choice(["user", ""]), draw.choice(["é", "", "yes"])) for _ in range(draw.randrange(5))] for k in range(150)}
    conversations |= {200 + k: [("user", "again")] * 70 + [("user", str(k % 4))] * (k % 3) for k in range(30)}
    conversations |= {300 + k: [("user", "copy"), ("user", "copy")] for k in range(60)}
    rows = [(c, k or None, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", 1))
    draw.shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), everyone).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=repr) == sorted(plain_trie(conversations), key=repr)


def test_tables_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(none).collect() == []
    alone = conversation_trie.prefix_trie(none, spark.createDataFrame([(4,), (4,), (None,), (2,)], "conv_id bigint")).collect()
    assert list(map(tuple, alone)) == [(2, 0, None, 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]


def test_repeated_rows_are_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 5, "user", "a", 1)] * 2, SCHEMA)
    assert sorted(r.depth for r in conversation_trie.prefix_trie(turns).collect()) == [0, 1, 2]
