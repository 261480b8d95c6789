"""The trie of conversations against a plain version, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from spokes.llm import prefix_trie as trie
from spokes.llm.prefix_trie import SlotTable, number_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node_a string, part string"


def _plain(conversations):
    """All nodes from whole lists of turns: {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(ids) - 1) * len(node[-1][1].encode() if node else b"")
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(conv) for conv in ids if len(conversations[conv]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((ids[0], len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _frame(spark, conversations):
    rows = [(conv, turn if turn else None, role or None, text or None, "x", "y", "z") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _conversations(seed):
    """Made-up chats that often start alike; some are equal, one is very long and two share its start."""
    pick = random.Random(seed)
    turns = [("user", "hello"), ("assistant", "héllo"), ("", ""), ("user", ""), ("user", "why?")]
    found = {conv: [pick.choice(turns) for _ in range(pick.randint(1, 6))] for conv in range(1, 60)}
    long = [("user", f"turn {k % 50}") for k in range(700)]
    return found | {100: long, 1000: long[:300], 200: [*long[:400], ("user", "else")], 300: found[7], 2000: found[7]}


def test_nodes_match_the_plain_version(spark):
    conversations = _conversations(2)
    ids = spark.createDataFrame([(5000,), (7,), (4000,)], "conv_id long")
    got = sorted((tuple(row) for row in prefix_trie(_frame(spark, conversations), ids).collect()), key=repr)
    assert got == _plain(conversations | {5000: [], 4000: []})


def test_paths_in_many_shards_add_up(spark, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_TURNS", 100)
    conversations = _conversations(3)
    assert sorted((tuple(row) for row in prefix_trie(_frame(spark, conversations)).collect()), key=repr) == _plain(conversations)


def test_repeated_turns_are_kept_and_numbered(spark):
    rows = [(1, 3, "b", "x"), (1, 3, "b", "x"), (1, None, "a", None), (2, 5, None, "y")]
    got = number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(tuple(row) for row in got.collect()) == [(1, "a", "", 1), (1, "b", "x", 2), (1, "b", "x", 3), (2, "", "y", 1)]


def test_an_empty_table_has_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_a_minimal_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000), np.uint64)
    table = SlotTable(keys[:, :4000])
    assert sorted(table(keys[:, :4000])) == list(range(4000))
    assert (table(keys[:, 4000:]) == -1).all()
    assert (SlotTable(keys[:, :0])(keys) == -1).all()


def test_ids_in_several_batches_have_one_hash():
    rows = [(1, 2, conv) for conv in range(10)] + [(1, 3, 4)]
    batches = [pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows[k : k + 3], strict=True)], ["a", "b", "c"]) for k in range(0, 11, 3)]
    found = [tuple(row.values()) for batch in trie._hash_ids(trie._join_ids(batches)) for row in batch.to_pylist()]
    assert found == [(1, 2, hashlib.sha256(b"0,1,2,3,4,5,6,7,8,9").hexdigest()), (1, 3, hashlib.sha256(b"4").hexdigest())]
