"""Conversations that start alike: a trie of their common beginnings, and what sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrays import mixed
from spokes.llm.scratch import stored

#: Turns on shared paths that one shard holds, about.
SHARD_TURNS = 1 << 20

_BASE = 0x5851F42D4C957F2D
_WRAP = (1 << 64) - 1
_NODE, _PARENT = ["node_a", "node_b"], ["parent_a", "parent_b"]


class _Prefixes:
    """Numbers the rows of each conversation and hashes its beginnings, from sorted rows.

    Two hashes of 64 bits go on in step. A prefix's hash is the sum of its turns' keys times powers of
    one base, so a conversation may go on in the next batch or partition: `state` is where it stands.
    """

    def __init__(self, state: tuple = (None, 0, 0, 0)) -> None:
        self.state = state

    def __call__(self, convs: pa.Array, keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's place in its conversation, and the hashes of the beginnings with it and before it."""
        last, count, *sums = self.state
        ids = convs.dictionary_encode().indices.to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
        if convs[0].as_py() != last:
            count, sums = 0, [0, 0]
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
        place = np.arange(len(ids)) - starts[run]
        powers = np.full(place.max() + 1, _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)[place]
        first = run == 0
        powers[first] *= np.uint64(pow(_BASE, count, 1 << 64))
        after, before = np.empty((2, len(ids)), np.uint64), np.empty((2, len(ids)), np.uint64)
        for lane, key in enumerate(keys):
            terms = key.view(np.uint64) * powers
            total = np.cumsum(terms)
            after[lane] = total - (total - terms)[starts][run]
            after[lane, first] += np.uint64(sums[lane])
            before[lane] = after[lane] - terms
        place[first] += count
        self.state = (convs[-1].as_py(), int(place[-1]) + 1, int(after[0, -1]), int(after[1, -1]))
        return place + 1, after, before


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How a partition's first and last conversation stand at its end."""
    prefixes, part, first, whole = _Prefixes(), None, None, True
    for batch in batches:
        if batch.num_rows:
            part, first = (batch.column(3)[0].as_py(), batch.column(0)[0]) if first is None else (part, first)
            whole = whole and batch.column(0)[-1].as_py() == first.as_py()
            prefixes(batch.column(0), [x.to_numpy() for x in batch.columns[1:3]])
    if first is not None:
        last, count, *sums = prefixes.state
        kind = first.type
        columns = [pa.array([part], pa.int32()), pa.array([first.as_py()], kind), pa.array([last], kind), pa.array([whole]), pa.array([count])]
        yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.array([x], np.uint64).view(np.int64)) for x in sums)], ["part", "first", "last", "whole", "n", "a", "b"])


def _with_prefixes(turns: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add depth, node_a, node_b, parent_a and parent_b to turns, which start with conv_id and two keys.

    The turns are range-partitioned by their order, so that a very long conversation spreads over
    partitions. Each partition passes one row to the Spark driver, to learn how the one before ends.
    """
    spark = turns.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    placed = stored(turns.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    kind = turns.schema["conv_id"].dataType.simpleString()
    ends = placed.select(*placed.columns[:3], "part").mapInArrow(_ends, f"part int, first {kind}, last {kind}, whole boolean, n long, a long, b long")
    states, state = {}, (None, 0, 0, 0)
    for row in sorted(ends.collect()):
        states[row.part] = state if row.first == state[0] else (None, 0, 0, 0)
        _, count, *sums = states[row.part] if row.whole else (None, 0, 0, 0)
        shift = pow(_BASE, count, 1 << 64)
        state = (row.last, count + row.n, *((old + shift * new) & _WRAP for old, new in zip(sums, (row.a, row.b), strict=True)))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = None
        for batch in batches:
            if batch.num_rows:
                prefixes = prefixes or _Prefixes(states[batch.column("part")[0].as_py()])
                depth, after, before = prefixes(batch.column(0), [x.to_numpy() for x in batch.columns[1:3]])
                added = [pa.array(depth), *(pa.array(x.view(np.int64)) for x in (*after, *before))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "depth", *_NODE, *_PARENT])

    added = "".join(f", {name} long" for name in ("depth", *_NODE, *_PARENT))
    return placed.mapInArrow(number, ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in placed.schema) + added)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, from 1: conv_id, role, text and depth.

    Turns are ordered by `turn`, null first, and equal ones by role and text. A null role or text
    becomes empty.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select("conv_id", F.lit(0).cast("long").alias("key_a"), F.lit(0).cast("long").alias("key_b"), "turn", role, text)
    return _with_prefixes(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]).select("conv_id", "role", "text", "depth")


class SlotTable:
    """A minimal perfect hash: each of n different keys has its own slot from 0 to n - 1.

    Keys take places in a bit array; those that meet another key there go on to the next, smaller
    array. A key's slot is the number of taken places before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        taken, rest = 0, keys
        while rest.shape[1]:
            size = 2 * rest.shape[1]
            place = self._places(rest, size)
            alone = np.bincount(place, minlength=size) == 1
            self._levels.append((alone, np.cumsum(alone) - 1 + taken))
            taken += int(alone.sum())
            rest = rest[:, ~alone[place]]
        self._keys = np.empty((2, taken), np.uint64)
        self._keys[:, self._find(keys)] = keys

    def _places(self, keys: np.ndarray, size: int) -> np.ndarray:
        level = np.uint64(len(self._levels) + 1)
        return (mixed(keys[0] * (2 * level + np.uint64(1)) + mixed(keys[1] + level)) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, rest = np.full(keys.shape[1], -1), np.arange(keys.shape[1])
        levels, self._levels = self._levels, []
        for level in levels:
            place = self._places(keys[:, rest], len(level[0]))
            self._levels.append(level)
            mine = level[0][place]
            slots[rest[mine]] = level[1][place[mine]]
            rest = rest[~mine]
        return slots

    def __len__(self) -> int:
        return self._keys.shape[1]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that the table doesn't have."""
        if not len(self):
            return np.full(keys.shape[1], -1)
        slots = self._find(keys)
        return np.where((self._keys[:, slots] == keys).all(axis=0), slots, -1)


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depth: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different nodes, and the sums of the values at and below each.

    A node may come several times. `values` has a row for each measure. Parents of all but the
    topmost nodes must be there too.
    """
    _, first = np.unique(nodes.T, axis=0, return_index=True)
    table = SlotTable(nodes[:, first])
    slots, sums = table(nodes), np.zeros((len(values), len(table)), np.int64)
    for total, value in zip(sums, values, strict=True):
        np.add.at(total, slots, value)
    parent, level = np.full(len(table), -1), np.zeros(len(table), np.int64)
    parent[slots], level[slots] = table(parents), depth
    order = np.argsort(-level, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        group = group[(parent[group] >= 0) & (level[group] > 0)]
        for total in sums:
            np.add.at(total, parent[group], total[group])
    out = np.empty((2, len(table)), np.uint64)
    out[:, slots] = nodes
    return out, sums


def _sum_shard(shard: pa.Table) -> pa.Table:
    pairs = (np.stack([shard[name].to_numpy().view(np.uint64) for name in names]) for names in (_NODE, _PARENT))
    nodes, sums = subtree_sums(*pairs, shard["depth"].to_numpy(), np.stack([shard[name].to_numpy() for name in ("leaves", "saved")]))
    return pa.table([*(pa.array(x.view(np.int64)) for x in nodes), *map(pa.array, sums)], [*_NODE, "leaves", "saved"])


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the ids of a node in each batch, joined by commas."""
    for batch in batches:
        rows = zip(*(x.to_pylist() for x in batch.columns), strict=True)
        out = []
        for node, group in groupby(rows, key=lambda row: row[:2]):
            ids = [row[2] for row in group]
            out.append((*node, ids[0], ",".join(map(str, ids))))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), [*batch.schema.types, pa.string()], strict=True)], [*_NODE, "first", "ids"])


def _hash_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids from its sorted pieces, one piece at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *found, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
            if found == node:
                digest.update(b",")
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = found, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield _hashes(done)
    if node:
        yield _hashes([(*node, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], [*_NODE, "ends_sha256"])


def _hashed_ends(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the hash of their ids: node_a, node_b and ends_sha256."""
    kind = paths.schema["conv_id"].dataType.simpleString()
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct(*_NODE), "depth").alias("node")).select("node.*", "conv_id")
    parts = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order = [*_NODE, "conv_id"]
    pieces = ends.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_join_ids, f"node_a long, node_b long, first {kind}, ids string")
    order = [*_NODE, "first"]
    return pieces.repartition(*_NODE).sortWithinPartitions(*order).mapInArrow(_hash_ids, "node_a long, node_b long, ends_sha256 string")


def _subtrees(paths: DataFrame, shared: DataFrame) -> DataFrame:
    """Childless nodes and saved bytes at and below each shared node: node_a, node_b, leaves and saved.

    Each node belongs to the first of its conversations. All nodes above it stand on the same path.
    So shards of whole paths can add up their own nodes, and the shards' sums are then added: no
    shard needs a whole subtree, however common its first turn is.
    """
    owned = stored(shared.select("conv_id", "depth", "leaves", "saved"))
    owners = owned.groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    whole = paths.select("conv_id", "depth", *_NODE, *_PARENT).join(owners, "conv_id").filter("depth <= deepest").drop("deepest")
    whole = stored(whole.join(owned, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]))
    shards = -(-whole.count() // SHARD_TURNS) or 1
    sums = whole.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")).applyInArrow(_sum_shard, "node_a long, node_b long, leaves long, saved long")
    return sums.groupBy(*_NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, one for each different beginning.

    `conversations` has conv_id, turn, role and text, and turns are ordered as `number_turns` does.
    `ids`, if given, lists conversations in conv_id, so that those without a turn count too. The root
    is the empty beginning. Two beginnings are equal if all their roles and texts are. Returned are:

    - conv_id: the smallest conversation that starts so; depth: the turns of the beginning
    - parent_conv_id: conv_id of the beginning without its last turn, null for the root
    - n_convs: conversations that start so; n_children: different next turns
    - n_leaves: beginnings at or below this one that no conversation continues
    - saved_tokens: UTF-8 bytes of text that needn't be processed again at and below this node, if
      equal beginnings are processed once
    - ends_sha256: the hash of the ids of all conversations that end here, ascending with commas

    An empty table gives no node. Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    keys = [F.xxhash64(F.lit(k), role, text).alias(name) for k, name in enumerate(("key_a", "key_b", "check"))]
    turns = conversations.select("conv_id", *keys, "turn", F.octet_length(text).cast("long").alias("bytes"))
    turns = _with_prefixes(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("key_a"), F.col("key_b")])
    check = F.xxhash64("check", "depth", *_PARENT).alias("check")
    turns = turns.select("conv_id", "depth", *_NODE, *_PARENT, "bytes", check)
    starts = conversations.select("conv_id") if ids is None else conversations.select("conv_id").unionByName(ids.select("conv_id"))
    zeros = [F.lit(0).cast("long").alias(name) for name in turns.columns[1:]]
    paths = stored(turns.unionByName(starts.distinct().select("conv_id", *zeros)))

    same = F.when(F.min("check") == F.max("check"), F.min("depth")).otherwise(F.raise_error(F.lit("two beginnings have one hash")).cast("long"))
    nodes = paths.groupBy(*_NODE).agg(same.alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(name).alias(name) for name in (*_PARENT, "bytes")))
    nodes = stored(nodes)
    children = nodes.filter("depth > 0").groupBy(*(F.col(old).alias(new) for old, new in zip(_PARENT, _NODE, strict=True))).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone")
    )
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children", "alone"]))
    # below a node with one conversation there is one leaf and nothing to save
    leaves, saved = F.col("alone") + (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("bytes")
    sums = _subtrees(paths, nodes.filter("n_convs > 1").select("*", leaves.alias("leaves"), saved.alias("saved")))
    above = nodes.filter("n_children > 0").select(*(F.col(old).alias(new) for old, new in zip(_NODE, _PARENT, strict=True)), F.col("conv_id").alias("parent_conv_id"))
    root = F.col("depth") == 0
    found = nodes.join(sums, _NODE, "left").join(_hashed_ends(paths), _NODE, "left").join(above, _PARENT, "left")
    return found.select(
        "conv_id", "depth", F.when(~root, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0).cast("long")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
