"""The trie of conversation prefixes: which openings many conversations share, and what sharing saves.

A conversation is the path of its turns' digests, so texts are read once and never gathered. Paths
are counted, dealt out by ranges of their order and read in that order, a bounded number of turns at
a time. Such a shard holds whole subtrees, except above its first and last path. Its nodes are sorted
by level, the deepest first, and every node passes the totals of its subtree on to its parent, which
stands later in that order (time-forward processing). Nodes that several shards share come out as
parts, two paths for each shard. These are added up and processed the same way in the end.

Turns are ordered by number, nulls first; equal numbers by role, then by the digest of the turn. A null
role or text counts as empty. Rows without a conversation id are left out. Repeated rows are turns of
their own. Without conversations there are no nodes. A conversation's digests, 16 bytes a turn, are one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermolake.llm.flat_text import ordinals
from thermolake.llm.groups import stage

SHARD_TURNS = 1 << 20
_TURN = 16
_EMPTY = hashlib.sha256().hexdigest()
# `key` names nodes that several shards may share; `parent_key` is set where the parent is such a node.
_TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary()), *[(c, pa.int64()) for c in ("parent_conv_id", "conv_id", "depth", "n_bytes", *_TOTALS)], ("ends_sha256", pa.string())]
)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, path): for each turn 12 bytes of its digest and 4 for the size of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    code = F.concat(F.substring(F.sha2(whole, 256), 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turn = F.struct("turn", role.alias("role"), code.alias("code"))
    found = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.coalesce(F.unhex(F.array_join("turns.code", "")), F.lit(b""))
    return conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left").select("conv_id", path.alias("path"))


def _pass_up(depth: np.ndarray, parent: np.ndarray, size: np.ndarray, part: dict[str, np.ndarray], closed: np.ndarray) -> None:
    """Level by level from the deepest: finish each closed node and add its totals to its parent's, in place.

    `parent` is an index or -1. Open nodes still miss parts from elsewhere and pass nothing on.
    """
    order = np.lexsort((np.arange(len(depth)), -depth))
    levels = np.flatnonzero(np.diff(depth[order], prepend=-1))
    for a, b in zip(levels, np.append(levels[1:], len(order))):
        due = order[a:b]
        due = due[closed[due]]
        part["n_leaves"][due] += part["n_children"][due] == 0
        part["saved_tokens"][due] += (part["n_convs"][due] - 1) * size[due]
        due = due[parent[due] >= 0]
        to = parent[due]
        np.add.at(part["n_children"], to, 1)
        for c in ("n_convs", "n_leaves", "saved_tokens"):
            np.add.at(part[c], to, part[c][due])
        np.minimum.at(part["conv_id"], to, part["conv_id"][due])


def _keys(path: bytes) -> list[bytes]:
    """A key for every prefix of a path, the empty one first, each made from the one before."""
    keys = [b"\0" * _TURN]
    for i in range(0, len(path), _TURN):
        keys.append(hashlib.sha256(keys[-1] + path[i : i + _TURN]).digest()[:_TURN])
    return keys


def _shard(paths: list[bytes], n: list[int], conv_id: list[int], ends: list[str]) -> pa.RecordBatch:
    """The nodes of distinct paths in ascending order; those on the first and last path are open."""
    turns = np.array([len(p) // _TURN for p in paths])
    begin = np.cumsum(turns) - turns
    codes = np.frombuffer(b"".join(paths), ">u8").reshape(-1, 2)
    row, depth = np.repeat(np.arange(len(turns)), turns), ordinals(turns) + 1
    # Turns that a path shares with the one before it: all up to the first that differs.
    before = np.where((row > 0) & (depth <= turns[row - 1]), begin[row - 1] + depth - 1, -1)
    same = (before >= 0) & (codes[before] == codes).all(axis=1) if len(row) else np.zeros(0, bool)
    shared = turns.copy()
    np.minimum.at(shared, row[~same], depth[~same] - 1)
    new = depth > shared[row]
    # Node 0 is the root; the others follow in the order of the paths.
    row, depth, size = row[new], np.append(0, depth[new]), np.append(0, codes[new, 1].astype(np.int64) & 0xFFFFFFFF)
    place = depth * len(depth) + np.arange(len(depth))
    by_level = np.sort(place)

    def latest(level: np.ndarray, upto: np.ndarray) -> np.ndarray:
        return by_level[np.searchsorted(by_level, level * len(depth) + upto, side="right") - 1] % len(depth)

    parent = np.append(-1, latest(depth[1:] - 1, np.arange(1, len(depth))))
    final = np.searchsorted(row, np.arange(len(turns)), side="right")
    last = latest(turns, final)
    part = {c: np.zeros(len(depth), np.int64) for c in _TOTALS}
    part["conv_id"] = np.full(len(depth), np.iinfo(np.int64).max)
    part["n_convs"][last], part["conv_id"][last] = n, conv_id
    keys = np.full(len(depth), None, object)
    for r in {0, len(paths) - 1}:
        nodes = latest(np.arange(turns[r] + 1), np.full(turns[r] + 1, final[r]))
        keys[nodes] = _keys(paths[r])
    closed = np.equal(keys, None)
    _pass_up(depth, parent, size, part, closed)
    hashes = np.full(len(depth), None, object)
    hashes[closed] = _EMPTY
    hashes[last] = ends
    above = np.where(parent >= 0, keys[parent], None)
    parent_conv = pa.array(part["conv_id"][parent], mask=np.not_equal(above, None) | (parent < 0))
    return _batch(keys, above, parent_conv, depth, size, part, hashes)


def _batch(keys, above, parent_conv, depth, size, part, hashes) -> pa.RecordBatch:
    columns = {"key": keys, "parent_key": above, "parent_conv_id": parent_conv, "depth": depth, "n_bytes": size, "ends_sha256": hashes, **part}
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in _NODE], schema=_NODE)


def _scan(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes from sorted (path, chunk, n, conv_id, ids); the chunks of a path follow each other."""
    held, turns = [], 0
    for batch in batches:
        for path, n, conv_id, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "conv_id", "ids"))):
            if held and held[-1][0] == path:
                of = held[-1]
                of[1], of[2] = of[1] + n, min(of[2], conv_id)
                of[3].update(b"," + ids.encode())
                continue
            if turns >= shard_turns:
                yield _finished(held)
                held, turns = [], 0
            held.append([path, n, conv_id, hashlib.sha256(ids.encode())])
            turns += 1 + len(path) // _TURN
    if held:
        yield _finished(held)


def _finished(held: list[list]) -> pa.RecordBatch:
    paths, n, conv_id, hashes = zip(*held)
    return _shard(paths, n, conv_id, [h.hexdigest() for h in hashes])


def _scan_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the nodes that shards share, once their parts are added up."""
    table = pa.Table.from_batches(batches, _NODE).combine_chunks()
    if not table.num_rows:
        return
    keys, above = (table.column(c).to_numpy(zero_copy_only=False) for c in ("key", "parent_key"))
    place = {k: i for i, k in enumerate(keys)}
    parent = np.array([place.get(k, -1) for k in above])
    depth, size = table.column("depth").to_numpy(), table.column("n_bytes").to_numpy()
    part = {c: table.column(c).to_numpy().copy() for c in ("conv_id", *_TOTALS)}
    _pass_up(depth, parent, size, part, np.ones(len(depth), bool))
    parent_conv = pa.array(part["conv_id"][parent], mask=parent < 0)
    hashes = table.column("ends_sha256").fill_null(_EMPTY)
    yield _batch(keys, above, parent_conv, depth, size, part, hashes.combine_chunks())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct conversation prefix (node), from one row (conv_id, turn, role, text) per turn.

    `conversations` (conv_id) lists all conversations if some have no turns; these end at the root.
    A task works on about `shard_turns` turns at a time, or on one longer conversation.

    Columns: conv_id and depth name the node by its smallest conversation and its number of turns;
    parent_conv_id is null at the root; n_convs, n_children; n_leaves and saved_tokens over the subtree
    (the bytes that conversations after the first need not be processed again); ends_sha256 over the ids
    of the conversations that end here, ascending and joined by commas.
    """
    paths = stage(_paths(turns, turns if conversations is None else conversations), "paths")
    # Each task of this order holds a range of ids. Ids of one path are joined by range, so no task joins them all.
    ranges = paths.repartitionByRange("conv_id").withColumn("chunk", F.spark_partition_id())
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    counted = ranges.groupBy("path", "chunk").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    counted = stage(counted, "distinct_paths")
    nodes = counted.repartitionByRange("path").sortWithinPartitions("path", "chunk").mapInArrow(partial(_scan, shard_turns=shard_turns), from_arrow_schema(_NODE))
    nodes = stage(nodes, "nodes")
    parts = nodes.where("key is not null").groupBy("key", "parent_key", "depth", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in _TOTALS],
    )
    parts = parts.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*_NODE.names)
    shared = stage(parts.repartition(1).mapInArrow(_scan_shared, from_arrow_schema(_NODE)), "shared_nodes")
    of_shared = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_of"))
    whole = nodes.where("key is null").join(of_shared, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_of"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return whole.select(*columns).union(shared.select(*columns))
