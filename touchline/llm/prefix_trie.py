"""Prefix trie of conversations: how much of their text is shared from the first turn on.

Each distinct sequence of first turns is a node, from the root without turns.  A turn is
the pair of its role and text, known by a 16-byte digest, so a conversation is a short
string of digests, its path.  Paths are dealt out by range, so each shard holds
neighbours in path order, and copies of one conversation can fill several shards.

A shard numbers its turns and inserts its distinct paths into a ternary search tree, the
median first, which keeps the search trees of sibling turns shallow.  One pass from the
newest tree node to the oldest then adds up members, leaves and savings.  Only nodes on
a shard's first and last path can lie in other shards too; their sums are merged after.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import written

#: Bytes of a turn's digest; turns that one shard should hold; conversation ids in one row of ``ends``.
DIGEST, SHARD_TURNS, IDS_A_ROW = 16, 250_000, 1024

PART_FIELDS = [
    ("shard", pa.int32()), ("key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_key", pa.binary()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("ends", pa.list_(pa.int64())),
]
PART_SCHEMA = (
    "shard int, key binary, conv_id long, depth long, parent_key binary, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, ends array<long>"
)
SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class PrefixTrie(NamedTuple):
    """``nodes`` and the conversations that end at each of them.

    A node is named by its smallest member ``conv_id`` and its ``depth``.  ``ends`` holds
    ascending ``conv_ids`` in rows of bounded length, so a very common conversation takes
    many rows.
    """

    nodes: DataFrame
    ends: DataFrame


def paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's ``path`` of turn digests and the UTF-8 ``sizes`` of its texts.

    Turns are ordered by ``turn`` (null first), ties by role and text; null roles and texts
    count as empty.  Texts are digested before turns are put together, so a long
    conversation costs a few bytes a turn.  Rows without ``conv_id`` belong nowhere and are left out.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    plain = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    keyed = plain.select("conv_id", F.struct(
        F.row_number().over(order).alias("at"), digest.alias("digest"), F.octet_length("text").alias("size")
    ).alias("turn"))
    found = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")
    )
    if ids is None:
        return found
    every = ids.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    return every.join(found, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes")
    )


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    n = min(len(a), len(b)) // DIGEST
    same = (np.frombuffer(a, f"S{DIGEST}", n) == np.frombuffer(b, f"S{DIGEST}", n)) if n else np.empty(0, bool)
    return n if same.all() else int(np.argmin(same))


class TernaryTree:
    """Paths of numbered turns; node 0 is the root, and each node is younger than the one it extends."""

    def __init__(self):
        self.turn, self.lower, self.higher, self.child = [-1], [0], [0], [0]
        self.parent, self.depth, self.size = [0], [0], [0]

    def _add(self, turn: int, parent: int, size: int) -> int:
        self.turn.append(turn)
        for link in (self.lower, self.higher, self.child):
            link.append(0)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.size.append(size)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> list[int]:
        """Nodes of the path's prefixes, the root first."""
        at, passed = 0, [0]
        for turn, size in zip(turns, sizes):
            links, link = self.child, at
            while (found := links[link]) and self.turn[found] != turn:
                links, link = (self.lower if turn < self.turn[found] else self.higher), found
            if not found:
                found = links[link] = self._add(turn, at, size)
            at = found
            passed.append(at)
        return passed


def medians_first(n: int) -> Iterator[int]:
    """0..n-1, the middle of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_parts(shard: int, ids: np.ndarray, way: list[bytes], sizes: list, before: bytes | None, after: bytes | None) -> dict:
    """A shard's share of the trie, as columns of ``PART_SCHEMA``.

    ``way`` holds the sorted paths of ``ids``; ``before`` and ``after`` are the paths next to
    the shard.  What several shards count is counted where it starts (nodes) or ends (leaves).
    """
    starts = [i for i in range(len(way)) if not i or way[i] != way[i - 1]]
    ends = starts[1:] + [len(way)]
    _, turns = np.unique(np.frombuffer(b"".join(way[i] for i in starts), f"S{DIGEST}"), return_inverse=True)
    cuts = np.cumsum([0] + [len(way[i]) // DIGEST for i in starts]).tolist()
    tree, final = TernaryTree(), [0] * len(starts)
    edge = {}
    for i in medians_first(len(starts)):
        passed = tree.insert(turns[cuts[i] : cuts[i + 1]].tolist(), sizes[starts[i]])
        final[i] = passed[-1]
        if i in (0, len(starts) - 1):
            edge[i] = passed
    n = len(tree.turn)
    members, least, children, leaves, saved = [0] * n, [None] * n, [0] * n, [0] * n, [0] * n
    for i, node in enumerate(final):
        members[node], least[node] = ends[i] - starts[i], int(ids[starts[i]])

    first, last = way[0], way[-1]
    begun = edge[0][: common_turns(before, first) + 1] if before is not None else []
    open_ = edge[len(starts) - 1][: common_turns(last, after) + 1] if after is not None else []
    old = set(begun)
    shared = dict.fromkeys(begun, first) | dict.fromkeys(open_, last)
    continued = final[-1] if after is not None and after.startswith(last) else -1
    for node in range(n - 1, -1, -1):
        if not tree.child[node] and node != continued:
            leaves[node] = 1
        fresh = node not in old
        saved[node] += (members[node] - fresh) * tree.size[node]
        if node:
            up = tree.parent[node]
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += fresh
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    keys = {node: hashlib.md5(path[: tree.depth[node] * DIGEST]).digest() for node, path in shared.items()}

    above = [keys.get(tree.parent[i]) if i else None for i in range(n)]
    out = {
        "key": [keys.get(i) for i in range(n)], "conv_id": least, "depth": list(tree.depth), "parent_key": above,
        "parent_conv_id": [least[tree.parent[i]] if i and above[i] is None else None for i in range(n)],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_bytes": saved, "ends": [None] * n,
    }
    for i, node in enumerate(final):
        for at in range(starts[i], ends[i], IDS_A_ROW):
            row = {"key": keys.get(node), "conv_id": least[node], "depth": tree.depth[node],
                   "ends": ids[at : min(at + IDS_A_ROW, ends[i])]}
            for name, column in out.items():
                column.append(row.get(name))
    return out | {"shard": [shard] * len(out["depth"])}


def _shard(rows: pa.Table, edges: pa.Table) -> pa.Table:
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    edge = edges.to_pylist()[0]
    made = shard_parts(
        edge["shard"], rows["conv_id"].to_numpy(), rows["path"].to_pylist(), rows["sizes"].to_pylist(),
        edge["before"], edge["after"],
    )
    return pa.table([pa.array(made[name], kind) for name, kind in PART_FIELDS], names=[name for name, _ in PART_FIELDS])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    ``ids`` may name conversations that have no turns; they end at the root.  Each node has
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``: what its subtree saves if each node's last text is kept once.
    Without conversations there are no nodes.  Further columns are ignored.
    """
    ways = written(paths(turns, ids), "conversation-paths")
    turns_held = ways.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(ways.sparkSession.conf.get("spark.sql.shuffle.partitions")), turns_held // SHARD_TURNS + 1)
    dealt = ways.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    dealt = written(dealt, "conversation-paths")
    in_order = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after")
    )
    parts = written(
        dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_shard, PART_SCHEMA), "conversation-nodes"
    )
    nodes, ends = parts.where("n_convs is not null"), parts.where("ends is not null")

    # Nodes that lie in several shards: few, as each shard has two edges.
    pieces = nodes.where("key is not null")
    merged = pieces.groupBy("key", "depth", "parent_key").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    merged = written(merged, "conversation-nodes")
    named = merged.select("key", F.col("conv_id").alias("least"))
    # Known to each shard by itself, so that the children of one node do not meet in one task.
    named = written(pieces.select("shard", "key").join(named, "key"), "conversation-nodes")
    by_parent = named.select("shard", F.col("key").alias("parent_key"), "least")
    columns = ("conv_id", "depth", "parent_conv_id", *SUMS)
    own = nodes.where("key is null")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    every = (
        own.where("parent_key is null").select(*columns)
        .unionByName(own.where("parent_key is not null").drop("parent_conv_id").join(by_parent, ["shard", "parent_key"])
                     .withColumnRenamed("least", "parent_conv_id").select(*columns))
        .unionByName(merged.join(above, "parent_key", "left").select(*columns))
    )
    whole = ends.where("key is null").select("conv_id", "depth", F.col("ends").alias("conv_ids"))
    split = ends.where("key is not null").join(named, ["shard", "key"]).select(
        F.col("least").alias("conv_id"), "depth", F.col("ends").alias("conv_ids")
    )
    return PrefixTrie(every, whole.unionByName(split))


def ends_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the SHA-256 of its ended conversations' ids, comma-joined in order.

    The ids of one node pass through a running digest, row by row, and are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = ",".join(map(str, ids)).encode()
                if (conv, depth) == node:
                    digest.update(b"," + text)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv, depth), hashlib.sha256(text)
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    ordered = ends.select("conv_id", "depth", "conv_ids").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "conv_ids")
    return ordered.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "depth", "ends_sha256"])


def node_summary(trie: PrefixTrie) -> DataFrame:
    """Every node with its sums and the digest of the conversations that end there."""
    none = hashlib.sha256().hexdigest()
    return trie.nodes.join(ends_digests(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
