"""The trie of all conversation beginnings: what a cache of shared prefixes saves.

Conversations are sorted by their turns, so those that begin alike are neighbours.
Tasks take blocks of neighbours and join them, in falling order of how many turns they
share, in a union-find forest; each joining is a branching node of the trie.
Only the first and the last conversation of a block can share turns with other
blocks. What a block knows of the nodes on these two paths is merged across blocks in a
single pass over them; all other nodes are complete where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize

KEY_BYTES = 16
#: Conversations and turns from which a block is full.
BLOCK_CONVERSATIONS = 100_000
BLOCK_TURNS = 500_000
OUTPUT_ROWS = 50_000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
_NAMES = [column.split()[0] for column in NODE.split(", ")]
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_OPEN = "array<struct<size:bigint,least:bigint,n:bigint,children:bigint,leaves:bigint,saved:bigint,ends:binary>>"


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, in order: ``conv_id``, ``path`` with a hash per turn, ``sizes`` of texts in bytes."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", key.alias("key"), F.octet_length(text).cast("bigint").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint")), allowMissingColumns=True)
    own = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = own.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many neighbours: their ids, lengths, paths and sizes end to end."""
    number, some = TaskContext.get().partitionId() << 32, []

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(some).combine_chunks()
        lengths = np.concatenate([np.diff(b.column(2).offsets.to_numpy()) for b in some])
        sizes = np.concatenate([b.column(2).flatten().to_numpy(zero_copy_only=False) for b in some]).astype(np.int64)
        row = [number, table["conv_id"].to_numpy().astype(np.int64).tobytes(), lengths.astype(np.int64).tobytes(), b"".join(table["path"].to_pylist()), sizes.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["block", "ids", "lengths", "paths", "sizes"])

    for batch in batches:
        if batch.num_rows:
            some.append(batch)
        if sum(b.num_rows for b in some) >= BLOCK_CONVERSATIONS or sum(len(b.column(2).flatten()) for b in some) >= BLOCK_TURNS:
            yield packed()
            number, some = number + 1, []
    if some:
        yield packed()


class Forest:
    """The compressed trie of one block: a node where conversations end or
    part, with the unary nodes above it up to its parent.

    Per node: ``depth``, its conversations ``first`` up to ``first + n``, the
    ``ends`` first of which end there, the ``least`` id, ``children``, ``leaves``
    below it or itself, and what all nodes further ``below`` save."""

    def __init__(self, row: dict):
        self.ids, self.lengths, sizes = (np.frombuffer(row[k], np.int64) for k in ("ids", "lengths", "sizes"))
        self.keys = np.frombuffer(row["paths"], np.dtype((np.void, KEY_BYTES)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.append(0, np.cumsum(sizes))
        self._join(self._shared())

    def path(self, k: int) -> bytes:
        return self.keys[self.starts[k] : self.starts[k] + self.lengths[k]].tobytes()

    def _shared(self) -> np.ndarray:
        """How many turns each conversation but the first shares with the one before."""
        shared = np.minimum(self.lengths[1:], self.lengths[:-1])
        owner = np.repeat(np.arange(len(shared)), shared)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(shared) - shared, shared)
        words = self.keys.view(np.uint64).reshape(-1, 2)
        differ = (words[self.starts[owner] + turn] != words[self.starts[owner + 1] + turn]).any(axis=1)
        np.minimum.at(shared, owner[differ], turn[differ])
        return shared

    def saving(self, node: int | np.ndarray, above: int | np.ndarray) -> int | np.ndarray:
        """What ``node`` and its unary nodes below depth ``above`` save, with all below them."""
        start = self.starts[self.first[node]]
        return self.below[node] + (self.n[node] - 1) * (self.bytes[start + self.depth[node]] - self.bytes[start + above])

    def _join(self, shared: np.ndarray) -> None:
        size = len(self.ids)
        group = list(range(size))  # union-find: the first conversation of a group stands for it
        top = list(range(size))  # the highest node of a group
        depth, first, n, ends, least = self.lengths.tolist(), list(range(size)), [1] * size, [1] * size, self.ids.tolist()
        children, leaves, below, parent = [0] * size, [1] * size, [0] * size, [-1] * size
        sums, starts = self.bytes.tolist(), self.starts.tolist()

        def find(k: int) -> int:
            while group[k] != k:
                group[k] = group[group[k]]
                k = group[k]
            return k

        def adopt(node: int, child: int) -> None:
            start = starts[first[child]]
            parent[child] = node
            leaves[node] = leaves[child] + (leaves[node] if children[node] else 0)
            children[node] += 1
            below[node] += below[child] + (n[child] - 1) * (sums[start + depth[child]] - sums[start + depth[node]])

        def node_at(level: int, child: int) -> int:
            for values, value in ((depth, level), (first, first[child]), (n, n[child]), (ends, 0), (least, least[child]), (children, 0), (leaves, 0), (below, 0), (parent, -1)):
                values.append(value)
            adopt(len(depth) - 1, child)
            return len(depth) - 1

        for edge in np.argsort(-shared, kind="stable").tolist():
            level, left, right = int(shared[edge]), find(edge), edge + 1
            node, other = top[left], top[right]
            if depth[node] > level:
                node = top[left] = node_at(level, node)
            if depth[other] > level:
                adopt(node, other)
            else:  # a copy of the conversations that end here
                ends[node] += 1
            n[node] += n[other]
            least[node] = min(least[node], least[other])
            group[right] = left
        if depth[top[0]] > 0:
            top[0] = node_at(0, top[0])
        self.depth, self.first, self.n, self.ends, self.least, self.children, self.leaves, self.below, self.parent = (np.array(x, np.int64) for x in (depth, first, n, ends, least, children, leaves, below, parent))
        # Copies were counted in another node and have none of their own.
        self.real = (self.parent >= 0) | (np.arange(len(depth)) == top[0])
        self.on_first = self.real & (self.first == 0)
        self.on_last = self.real & ~self.on_first & (self.first + self.n == size)
        self.above = np.where(self.parent >= 0, self.depth[self.parent], -1)

    def open_nodes(self) -> list[np.ndarray]:
        """Nodes on the path of the first conversation, then further ones on that of the last, from the root down."""
        return [k[np.argsort(self.depth[k])] for k in (np.flatnonzero(self.on_first), np.flatnonzero(self.on_last))]

    def ended(self, node: int) -> bytes:
        return ",".join(map(str, self.ids[self.first[node] : self.first[node] + self.ends[node]].tolist())).encode()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its first and last conversation, and what it knows of the nodes on
    their paths, without what is below other such nodes."""
    for batch in batches:
        for row in batch.to_pylist():
            forest = Forest(row)
            complete = np.flatnonzero(forest.real & ~forest.on_first & ~forest.on_last)
            known = np.zeros((3, len(forest.depth)), np.int64)
            for total, values in zip(known, (1, forest.leaves[complete], forest.saving(complete, forest.above[complete])), strict=True):
                np.add.at(total, forest.parent[complete], values)
            sides = []
            for nodes in forest.open_nodes():
                found = []
                for k in nodes.tolist():
                    start = forest.starts[forest.first[k]]
                    for depth in range(forest.above[k] + 1, forest.depth[k] + 1):
                        own = depth == forest.depth[k]
                        children, leaves, saved = known[:, k].tolist() if own else (0, 0, 0)
                        size = int(forest.bytes[start + depth] - forest.bytes[start + depth - 1]) if depth else 0
                        found.append({"size": size, "least": int(forest.least[k]), "n": int(forest.n[k]), "children": children, "leaves": leaves, "saved": saved, "ends": forest.ended(k) if own else b""})
                sides.append(found)
            out = {"block": row["block"], "first": forest.path(0), "last": forest.path(len(forest.ids) - 1), "on_first": sides[0], "on_last": sides[1]}
            yield pa.RecordBatch.from_pylist([out], _PATHS_SCHEMA)


_NODE_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("size", "least", "n", "children", "leaves", "saved")] + [("ends", pa.binary())]))
_PATHS_SCHEMA = pa.schema([("block", pa.int64()), ("first", pa.binary()), ("last", pa.binary()), ("on_first", _NODE_TYPE), ("on_last", _NODE_TYPE)])


@dataclass
class _Node:
    """A node that later blocks may still add to."""

    depth: int
    size: int
    least: int
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    any_ends: bool = False
    digest: object = field(default_factory=hashlib.sha256)
    places: list[tuple[int, int]] = field(default_factory=list)
    rows: list[tuple] = field(default_factory=list)

    def add(self, known: dict, block: int, place: int) -> None:
        self.least = min(self.least, known["least"])
        self.n, self.children = self.n + known["n"], self.children + known["children"]
        self.leaves, self.saved = self.leaves + known["leaves"], self.saved + known["saved"]
        if known["ends"]:
            self.digest.update(b"," * self.any_ends + known["ends"])
            self.any_ends = True
        self.places.append((block, place))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the paths of all blocks, which come in order. Returns the nodes on
    them and, for each block and node on its paths, the node's ``conv_id``."""
    open_: list[_Node] = []
    path, out = b"", []

    def close(depth: int) -> None:
        """Complete the nodes below ``depth``."""
        while len(open_) > depth + 1:
            node = open_.pop()
            leaves, saved = node.leaves if node.children else 1, node.saved + (node.n - 1) * node.size
            out.extend((*row[:2], node.least, *row[3:], None, None) for row in node.rows)
            out.extend((node.least, *[None] * 7, *place) for place in node.places)
            row = (node.least, node.depth, None, node.n, node.children, leaves, saved, node.digest.hexdigest())
            if open_:
                above = open_[-1]
                above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
                above.rows.append(row)
            else:
                out.append((*row, None, None))

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 7 else pa.int64()) for k, c in enumerate(zip(*out, strict=True))], [*_NAMES, "block", "place"])
        out.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            close(_common(path, row["first"]))
            for place, known in enumerate(row["on_first"]):
                if place == len(open_):
                    open_.append(_Node(place, known["size"], known["least"]))
                open_[place].add(known, row["block"], place)
            close(_common(row["first"], row["last"]))
            for place, known in enumerate(row["on_last"], len(row["on_first"])):
                open_.append(_Node(len(open_), known["size"], known["least"]))
                open_[-1].add(known, row["block"], place)
            path = row["last"]
            if len(out) >= OUTPUT_ROWS:
                yield flushed()
    close(-1)
    if out:
        yield flushed()


def _common(one: bytes, other: bytes) -> int:
    """Turns that two paths share."""
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, 2)[: min(len(one), len(other)) // KEY_BYTES] for x in (one, other))
    differ = (a != b).any(axis=1)
    return int(differ.argmax()) if differ.any() else len(a)


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that lie in one block alone. ``answers`` has the ids of those on its paths."""
    for batch in batches:
        for row in batch.to_pylist():
            forest = Forest(row)
            ids, answers = forest.least.copy(), np.array([a["conv_id"] for a in row["answers"]], np.int64)
            start = 0
            for nodes in forest.open_nodes():
                lengths = forest.depth[nodes] - forest.above[nodes]
                ids[nodes] = answers[start + np.cumsum(lengths) - 1]
                start += int(lengths.sum())
            nodes = np.flatnonzero(forest.real & ~forest.on_first & ~forest.on_last)
            counts = forest.depth[nodes] - forest.above[nodes]
            cuts = np.searchsorted(np.cumsum(counts), np.arange(OUTPUT_ROWS, counts.sum(), OUTPUT_ROWS))
            for some in np.split(nodes, cuts):
                counts = forest.depth[some] - forest.above[some]
                node = np.repeat(some, counts)
                depth = forest.above[node] + 1 + np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
                own = depth == forest.depth[node]
                ends = np.full(len(node), _NO_ENDS, object)
                ended = np.flatnonzero(own & (forest.ends[node] > 0))
                ends[ended] = [hashlib.sha256(forest.ended(k)).hexdigest() for k in node[ended].tolist()]
                parent = np.where(depth == forest.above[node] + 1, ids[forest.parent[node]], ids[node])
                columns = [ids[node], depth, parent, forest.n[node], np.where(own, forest.children[node], 1), forest.leaves[node], forest.saving(node, depth - 1)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(ends, pa.string())], _NAMES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    name in ``conv_id`` further ones that have no turns. Per beginning: ``conv_id``, the smallest
    of the conversations that start so; ``depth`` in turns; ``parent_conv_id``, that of
    the beginning one turn shorter; ``n_convs``; ``n_children``, beginnings one turn longer;
    ``n_leaves``, the longest ones among its extensions; ``saved_tokens``, the bytes of text that a cache of
    beginnings spares in it and its extensions; and ``ends_sha256`` of the ids of conversations that end there.

    Turns follow their number, null first; those with one number follow in an order that
    only their content decides, and repeated rows are repeated turns. A null role or text is empty. Turns
    without ``conv_id`` are left out. Empty tables give no rows. Turns are compared
    by 128-bit hashes; a task holds 40 bytes for each turn of a conversation.
    """
    packed = _sorted_conversations(turns, conversations).mapInArrow(_pack, "block bigint, ids binary, lengths binary, paths binary, sizes binary")
    blocks = materialize(packed, "conversation-blocks")
    paths = blocks.mapInArrow(_paths, f"block bigint, first binary, last binary, on_first {_OPEN}, on_last {_OPEN}")
    merged = materialize(paths.repartition(1).sortWithinPartitions("block").mapInArrow(_merge, f"{NODE}, block bigint, place bigint"), "conversation-paths")
    answers = merged.where("block IS NOT NULL").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "conv_id"))).alias("answers"))
    return merged.where("block IS NULL").select(*_NAMES).unionByName(blocks.join(answers, "block").mapInArrow(_complete, NODE))
