"""Exact search for the vectors with the largest inner products.

Blocks hold vectors by dimension: all first components, all second ones, and so
on. A search adds up products a few dimensions at a time. What the remaining
dimensions can still add is at most the product of the lengths that both vectors
have left there, so candidates that cannot reach a query's best matches so far
are dropped, and the others move together.

Queries and candidates are dealt into groups of blocks, and a task compares one
group of queries with one of candidates, block after block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.llm.vectors import whole_numbers

#: Vectors in a block, and the most that a task compares with each other.
BLOCK_ROWS = 4096
GROUP_QUERIES = 32_768
GROUP_CANDIDATES = 524_288
#: Queries that are compared with a block at once, and dimensions between two prunings.
QUERIES_AT_ONCE = 64
STEP = 8
#: Below this share of pairs, survivors are followed pair by pair.
FEW = 0.05

_BLOCK = "block bigint, width int, kind string, ids binary, asked binary, numbers binary"
_NONE = np.iinfo(np.int64).min


def _pack(scale: int):
    """Blocks from rows of id, vector and whether the row is a query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, asked = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)
            for rows, numbers in whole_numbers(batch.column(1), scale):
                for start in range(0, len(rows), BLOCK_ROWS):
                    own, part = rows[start : start + BLOCK_ROWS], numbers[start : start + BLOCK_ROWS].T
                    most = np.abs(part).max(initial=0)
                    kind = next((k for k in ("int8", "int16", "int32") if most <= np.iinfo(k).max), "float64")
                    row = [number, len(part), kind, ids[own].astype("<i8").tobytes(), asked[own].astype(bool).tobytes(), part.astype(kind).tobytes()]
                    yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, row, strict=True))], _SCHEMA)
                    number += 1

    return run


_SCHEMA = pa.schema([("block", pa.int64()), ("width", pa.int32()), ("kind", pa.string()), ("ids", pa.binary()), ("asked", pa.binary()), ("numbers", pa.binary())])


def _queries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with only their queries; ``asked`` has the places that these had."""
    for batch in batches:
        for row in batch.to_pylist():
            places = np.flatnonzero(np.frombuffer(row["asked"], bool))
            if len(places):
                numbers = np.frombuffer(row["numbers"], row["kind"]).reshape(row["width"], len(row["asked"]))[:, places]
                row |= {"ids": np.frombuffer(row["ids"], "<i8")[places].tobytes(), "asked": places.astype("<i8").tobytes(), "numbers": numbers.tobytes()}
                yield pa.RecordBatch.from_pylist([row], _SCHEMA)


class Vectors:
    """Vectors of one or more blocks: ``numbers`` by dimension, ``ids``, and ``rows``, a number that no other vector has."""

    def __init__(self, blocks: list[dict]):
        width = max(b["width"] for b in blocks)
        self.ids = np.concatenate([np.frombuffer(b["ids"], "<i8") for b in blocks])
        self.numbers = np.zeros((width, len(self.ids)))
        start, rows = 0, []
        for b in blocks:
            size = len(b["ids"]) // 8
            self.numbers[: b["width"], start : start + size] = np.frombuffer(b["numbers"], b["kind"]).reshape(b["width"], size)
            places = np.frombuffer(b["asked"], "<i8") if len(b["asked"]) == 8 * size else np.arange(size)
            rows.append((b["block"] << 13) + places)
            start += size
        self.rows = np.concatenate(rows)
        self.longest = float(np.sqrt((self.numbers**2).sum(0).max(initial=0)))


def _remaining(numbers: np.ndarray, kind: type) -> np.ndarray:
    """Row k: the length that each vector has left from dimension k on."""
    return np.sqrt(np.cumsum((numbers**2)[::-1], axis=0)[::-1]).astype(kind)


def reaching(queries: np.ndarray, block: np.ndarray, least: np.ndarray, k: int, worst: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of query and vector among which are each query's ``k`` best of the
    block, those below ``least`` left out: places of both, and the inner product.
    Both inputs lie by dimension; ``worst`` bounds every inner product."""
    if worst >= 2**53:  # beyond exact floating-point sums
        exact = np.vectorize(int, otypes=[object])
        total = exact(queries.T) @ exact(block) if len(block) else np.zeros((queries.shape[1], block.shape[1]), object)
        total = np.clip(total, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)
        return _best(total, least, k)
    kind = np.float32 if worst < 2**24 else np.float64
    slack = kind(worst * np.finfo(kind).eps * 8)
    left, block_left = _remaining(queries, kind), _remaining(block, kind)
    queries, block, bar = np.ascontiguousarray(queries.T, kind), block.astype(kind), np.maximum(least, -(2.0**60)).astype(kind) - slack
    places = np.arange(block.shape[1])
    total = np.zeros((len(queries), len(places)), kind)
    for start in range(0, len(block), STEP):
        total += queries[:, start : start + STEP] @ block[start : start + STEP]
        end = start + STEP
        if end >= len(block) or (bar < -worst).all():
            continue
        hope = np.multiply.outer(left[end], block_left[end])
        hope += total
        keep = hope >= bar[:, None]
        if np.count_nonzero(keep) < FEW * keep.size:
            rows, columns = np.nonzero(keep)
            found = total[rows, columns]
            for at in range(end, len(block), STEP):
                found += np.einsum("ij,ji->i", queries[rows, at : at + STEP], block[at : at + STEP, columns])
                if at + STEP < len(block):
                    near = found + left[at + STEP][rows] * block_left[at + STEP][columns] >= bar[rows]
                    rows, columns, found = rows[near], columns[near], found[near]
            near = found >= least[rows]
            return rows[near], places[columns[near]], found[near].astype(np.int64)
        some = keep.any(axis=0)
        if np.count_nonzero(some) < 0.8 * len(some):
            places, total, block, block_left = places[some], total[:, some], block[:, some], block_left[:, some]
    rows, columns, found = _best(total, least, k)
    return rows, places[columns], found


def _best(total: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of each row that are among its ``k`` largest, ties included, and at least ``least``."""
    bar = least
    if total.shape[1] > k:
        bar = np.maximum(least, np.partition(total, total.shape[1] - k, axis=1)[:, total.shape[1] - k].astype(np.int64))
    rows, columns = np.nonzero(total >= bar[:, None])
    return rows, columns, total[rows, columns].astype(np.int64)


class Best:
    """The ``k`` best matches of each query so far: by score, then id."""

    def __init__(self, size: int, k: int):
        self.k = k
        self.least = np.full(size, _NONE)
        self.query, self.score, self.id, self.row = (np.zeros(0, np.int64) for _ in range(4))

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        if not len(query):
            return
        query, score, ids, rows = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids), (self.row, rows)))
        order = np.lexsort((rows, ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        order = order[rank < self.k]
        self.query, self.score, self.id, self.row = query[rank < self.k], score[order], ids[order], rows[order]


def _search(k: int):
    """Compare the queries of each cell with its candidates, which follow them."""

    def gathered(rows: Iterator[dict]) -> Iterator[Vectors]:
        some, size = [], 0
        for row in rows:
            some.append(row)
            size += len(row["ids"]) // 8
            if size >= BLOCK_ROWS:
                yield Vectors(some)
                some, size = [], 0
        if some:
            yield Vectors(some)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, cell in groupby(rows, key=lambda r: r["cell"]):
            parts = groupby(cell, key=lambda r: r["candidates"])
            first, blocks = next(parts)
            if first:
                continue  # a cell without queries
            queries = Vectors(list(blocks))
            groups = [slice(s, s + QUERIES_AT_ONCE) for s in range(0, len(queries.ids), QUERIES_AT_ONCE)]
            best = [Best(len(queries.ids[g]), k + 1) for g in groups]  # one more, as a query finds itself
            for block in gathered(row for _, own in parts for row in own):
                shared = min(len(queries.numbers), len(block.numbers))
                for g, found in zip(groups, best, strict=True):
                    query, place, score = reaching(queries.numbers[:shared, g], block.numbers[:shared], found.least, k + 1, queries.longest * block.longest)
                    found.add(query, score, block.ids[place], block.rows[place])
            for g, found in zip(groups, best, strict=True):
                own = queries.rows[g][found.query]
                other = own != found.row
                columns = [own, queries.ids[g][found.query], found.id, found.row, found.score]
                yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in columns], ["query_row", "query_id", "vec_id", "row", "score"])

    return run


def top_matches(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """For each row of ``vectors`` that meets the condition ``queries``: the
    ``k`` other rows with the largest inner products, all if there are fewer.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and a list of numbers, ``embedding``. Components
    x count as ``floor(scale * x)``; the score is a whole number, held at the
    ends of 64 bits. Ties go to the smaller ``vec_id``. Rows without an id, and
    vectors that are null or have a null, infinite or NaN component, take no
    part. Of vectors of different lengths, the shorter one counts as ending in
    zeros. Rows that repeat an id are vectors of their own. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asked"))
    blocks = materialize(rows.where("id IS NOT NULL").mapInArrow(_pack(scale), _BLOCK), "vector-blocks")
    asked = materialize(blocks.mapInArrow(_queries_of, _BLOCK), "vector-queries")

    size = F.coalesce(F.sum(F.length("ids") / 8), F.lit(0)).cast("bigint")
    n, n_blocks = blocks.select(size, F.count("*")).first()
    n_asked = asked.select(size).first()[0]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = -(-n_asked // GROUP_QUERIES) or 1
    lines = max(-(-n // GROUP_CANDIDATES), min(n_blocks, -(-n // BLOCK_ROWS) * 4, -(-tasks // columns)), 1)

    # A cell pairs a line of candidate groups with a column of query groups. Blocks
    # of a partition are numbered one by one, so groups get equal shares.
    def cells_of(start: Column, end: Column, step: int) -> Column:
        return F.explode(F.sequence(start, end, F.lit(step).cast("bigint")))

    group = F.shiftright("block", 32) + F.col("block").bitwiseAND(F.lit(0xFFFFFFFF))
    column, line = F.pmod(group, F.lit(columns)), F.pmod(group, F.lit(lines)) * columns
    parts = [
        asked.withColumn("candidates", F.lit(False)).withColumn("cell", cells_of(column, F.lit(lines * columns - 1).cast("bigint"), columns)),
        blocks.withColumn("candidates", F.lit(True)).withColumn("cell", cells_of(line, line + columns - 1, 1)),
    ]
    cells = parts[0].unionByName(parts[1]).repartition(min(lines * columns, 100_000), "cell").sortWithinPartitions("cell", "candidates", "block")
    found = cells.mapInArrow(_search(k), "query_row bigint, query_id bigint, vec_id bigint, row bigint, score bigint")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
