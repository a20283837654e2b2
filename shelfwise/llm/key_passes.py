"""Passes that ask how often 64-bit keys occur in a whole corpus.

Tasks hold the corpus in chunks. In a pass, every chunk derives keys from its
rows and earlier answers, and learns for each key how often it occurs anywhere.
Only keys and answers travel, packed into arrays and each key once per chunk,
so a key that every row has is no more work for one task than any other. The
chunks are a table bucketed by chunk number and never shuffled again.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize, stage_folder
from shelfwise.llm import flat_text

#: Larger counts are told as this one.
MOST = 127
_U = np.uint64


class Answers:
    """What the passes so far found for the keys of one chunk."""

    def __init__(self, rows: list[dict] | None):
        self.passes: dict[int, list] = {}
        for row in sorted(rows or [], key=lambda r: (r["pass"], r["bucket"])):
            self.passes.setdefault(row["pass"], []).append(np.frombuffer(zlib.decompress(row["answer"]), np.uint8))

    def of(self, number: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the keys that the chunk sent in a pass, all of them: how often
        each occurs (a chunk counts as two at most, the sum as ``MOST`` at most), and whether this
        chunk is the first to have it."""
        if not len(keys):
            return np.zeros(0, np.uint8), np.zeros(0, bool)
        found = np.concatenate(self.passes[number])[np.unique(keys >> _U(1), return_inverse=True)[1]]
        return found >> 1, (found & 1).astype(bool)


def _answer(number: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["bucket"], r["chunk"], r["keys"]) for batch in batches for r in batch.to_pylist()), key=lambda r: r[:2])
        for _, own in groupby(rows, key=lambda r: r[0]):
            own = list(own)
            keys = np.concatenate([np.frombuffer(k, _U) for _, _, k in own])
            order = np.argsort(keys >> _U(1), kind="stable")
            value = keys[order] >> _U(1)
            new = np.append(True, value[1:] != value[:-1])
            starts = np.flatnonzero(new)
            size = np.diff(np.append(starts, len(keys)))
            count = np.minimum(size + np.add.reduceat((keys[order] & _U(1)).astype(np.int64), starts), MOST)
            answer = np.empty(len(keys), np.uint8)
            answer[order] = np.repeat(count << 1, size) | new
            ends = np.cumsum([len(k) // 8 for _, _, k in own])
            packed = [zlib.compress(answer[e - len(k) // 8 : e].tobytes(), 1) for e, (_, _, k) in zip(ends, own, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for _, c, _ in own], pa.int64()), pa.array([number] * len(own), pa.int32()), pa.array([b for b, _, _ in own], pa.int32()), pa.array(packed, pa.binary())],
                ["chunk", "pass", "bucket", "answer"],
            )

    return run


class KeyPasses:
    """Passes over ``chunks``, a frame with one row per distinct number in its
    column ``chunk``. With ``spread`` off, the frame must come from another
    ``KeyPasses`` row by row, and stays where it is. The chunks are a table of
    the session until the ``with`` block of the passes ends."""

    def __init__(self, chunks: DataFrame, spread: bool = True):
        self.spark = chunks.sparkSession
        self.parts = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), 1)
        self.bits = (self.parts - 1).bit_length() + 1
        folder = stage_folder(self.spark, "chunks")
        self.table = "chunks_" + folder.rpartition("-")[2]
        placed = chunks.repartition(self.parts, "chunk") if spread else chunks
        placed.write.bucketBy(self.parts, "chunk").option("path", folder).saveAsTable(self.table)
        self.found: list[DataFrame] = []

    def answered(self) -> DataFrame:
        """The chunks, with the answers so far in a column ``answers``."""
        chunks = self.spark.table(self.table)
        if not self.found:
            return chunks.withColumn("answers", F.lit(None).cast("array<struct<pass:int,bucket:int,answer:binary>>"))
        together = self.found[0]
        for more in self.found[1:]:
            together = together.unionByName(more)
        own = together.groupBy("chunk").agg(F.collect_list(F.struct("pass", "bucket", "answer")).alias("answers"))
        return chunks.join(own.hint("shuffle_hash"), "chunk", "left")

    def ask(self, keys_of: Callable[[dict, Answers], np.ndarray]) -> None:
        """One pass: ``keys_of`` gets a chunk's row and answers. The last bit of a key is ignored."""
        bits, number = self.bits, len(self.found) + 1

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    keys, counts = np.unique(keys_of(row, Answers(row["answers"])) >> _U(1), return_counts=True)
                    keys = keys << _U(1) | (counts > 1)
                    bounds = np.searchsorted(keys >> _U(64 - bits), np.arange((1 << bits) + 1, dtype=_U))
                    used = np.flatnonzero(np.diff(bounds))
                    packed = [keys[bounds[b] : bounds[b + 1]].tobytes() for b in used]
                    yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]] * len(used), pa.int64()), pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["chunk", "bucket", "keys"])

        sent = self.answered().mapInArrow(send, "chunk bigint, bucket int, keys binary")
        found = sent.repartition(self.parts, "bucket").mapInArrow(_answer(number), "chunk bigint, pass int, bucket int, answer binary")
        self.found.append(materialize(found, f"answers-{number}"))

    def __enter__(self) -> KeyPasses:
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def text_chunks(docs: DataFrame, size: int = 1 << 20) -> DataFrame:
    """``doc_id`` and ``text`` of about ``size`` bytes of whole texts per row:
    ``chunk``, ``doc_ids``, ``sizes`` in bytes, and the ``texts``, compressed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in flat_text.slices(batch.column(1), size):
                ids = batch.column(0).slice(part.first, part.last - part.first)
                row = [[number], [ids.to_pylist()], [np.diff(part.offsets)], [pa.compress(part.data.tobytes(), "zstd", asbytes=True)]]
                kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds, strict=True)], ["chunk", "doc_ids", "sizes", "texts"])
                number += 1

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "chunk bigint, doc_ids array<bigint>, sizes array<bigint>, texts binary")


def chunk_texts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts in a row of ``text_chunks``."""
    offsets = np.concatenate([[0], np.cumsum(np.array(row["sizes"], np.int64))])
    size = int(offsets[-1])
    return np.frombuffer(pa.decompress(row["texts"], size, "zstd", asbytes=True) if size else b"", np.uint8), offsets
