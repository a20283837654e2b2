"""Token ids as compressed binary files that decode in parallel.

A file holds the documents of one range of ids, in order. Its ids are coded by
a range asymmetric numeral system (rANS) with one static frequency table, kept
at the start of the file. They lie in blocks of whole documents. Each block
starts the coder afresh with many interleaved states, so blocks decode
independently and each one in wide steps. A block carries its documents' ids
and lengths and a checksum; its place is its checkpoint.

Layout, all little-endian: the magic bytes; length and zlib bytes of the
frequencies; then the blocks. A block: lengths of the next two parts, number of
ids, number of states, checksum of the ids; a zlib list of documents (known id
or not, id, length); states and words of the coder.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.context import materialize, run_folder
from shelfwise.llm import tokens
from shelfwise.llm.shared_files import new_file, read_range, spread

MAGIC = b"TOKRANS1"
END_ID = 2
#: Ids in a block and in a file, at least, unless the documents end before.
BLOCK_IDS, FILE_IDS = 1 << 20, 1 << 25
STATES, STEPS_LEAST = 4096, 256
SCALE = 20
_U = np.uint64
_WORD, _MASK = _U(32), _U((1 << SCALE) - 1)
#: States stay between 2**20 and 2**52, where division of floating-point numbers is exact.
_LOW = _U(1 << SCALE)
HEAD = struct.Struct("<IIIII")
PLACES = "array<struct<offset:bigint,length:bigint,before:bigint>>"
FILE_ROW = pa.schema([("file", pa.string()), ("part", pa.int64()), ("n_ids", pa.int64()), ("blocks", pa.list_(pa.struct([(k, pa.int64()) for k in ("offset", "length", "before")])))])


class Frequencies:
    """How often each id occurs, scaled to a power of two in total."""

    def __init__(self, counts: np.ndarray):
        total = 1 << SCALE
        scaled = np.where(counts > 0, np.maximum(counts * (total / max(counts.sum(), 1)), 1), 0).astype(np.int64)
        over = scaled.sum() - total
        if over > 0:  # rare ids were rounded up: the frequent ones pay, in proportion
            room = scaled - (scaled > 0)
            scaled -= room * over // room.sum()
            order = np.argsort(-scaled, kind="stable")[: scaled.sum() - total]
            scaled[order] -= 1
        else:
            scaled[np.argmax(scaled)] -= over
        self.scaled = scaled.astype(np.uint32)
        self._derive()

    def _derive(self) -> None:
        self.each = self.scaled.astype(_U)
        self.start = np.cumsum(self.each) - self.each

    def pack(self) -> bytes:
        return zlib.compress(self.scaled.astype("<u4").tobytes())

    @classmethod
    def unpack(cls, data: bytes) -> Frequencies:
        table = cls.__new__(cls)
        table.scaled = np.frombuffer(zlib.decompress(data), "<u4")
        table._derive()
        table.owner = np.repeat(np.arange(len(table.scaled), dtype=np.uint32), table.scaled)
        return table


def encode_ids(ids: np.ndarray, table: Frequencies) -> tuple[int, bytes]:
    """Number of states, and the states followed by the words they gave off."""
    states = int(min(STATES, max(len(ids) // STEPS_LEAST, 1)))
    x, words = np.full(states, _LOW), []
    for first in range((max(len(ids), 1) - 1) // states * states, -1, -states):
        step = ids[first : first + states]
        each, start, now = table.each[step], table.start[step], x[: len(step)]
        full = now >= each << _WORD
        words.append(now[full].astype("<u4"))
        now = np.where(full, now >> _WORD, now)
        above = (now / each).astype(_U)
        x[: len(step)] = (above << _U(SCALE)) + now - above * each + start
    return states, x.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_ids(data: bytes, count: int, states: int, table: Frequencies) -> np.ndarray:
    x, words = np.frombuffer(data, "<u8", states).astype(_U), np.frombuffer(data, "<u4", offset=8 * states)
    ids, at = np.empty(count, np.uint32), 0
    for first in range(0, count, states):
        now = x[: min(states, count - first)]
        slot = now & _MASK
        step = table.owner[slot]
        now = table.each[step] * (now >> _U(SCALE)) + slot - table.start[step]
        low = np.flatnonzero(now < _LOW)
        now[low] = now[low] << _WORD | words[at : at + len(low)]
        at += len(low)
        ids[first : first + len(step)] = step
        x[: len(step)] = now
    return ids


def pack_block(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray, table: Frequencies) -> bytes:
    known = np.array([d is not None for d in doc_ids], np.uint8)
    names = zlib.compress(known.tobytes() + np.array([d or 0 for d in doc_ids], "<i8").tobytes() + lengths.astype("<i8").tobytes(), 1)
    states, coded = encode_ids(ids, table)
    return HEAD.pack(len(names), len(coded), len(ids), states, zlib.crc32(ids.astype("<u4"))) + names + coded


def unpack_block(data: bytes, table: Frequencies) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Documents' ids and lengths, and all token ids; raises if they don't fit the checksum."""
    n_names, n_coded, count, states, checksum = HEAD.unpack_from(data)
    names = zlib.decompress(data[HEAD.size : HEAD.size + n_names])
    docs = len(names) // 17
    known, numbers, lengths = names[:docs], np.frombuffer(names, "<i8", docs, docs), np.frombuffer(names, "<i8", docs, 9 * docs)
    ids = decode_ids(data[HEAD.size + n_names : HEAD.size + n_names + n_coded], count, states, table)
    if zlib.crc32(ids.astype("<u4")) != checksum:
        raise ValueError("A block of token ids is damaged: its checksum differs")
    return [int(d) if k else None for k, d in zip(known, numbers, strict=True)], lengths, ids


def _write_file(uri: str, texts: list[tuple[int | None, np.ndarray]], size: int) -> list[dict]:
    """Write one file; the places of its blocks."""
    counts = np.zeros(size, np.int64)
    for k in range(0, len(texts), 500):
        counts += np.bincount(np.concatenate([ids for _, ids in texts[k : k + 500]]), minlength=size)
    table, places, block, held, before = Frequencies(counts), [], [], 0, 0
    packed = table.pack()
    with new_file(uri) as out:
        out.write(MAGIC + struct.pack("<I", len(packed)) + packed)
        offset = len(MAGIC) + 4 + len(packed)
        for k, text in enumerate(texts):
            block.append(text)
            held += len(text[1])
            if held >= BLOCK_IDS or k == len(texts) - 1:
                data = pack_block([d for d, _ in block], np.array([len(i) for _, i in block]), np.concatenate([i for _, i in block]), table)
                out.write(data)
                places.append({"offset": offset, "length": len(data), "before": before})
                offset, before, block, held = offset + len(data), before + held, [], 0
    return places


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, by_id: bool = True) -> DataFrame:
    """Write all documents' token ids below ``folder``, each followed by ``end_id``, in ascending order of
    ``doc_id`` (unknown ids first) or, with ``by_id`` off, as the rows of ``docs`` lie. Returns one row per file:
    ``file``, ``part`` (its order), ``n_ids``, and its ``blocks``.

    A null text is an empty one: only the end id. Repeated rows are written each.
    Other columns are ignored. ``folder`` must be on storage that all executors share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts, held, part = tokens.encoder(tokenizer), [], 0, TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            uri = f"{folder}/part-{part >> 32:06d}-{part & 0xFFFFFFFF:06d}.tok"
            row = {"file": uri, "part": part, "n_ids": held, "blocks": _write_file(uri, texts, max(encoder.size, end_id + 1))}
            return pa.RecordBatch.from_pylist([row], FILE_ROW)

        for batch in batches:
            names, row = batch.column(0).to_pylist(), 0
            for ids, counts in encoder.encode(batch.column(1)):
                for own in np.split(ids, np.cumsum(counts)[:-1]):
                    texts.append((names[row], np.append(own, own.dtype.type(end_id))))
                    held, row = held + len(own) + 1, row + 1
                    if held >= FILE_IDS:
                        yield flush()
                        texts, held, part = [], 0, part + 1
        if texts:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if by_id:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(run, f"file string, part bigint, n_ids bigint, blocks {PLACES}"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode the files that ``write_token_files`` returned, block by block and
    in parallel: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian, 32 bits each)."""
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", "n_ids").select("part", F.coalesce(before, F.lit(0)).alias("file_start"))  # two numbers per file
    blocks = files.join(starts, "part").select("file", "file_start", F.explode("blocks").alias("block"))
    blocks = blocks.select("file", F.col("block.offset"), F.col("block.length"), (F.col("file_start") + F.col("block.before")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, table = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != last:
                    last, head = row["file"], len(MAGIC) + 4
                    magic, size = struct.unpack("<8sI", read_range(last, 0, head))
                    if magic != MAGIC:
                        raise ValueError(f"{last} is no file of token ids")
                    table = Frequencies.unpack(read_range(last, head, size))
                docs, lengths, ids = unpack_block(read_range(last, row["offset"], row["length"]), table)
                ends = np.cumsum(lengths)
                data = ids.astype("<u4")
                own = [data[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    return spread(blocks, "file", "offset").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary")


def token_files(docs: DataFrame, tokenizer: str, end_id: int = END_ID, by_id: bool = True) -> DataFrame:
    """Write the documents' token files into a new folder of the session's
    checkpoint directory and read them back."""
    return read_token_files(write_token_files(docs, run_folder(docs.sparkSession, "token-files"), tokenizer, end_id, by_id))
