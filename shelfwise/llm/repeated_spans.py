"""Remove long passages that occur more than once, byte for byte.

Every place where ``length`` bytes fit starts a suffix, and equal suffixes, cut
at that depth, are repeated passages. They are found by grouping hashes of
pieces of the suffixes, here called digits. Nothing is ordered by its leading
bytes. Each pass drops groups of one at once, so that hardly any suffix is ever
compared to its full depth:

1. The first digit of a suffix is the piece of half the depth with the least
   hash among those inside its depth. Equal suffixes have it at the same place,
   and neighbouring suffixes mostly share it, so one key stands for a run of them.
   A run whose whole text occurs again is settled here.
2. The second digit is what the suffixes of a small cell of a run have in common.
3. The third is the whole depth: groups of two or more are repeated passages.

The texts stay where they are; only keys travel (see ``key_passes``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize, temporary_stages
from shelfwise.llm import flat_text
from shelfwise.llm.documents import unused_name
from shelfwise.llm.key_passes import Answers, KeyPasses, chunk_texts, text_chunks

LENGTH = 200
CELL = 17
BLOCK = 1 << 15
PLACE_BITS = 31  # a text has fewer than 2**31 bytes
SPANS = "array<struct<start:bigint,length:bigint>>"

_U = np.uint64


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every full window, in two running minima."""
    count = len(values) - width + 1
    rows = np.full((-(-len(values) // width), width), ~_U(0))
    rows.ravel()[: len(values)] = values
    after = np.minimum.accumulate(rows, axis=1).ravel()
    before = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:count], after[width - 1 : width - 1 + count])


@dataclass
class Runs:
    """Neighbouring suffixes with one first digit: they start from ``first`` to
    ``last``, and the digit is at ``digit``."""

    hashes: flat_text.RangeHashes
    length: int
    first: np.ndarray
    last: np.ndarray
    digit: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
        hashes, piece = flat_text.byte_hashes(data), length // 2
        none = np.zeros(0, np.int64)
        if len(data) < length:
            return cls(hashes, length, none, none, none)
        low, width = _U((1 << PLACE_BITS) - 1), length - piece + 1
        owner = np.empty(len(data) - length + 1, np.int64)
        for start in range(0, len(owner), BLOCK):  # blocks that fit the processor's cache
            end = min(start + BLOCK, len(owner))
            pieces = hashes.windows(piece, start, end + width - 1)
            places = np.arange(start, start + len(pieces), dtype=_U)
            owner[start:end] = least_in_windows(pieces & ~low | places, width) & low
        fits = np.zeros(len(owner) + 1, bool)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            fits[start : max(end - length + 1, start)] = True
        # The last suffix of a text and the first of the next one have no digit in common.
        edge = np.ones(len(owner) + 1, bool)
        np.not_equal(owner[1:], owner[:-1], out=edge[1:-1])
        first = np.flatnonzero(fits[:-1] & (edge[:-1] | np.append(True, ~fits[:-2])))
        last = np.flatnonzero(fits[:-1] & (edge[1:] | ~fits[1:]))
        return cls(hashes, length, first, last, owner[first])

    def digits(self) -> tuple[np.ndarray, np.ndarray]:
        """First pass: keys of the digits, and of the runs' whole texts."""
        whole = self.hashes.of(self.first, self.last + self.length)
        shape = ((self.digit - self.first) << 32 | (self.last - self.first)).astype(_U)
        return self.hashes.of(self.digit, self.digit + self.length // 2), flat_text.mix(whole ^ flat_text.mix(shape + _U(1)))

    def cells(self, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Second pass: run, cell number and key of the cells of the ``open_`` runs."""
        run = np.flatnonzero(open_)
        low, high = (self.digit - self.last)[run] // CELL, (self.digit - self.first)[run] // CELL
        cell = np.repeat(low - np.cumsum(high - low + 1) + high - low + 1, high - low + 1) + np.arange((high - low + 1).sum())
        run = np.repeat(run, high - low + 1)
        start = self.digit[run] - cell * CELL
        return run, cell, flat_text.mix(self.hashes.of(start, start + self.length - CELL + 1) + cell.astype(_U) + _U(2))

    def suffixes(self, run: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Third pass: place and key of every suffix in the cells."""
        low = np.maximum(self.digit[run] - cell * CELL - CELL + 1, self.first[run])
        count = np.minimum(self.digit[run] - cell * CELL, self.last[run]) - low + 1
        start = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return start, flat_text.mix(self.hashes.of(start, start + self.length) + _U(3))


def keys_of_pass(number: int, runs: Runs, answers: Answers) -> tuple[np.ndarray, np.ndarray]:
    """Keys to send in a pass; after the last, nothing and the places of all
    repeated suffixes."""
    none = np.zeros(0, np.int64)
    digit, whole = runs.digits()
    if number == 1:
        return np.concatenate([digit, whole]), none
    count, first = answers.of(1, np.concatenate([digit, whole]))
    shared, settled = count[: len(digit)] > 1, count[len(digit) :] > 1
    # Of runs with equal text, those of the first chunk speak for all.
    run, cell, keys = runs.cells(shared & (~settled | first[len(digit) :]))
    if number == 2:
        return keys, none
    again = answers.of(2, keys)[0] > 1
    start, keys = runs.suffixes(run[again], cell[again])
    if number == 3:
        return keys, none
    count = (runs.last - runs.first + 1)[settled]
    full = np.repeat(runs.first[settled] - np.cumsum(count) + count, count) + np.arange(count.sum())
    return keys[:0], np.concatenate([full, start[answers.of(3, keys)[0] > 1]])


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``spans`` (its longest runs of bytes
    covered by a passage of ``length`` bytes that also starts elsewhere, in any
    document or the same), and ``kept_sha256`` of the bytes outside them.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8; other columns are
    ignored. A null text is an empty one; passages never cross documents. Repeated
    rows repeat each other, so both lose all such passages.
    """
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            data, offsets = chunk_texts(row)
            gone = flat_text.covered(keys_of_pass(4, Runs.of(data, offsets, length), Answers(row["answers"]))[1], length, len(data))
            # A span ends with its text, even where the next text's begins.
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            starts = np.flatnonzero(gone & (np.append(True, ~gone[:-1])[: len(gone)] | edge[:-1]))
            ends = np.flatnonzero(gone & (np.append(~gone[1:], True)[: len(gone)] | edge[1:])) + 1
            owner = np.searchsorted(offsets, starts, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array(starts - offsets[owner]), pa.array(ends - starts)], ["start", "length"])
            kept = [hashlib.sha256(data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            bounds = pa.array(np.searchsorted(starts, offsets) if len(starts) else np.zeros(len(offsets)), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(bounds, spans), pa.array(kept)], ["doc_id", "n_bytes", "spans", "kept_sha256"])

    with temporary_stages(docs.sparkSession), KeyPasses(text_chunks(docs)) as passes:
        for number in (1, 2, 3):
            passes.ask(lambda row, answers, number=number: keys_of_pass(number, Runs.of(*chunk_texts(row), length), answers)[0])
        spans = passes.answered().mapInArrow(finish, f"doc_id bigint, n_bytes bigint, spans {SPANS}, kept_sha256 string")
        return materialize(spans, "repeated-spans", outlives=True)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the given spans cut from their texts. Bytes that no longer
    make a character, because a span ended within it, become a replacement mark."""

    names = docs.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            texts = []
            for text, own in zip(columns[place].to_pylist(), spans.to_pylist(), strict=True):
                if own:
                    data, kept, at = text.encode(), [], 0
                    for span in own:
                        kept.append(data[at : span["start"]])
                        at = span["start"] + span["length"]
                    text = b"".join([*kept, data[at:]]).decode(errors="replace")
                texts.append(text)
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    added = unused_name(docs, "spans")
    own = spans.where(F.size("spans") > 0).select("doc_id", F.col("spans").alias(added)).dropDuplicates(["doc_id"])
    return docs.join(own, "doc_id", "left").select(*names, added).mapInArrow(run, docs.schema)
