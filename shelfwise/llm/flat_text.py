"""Whole columns of text as flat byte arrays.

An Arrow text column already holds its texts end to end. The helpers here cut
it into slices of whole texts, find words and lines in a slice, and give every
byte range a 64-bit hash from one running sum, so that no text is handled word
by word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        have = np.full(max(count, SLICE_BYTES + 1), base, dtype=_U)
        have[0] = 1
        have = _powers[base] = np.multiply.accumulate(have)
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return values ^ (values >> _U(32))


class RangeHashes:
    """Hashes of ranges of a sequence: equal ranges hash alike, wherever they are."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=_U)
        np.cumsum(values * _powers_of(_BASE, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers_of(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def windows(self, length: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Hash of every full window of ``length`` values, by its start; or of
        those that start from ``first`` up to before ``last``."""
        count = max(len(self.sums) - length, 0)
        last = count if last is None else min(last, count)
        return mix((self.sums[first + length : last + length] - self.sums[first:last]) * _powers_of(_INVERSE, count)[first:last])


def byte_hashes(data: np.ndarray) -> RangeHashes:
    return RangeHashes(_BYTE_VALUES[data])


@dataclass
class Slice:
    """Some whole texts: rows ``first`` up to ``last`` of a batch. Text i takes
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``size`` bytes; a longer text has
    a slice of its own, and a null counts as an empty text."""
    texts = texts.fill_null("" if not pa.types.is_large_binary(texts.type) else b"")
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, where, content = texts.buffers()
    ends = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    everything = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last, everything[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


@dataclass
class Pieces:
    """Byte ranges in a slice, in order. Those of text i are
    ``starts[bounds[i]:bounds[i + 1]]``, with ``ends`` alike."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text of each piece, as its number in the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


def lower_case() -> np.ndarray:
    """Maps A-Z to a-z and leaves other bytes alone."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


def words(part: Slice, separators: np.ndarray) -> Pieces:
    """Longest runs of bytes outside ``separators`` that stay in one text."""
    inside = ~separators[part.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.offsets[:-1][np.diff(part.offsets) > 0]
    starts[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(starts)
    return Pieces(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, part.offsets))


def lines(part: Slice) -> Pieces:
    r"""The pieces between ``\n``; every text has at least one."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.concatenate([part.offsets[:-1], breaks + 1])
    ends = np.concatenate([part.offsets[1:], breaks])
    text = np.concatenate([np.arange(len(part.offsets) - 1), np.searchsorted(part.offsets, breaks, side="right") - 1])
    starts = starts[np.lexsort((starts, text))]
    ends = ends[np.lexsort((ends, text))]
    counts = np.bincount(text, minlength=len(part.offsets) - 1)
    return Pieces(starts, ends, np.concatenate([[0], np.cumsum(counts)]))


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text's range of ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1).astype(np.int64)
    steps -= np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(steps[:size]) > 0
