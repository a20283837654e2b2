"""Benchmark decontamination with suffix arrays of the training text.

Each task sorts the word suffixes of its documents and looks up every suffix
of the benchmark by binary search. Neighbouring hits join into the longest
verbatim matches, which say where a document repeats which benchmark item.

A match is ``window`` words in a row; an item with fewer words must occur
whole. Words are compared in lower case (A-Z), without punctuation. The
benchmark is taken in blocks of at most ``block_bytes`` of text, so that what a
task holds of it is bounded however long the benchmark is; documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.context import materialize
from shelfwise.llm import flat_text

WINDOW = 10
BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item_id:bigint,item_word:int,doc_word:int,n_words:int>>"

#: Everything in ASCII but digits and letters.
SEPARATORS = flat_text.byte_set(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LOWER = flat_text.lower_case()


def word_hashes(part: flat_text.Slice) -> tuple[flat_text.Pieces, np.ndarray]:
    found = flat_text.words(part, SEPARATORS)
    return found, flat_text.byte_hashes(LOWER[part.data]).of(found.starts, found.ends)


@dataclass
class Suffixes:
    """The benchmark's suffixes as search keys. A key packs ``per_key`` word
    numbers into 64 bits; ``low`` and ``high`` enclose all that a suffix, cut to
    its window, may be followed by."""

    vocabulary: np.ndarray
    per_key: int
    bits: int
    low: list[np.ndarray]
    high: list[np.ndarray]
    length: np.ndarray
    item: np.ndarray
    word: np.ndarray


def pack(numbers: np.ndarray, depth: int, per_key: int, bits: int, at: np.ndarray) -> list[np.ndarray]:
    """Keys of the suffixes starting ``at``, ``depth`` words deep."""
    padded = np.concatenate([numbers, np.zeros(depth, np.uint64)])
    keys = []
    for first in range(0, depth, per_key):
        key = np.zeros(len(at), np.uint64)
        for step in range(first, first + per_key):
            key = (key << np.uint64(bits)) | (padded[at + step] if step < depth else np.uint64(0))
        keys.append(key)
    return keys


def benchmark_suffixes(items: pa.Table, window: int) -> Suffixes:
    """Search keys of one block of benchmark items."""
    hashes, lengths, ids = [], [], items.column("item_id").to_numpy()
    texts = items.column("text").combine_chunks()
    for part in flat_text.slices(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts):
        found, values = word_hashes(part)
        hashes.append(values)
        lengths.append(np.diff(found.bounds))
    values = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    counts = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
    vocabulary, numbers = np.unique(values, return_inverse=True)
    numbers = numbers.astype(np.uint64) + np.uint64(1)
    bits = max(int(len(vocabulary) + 1).bit_length(), 1)
    word = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - word
    start = np.flatnonzero((left >= window) | (word == 0))
    length = np.minimum(left[start], window)
    per_key = 64 // bits
    low = pack(numbers, window, per_key, bits, start)
    high = []
    for k, key in enumerate(low):
        known = np.clip(length - k * per_key, 0, per_key)
        free = ((per_key - known) * bits).astype(np.uint64)
        rest = np.where(known == 0, np.uint64(2**64 - 1), (np.uint64(1) << np.minimum(free, np.uint64(63))) - np.uint64(1))
        low[k] = key & ~rest
        high.append(key | rest)
    item = np.repeat(ids, counts)[start] if len(values) else np.zeros(0, np.int64)
    return Suffixes(vocabulary, per_key, bits, low, high, length, item, word[start])


def bound(array: list[np.ndarray], wanted: list[np.ndarray], after: bool) -> np.ndarray:
    """Binary search of many keys at once: the first place in the sorted
    ``array`` that is not below each wanted key, or that is above it."""
    low = np.zeros(len(wanted[0]), np.int64)
    high = np.full(len(wanted[0]), len(array[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        below, same = np.zeros(len(low), bool), np.ones(len(low), bool)
        for have, want in zip(array, wanted, strict=True):
            here = have[middle]
            below |= same & (here < want)
            same &= here == want
        right = open_ & (below | (same & after))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def search(part: flat_text.Slice, tests: Suffixes, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Words per text, and the matches in a slice as columns: text, item, first
    word in the item, first word in the text, words."""
    found, hashes = word_hashes(part)
    n_words = np.diff(found.bounds)
    nothing = [np.zeros(0, np.int64)] * 5
    if not len(hashes) or not len(tests.length):
        return n_words, nothing
    place = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    known = tests.vocabulary[place] == hashes
    owner = found.owners()
    # Texts are set apart by a word that no item has.
    numbers = np.zeros(len(hashes) + len(n_words), np.uint64)
    spot = np.arange(len(hashes)) + owner
    numbers[spot] = np.where(known, place + 1, 0)
    # A suffix that soon meets an unknown word can match no item; the array leaves it out.
    stops = np.append(np.flatnonzero(numbers == 0), len(numbers))
    run = stops[np.searchsorted(stops, spot)] - spot
    suffixes = spot[run >= tests.length.min()]
    if not len(suffixes):
        return n_words, nothing
    keys = pack(numbers, window, tests.per_key, tests.bits, suffixes)
    order = np.lexsort(keys[::-1])
    array = [key[order] for key in keys]
    first, last = bound(array, tests.low, False), bound(array, tests.high, True)
    counts = np.maximum(last - first, 0)
    if not counts.sum():
        return n_words, nothing
    test = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(test)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = suffixes[order[first[test] + within]]
    text = np.searchsorted(found.bounds[1:] + np.arange(len(n_words)), at)
    doc_word = at - text - found.bounds[text]
    return n_words, longest(text, tests.item[test], tests.word[test], doc_word, tests.length[test])


def longest(text, item, item_word, doc_word, length) -> list[np.ndarray]:
    """Join windows that continue each other into longest matches."""
    order = np.lexsort((doc_word, doc_word - item_word, item, text))
    text, item, item_word, doc_word, length = (x[order] for x in (text, item, item_word, doc_word, length))
    new = np.ones(len(text), bool)
    new[1:] = (np.diff(text) != 0) | (item[1:] != item[:-1]) | (np.diff(doc_word) != 1) | (np.diff(item_word) != 1)
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(text)) - 1
    return [text[start], item[start], item_word[start], doc_word[start], doc_word[end] + length[end] - doc_word[start]]


def _matcher(tests: Suffixes, window: int):
    """Rows of keys and a text, the last column, to rows of keys, words and matches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([("item_id", pa.int64()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])
        for batch in batches:
            *keys, texts = batch.columns
            for part in flat_text.slices(texts):
                n_words, (text, *columns) = search(part, tests, window)
                bounds = np.searchsorted(text, np.arange(len(n_words) + 1))
                matches = pa.StructArray.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, struct, strict=True)], fields=list(struct))
                yield pa.RecordBatch.from_arrays(
                    [*[k.slice(part.first, part.last - part.first) for k in keys], pa.array(n_words), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), matches)],
                    [*batch.schema.names[:-1], "n_words", "matches"],
                )

    return run


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[tuple[Suffixes, bool]]:
    """Suffixes of the benchmark, ``block_bytes`` of text at a time, and whether more blocks belong to it."""
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield benchmark_suffixes(rows.toArrow(), window), blocks > 1


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``matches``, its longest
    verbatim matches with benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. A null or empty text has no words and no matches; so has an item
    without words or id. Rows that repeat an id, or have none, are matched each for itself. Other columns are
    ignored. A benchmark of several blocks is searched block by block, with the same result.
    """
    texts, found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), []
    for tests, several in _blocks(benchmark, window, block_bytes):
        if not several:
            return texts.mapInArrow(_matcher(tests, window), f"doc_id bigint, n_words bigint, matches {MATCHES}")
        if not found:  # each row gets a key of its own, written once
            texts = materialize(texts.select(F.monotonically_increasing_id().alias("row"), "*"), "keyed-texts")
        found.append(materialize(texts.mapInArrow(_matcher(tests, window), f"row bigint, doc_id bigint, n_words bigint, matches {MATCHES}"), "benchmark-matches"))
    together = reduce(DataFrame.unionByName, found).groupBy("row")
    return together.agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")).drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, the words inside any match (``n_hit``), the
    matched items (``item_ids``, in the order of their texts) and whether the
    document is ``contaminated``."""
    places = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["doc_word"], m["doc_word"] + m["n_words"] - 1))))
    return benchmark_matches(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string")))).alias("item_ids"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark passage, with all their
    columns. Each row is judged by its own text, whatever its id."""
    place = docs.columns.index("text")

    def clean(tests: Suffixes):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                stays = np.ones(batch.num_rows, bool)
                for part in flat_text.slices(batch.column(place)):
                    stays[part.first + search(part, tests, window)[1][0]] = False
                yield batch.filter(pa.array(stays))

        return run

    for tests, several in _blocks(benchmark, window, block_bytes):
        docs = docs.mapInArrow(clean(tests), docs.schema)
        if several:
            docs = materialize(docs, "decontaminated")
    return docs
