"""Byte-level BPE over whole columns of text.

A byte-level tokenizer never joins bytes across a single space between two
words. So distinct words are encoded once, by the tokenizers library, and each
text's ids are put together from them. A worker remembers words by their hashes
for its later batches. Texts with other white space beside a space are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm import flat_text

SPACE_MARK = "\u0120"  # how a byte-level vocabulary writes a space
_WHITE = r"[\s\v\p{Z}\x{1c}-\x{1f}\x{85}]"
UNEVEN_SPACES = rf"^ | $|{_WHITE} | {_WHITE}"
CHUNK_WORDS = 20_000
#: A worker forgets its words when it has met more.
MOST_WORDS = 1_500_000


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of the ranges, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class WordEncoder:
    """Encodes batches of texts with one tokenizer file of the byte-level kind.

    ``known`` has the sorted hashes of the words met so far, ``place`` and
    ``count`` where their ids are in ``ids``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        added = self.tokenizer.get_added_tokens_decoder()
        self.size = max(vocabulary.values()) + 1
        self.opens_word = np.zeros(self.size, bool)
        self.n_bytes = np.zeros(self.size, np.int64)
        for token, number in vocabulary.items():
            self.opens_word[number] = token.startswith(SPACE_MARK)
            self.n_bytes[number] = len(token.encode()) if number in added else len(token)
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint16 if self.size <= 1 << 16 else np.uint32)
        self.place, self.count = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter((i for ids in found for i in ids), self.ids.dtype), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_each``, for words that follow a space. Each begins with the
        one token that opens with the space."""
        chunks = [" " + " ".join(words[k : k + CHUNK_WORDS]) for k in range(0, len(words), CHUNK_WORDS)]
        ids, _ = self._each(chunks)
        return ids, np.diff(np.append(np.flatnonzero(self.opens_word[ids]), len(ids)))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of distinct words that follow a space are in ``ids``, and how many."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        hashes = [flat_text.byte_hashes(part.data).of(part.offsets[:-1], part.offsets[1:]) for part in flat_text.slices(words)]
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        found = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = np.flatnonzero(self.known[found] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            ids, count = self._encode_words(words.take(pa.array(new)).to_pylist())
            order = np.argsort(hashes[new])
            at = np.searchsorted(self.known, hashes[new][order])
            self.place = np.insert(self.place, at, (len(self.ids) + np.cumsum(count) - count)[order])
            self.count = np.insert(self.count, at, count[order])
            self.known = np.insert(self.known, at, hashes[new][order])
            self.ids = np.concatenate([self.ids, ids.astype(self.ids.dtype)])
        found = np.searchsorted(self.known, hashes)
        return self.place[found], self.count[found]

    def encode(self, texts: pa.Array, size: int = 4 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and their numbers per text, for some texts at a time. A null
        counts as an empty text."""
        texts = texts.fill_null("").cast(pa.large_string())
        for part in flat_text.slices(texts, size):
            yield from self._encode(texts.slice(part.first, part.last - part.first))

    def _encode(self, texts: pa.Array, rows: int = 250) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        uneven = pc.match_substring_regex(texts, UNEVEN_SPACES).to_numpy(zero_copy_only=False)
        whole, whole_counts = self._each(texts.filter(pa.array(uneven)).to_pylist())
        split = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
        bounds = split.offsets.to_numpy()
        words = split.values.dictionary_encode()
        code, first = words.indices.to_numpy(), bounds[:-1]
        later = np.ones(len(code), bool)
        later[first] = False
        used = np.zeros(len(words.dictionary), bool)
        used[code[later]] = True
        place, counts = self._words(words.dictionary.filter(pa.array(used)))
        openings, opening = np.unique(code[first], return_inverse=True)
        own, own_counts = self._each(words.dictionary.take(pa.array(openings)).to_pylist())
        # One table of ranges in one array of ids: later words, first words, whole texts.
        everything = np.concatenate([self.ids, own, whole])
        size = np.concatenate([counts, own_counts, whole_counts])
        later = len(self.ids) + np.cumsum(size[len(counts) :]) - size[len(counts) :]
        start = np.concatenate([place, later])
        entry = np.cumsum(used)[code] - 1
        entry[first] = len(counts) + opening
        entry[first[uneven]] = len(counts) + len(own_counts) + np.arange(len(whole_counts))
        for row in range(0, len(texts), rows):
            edges = bounds[row : min(row + rows, len(texts)) + 1]
            here = entry[edges[0] : edges[-1]]
            sums = np.concatenate([[0], np.cumsum(size[here])])
            yield everything[_ragged(start[here], size[here])], np.diff(sums[edges - edges[0]])


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, with the words it knows."""
    return WordEncoder(path)
