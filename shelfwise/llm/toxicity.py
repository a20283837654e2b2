"""Toxicity from document labels, found in sentences.

Labels say only that a document is toxic, not where. A document is taken to be
toxic if any sentence is: its score is the noisy-or of its sentences' scores.
Fitting that to document labels gives sentence scores, which then locate the
offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import flat_text, labelled

BITS = 18
#: Most labelled documents that the weights are fitted on.
SAMPLE_ROWS = 12_000
#: Longer words also count by their first bytes, so that inflected forms share a weight.
STEMS = (5, 7)
#: Words in fewer sample documents say nothing.
MIN_DOCUMENTS = 4
STEPS = 100
#: Step size, and the pull of every word's weight towards 0.
RATE, SHRINK = 0.6, 0.5
#: Where a sentence's score starts: low, since most sentences are harmless.
START = -4.0
#: Sentences from this score on are offending.
OFFENDING = 0.5

BREAKS = flat_text.byte_set(b".!?\n")
SEPARATORS = flat_text.byte_set(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
LOWER = flat_text.lower_case()
SENTENCES = "array<struct<start:int,length:int,score:double>>"


def sentence_words(part: flat_text.Slice) -> tuple[flat_text.Pieces, np.ndarray, np.ndarray]:
    """Sentences of a slice, and for each distinct word or stem in one the
    sentence's and the weight's number."""
    sentences = flat_text.words(part, BREAKS)
    found = flat_text.words(part, SEPARATORS)
    ranges = flat_text.byte_hashes(LOWER[part.data])
    sentence = np.searchsorted(sentences.starts, found.starts, side="right") - 1
    long = [np.flatnonzero(found.ends - found.starts > size) for size in STEMS]
    hashes = [ranges.of(found.starts, found.ends), *(ranges.of(found.starts[k], found.starts[k] + size) + np.uint64(size) for k, size in zip(long, STEMS, strict=True))]
    sentence = np.concatenate([sentence, *(sentence[k] for k in long)])
    key = np.unique(sentence << BITS | (flat_text.mix(np.concatenate(hashes)) >> np.uint64(64 - BITS)).astype(np.int64))
    return sentences, key >> BITS, key & ((1 << BITS) - 1)


def _sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in flat_text.slices(batch.column(1)):
            sentences, sentence, word = sentence_words(part)
            inner = pa.ListArray.from_arrays(pa.array(np.searchsorted(sentence, np.arange(len(sentences.starts) + 1)), pa.int32()), pa.array(word, pa.int32()))
            rows = [batch.column(k).slice(part.first, part.last - part.first) for k in (0, 2)]
            yield pa.RecordBatch.from_arrays([*rows, pa.ListArray.from_arrays(pa.array(sentences.bounds, pa.int32()), inner)], ["place", "label", "sentences"])


def noisy_or(scores: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """1 - product of (1 - score) over each document's sentences."""
    return -np.expm1(np.bincount(document, np.log1p(-np.minimum(scores, 1 - 1e-12)), minlength=size))


def learn(rows: pa.Table) -> np.ndarray:
    """Weights of the words, and the constant last, by gradient steps (a rate
    per weight) on the likelihood of the document labels."""
    label = rows.column("label").to_numpy()
    nested = rows.column("sentences").combine_chunks()
    document = np.repeat(np.arange(len(label)), np.diff(nested.offsets.to_numpy()))
    inner = nested.values
    sentence = np.repeat(np.arange(len(document)), np.diff(inner.offsets.to_numpy()))
    word = inner.values.to_numpy().astype(np.int64)
    seen = np.bincount(np.unique(document[sentence] << BITS | word) & ((1 << BITS) - 1), minlength=1 << BITS)
    used = seen[word] >= MIN_DOCUMENTS
    sentence = sentence[used]
    vocabulary, word = np.unique(word[used], return_inverse=True)
    weights, squares = np.zeros(len(vocabulary) + 1), np.full(len(vocabulary) + 1, 1e-3)
    weights[-1] = START
    for _ in range(STEPS):
        score = labelled.sigmoid(np.bincount(sentence, weights[word], minlength=len(document)) + weights[-1])
        whole = np.clip(noisy_or(score, document, len(label)), 1e-9, 1)
        pull = np.where(label == 1, -(1 - whole) / whole, 1.0)[document] * score
        slope = np.append(np.bincount(word, pull[sentence], minlength=len(vocabulary)), pull.sum())
        squares += slope**2
        step = RATE / np.sqrt(squares)
        weights -= step * slope
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - step[:-1] * SHRINK, 0)
    result = np.zeros((1 << BITS) + 1)
    result[vocabulary] = weights[:-1]
    result[-1] = weights[-1]
    return result


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights fitted on at most ``rows`` labelled documents that aren't held out."""
    sample = labelled.training_texts(docs, labels, label, rows)
    found = sample.mapInArrow(_sample_words, "place bigint, label int, sentences array<array<int>>")
    return labelled.fit(found, learn, (1 << BITS) + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending`` of every document: its
    sentences that score ``OFFENDING`` or more, as places for ``substring``.

    A null or empty text has no sentence and scores 0. Repeated rows are each
    scored; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch.column(1)):
                size = part.last - part.first
                sentences, sentence, word = sentence_words(part)
                owner = sentences.owners()
                each = labelled.sigmoid(np.bincount(sentence, weights[word], minlength=len(owner)) + weights[-1])
                bad = np.flatnonzero(each >= OFFENDING)
                chars = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                start = chars[sentences.starts[bad]] - chars[part.offsets[owner[bad]]] + 1
                length = chars[sentences.ends[bad]] - chars[sentences.starts[bad]]
                found = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(length, pa.int32()), pa.array(each[bad])], ["start", "length", "score"])
                bounds = pa.array(np.searchsorted(owner[bad], np.arange(size + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, size), pa.array(noisy_or(each, owner, size)), pa.ListArray.from_arrays(bounds, found)], ["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, f"doc_id bigint, score double, offending {SENTENCES}")
