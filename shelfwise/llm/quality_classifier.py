"""Quality classifier: logistic regression on hashed word n-grams.

Features are words, pairs of words, and how words are written (case, closing
marks, whether a word repeats the one before), hashed into a fixed number of
weights. The weights follow the regularised leader (FTRL-proximal): a few passes
over a sample, per-weight learning rates, and an L1 term that leaves rare noise
at zero. A score is a sparse dot product, so scoring is one narrow pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import flat_text, labelled

BITS = 18
#: Passes over the sample: three, and more of a small one until so many steps are made.
EPOCHS, STEPS = 3, 10_000
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1

SPACES = flat_text.byte_set(flat_text.SPACES)
LOWER = flat_text.lower_case()
_KINDS = np.zeros(256, dtype=np.uint64)
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[0x80:] = 1
for _mark in range(0x21, 0x7F):
    if _KINDS[_mark] == 0:
        _KINDS[_mark] = _mark


def features(part: flat_text.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, weight number and value of every feature in a slice. A
    text's values have length 1 together."""
    found = flat_text.words(part, SPACES)
    owner, n = found.owners(), len(found.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    word = flat_text.byte_hashes(LOWER[part.data]).of(found.starts, found.ends)
    kind = _KINDS[part.data]
    last = found.ends - 1
    shape = kind[found.starts] | (kind[np.minimum(found.starts + 1, last)] << np.uint64(8)) | (kind[last] << np.uint64(16)) | (kind[np.maximum(last - 1, found.starts)] << np.uint64(24))
    follows = np.append(False, owner[1:] == owner[:-1])
    before = np.where(follows, np.roll(word, 1), np.uint64(0))
    shape |= (word == before).astype(np.uint64) << np.uint64(32)
    shape_before = np.where(follows, np.roll(shape, 1), np.uint64(0))
    hashes = [word, word * np.uint64(3) + before * np.uint64(5), flat_text.mix(shape + np.uint64(1)), flat_text.mix(shape * np.uint64(7) + shape_before * np.uint64(11) + np.uint64(2))]
    feature = np.concatenate([flat_text.mix(h + np.uint64(k)) >> np.uint64(64 - BITS) for k, h in enumerate(hashes)]).astype(np.int64)
    key, counts = np.unique(np.tile(owner, len(hashes)) << BITS | feature, return_counts=True)
    text, values = key >> BITS, np.sqrt(counts)
    return text, key & ((1 << BITS) - 1), values / np.sqrt(np.bincount(text, values**2))[text]


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in flat_text.slices(batch.column(1)):
            text, feature, value = features(part)
            bounds = pa.array(np.searchsorted(text, np.arange(part.last - part.first + 1)), pa.int32())
            rows = [batch.column(k).slice(part.first, part.last - part.first) for k in (0, 2)]
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, t)) for x, t in ((feature, pa.int32()), (value, pa.float32()))]
            yield pa.RecordBatch.from_arrays([*rows, *lists], ["place", "label", "feature", "value"])


def follow_the_leader(rows: pa.Table) -> np.ndarray:
    """FTRL-proximal weights, the last one being the constant term."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    labels = rows.column("label").to_numpy()
    feature, value = (rows.column(c).combine_chunks() for c in ("feature", "value"))
    bounds = feature.offsets.to_numpy()
    feature, value = feature.values.to_numpy(), value.values.to_numpy()
    for _ in range(max(EPOCHS, STEPS // max(len(labels), 1))):
        for k, label in enumerate(labels):
            at = np.append(feature[bounds[k] : bounds[k + 1]], 1 << BITS)
            x = np.append(value[bounds[k] : bounds[k + 1]], 1.0)
            w = weights(at)
            g = (labelled.sigmoid(w @ x) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(np.arange(len(z)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = labelled.SAMPLE_ROWS) -> np.ndarray:
    """Weights fitted on at most ``rows`` labelled documents that aren't held out."""
    sample = labelled.training_texts(docs, labels, label, rows)
    found = sample.select("place", "text", "label").mapInArrow(_sample_features, "place bigint, label int, feature array<int>, value array<float>")
    return labelled.fit(found, follow_the_leader, (1 << BITS) + 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its text alone.

    A null or empty text has no features and gets the constant's score. Repeated
    rows are each scored; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch.column(1)):
                size = part.last - part.first
                text, feature, value = features(part)
                total = np.bincount(text, weights[feature] * value, minlength=size) + weights[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, size), pa.array(labelled.sigmoid(total))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, score double")
