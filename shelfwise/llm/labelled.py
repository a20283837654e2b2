"""Labelled documents: which train a classifier, and which are held out.

A classifier here is fitted by one task on a bounded sample of labelled rows,
so that fitting costs the same at every corpus size. Scoring covers every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE_ROWS = 20_000
FOLDS = 5


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """One document in five, by a checksum of its id, never trains a classifier."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``place``, ``text`` and ``label`` of at most ``rows`` labelled documents
    that aren't held out, drawn evenly by a hash of the id. Labels other than 0
    and 1 are no labels; of a document labelled twice, the larger counts."""
    known = (
        labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("place", F.xxhash64("doc_id"))
        .orderBy("place")
        .limit(rows)
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.join(F.broadcast(known), "doc_id").select("place", "text", "label")  # at most `rows` small rows


def fit(features: DataFrame, learn: Callable[[pa.Table], np.ndarray], size: int) -> np.ndarray:
    """Weights that ``learn`` gets from all rows of a bounded sample, in order
    of their ``place``, in one task; all zero where there are no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            weights = learn(pa.Table.from_batches(rows)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])

    found = features.repartition(1).sortWithinPartitions("place").mapInArrow(run, "weights binary").collect()
    return np.frombuffer(found[0][0], dtype=np.float32) if found else np.zeros(size, np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))
