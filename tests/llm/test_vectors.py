"""Vector search and whitening, held against plain versions of what they say."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import contour_eigen, vector_search, whitening

SCHEMA = "vec_id bigint, embedding array<double>, score int, block string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "x") for k, v in vectors], SCHEMA)


def plain_matches(vectors, k):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for at, (query, v) in enumerate(usable):
        if query % 3 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w)), other) for place, (other, w) in enumerate(usable) if place != at)
            yield from ((query, rank, other, -score) for rank, (score, other) in enumerate(found[:k], 1))


@pytest.mark.parametrize("size", [0, 1, 5, 700])
def test_matches_are_those_of_a_plain_search(spark, size):
    draw = np.random.default_rng(size)
    vectors = [(k, (draw.standard_normal(40) * (1 + 5 * (k % 7 == 0))).round(1).tolist()) for k in range(size)]
    vectors += vectors[:50]  # repeated rows, and so ties
    found = vector_search.top_matches(frame(spark, vectors), F.col("vec_id") % 3 == 0, k=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_matches(vectors, 4))


def test_matches_of_odd_vectors(spark):
    vectors = [(0, [1.0, 2.0]), (1, None), (2, [None, 1.0]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (None, [1.0, 1.0]), (6, []), (7, [3.0]), (8, [-0.01, 0.0]), (9, [1e7, 3.0]), (10, [1e7, -5.0])]
    found = vector_search.top_matches(frame(spark, vectors), F.col("vec_id") % 3 == 0, k=20)
    assert sorted(map(tuple, found.collect())) == sorted(plain_matches(vectors, 20))


def test_scores_beyond_64_bits_stay_at_the_ends(spark):
    vectors = [(0, [1e30]), (1, [1e30]), (2, [-1e30]), (3, [1.0])]
    found = vector_search.top_matches(frame(spark, vectors), F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(found)] == [(1, 2**63 - 1), (3, 2**63 - 1), (2, -(2**63) + 1)]


def test_pruned_scores_are_those_of_all_products():
    draw = np.random.default_rng(3)
    block = np.floor(draw.standard_normal((64, 3000)) * np.linspace(30, 1, 64)[:, None])
    queries = block[:, ::100]
    scores = (queries.T @ block).astype(np.int64)
    least = np.sort(scores, axis=1)[:, -15]
    rows, columns, found = vector_search.reaching(queries, block, least, 15, 1e6)
    assert set(zip(rows.tolist(), columns.tolist(), found.tolist())) >= {(r, c, scores[r, c]) for r, c in zip(*np.nonzero(scores >= least[:, None]))}
    assert len(rows) < 30 * 20


@pytest.mark.parametrize("kind", ["random", "equal", "clusters", "few rows", "steep"])
def test_eigenpairs(kind):
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.standard_normal((50, 50)))[0]
    values = {"random": draw.random(50), "equal": np.full(50, 3.0), "clusters": np.repeat([5.0, 4.0, 1.0], [15, 15, 20]), "few rows": np.append(np.zeros(45), [1, 2, 3, 4, 5]), "steep": 0.5 ** np.arange(50)}[kind]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = contour_eigen.largest_eigenpairs(matrix, 20)
    assert np.allclose(found, np.sort(values)[::-1][:20], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(20), atol=1e-12)


def test_inertia_counts_eigenvalues():
    draw = np.random.default_rng(2)
    for size in (1, 2, 3, 8, 30):
        matrix = draw.standard_normal((size, size)) * (draw.random((size, size)) < 0.4)
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0)
        for shift in (-1.0, 0.1, 2.0):
            assert contour_eigen.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors_are_those_of_a_plain_decomposition(spark):
    draw = np.random.default_rng(4)
    vectors = [(k, (draw.standard_normal(12) * np.arange(1, 13) + 5).tolist()) for k in range(300)]
    odd = [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, [1.0]), (905, []), (906, [1e300] * 12)]
    rows = sorted(whitening.whiten(frame(spark, vectors + odd), 5).collect())
    numbers = np.floor(64 * np.array([v for _, v in vectors])).astype(np.int64) + 1_000_000
    n, sums = len(numbers), numbers.sum(axis=0)
    centred = numbers - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ directions / np.sqrt(values))[:, ::-1][:, :5]
    found = np.array([r.whitened for r in rows]).reshape(n, 5)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert [r.deviation for r in rows[::5]] == ((n * numbers - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in rows[:5]], values[::-1][:5] / values.sum())
    assert {(r.n, r.identity_error < 1e-8) for r in rows} == {(n, True)}


def test_whitening_without_variance(spark):
    assert whitening.whiten(frame(spark, [(1, None)])).collect() == []
    rows = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (None, [1.0, 4.0])])).collect()
    assert sorted((r.component, r.whitened) for r in rows if r.component == 1) in ([(1, -1.0), (1, 1.0)],)
    assert [r.whitened for r in rows if r.component == 2] == [None, None]
