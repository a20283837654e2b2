"""Largest eigenvalues of a symmetric matrix with their vectors, by contour integration.

The spectrum is cut into intervals that hold a few eigenvalues each; the inertia
of the shifted matrix says how many. For an interval, a sum of shifted complex
solves along a circle around it projects random vectors onto its eigenvectors, and
a Rayleigh-Ritz step picks these out. An interval is done when it has as many
accurate pairs as its count, so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues that an interval should hold at most, solves on a half circle, and rounds of refinement.
IN_INTERVAL = 8
NODES = 8
ROUNDS = 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive ones among
    the pivots when the shifted matrix is eliminated symmetrically. A pivot is a diagonal
    entry that is large in its column or else a block of two rows, which has one of each sign."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        pivot = _pivot(rest)
        size, last = len(rest) - len(pivot), len(rest) - 1
        for target, k in enumerate(pivot):  # the pivot goes last, one row after the other
            k = pivot[0] if target and k == last else k
            rest[[k, last - target]] = rest[[last - target, k]]
            rest[:, [k, last - target]] = rest[:, [last - target, k]]
        block, side = rest[size:, size:], rest[:size, size:]
        above += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        if block.any():
            rest[:size, :size] -= side @ np.linalg.solve(block, side.T)
        rest = rest[:size, :size]
    return above


def _pivot(rest: np.ndarray) -> list[int]:
    """One row or two whose block outweighs the other entries of their columns."""
    k, before = int(np.abs(np.diag(rest)).argmax()), -1.0
    while True:
        column = np.abs(rest[:, k])
        own, column[k] = column[k], 0.0
        other = int(column.argmax())
        if own >= 0.64 * column[other]:
            return [k]
        if column[other] <= before:
            return [k, came]
        came, k, before = k, other, column[other]


def _intervals(matrix: np.ndarray, count: int) -> list[tuple[float, float, int]]:
    """Intervals from the top down that together hold the ``count`` largest
    eigenvalues or more: lower end, upper end, eigenvalues between them."""
    reach = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9) + 1e-300
    narrowest = 64 * np.finfo(float).eps * reach
    open_, done, found = [(-reach, reach, 0, len(matrix))], [], 0
    while open_ and found < count:
        low, high, above_high, above_low = open_.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside <= IN_INTERVAL or high - low <= narrowest:  # equal eigenvalues stay together
            done.append((low, high, inside))
            found += inside
            continue
        middle = (low + high) / 2
        above = min(max(count_above(matrix, middle), above_high), above_low)
        open_ += [(low, middle, above, above_low), (middle, high, above_high, above)]
    return done


def _in_interval(matrix: np.ndarray, low: float, high: float, inside: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The eigenpairs of an interval known to hold ``inside`` of them."""
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max()
    centre, radius = (low + high) / 2, (high - low) / 2 + 4 * np.finfo(float).eps * scale
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - angles))
    basis = draw.standard_normal((size, min(size, 2 * inside + 4)))
    worst = np.inf
    for _ in range(ROUNDS):
        projected = np.zeros_like(basis)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixed
        # With the interval's own pairs come strangers from beside it: the nearest to its centre are its own.
        own = np.sort(np.argsort(np.abs(values - centre), kind="stable")[:inside])
        before, worst = worst, np.linalg.norm(matrix @ basis[:, own] - basis[:, own] * values[own], axis=0).max()
        if worst <= 1e-13 * scale or (worst <= 1e-10 * scale and worst > before / 2):
            return values[own], basis[:, own]
    raise ArithmeticError(f"{inside} eigenvalues between {low} and {high} were not reached: residual {worst}")


def largest_eigenpairs(matrix: np.ndarray, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit
    eigenvectors as columns; all of them if the matrix has fewer."""
    count = min(count, len(matrix))
    if not count or not matrix.any():
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    draw = np.random.default_rng(seed)
    parts = [_in_interval(matrix, *interval, draw) for interval in _intervals(matrix, count)]
    basis = np.linalg.qr(np.hstack([vectors for _, vectors in parts]))[0]  # close neighbours across a border
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], (basis @ mixed)[:, order]
