"""Vectors of a table's list column as matrices of whole numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole_numbers(vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector found: the rows that have it, and their
    components x as ``floor(scale * x)``, one vector a row, in double precision.
    Null vectors and those with a null, infinite or NaN component are left out."""
    flat = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    bad = np.append(0, np.cumsum(~np.isfinite(flat)))
    usable = (bad[ends] == bad[ends - lengths]) & pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[usable]).tolist():
        rows = np.flatnonzero(usable & (lengths == length))
        yield rows, np.floor(scale * flat[(ends[rows] - length)[:, None] + np.arange(length)])
