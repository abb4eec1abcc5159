"""Vectors read from Arrow list columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_rows(column: pa.Array) -> list[np.ndarray | None]:
    """Each list's numbers; None for a null or empty list and for one that holds a null or non-finite number."""
    values = pc.fill_null(column.values, float("nan")).to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    return [values[a:b] if ok and b > a and bad[a] == bad[b] else None for a, b, ok in zip(offsets, offsets[1:], column.is_valid().to_pylist())]


def stacked(rows: list[np.ndarray]) -> np.ndarray:
    """The rows as one matrix of doubles, shorter ones filled with zeros."""
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for k, r in enumerate(rows):
        out[k, : len(r)] = r
    return out
