"""Conversions between Arrow-batched model rows and NumPy arrays.

Model state rows carry k centers of dim values; the small per-model updates
run on them with NumPy inside ``mapInPandas`` tasks.
"""

from __future__ import annotations

import numpy as np


def matrix(cell) -> np.ndarray:
    """array<array<double>> cell -> 2-D float array (k x dim)."""
    if cell is None:
        return np.zeros((0, 0))
    rows = [np.asarray(r, dtype=float) for r in cell]
    if not rows:
        return np.zeros((0, 0))
    return np.vstack(rows)


def vector(cell) -> np.ndarray:
    if cell is None:
        return np.zeros(0)
    return np.asarray(cell, dtype=float)


def nested(m: np.ndarray) -> list:
    """2-D array -> list of lists of Python floats."""
    return [[float(v) for v in row] for row in m]


def flat(v: np.ndarray) -> list:
    return [float(x) for x in v]


def stats_of(cell, k: int, dim: int):
    """array<struct<cluster_id, pos, n, s>> -> (counts[k], sums[k, dim])."""
    n = np.zeros(k, dtype=np.int64)
    s = np.zeros((k, dim))
    if cell is not None:
        for e in cell:
            i = int(e["cluster_id"])
            n[i] = int(e["n"])
            s[i, int(e["pos"])] = float(e["s"])
    return n, s


def records(cell) -> list:
    """array<struct> cell -> list of dicts (None -> [])."""
    if cell is None:
        return []
    return [dict(e) for e in cell]
