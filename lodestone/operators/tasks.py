"""K-means steps on points that one task holds.

Most datasets are small: their points fit in the memory of one task, which then
makes all passes over them without any further job.  These functions work on
such a bounded share of points; larger datasets are assigned and summed by
all tasks together (:mod:`lodestone.operators.assign`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# The most numbers (points times coordinates) that one task takes at once: 32 MB.
TASK_VALUES = 4_000_000


def coordinates(features: pa.ChunkedArray) -> np.ndarray:
    """Points of equal width as a matrix with one row per coordinate."""
    column = features.combine_chunks()
    values = np.asarray(column.flatten(), dtype=float)
    return np.ascontiguousarray(values.reshape(len(column), -1).T) if len(column) else np.zeros((0, 0))


def pack(points: DataFrame) -> DataFrame:
    """``dataset_id, batch_no, n, x``: points of one dataset and batch as a matrix, many in a row.

    Steps that read all points again and again take whole matrices, not single points.
    """
    def gather(batches):
        held, values = [], 0
        for batch in batches:
            held.append(batch)
            values += len(batch.column("features").flatten())
            if values >= TASK_VALUES:
                yield from matrices(held)
                held, values = [], 0
        if held:
            yield from matrices(held)

    def matrices(held):
        table = pa.Table.from_batches(held).combine_chunks()
        dataset, batch_no = (table[c].fill_null(-1).to_numpy() for c in ("dataset_id", "batch_no"))
        order = np.lexsort((batch_no, dataset))
        dataset, batch_no = dataset[order], batch_no[order]
        edges = np.flatnonzero((np.diff(dataset) != 0) | (np.diff(batch_no) != 0)) + 1
        for own in np.split(order, edges):
            if len(own):
                x = coordinates(table["features"].take(pa.array(own)))
                yield pa.RecordBatch.from_pydict({
                    "dataset_id": pa.array([table["dataset_id"][own[0]].as_py()], pa.int64()),
                    "batch_no": pa.array([table["batch_no"][own[0]].as_py()], pa.int32()),
                    "n": pa.array([len(own)], pa.int64()), "x": pa.array([x.tobytes()], pa.binary())})

    return points.select("dataset_id", "batch_no", "features").mapInArrow(
        gather, "dataset_id long, batch_no int, n long, x binary")


def unpack(x: bytes, n: int) -> np.ndarray:
    """A matrix of ``n`` points with one row per coordinate."""
    return np.frombuffer(x).reshape(-1, n)


def nearest_centers(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest center (ties: the lowest) and the squared distance to it."""
    distance = np.zeros((len(centers), x.shape[1]))
    for values, center in zip(x, centers.T):
        distance += (values - center[:, None]) ** 2
    nearest = distance.argmin(axis=0)
    return nearest, distance[nearest, np.arange(x.shape[1])]


def slices(x: np.ndarray, centers: np.ndarray):
    """The points in slices whose distances to all centers fit in a few MB."""
    width = max(1, 500_000 // max(1, len(centers)))
    return (x[:, first:first + width] for first in range(0, x.shape[1], width))


def sums_by_center(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points are nearest to each center, and the sum of their coordinates."""
    k = len(centers)
    counts, sums = np.zeros(k, dtype=np.int64), np.zeros(centers.shape)
    for part in slices(x, centers):
        nearest, _ = nearest_centers(part, centers)
        counts += np.bincount(nearest, minlength=k)
        sums += np.array([np.bincount(nearest, values, k) for values in part]).T
    return counts, sums
