"""Nearest-center assignment and per-cluster statistics.

Models are small per dataset (k centers of dim values) but the number of
datasets grows with the data, so a model table is broadcast only when its
measured size is under a limit.  Iterative jobs that cannot broadcast use a
:class:`PointLayout`: points are hash-partitioned once by (dataset_id, salt),
a dataset with many points spread over several salts, and on every pass only
the model table is replicated per salt and shuffled to meet them.  One-off
joins above the limit shuffle on dataset_id and rely on adaptive execution to
split a hot dataset's partition (skew join).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestone.functions.vectors import nearest

# Largest model table (bytes of center values) that is broadcast to tasks.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Points of one dataset per salt when models are shuffled to the points.
ROWS_PER_SALT = 2_000_000
# Points per partition of a salted layout.
ROWS_PER_PARTITION = 1_000_000


class ModelSize(int):
    """Bytes of center values in a model table, with its widest vector and
    its number of rows."""

    max_dim: int = 0
    rows: int = 0


def model_bytes(models: DataFrame, centers: str = "centers") -> ModelSize:
    """Measure a model table: bytes of center values and the widest center
    (one small aggregate job)."""
    row = models.select(
        F.coalesce(F.sum(F.size(F.flatten(F.col(centers)))), F.lit(0)).alias("v"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.max(F.size(F.col(centers)[0])), F.lit(0)).alias("d")).first()
    size = ModelSize(int(row["v"]) * 8 + int(row["n"]) * 64)
    size.max_dim = max(int(row["d"]), 0)
    size.rows = int(row["n"])
    return size


def small_side(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Mark a per-model table for broadcast when its measured size allows."""
    if size_bytes is not None and size_bytes <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df


def with_model(points: DataFrame, models: DataFrame, on, size_bytes: int | None,
               how: str = "inner") -> DataFrame:
    """Join points to the model of their group; broadcast a model table only
    when its size is known and under :data:`BROADCAST_LIMIT_BYTES`."""
    return points.join(small_side(models, size_bytes), on, how)


def assign(df: DataFrame, features: str = "features", centers: str = "centers",
           cid: str = "cluster_id", dist2: str = "sq_dist") -> DataFrame:
    """Add the nearest center's index and squared distance (ties: lowest id)."""
    others = [c for c in df.columns if c not in (cid, dist2)]
    best = df.select(*others, nearest(F.col(features), F.col(centers)).alias("_best"))
    return best.select(*others, F.col("_best.i").cast("int").alias(cid),
                       F.col("_best.d").alias(dist2))


def cluster_stats(assigned: DataFrame, keys: list[str], max_dim: int | None = None,
                  cid: str = "cluster_id", vec: str = "features") -> DataFrame:
    """Per model (``keys``): ``stats``, an array of struct(cluster_id, pos, n, s),
    the point count and coordinate sum of every cluster and coordinate that
    received points (at most k x dim entries per model).

    Coordinates are exploded and summed with a partial (map-side) hash
    aggregate, so a hot model is combined inside every task; a second
    aggregate gathers each model's k x dim sums into one row.
    """
    exploded = assigned.select(*keys, F.col(cid).cast("int").alias("cluster_id"),
                               F.posexplode(vec).alias("pos", "v"))
    sums = exploded.groupBy(*keys, "cluster_id", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"))
    return sums.groupBy(*keys).agg(F.collect_list(
        F.struct("cluster_id", F.col("pos").cast("int").alias("pos"), "n", "s")).alias("stats"))


def cluster_sizes(assigned: DataFrame, keys: list[str], cid: str = "cluster_id",
                  dist2: str = "sq_dist") -> DataFrame:
    """Per model and cluster: size and summed squared distance."""
    return assigned.groupBy(*keys, cid).agg(
        F.count(F.lit(1)).alias("size"), F.sum(dist2).alias("sse"))


class PointLayout:
    """Points laid out once for repeated joins with a per-dataset model table.

    With a model table under the broadcast limit the points are persisted as
    they are and every pass broadcasts the models.  Otherwise each dataset
    gets ``ceil(points / rows_per_salt)`` salts, every point a salt from a
    hash of its identity columns, and the points are hash-partitioned by
    (dataset_id, salt) and persisted.  :meth:`attach` then replicates each
    model row once per salt of its dataset and shuffles only that side, so a
    hot dataset is spread over many tasks and the points never move again.
    """

    def __init__(self, points: DataFrame, size: ModelSize, identity: list[str] | None = None,
                 rows_per_salt: int | None = None, limit: int | None = None,
                 sort_by: str | None = None):
        self.size = size
        limit = BROADCAST_LIMIT_BYTES if limit is None else limit
        rows_per_salt = ROWS_PER_SALT if rows_per_salt is None else rows_per_salt
        self.broadcast = size <= limit
        identity = [c for c in (identity or []) if c in points.columns]
        keep = [c for c in points.columns if c not in identity]
        if self.broadcast:
            kept = points.select(*keep)
            if sort_by:
                kept = kept.sortWithinPartitions(sort_by)
            self.points = kept.persist(StorageLevel.MEMORY_AND_DISK)
            self.salts = None
            return
        counts = points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
        salts = counts.select("dataset_id", F.greatest(
            F.ceil(F.col("n") / F.lit(rows_per_salt)), F.lit(1)).cast("int").alias("salts"))
        self.salts = salts.checkpoint(eager=True)
        total = counts.agg(F.sum("n")).first()[0] or 0
        self.partitions = max(1, math.ceil(total / ROWS_PER_PARTITION),
                              int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        salted = points.join(small_side(self.salts, self.size.rows * 16), "dataset_id")
        hashed = F.xxhash64(*[F.col(c) for c in (identity or keep)])
        salted = salted.withColumn("salt", F.pmod(hashed, F.col("salts")).cast("int"))
        laid = salted.select(*keep, "salt").repartition(self.partitions, "dataset_id", "salt")
        if sort_by:
            laid = laid.sortWithinPartitions(sort_by)
        self.points = laid.persist(StorageLevel.MEMORY_AND_DISK)

    def attach(self, models: DataFrame, wanted: Column | None = None) -> DataFrame:
        """Points, or the ``wanted`` ones, joined with the model rows of their
        dataset (inner join)."""
        points = self.points if wanted is None else self.points.where(wanted)
        if self.broadcast:
            return points.join(F.broadcast(models), "dataset_id")
        side = models.join(small_side(self.salts, self.size.rows * 16), "dataset_id")
        side = side.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
        side = side.drop("salts").repartition(self.partitions, "dataset_id", "salt")
        # hash the small model side; the co-partitioned points stream through
        # without an exchange or a sort
        return points.join(side.hint("shuffle_hash"), ["dataset_id", "salt"]).drop("salt")

    def release(self) -> None:
        self.points.unpersist()
