"""Online k-means jobs: folds with decay over batches, files and stream seconds.

The fold itself is :func:`lodestone.operators.online.fold`; the jobs here
only decide what a micro-batch is and in which order micro-batches come.
Ordering tables hold one row per dataset and micro-batch, far fewer rows than
points, so their windows are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.operators import online
from lodestone.session import work_dir
from lodestone.sources.centers import load_seeds
from lodestone.sources.points import load_line_identities, valid_points
from lodestone.streaming.sink import FILE_LINES, run_stream_ingest

DECAYS = (1.0, 0.8, 0.5, 0.0)


def ordered_steps(micro: DataFrame, order: list, tag: str, with_gaps: bool,
                  gaps_from_one: bool = True) -> DataFrame:
    """Number a dataset's non-empty micro-batches 1, 2, ... in ``order``.

    micro: one row per dataset_id and micro-batch with a bigint ``tag`` and
    its number of points ``m``.
    With ``with_gaps``, ``gap`` counts the consecutive tags skipped before a
    micro-batch (empty micro-batches that still decay the weights); the
    first counts from tag 1 when ``gaps_from_one``, else starts with no gap.
    """
    w = Window.partitionBy("dataset_id").orderBy(*order)
    out = micro.withColumn("step", F.row_number().over(w).cast("int"))
    if with_gaps:
        prev = F.lag(F.col(tag)).over(w)
        first = F.col(tag) - 1 if gaps_from_one else F.lit(0)
        gap = F.when(prev.isNull(), first).otherwise(F.col(tag) - prev - 1)
        out = out.withColumn("gap", gap.cast("int"))
    else:
        out = out.withColumn("gap", F.lit(0))
    return out.withColumnRenamed(tag, "tag").withColumn("tag", F.col("tag").cast("bigint"))


def batch_fold(spark: SparkSession, base: str, decays=DECAYS, name: str = "online_batches"):
    """Fold the online update over each dataset's batch files in batch order.

    Returns (seeds, final state, snapshots with tag = batch_no).
    """
    points = valid_points(load_line_identities(spark, base))
    seeds = load_seeds(spark, base)
    state, snaps = fold_batches(points, seeds, decays, work_dir(spark, name))
    return seeds, state, snaps


def fold_batches(points: DataFrame, seeds: DataFrame, decays, run_dir: str):
    """Online fold over batches 1..last of each dataset (empty ones decay).

    points: dataset_id, batch_no, features; seeds: dataset_id, centers.
    Returns (final state, snapshots with tag = batch_no).
    """
    micro = points.groupBy("dataset_id", "batch_no").agg(F.count(F.lit(1)).alias("m"))
    steps = ordered_steps(micro, ["batch_no"], "batch_no", with_gaps=True)
    steps = steps.withColumn("batch_no", F.col("tag").cast("int"))
    return online.fold(points, steps, seeds, list(decays), run_dir, on="batch_no")


def _with_seed_rows(seeds: DataFrame, snaps: DataFrame | None, decays) -> DataFrame:
    start = online.final_rows(online.initial_state(seeds, list(decays))).select(
        "dataset_id", "decay", F.lit(0).alias("batch_no"), "cluster_id", "center", "weight")
    if snaps is None:
        return start
    steps = snaps.select("dataset_id", "decay", F.col("tag").cast("int").alias("batch_no"),
                         "cluster_id", "center", "weight")
    return start.unionByName(steps)


def online_update_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Online updates folded over each dataset's batches in order, for decays
    1.0, 0.8, 0.5 and 0.0; every step kept, batch 0 being the seeds."""
    seeds, _, snaps = batch_fold(spark, base, DECAYS, "online_update_per_batch")
    return _with_seed_rows(seeds, snaps, DECAYS).select(
        "dataset_id", "decay", F.col("batch_no").cast("int").alias("batch_no"),
        "cluster_id", "center", "weight")


def dying_cluster_splits(spark: SparkSession, base: str) -> DataFrame:
    """Online steps in which a dying cluster was replaced by splitting the
    heaviest one, per dataset, decay and batch."""
    _, _, snaps = batch_fold(spark, base, DECAYS, "dying_cluster_splits")
    if snaps is None:
        return spark.createDataFrame([], "dataset_id bigint, decay double, batch_no int, "
                                         "heavy_id int, light_id int")
    return snaps.where(F.col("heavy").isNotNull()).select(
        "dataset_id", "decay", F.col("tag").cast("int").alias("batch_no"),
        F.col("heavy").alias("heavy_id"), F.col("light").alias("light_id")).distinct()


def file_fold(spark: SparkSession, base: str, decay: float = 1.0, folder: str | None = None):
    """One online update per landed feature file, in landing order.

    The landed lines are read as a file stream; a lasting ``folder`` keeps what
    was read and each dataset's models, so a later run takes up the files that
    have landed since.

    A file is one micro-batch the first time it lands (re-deliveries add
    nothing); files are ordered by first landing, ties by path, and files
    without valid points are skipped.
    """
    folder = folder or work_dir(spark, "online_file_stream")
    points, bad = run_stream_ingest(spark, base, f"{folder}/ingest", feed=FILE_LINES)
    state, _ = online.fold(points, landed_files(points, bad), load_seeds(spark, base), [decay],
                           f"{folder}/fold", on="file_path")
    return state


def landed_files(points: DataFrame, bad: DataFrame) -> DataFrame:
    """Files with valid points as micro-batches, in the order in which they first landed."""
    lines = points.select("dataset_id", "file_path", "landed_at", F.lit(1).alias("valid")).unionByName(
        bad.select("dataset_id", "file_path", "landed_at", F.lit(0).alias("valid")))
    files = lines.groupBy("dataset_id", "file_path").agg(
        F.min("landed_at").alias("first"), F.sum("valid").alias("m")).where("m > 0")
    return ordered_steps(files.withColumn("file", F.xxhash64("file_path")), ["first", "file_path"], "file",
                         with_gaps=False)


def online_file_stream_training(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Online model per dataset trained on feature files as they land, one
    update per file with decay 1.0, from the seeds.  With a lasting ``folder``
    a later run goes on after each dataset's last file."""
    state = file_fold(spark, base, 1.0, folder)
    return online.final_rows(state).select(
        "dataset_id", "cluster_id", "center", "weight", "rows_seen", "batches")
