"""The logged model history: runs and their per-batch snapshots.

A snapshot of ``(run_id, batch_no)`` may be written several times.  Only
rows with a commit time count; the attempt with the latest commit time wins
and each cluster id is taken once.  A committed snapshot is usable when it
has every cluster id 0..k-1 with a non-null center of dim values, k and dim
coming from the run's dataset.  Snapshot groups hold k rows per attempt, so
the windows here run over small, bounded groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.text import normalize_strategy
from lodestone.sources.tables import dataset_specs, read_table


def runs(spark, base: str) -> DataFrame:
    """fit_runs with the strategy normalized and the dataset's k and dim."""
    fr = read_table(spark, base, "fit_runs")
    fr = fr.withColumn("strategy", normalize_strategy(F.col("strategy")))
    return fr.join(dataset_specs(spark, base), "dataset_id", "left")


def latest_committed_rows(snapshots: DataFrame) -> DataFrame:
    """Rows of the latest committed attempt of every (run_id, batch_no), one
    per cluster_id."""
    committed = snapshots.where(F.col("committed_at").isNotNull())
    w = Window.partitionBy("run_id", "batch_no")
    latest = committed.withColumn("_latest", F.max("committed_at").over(w)).where(
        F.col("committed_at") == F.col("_latest")).drop("_latest")
    one = Window.partitionBy("run_id", "batch_no", "cluster_id").orderBy(
        F.col("center").asc_nulls_last(), F.col("weight").asc_nulls_last(),
        F.col("rows_seen"), F.col("iterations").asc_nulls_last())
    return latest.withColumn("_r", F.row_number().over(one)).where(
        F.col("_r") == 1).drop("_r")


def committed_with_usability(snapshots: DataFrame, run_specs: DataFrame) -> DataFrame:
    """Latest committed rows with ``usable`` per (run_id, batch_no)."""
    rows = latest_committed_rows(snapshots).join(
        run_specs.select("run_id", "k", "dim"), "run_id", "left")
    good_row = ((F.col("cluster_id") >= 0) & (F.col("cluster_id") < F.col("k"))
                & F.col("center").isNotNull() & (F.size("center") == F.col("dim")))
    w = Window.partitionBy("run_id", "batch_no")
    rows = rows.withColumn("_good", F.sum(F.when(good_row, 1).otherwise(0)).over(w))
    rows = rows.withColumn("usable", F.col("_good") == F.col("k"))
    return rows.withColumn("in_range", good_row).drop("_good")


def usable_snapshots(snapshots: DataFrame, run_specs: DataFrame) -> DataFrame:
    """One row per run_id, batch_no and cluster_id (0..k-1) of every usable
    committed snapshot: center, weight, rows_seen, iterations, committed_at."""
    rows = committed_with_usability(snapshots, run_specs)
    return rows.where(F.col("usable") & F.col("in_range")).select(
        "run_id", "batch_no", "cluster_id", "center", "weight", "rows_seen",
        "iterations", "committed_at")


def load_usable_snapshots(spark, base: str) -> DataFrame:
    return usable_snapshots(read_table(spark, base, "model_snapshots"), runs(spark, base))


def latest_usable(snaps: DataFrame) -> DataFrame:
    """The usable snapshot with the greatest batch_no of every run."""
    w = Window.partitionBy("run_id")
    return snaps.withColumn("_top", F.max("batch_no").over(w)).where(
        F.col("batch_no") == F.col("_top")).drop("_top")
