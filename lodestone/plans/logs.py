"""Jobs over the logged model runs and their per-batch snapshots.

Snapshot groups are k rows per attempt, so windows over (run, batch) are
bounded; the number of runs grows with the data and is handled by ordinary
shuffles on run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.vectors import centers_array, dist
from lodestone.operators.assign import assign, model_bytes, with_model
from lodestone.operators.matching import center_error
from lodestone.session import work_dir
from lodestone.sources.centers import load_truth
from lodestone.sources.points import load_valid_points
from lodestone.sources.snapshots import (committed_with_usability, latest_usable,
                                         load_usable_snapshots, runs)
from lodestone.sources.tables import merge_table, read_table


def clean_snapshots(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One committed row per run, batch and cluster of every usable snapshot
    (latest commit wins), merged into a clean snapshot table."""
    snaps = load_usable_snapshots(spark, base)
    return merge_table(spark, snaps, out or work_dir(spark, "clean_snapshots"), ["run_id", "batch_no"])


def latest_committed_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each run's current model: its usable committed snapshot with the
    greatest batch_no, upserted into a current-model table keyed by run_id
    and cluster_id (all clusters of a run are replaced together)."""
    cur = latest_usable(load_usable_snapshots(spark, base)).select(
        "run_id", "cluster_id", "batch_no", "center", "weight", "rows_seen", "committed_at")
    return merge_table(spark, cur, out or work_dir(spark, "latest_committed_model"), ["run_id"])


def torn_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """(run_id, batch_no) with snapshot rows but no usable committed
    snapshot: 'uncommitted' or 'incomplete', with the number of attempts."""
    ms = read_table(spark, base, "model_snapshots")
    attempts = ms.groupBy("run_id", "batch_no").agg(
        F.countDistinct(F.coalesce(F.col("committed_at").cast("string"), F.lit("<none>")))
        .alias("attempts"),
        F.max(F.col("committed_at").isNotNull().cast("int")).alias("any_committed"))
    usable = committed_with_usability(ms, runs(spark, base)).groupBy("run_id", "batch_no").agg(
        F.max(F.col("usable").cast("int")).alias("usable"))
    out = attempts.join(usable, ["run_id", "batch_no"], "left").where(
        F.coalesce(F.col("usable"), F.lit(0)) == 0)
    return out.select("run_id", "batch_no",
                      F.when(F.col("any_committed") == 0, F.lit("uncommitted"))
                      .otherwise(F.lit("incomplete")).alias("reason"), "attempts")


def snapshot_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Per run with a usable snapshot: how many, the greatest batch, missing
    batch numbers and whether rows_seen ever goes backwards."""
    per = load_usable_snapshots(spark, base).groupBy("run_id", "batch_no").agg(
        F.max("rows_seen").alias("rows_seen"))
    w = Window.partitionBy("run_id").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1)
    per = per.withColumn("prev_max", F.max("rows_seen").over(w))
    return per.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.max("batch_no").alias("max_batch"),
        (F.max("batch_no") + 1 - F.count(F.lit(1))).cast("bigint").alias("gaps"),
        F.coalesce(F.max(F.col("rows_seen") < F.col("prev_max")), F.lit(False))
        .alias("rows_decrease"))


def center_drift_between_batches(spark: SparkSession, base: str) -> DataFrame:
    """How far each cluster center moved between consecutive usable
    committed snapshots of each run."""
    snaps = load_usable_snapshots(spark, base)
    w = Window.partitionBy("run_id", "cluster_id").orderBy("batch_no")
    s = snaps.select("run_id", "batch_no", "cluster_id", "center").withColumn(
        "prev_batch_no", F.lag("batch_no").over(w)).withColumn(
        "prev_center", F.lag("center").over(w))
    return s.where(F.col("prev_batch_no").isNotNull()).select(
        "run_id", "batch_no", "cluster_id", "prev_batch_no",
        dist(F.col("prev_center"), F.col("center")).alias("moved"))


def restart_plan(spark: SparkSession, base: str) -> DataFrame:
    """For runs that did not finish: last usable committed batch, the batch
    to resume from, and the planned batches (batch strategies)."""
    fr = runs(spark, base)
    planned = read_table(spark, base, "datasets").select("dataset_id", "n_batches")
    open_runs = fr.where((F.lower(F.trim(F.col("status"))) != "succeeded")
                         | F.col("ended_at").isNull())
    last = load_usable_snapshots(spark, base).groupBy("run_id").agg(
        F.max("batch_no").alias("last_committed_batch"))
    out = open_runs.join(last, "run_id", "left").join(planned, "dataset_id", "left")
    return out.select(
        "run_id", "dataset_id", "strategy", "status",
        F.col("last_committed_batch").cast("int").alias("last_committed_batch"),
        F.coalesce(F.col("last_committed_batch") + 1, F.lit(1)).cast("int").alias("resume_batch"),
        F.when(F.col("strategy") == "online", F.lit(None)).otherwise(F.col("n_batches"))
        .cast("int").alias("planned_batches"))


def run_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Logged runs per strategy and status: counts, open runs, mean duration."""
    fr = runs(spark, base)
    dur = F.col("ended_at").cast("double") - F.col("started_at").cast("double")
    return fr.groupBy("strategy", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("ended_at").isNull().cast("int")).cast("bigint").alias("open_runs"),
        F.avg(F.when(F.col("ended_at").isNotNull(), dur)).alias("mean_duration_s"))


def _snapshot_models(spark, base) -> DataFrame:
    """run_id, batch_no, dataset_id, centers of every usable snapshot."""
    snaps = load_usable_snapshots(spark, base)
    models = centers_array(snaps, ["run_id", "batch_no"])
    return models.join(runs(spark, base).select("run_id", "dataset_id", "strategy", "decay",
                                                "status"), "run_id")


def center_error_history(spark: SparkSession, base: str) -> DataFrame:
    """Matched center error of every usable committed snapshot of every run."""
    models = _snapshot_models(spark, base)
    scored = center_error(models, load_truth(spark, base), ["run_id", "batch_no", "dataset_id"])
    return scored.select("run_id", "batch_no", "dataset_id", "center_error", "matching")


def _final_scores(spark, base) -> DataFrame:
    """Succeeded runs scored on their latest usable snapshot."""
    snaps = latest_usable(load_usable_snapshots(spark, base))
    models = centers_array(snaps, ["run_id", "batch_no"])
    fr = runs(spark, base)
    models = models.join(fr.where(F.col("status") == "succeeded").select(
        "run_id", "dataset_id", "strategy", "decay"), "run_id")
    scored = center_error(models, load_truth(spark, base), ["run_id", "dataset_id"])
    return scored.join(models.select("run_id", "strategy", "decay"), "run_id")


def strategy_error_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Finished runs of each dataset ranked by the center error of their
    final committed model (dense rank, ascending)."""
    s = _final_scores(spark, base)
    w = Window.partitionBy("dataset_id").orderBy("center_error")
    return s.select("dataset_id", "run_id", "strategy", "decay", "center_error",
                    F.dense_rank().over(w).cast("int").alias("rank"))


def error_by_strategy(spark: SparkSession, base: str) -> DataFrame:
    """Final center error of finished runs summarized per strategy and decay."""
    s = _final_scores(spark, base)
    return s.groupBy("strategy", "decay").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("center_error").alias("mean_error"),
        F.min("center_error").alias("min_error"), F.max("center_error").alias("max_error"))


def model_report_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each run's latest usable committed centers, one value per row, with
    the snapshot's center error (null without usable true centers); written
    as a report table."""
    snaps = latest_usable(load_usable_snapshots(spark, base))
    fr = runs(spark, base).select("run_id", "dataset_id", "strategy")
    models = centers_array(snaps, ["run_id", "batch_no"]).join(fr, "run_id")
    scores = center_error(models, load_truth(spark, base), ["run_id", "dataset_id"])
    vals = snaps.select("run_id", "batch_no", "cluster_id",
                        F.posexplode("center").alias("coord", "value"))
    rep = vals.join(fr, "run_id").join(scores.select("run_id", "center_error"), "run_id", "left")
    rep = rep.select("run_id", "dataset_id", "strategy", F.col("batch_no").cast("int"),
                     "cluster_id", F.col("coord").cast("int").alias("coord"), "value",
                     "center_error")
    out = out or work_dir(spark, "model_report_job")
    rep.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def assign_with_latest_model(spark: SparkSession, base: str) -> DataFrame:
    """Every valid point scored with its dataset's current model: the newest
    succeeded run's latest usable committed centers."""
    snaps = latest_usable(load_usable_snapshots(spark, base))
    models = centers_array(snaps, ["run_id"])
    fr = runs(spark, base).where(F.col("status") == "succeeded").select(
        "run_id", "dataset_id", "started_at")
    cand = models.join(fr, "run_id")
    w = Window.partitionBy("dataset_id").orderBy(F.col("started_at").desc(),
                                                 F.col("run_id").desc())
    cur = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "dataset_id", "run_id", "centers")
    pts = load_valid_points(spark, base)
    a = assign(with_model(pts, cur, "dataset_id", model_bytes(cur)))
    return a.select("dataset_id", "file_path", "line_no", "run_id", "cluster_id", "sq_dist")


def cluster_size_drift(spark: SparkSession, base: str) -> DataFrame:
    """How each cluster's logged weight (its size, or decayed weight for
    online runs) changes between consecutive usable committed snapshots of a
    run, to spot clusters that collapse or absorb others.

    One row per run, batch and cluster with a previous snapshot: prev_weight,
    weight, change (weight - prev_weight) and ratio (weight / prev_weight,
    null when prev_weight is 0 or either weight is missing).
    """
    snaps = load_usable_snapshots(spark, base)
    w = Window.partitionBy("run_id", "cluster_id").orderBy("batch_no")
    s = snaps.select("run_id", "batch_no", "cluster_id", "weight").withColumn(
        "prev_batch_no", F.lag("batch_no").over(w)).withColumn(
        "prev_weight", F.lag("weight").over(w))
    return s.where(F.col("prev_batch_no").isNotNull()).select(
        "run_id", "batch_no", "cluster_id", "prev_batch_no", "prev_weight", "weight",
        (F.col("weight") - F.col("prev_weight")).alias("change"),
        F.when(F.col("prev_weight") != 0, F.col("weight") / F.col("prev_weight"))
        .alias("ratio"))
