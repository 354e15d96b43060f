"""Jobs over seed and true-center files, and assignment to fixed centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.vectors import dist, nearest
from lodestone.operators.assign import assign, model_bytes, with_model
from lodestone.session import work_dir
from lodestone.sources.centers import (load_center_status, load_seeds, load_truth,
                                       load_usable_centers)
from lodestone.sources.points import load_valid_points
from lodestone.sources.tables import read_table


def ingest_center_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per usable center (role 'seed' or 'truth'); the latest landed
    version of a file wins.  The centers table and a report of datasets whose
    files are missing or unusable are written."""
    centers = load_usable_centers(spark, base)
    out = out or work_dir(spark, "ingest_center_files")
    centers.write.mode("overwrite").partitionBy("role").parquet(f"{out}/centers")
    load_center_status(spark, base).where(F.col("status") != "ok").write.mode(
        "overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/centers").select(
        "dataset_id", "role", "cluster_id", "center")


def center_file_checks(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and role: status of its center file, kept lines, versions."""
    return load_center_status(spark, base)


def center_separation(spark: SparkSession, base: str) -> DataFrame:
    """Distance between every pair of a dataset's true centers, also in units
    of the blob spread (k*(k-1)/2 rows per dataset, from k centers)."""
    truth = load_truth(spark, base)
    std = read_table(spark, base, "datasets").select("dataset_id", "cluster_std")
    t = truth.select("dataset_id", F.posexplode("truth").alias("id", "c"))
    pairs = t.alias("a").join(t.alias("b"), "dataset_id").where(F.col("a.id") < F.col("b.id"))
    pairs = pairs.join(std, "dataset_id", "left")
    d = dist(F.col("a.c"), F.col("b.c"))
    return pairs.select(
        "dataset_id", F.col("a.id").cast("int").alias("truth_a"),
        F.col("b.id").cast("int").alias("truth_b"), d.alias("distance"),
        F.when(F.col("cluster_std").isNull() | (F.col("cluster_std") == 0), F.lit(None))
        .otherwise(d / F.col("cluster_std")).cast("double").alias("in_std"))


def _assigned_to_seeds(spark, base) -> DataFrame:
    points = load_valid_points(spark, base)
    seeds = load_seeds(spark, base)
    return assign(with_model(points, seeds, "dataset_id", model_bytes(seeds)))


def assign_to_seeds(spark: SparkSession, base: str) -> DataFrame:
    """Every valid point's nearest seed (ties: lowest id) and squared distance."""
    return _assigned_to_seeds(spark, base).select(
        "dataset_id", "file_path", "line_no", "cluster_id", "sq_dist")


def seed_cluster_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset with usable seeds and each seed: points nearest it, their
    mean and summed squared distance (empty clusters included)."""
    a = _assigned_to_seeds(spark, base)
    ex = a.select("dataset_id", "cluster_id", "sq_dist",
                  F.posexplode("features").alias("pos", "v"))
    per = ex.groupBy("dataset_id", "cluster_id", "pos").agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    means = per.groupBy("dataset_id", "cluster_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s", "n"))),
                    lambda e: e["s"] / e["n"]).alias("mean"))
    sse = a.groupBy("dataset_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("sse"))
    grid = load_seeds(spark, base).select(
        "dataset_id", F.posexplode("centers").alias("cluster_id", "c")).select(
        "dataset_id", F.col("cluster_id").cast("int").alias("cluster_id"))
    out = grid.join(sse, ["dataset_id", "cluster_id"], "left").join(
        means, ["dataset_id", "cluster_id"], "left")
    return out.select("dataset_id", "cluster_id",
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.when(F.coalesce("n", F.lit(0)) > 0, F.col("mean")).alias("mean"),
                      F.coalesce("sse", F.lit(0.0)).cast("double").alias("sse"))


def outlier_points(spark: SparkSession, base: str) -> DataFrame:
    """Valid points farther from every true center than 4 * cluster_std *
    sqrt(dim), with the nearest true center and the distance."""
    points = load_valid_points(spark, base)
    truth = load_truth(spark, base).withColumnRenamed("truth", "centers")
    spec = read_table(spark, base, "datasets").select("dataset_id", "cluster_std", "dim").where(
        F.col("cluster_std").isNotNull())
    models = truth.join(spec, "dataset_id")
    a = with_model(points, models, "dataset_id", model_bytes(models))
    best = nearest(F.col("features"), F.col("centers"))
    a = a.select("dataset_id", "file_path", "line_no", "cluster_std", "dim",
                 best["i"].cast("int").alias("truth_id"), F.sqrt(best["d"]).alias("distance"))
    limit = F.lit(4.0) * F.col("cluster_std") * F.sqrt(F.col("dim").cast("double"))
    return a.where(F.col("distance") > limit).select(
        "dataset_id", "file_path", "line_no", "truth_id", "distance")
