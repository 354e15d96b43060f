"""Reproducible Gaussian-blob point sets from dataset specs.

Random numbers are derived from hashes of (seed, point_id, coordinate, tag),
so the rows do not depend on partitioning or cluster layout.  Points are
produced in chunks of at most :data:`CHUNK` ids per row before exploding, so
no task materializes a whole dataset.

* true centers: k points uniform in [center_low, center_high]^dim;
* label = point_id mod k (blob sizes differ by at most one);
* batch_no: each run of n_batches consecutive point ids goes once through all
  batches, from a start drawn for that run (batch sizes differ by at most one,
  independent of the label);
* features = the label's center + normal noise with sd cluster_std (0.8 when
  null), by the Box-Muller transform;
* seeds: for each label the point with the lowest point_id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import work_dir
from lodestone.sources.tables import read_table

CHUNK = 100_000
DEFAULT_STD = 0.8
FILE_POINTS = 1_000_000
MOST_PARTITIONS = 10_000
TWO_52 = float(2 ** 52)


def uniform(*parts: Column) -> Column:
    """A uniform double in (0, 1) from a hash of the given columns."""
    h = F.pmod(F.xxhash64(*parts), F.lit(2 ** 52))
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_52)


def normal(*parts: Column) -> Column:
    u1 = uniform(*parts, F.lit("u1"))
    u2 = uniform(*parts, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def specs(spark: SparkSession, base: str, n_batches: int | None = None) -> DataFrame:
    ds = read_table(spark, base, "datasets").select(
        "dataset_id", "k", "dim", "n_batches", "n_points", "center_low", "center_high",
        F.coalesce("cluster_std", F.lit(DEFAULT_STD)).alias("std"),
        F.coalesce("gen_seed", "dataset_id").alias("seed"))
    if n_batches is not None:
        ds = ds.withColumn("n_batches", F.lit(n_batches))
    return ds


def true_centers(ds: DataFrame) -> DataFrame:
    """dataset_id, truth: k centers uniform in the dataset's box."""
    c = ds.select("dataset_id", "seed", "dim", "center_low", "center_high",
                  F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("label"))
    span = F.col("center_high") - F.col("center_low")
    c = c.select("dataset_id", "label", F.transform(
        F.sequence(F.lit(0), F.col("dim") - 1),
        lambda j: F.col("center_low") + span * uniform(
            F.col("seed"), F.lit("center"), F.col("label"), j)).alias("center"))
    return c.groupBy("dataset_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("label", "center"))),
        lambda e: e["center"]).alias("truth"))


def blob_points(ds: DataFrame, truth: DataFrame) -> DataFrame:
    """dataset_id, point_id, batch_no, label, features for every spec row."""
    # centers join the specs, one row each, before any point exists
    chunks = ds.join(truth, "dataset_id").select("*", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("n_points") / CHUNK) - 1, F.lit(0)))).alias("chunk"))
    # a given number of partitions: chunks are tiny rows until their points exist, and would be put into one task
    parts = max(chunks.count(), ds.sparkSession.sparkContext.defaultParallelism)
    chunks = chunks.repartition(min(parts, MOST_PARTITIONS), F.col("dataset_id"), F.col("chunk"))
    ids = chunks.select("*", F.explode(F.sequence(
        F.col("chunk") * CHUNK,
        F.least(F.col("chunk") * CHUNK + CHUNK, F.col("n_points")) - 1)).alias("point_id"))
    ids = ids.where(F.col("point_id") < F.col("n_points"))
    label = F.pmod(F.col("point_id"), F.col("k")).cast("int")
    n = F.col("n_batches")
    start = F.pmod(F.xxhash64(F.col("seed"), F.floor(F.col("point_id") / n), F.lit("batch")), n)
    batch = (F.pmod(F.pmod(F.col("point_id"), n) + start, n) + 1).cast("int")
    pts = ids.select("dataset_id", "point_id", "seed", "std", "truth",
                     batch.alias("batch_no"), label.alias("label"))
    feats = F.transform(
        F.element_at("truth", F.col("label") + 1),
        lambda c, j: c + F.col("std") * normal(F.col("seed"), F.col("point_id"), j))
    return pts.select("dataset_id", "point_id", "batch_no", "label", feats.alias("features"))


def generate(spark: SparkSession, base: str, n_batches: int | None = None):
    """(points, seeds, truth) generated from the specs in ``datasets``."""
    ds = specs(spark, base, n_batches)
    truth = true_centers(ds)
    points = blob_points(ds, truth)
    seeds = points.where(F.col("point_id") == F.col("label"))  # first id of each label
    seeds = seeds.groupBy("dataset_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("label", "features"))),
        lambda e: e["features"]).alias("centers"))
    return points, seeds, truth


def generate_blob_datasets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Labelled Gaussian-blob points for every dataset spec, written
    partitioned by dataset and batch, with seeds and true centers."""
    points, seeds, truth = generate(spark, base)
    out = out or work_dir(spark, "generate_blob_datasets")
    grouped = points.repartition("dataset_id", "batch_no", F.floor(F.col("point_id") / FILE_POINTS))
    grouped.write.mode("overwrite").partitionBy("dataset_id", "batch_no").parquet(f"{out}/points")
    seeds.write.mode("overwrite").parquet(f"{out}/seeds")
    truth.write.mode("overwrite").parquet(f"{out}/truth")
    pts = spark.read.parquet(f"{out}/points")
    return pts.select(F.col("dataset_id").cast("long"), "point_id", F.col("batch_no").cast("int"), "label", "features")


def generated_strategy_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The whole experiment on generated data: blobs from the dataset specs
    in ten batches, all strategies, final centers scored against the
    generated centers."""
    from lodestone.operators.matching import center_error
    from lodestone.plans.benchmark import all_histories

    points, seeds, truth = generate(spark, base, n_batches=10)
    folder = f"{work_dir(spark, 'generated_points')}/points"
    points.select("dataset_id", "batch_no", "features").write.parquet(folder)
    points = spark.read.parquet(folder)
    hist = all_histories(spark, points, seeds)
    last = hist.groupBy("dataset_id").agg(F.max("batch_no").alias("last"))
    final = hist.join(last, "dataset_id").where(F.col("batch_no") == F.col("last"))
    final = final.withColumn("decay", F.coalesce("decay", F.lit(-1.0)))
    scores = center_error(final, truth, ["dataset_id", "strategy", "decay"])
    totals = hist.withColumn("decay", F.coalesce("decay", F.lit(-1.0))).groupBy(
        "dataset_id", "strategy", "decay").agg(F.sum("passes").cast("int").alias("total_passes"),
                                               F.max("rows_seen").alias("rows_seen"))
    res = scores.join(totals, ["dataset_id", "strategy", "decay"])
    return res.select("dataset_id", "strategy",
                      F.when(F.col("decay") >= 0, F.col("decay")).alias("decay"),
                      F.col("center_error").alias("final_error"), "total_passes", "rows_seen")
