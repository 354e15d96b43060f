"""Strategy comparison jobs: run every update strategy and score its models.

All four strategies run on the same valid points and seeds; each produces a
model history per dataset and batch, which is scored against the dataset's
true centers with the matched center error.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.functions.vectors import centers_array
from lodestone.operators.assign import small_side
from lodestone.operators.matching import center_error
from lodestone.plans.fits import batch_rows, chain_histories, chain_history, cumulative_history, fit_input
from lodestone.plans.online import DECAYS, fold_batches
from lodestone.session import work_dir
from lodestone.sources.centers import load_truth

BATCH_STRATEGIES = ("cumulative", "warm_start", "weighted_merge")


def _as_models(hist: DataFrame, strategy: str | None = None) -> DataFrame:
    """Per-cluster history rows -> one model row per dataset (strategy) and
    batch."""
    if strategy is not None:
        hist = hist.withColumn("strategy", F.lit(strategy))
    keys = ["dataset_id", "strategy", "batch_no"]
    models = centers_array(hist, keys)
    meta = hist.groupBy(*keys).agg(
        F.max("passes").alias("passes"), F.max("rows_seen").alias("rows_seen"))
    return models.join(meta, keys).select(
        "dataset_id", "strategy", F.lit(None).cast("double").alias("decay"),
        "batch_no", "centers", F.col("passes").cast("int"), F.col("rows_seen").cast("bigint"))


def batch_strategy_history(points: DataFrame, seeds: DataFrame, strategy: str) -> DataFrame:
    if strategy == "cumulative":
        return _as_models(cumulative_history(points, seeds), strategy)
    return _as_models(chain_history(points, seeds, strategy), strategy)


def chain_strategies_history(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """Warm start and weighted merge model histories from one shared loop."""
    return _as_models(chain_histories(points, seeds, ["warm_start", "weighted_merge"]))


def online_history(spark: SparkSession, points: DataFrame, seeds: DataFrame,
                   decays=DECAYS) -> DataFrame:
    """Online models after every batch 1..last, for each decay."""
    _, snaps = fold_batches(points, seeds, decays, work_dir(spark, "online_history"))
    hist = snaps.select("dataset_id", "decay", F.col("tag").cast("int").alias("batch_no"),
                        "cluster_id", F.col("center"))
    models = centers_array(hist, ["dataset_id", "decay", "batch_no"])
    rows = batch_rows(points).select("dataset_id", "batch_no", "rows_seen")
    return models.join(rows, ["dataset_id", "batch_no"]).select(
        "dataset_id", F.lit("online").alias("strategy"), "decay", "batch_no", "centers",
        F.lit(None).cast("int").alias("passes"), "rows_seen")


def _scorable(spark, base):
    points, seeds = fit_input(spark, base)
    truth = load_truth(spark, base)
    seeds = seeds.join(truth.select("dataset_id"), "dataset_id")
    return points, seeds, truth


def all_histories(spark: SparkSession, points, seeds) -> DataFrame:
    parts = [batch_strategy_history(points, seeds, "cumulative"),
             chain_strategies_history(points, seeds),
             online_history(spark, points, seeds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.checkpoint(eager=True)


def _scored(hist: DataFrame, truth: DataFrame) -> DataFrame:
    """History rows with center_error and matching (decay null -> key -1)."""
    keys = ["dataset_id", "strategy", "dkey", "batch_no"]
    h = hist.withColumn("dkey", F.coalesce("decay", F.lit(-1.0)))
    scores = center_error(h, truth, keys)
    return h.join(scores, keys).drop("dkey")


def strategy_error_curve(spark: SparkSession, base: str) -> DataFrame:
    """Center error after every batch for each strategy (online: each decay)."""
    points, seeds, truth = _scorable(spark, base)
    hist = all_histories(spark, points, seeds)
    s = _scored(hist, truth)
    return s.select("dataset_id", "strategy", "decay", F.col("batch_no").cast("int"),
                    "center_error", "rows_seen")


def strategy_benchmark(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Final center error, total Lloyd passes and rows used of every strategy
    per dataset; model histories and scores are written."""
    points, seeds, truth = _scorable(spark, base)
    hist = all_histories(spark, points, seeds)
    last = hist.groupBy("dataset_id").agg(F.max("batch_no").alias("last"))
    final = hist.join(last, "dataset_id").where(F.col("batch_no") == F.col("last"))
    totals = hist.withColumn("dkey", F.coalesce("decay", F.lit(-1.0))).groupBy(
        "dataset_id", "strategy", "dkey").agg(F.sum("passes").cast("int").alias("total_passes"))
    scored = _scored(final.drop("last"), truth).withColumn(
        "dkey", F.coalesce("decay", F.lit(-1.0)))
    res = scored.join(totals, ["dataset_id", "strategy", "dkey"])
    res = res.select("dataset_id", "strategy", "decay", F.col("center_error").alias("final_error"),
                     F.when(F.col("strategy") == "online", F.lit(None).cast("int"))
                     .otherwise(F.col("total_passes")).alias("total_passes"), "rows_seen")
    out = out or work_dir(spark, "strategy_benchmark")
    hist.write.mode("overwrite").partitionBy("strategy").parquet(f"{out}/histories")
    res.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def strategy_timing_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Wall time and throughput of each update strategy by size of dataset.

    Datasets of one size class (the power of ten below their number of points)
    run together, each strategy on its own.  Per strategy and dataset: passes
    over its points, ``rows``, the points read in all these passes, and of the
    class its least size ``size_from``, wall seconds and rows per second.
    """
    points, seeds, _ = _scorable(spark, base)
    sizes = points.join(seeds.select("dataset_id"), "dataset_id").groupBy("dataset_id").agg(
        F.pow(F.lit(10), F.length(F.count(F.lit(1)).cast("string")) - 1).cast("bigint").alias("size_from"))
    sizes = sizes.checkpoint(eager=True)
    classes = [r["size_from"] for r in sizes.select("size_from").distinct().orderBy("size_from").collect()]
    timed = [_timed_run(spark, points, seeds, sizes.where(F.col("size_from") == size), strategy)
             for size in classes for strategy in BATCH_STRATEGIES + ("online",)]
    empty = spark.createDataFrame([], "strategy string, dataset_id bigint, size_from bigint, passes bigint, "
                                      "rows bigint, wall_s double, rows_per_s double")
    return reduce(DataFrame.unionByName, timed, empty)


def _timed_run(spark: SparkSession, points: DataFrame, seeds: DataFrame, chosen: DataFrame,
               strategy: str) -> DataFrame:
    """One strategy run and timed on the ``chosen`` datasets."""
    ids = small_side(chosen.select("dataset_id"), chosen.count() * 16)
    points, seeds = points.join(ids, "dataset_id"), seeds.join(ids, "dataset_id")
    start = time.monotonic()
    if strategy == "online":
        hist = online_history(spark, points, seeds, (1.0,))
    else:
        hist = batch_strategy_history(points, seeds, strategy)
    hist = hist.checkpoint(eager=True)
    seconds = time.monotonic() - start
    # a cumulative fit reads all batches so far in each pass, the others only the new one
    read = F.col("seen" if strategy == "cumulative" else "new_rows")
    passes = F.coalesce("passes", F.lit(1))
    batches = batch_rows(points).withColumnRenamed("rows_seen", "seen")
    per = hist.join(batches, ["dataset_id", "batch_no"]).groupBy("dataset_id").agg(
        F.sum(passes).cast("bigint").alias("passes"), F.sum(passes * read).cast("bigint").alias("rows"))
    per = per.join(chosen, "dataset_id").checkpoint(eager=True)
    total = per.agg(F.sum("rows")).first()[0] or 0
    return per.select(F.lit(strategy).alias("strategy"), "dataset_id", "size_from", "passes", "rows",
                      F.lit(seconds).alias("wall_s"), F.lit(total / seconds).alias("rows_per_s"))
