"""Batch k-means jobs over the landed point files.

Each job fits every dataset with usable seeds at once (see
:mod:`lodestone.operators.lloyd`); models are scored against the true centers
with :mod:`lodestone.operators.matching`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.vectors import centers_array, explode_centers
from lodestone.operators.assign import assign, cluster_sizes, model_bytes, with_model
from lodestone.operators.lloyd import fit_all, fit_chains, fit_prefixes, member_counts
from lodestone.operators.matching import center_error
from lodestone.session import work_dir
from lodestone.sources.centers import load_seeds, load_truth
from lodestone.sources.points import load_labelled_points, load_valid_points


def fit_input(spark: SparkSession, base: str):
    """Valid points and seeds.  The points are parsed once and kept as a table, as
    a job reads them several times: to fit, to count and to assign them."""
    folder = f"{work_dir(spark, 'points')}/valid"
    load_valid_points(spark, base).drop("landed_at").write.parquet(folder)
    return spark.read.parquet(folder), load_seeds(spark, base)


def fitted_models(spark: SparkSession, base: str):
    """Valid points and the all-data fit of every dataset with usable seeds."""
    points, seeds = fit_input(spark, base)
    return points, fit_all(points, seeds)


def final_assignment(points: DataFrame, models: DataFrame) -> DataFrame:
    """Points with cluster_id and sq_dist against their dataset's model."""
    size = model_bytes(models)
    return assign(with_model(points, models.select("dataset_id", "centers"),
                             "dataset_id", size))


def lloyd_fit_all(spark: SparkSession, base: str) -> DataFrame:
    """Fit k-means on all valid points of each dataset from its seeds.

    One row per dataset and cluster: center, passes, and the size and summed
    squared distance of the points nearest the final center.
    """
    points, models = fitted_models(spark, base)
    sizes = cluster_sizes(final_assignment(points, models), ["dataset_id"])
    out = explode_centers(models.select("dataset_id", "centers", "passes"))
    out = out.join(sizes, ["dataset_id", "cluster_id"], "left")
    return out.select(
        "dataset_id", "cluster_id", "center", F.col("passes").cast("int").alias("passes"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
        F.coalesce(F.col("sse"), F.lit(0.0)).cast("double").alias("sse"))


def _fitted_labels(spark: SparkSession, base: str) -> DataFrame:
    points = load_labelled_points(spark, base)
    seeds = load_seeds(spark, base)
    models = fit_all(points.select("dataset_id", "batch_no", "features"), seeds)
    labelled = points.where(F.col("label").isNotNull())
    return final_assignment(labelled, models)


def cluster_label_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Cross-count fitted clusters against known labels per dataset."""
    a = _fitted_labels(spark, base)
    return a.groupBy("dataset_id", "cluster_id", "label").agg(
        F.count(F.lit(1)).alias("points"))


def cluster_purity(spark: SparkSession, base: str) -> DataFrame:
    """Purity of each dataset's fitted clusters against its labels."""
    conf = cluster_label_confusion(spark, base)
    best = conf.groupBy("dataset_id", "cluster_id").agg(
        F.max("points").alias("top"), F.sum("points").alias("n"))
    return best.groupBy("dataset_id").agg(
        F.sum("n").cast("bigint").alias("labelled_points"),
        (F.sum("top") / F.sum("n")).cast("double").alias("purity"))


def approx_distance_quantiles(spark: SparkSession, base: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile member distance per cluster.

    ``percentile_approx`` keeps a mergeable sketch per group, so a cluster of
    any size is summarized without gathering its points.
    """
    points, models = fitted_models(spark, base)
    a = final_assignment(points, models).withColumn("d", F.sqrt("sq_dist"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    out = a.groupBy("dataset_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("dataset_id", "cluster_id", "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def last_batches(points: DataFrame) -> DataFrame:
    """dataset_id, last_batch: the greatest batch_no holding valid points."""
    return points.groupBy("dataset_id").agg(F.max("batch_no").alias("last_batch"))


def batch_rows(points: DataFrame) -> DataFrame:
    """dataset_id, batch_no (1..last), new_rows and cumulative rows_seen.

    Batch counts are one row per dataset and batch; the running sum is a
    window over that small table.
    """
    counts = points.groupBy("dataset_id", "batch_no").agg(F.count(F.lit(1)).alias("new_rows"))
    grid = last_batches(points).select(
        "dataset_id", F.explode(F.sequence(F.lit(1), F.col("last_batch"))).alias("batch_no"))
    out = grid.join(counts, ["dataset_id", "batch_no"], "left").withColumn(
        "new_rows", F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("dataset_id").orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("rows_seen", F.sum("new_rows").over(w).cast("bigint"))


def cumulative_history(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """Refit from the seeds on batches 1..t for every t, all t in one loop.

    Rows: dataset_id, batch_no, cluster_id, center, rows_seen, passes, size.
    """
    fits = fit_prefixes(points, seeds, last_batches(points))
    sizes = member_counts(points, fits, ["dataset_id", "t"], "prefix")
    out = explode_centers(fits.select("dataset_id", "t", "centers", "passes", "rows"))
    out = out.join(sizes, ["dataset_id", "t", "cluster_id"], "left")
    return out.select(
        "dataset_id", F.col("t").cast("int").alias("batch_no"), "cluster_id", "center",
        F.col("rows").cast("bigint").alias("rows_seen"), F.col("passes").cast("int").alias("passes"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))


def chain_history(points: DataFrame, seeds: DataFrame, strategy: str) -> DataFrame:
    """Warm start or weighted merge over each dataset's batches in order.

    Rows: dataset_id, batch_no, cluster_id, center, rows_seen, passes, size.
    A batch without valid points repeats the previous model with 0 passes.
    """
    return chain_histories(points, seeds, [strategy]).drop("strategy")


def chain_histories(points: DataFrame, seeds: DataFrame, strategies: list[str]) -> DataFrame:
    """:func:`chain_history` for several strategies, fitted in one loop.

    Rows: dataset_id, strategy, batch_no, cluster_id, center, rows_seen,
    passes, size.
    """
    steps = fit_chains(points, seeds, strategies)
    keys = ["dataset_id", "strategy"]
    grid = batch_rows(points).join(seeds.select("dataset_id"), "dataset_id").withColumn(
        "strategy", F.explode(F.array(*[F.lit(x) for x in strategies])))
    # every batch 1..last: take the latest recorded step at or before it
    s = steps.withColumnRenamed("dataset_id", "s_dataset_id").withColumnRenamed(
        "strategy", "s_strategy").alias("s")
    cond = ((F.col("g.dataset_id") == F.col("s.s_dataset_id"))
            & (F.col("g.strategy") == F.col("s.s_strategy"))
            & (F.col("s.batch_no") <= F.col("g.batch_no")))
    g = grid.alias("g").join(s, cond, "left")
    w = Window.partitionBy(F.col("g.dataset_id"), F.col("g.strategy"),
                           F.col("g.batch_no")).orderBy(F.col("s.batch_no").desc_nulls_last())
    g = g.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    same = F.col("s.batch_no") == F.col("g.batch_no")
    merged_rows = F.col("g.strategy") == F.lit("weighted_merge")
    hist = g.select(
        F.col("g.dataset_id").alias("dataset_id"), F.col("g.strategy").alias("strategy"),
        F.col("g.batch_no").alias("batch_no"), F.col("s.centers").alias("centers"),
        F.when(same, F.col("s.fit")).alias("fit"),
        F.when(same, F.col("s.passes")).otherwise(F.lit(0)).alias("passes"),
        F.when(merged_rows, F.col("s.rows_seen")).otherwise(F.col("g.rows_seen"))
        .alias("rows_seen"))
    hist = hist.join(seeds.select("dataset_id", F.col("centers").alias("seed")), "dataset_id")
    hist = hist.withColumn("centers", F.coalesce("centers", "seed")).withColumn(
        "rows_seen", F.coalesce(F.col("rows_seen"), F.lit(0)).cast("bigint")).drop("seed")
    # size: points of batch t nearest to that step's fit
    fits = hist.where(F.col("fit").isNotNull()).select(
        "dataset_id", "strategy", F.col("batch_no").alias("t"), F.col("fit").alias("centers"))
    sizes = member_counts(points, fits, [*keys, "t"], "stage").withColumnRenamed("t", "batch_no")
    out = explode_centers(hist.select(*keys, "batch_no", "centers", "rows_seen", "passes"))
    out = out.join(sizes, [*keys, "batch_no", "cluster_id"], "left")
    return out.select(
        "dataset_id", "strategy", F.col("batch_no").cast("int").alias("batch_no"),
        "cluster_id", "center", "rows_seen", F.col("passes").cast("int").alias("passes"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"))


def write_history(spark: SparkSession, base: str, history: DataFrame, name: str,
                  out: str | None = None) -> DataFrame:
    """Write a strategy's model history partitioned by dataset, and the
    matched center error of each dataset's last model (where its true
    centers are usable) next to it; return the written history."""
    out = out or work_dir(spark, name)
    history.repartition("dataset_id").write.mode("overwrite").partitionBy("dataset_id").parquet(f"{out}/history")
    written = spark.read.parquet(f"{out}/history").withColumn("dataset_id", F.col("dataset_id").cast("long"))
    last = written.groupBy("dataset_id").agg(F.max("batch_no").alias("_last"))
    final = written.join(last, "dataset_id").where(F.col("batch_no") == F.col("_last"))
    models = centers_array(final, ["dataset_id", "batch_no"])
    center_error(models, load_truth(spark, base), ["dataset_id", "batch_no"]).write.mode(
        "overwrite").parquet(f"{out}/scores")
    return written.select(*history.columns)


def cumulative_refit_job(spark: SparkSession, base: str) -> DataFrame:
    """Refit from the original seeds on all valid points of batches 1..t, for
    every batch t; the model history per dataset and batch is written, with
    the last model's center error."""
    points, seeds = fit_input(spark, base)
    return write_history(spark, base, cumulative_history(points, seeds), "cumulative_refit")


def warm_start_job(spark: SparkSession, base: str) -> DataFrame:
    """Fit each new batch alone from the previous batch's centers; the
    history is written, with the last model's center error."""
    points, seeds = fit_input(spark, base)
    return write_history(spark, base, chain_history(points, seeds, "warm_start"), "warm_start")


def weighted_merge_job(spark: SparkSession, base: str) -> DataFrame:
    """Warm-start each batch, then blend old and new centers by row counts;
    the history (with rows_seen) is written, with the last model's center
    error."""
    points, seeds = fit_input(spark, base)
    return write_history(spark, base, chain_history(points, seeds, "weighted_merge"),
                         "weighted_merge")


def cumulative_prefix_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and batch t: new valid points and the size of batches 1..t."""
    return batch_rows(load_valid_points(spark, base)).select(
        "dataset_id", F.col("batch_no").cast("int").alias("batch_no"), "new_rows", "rows_seen")

