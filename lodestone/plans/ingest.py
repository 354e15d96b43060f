"""Ingestion and data-quality jobs over the landed feature files.

Every job starts from :func:`lodestone.sources.points.line_identities`: one
row per point identity ``(file_path, line_no)`` however often it landed, with
its parse result.  Outputs that are tables of record (points, quarantine)
are also written, partitioned, by the ``write_*`` helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.text import batch_number
from lodestone.session import work_dir
from lodestone.sources.points import (labelled_points, load_label_identities,
                                      load_line_identities, quarantine, valid_points)
from lodestone.sources.tables import dataset_specs, read_table


def parse_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Classify every landed point line identity as valid or bad (with its
    reason) and count its deliveries."""
    ident = load_line_identities(spark, base)
    return ident.select(
        "dataset_id", "batch_no", "file_path", "line_no",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("bad")).alias("status"),
        "reason", "deliveries")


def write_points(points: DataFrame, bad: DataFrame, path: str) -> None:
    """Write the points table partitioned by dataset and batch, and the
    quarantine of bad lines next to it.  Rows of one batch are brought together
    first, large batches in several tasks, so that few files are written."""
    points = points.hint("rebalance", F.col("dataset_id"), F.col("batch_no"))
    points.write.mode("overwrite").partitionBy("dataset_id", "batch_no").parquet(
        f"{path}/points")
    bad.hint("rebalance", F.col("dataset_id")).write.mode("overwrite").partitionBy("dataset_id").parquet(f"{path}/quarantine")


def ingest_point_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load every landed feature file into a validated points table, each
    point once (earliest landing), and quarantine bad lines with a reason.

    The points table is written partitioned by dataset_id and batch_no, so a
    later job reading one batch prunes to its files.
    """
    ident = load_line_identities(spark, base)
    out = out or work_dir(spark, "ingest_point_files")
    write_points(valid_points(ident), quarantine(ident), out)
    pts = spark.read.parquet(f"{out}/points")
    return pts.select(F.col("dataset_id").cast("long").alias("dataset_id"),
                      F.col("batch_no").cast("int").alias("batch_no"),
                      "file_path", "line_no", "features", "landed_at")


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Bad point line identities per dataset and reason, with their files."""
    bad = quarantine(load_line_identities(spark, base))
    return bad.groupBy("dataset_id", "reason").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.countDistinct("file_path").alias("files"))


def batch_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and numeric batch: files, line identities, valid and bad
    lines, and first and last landing time over all deliveries."""
    ident = load_line_identities(spark, base)
    return ident.groupBy("dataset_id", "batch_no").agg(
        F.countDistinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("valid_points"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("last_landed").alias("last_landed"))


def late_files(spark: SparkSession, base: str) -> DataFrame:
    """Feature files that first landed after a file of a later batch of the
    same dataset; overtaken_by counts those later batches.

    Works on one row per file (not per line).  For each dataset and batch the
    earliest first landing of any greater batch is found with a window over
    per-batch minima; only files that are late are compared in detail.
    """
    pl = read_table(spark, base, "point_lines").select("dataset_id", "file_path", "landed_at")
    files = pl.groupBy("dataset_id", "file_path").agg(F.min("landed_at").alias("first_landed"))
    files = files.withColumn("batch_no", batch_number(F.col("file_path")))
    per_batch = files.groupBy("dataset_id", "batch_no").agg(
        F.min("first_landed").alias("batch_first"))
    later = Window.partitionBy("dataset_id").orderBy(F.col("batch_no").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("later_first", F.min("batch_first").over(later))
    cand = files.join(per_batch.select("dataset_id", "batch_no", "later_first"),
                      ["dataset_id", "batch_no"]).where(
        F.col("later_first") < F.col("first_landed"))
    pairs = cand.alias("f").join(
        per_batch.select("dataset_id", F.col("batch_no").alias("b2"), "batch_first").alias("b"),
        "dataset_id").where((F.col("b2") > F.col("batch_no"))
                            & (F.col("batch_first") < F.col("first_landed")))
    return pairs.groupBy("dataset_id", "file_path", "batch_no", "first_landed").agg(
        F.countDistinct("b2").alias("overtaken_by")).select(
        "dataset_id", "file_path", F.col("batch_no").cast("int").alias("batch_no"),
        "first_landed", "overtaken_by")


def redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Feature files whose lines arrived more than once, with delivery counts."""
    pl = read_table(spark, base, "point_lines").select(
        "dataset_id", "file_path", "line_no", "landed_at")
    per_file = pl.groupBy("file_path").agg(
        F.max("dataset_id").alias("dataset_id"),
        F.countDistinct("landed_at").alias("deliveries"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("lines"))
    return per_file.where(F.col("rows") > F.col("lines")).select(
        "dataset_id", "file_path", "deliveries", "rows", "lines",
        (F.col("rows") - F.col("lines")).alias("extra_rows"))


def dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per dataset: valid and bad lines, batches, labelled points,
    per-coordinate ranges, and whether seeds and true centers are usable."""
    from lodestone.sources.centers import load_center_status

    ident = load_line_identities(spark, base)
    pts = valid_points(ident)
    labels = load_label_identities(spark, base)
    lab = labelled_points(pts, labels)
    counts = ident.groupBy("dataset_id").agg(
        F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("valid_points"),
        F.sum(F.when(F.col("reason").isNotNull(), 1).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.countDistinct(F.when(F.col("reason").isNull(), F.col("batch_no"))).alias("batches"))
    labelled = lab.where(F.col("label").isNotNull()).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("labelled_points"))
    coords = pts.select("dataset_id", F.posexplode("features").alias("pos", "v")).groupBy(
        "dataset_id", "pos").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranges = coords.groupBy("dataset_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "lo"))),
                    lambda e: e["lo"]).alias("coord_min"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "hi"))),
                    lambda e: e["hi"]).alias("coord_max"))
    status = load_center_status(spark, base).groupBy("dataset_id").agg(
        F.max(F.when((F.col("role") == "seed") & (F.col("status") == "ok"), True)
              .otherwise(False)).alias("has_seeds"),
        F.max(F.when((F.col("role") == "truth") & (F.col("status") == "ok"), True)
              .otherwise(False)).alias("has_truth"))
    ds = dataset_specs(spark, base).select("dataset_id")
    out = ds.join(counts, "dataset_id", "left").join(labelled, "dataset_id", "left").join(
        ranges, "dataset_id", "left").join(status, "dataset_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dataset_id",
        F.coalesce("valid_points", zero).alias("valid_points"),
        F.coalesce("bad_lines", zero).alias("bad_lines"),
        F.coalesce("batches", zero).alias("batches"),
        F.coalesce("labelled_points", zero).alias("labelled_points"),
        "coord_min", "coord_max",
        F.coalesce("has_seeds", F.lit(False)).alias("has_seeds"),
        F.coalesce("has_truth", F.lit(False)).alias("has_truth"))


def approx_distinct_points(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Valid point identities and an estimate of distinct feature vectors per
    dataset (HyperLogLog++ sketch over a hash of the vector; -0.0 counts as
    0.0)."""
    pts = valid_points(load_line_identities(spark, base))
    norm = F.transform("features", lambda v: v + F.lit(0.0))
    key = F.xxhash64(norm)
    return pts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("valid_points"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("distinct_points"))


def approx_coordinate_quantiles(spark: SparkSession, base: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per dataset and coordinate
    (mergeable percentile sketches; no group is gathered in one task)."""
    pts = valid_points(load_line_identities(spark, base))
    ex = pts.select("dataset_id", F.posexplode("features").alias("coord", "v"))
    q = F.percentile_approx("v", [0.01, 0.5, 0.99], accuracy)
    out = ex.groupBy("dataset_id", "coord").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("dataset_id", F.col("coord").cast("int").alias("coord"), "n",
                      F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p99"))


def finished_cutoffs(spark: SparkSession, table_dir: str) -> list[int]:
    """Cutoffs (microseconds) whose runs wrote all their rows."""
    root = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_cutoffs")
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(root.suffix("/cutoff=*/_SUCCESS")) if fs.exists(root) else []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def read_finished(spark: SparkSession, table_dir: str, name: str, cutoffs: list[int]) -> DataFrame:
    """The rows that finished runs wrote; what a stopped run left is not read."""
    return spark.read.parquet(*(f"{table_dir}/{name}/cutoff={c}" for c in cutoffs))


def upsert_points(spark: SparkSession, point_lines: DataFrame, specs: DataFrame,
                  table_dir: str, cutoff) -> None:
    """Merge the lines landed at or before ``cutoff`` into the points table.

    New identities ``(file_path, line_no)`` are parsed and inserted (valid
    ones into ``points``, bad ones once into ``quarantine``); identities
    already present are left as they are.  Each run writes into its own
    folder named by the cutoff, with overwrite, so rerunning a cutoff (or a
    run stopped midway and started again) replaces its own output; the
    processed cutoff is recorded under ``_cutoffs`` after both writes.
    """
    from lodestone.sources.points import line_identities

    key = int(cutoff.timestamp() * 1_000_000)
    landed = point_lines.where(F.col("landed_at") <= F.lit(cutoff))
    ident = line_identities(landed, specs)
    others = [c for c in finished_cutoffs(spark, table_dir) if c != key]
    for name in ("points", "quarantine") if others else ():
        seen = read_finished(spark, table_dir, name, others).select("file_path", "line_no")
        ident = ident.join(seen, ["file_path", "line_no"], "left_anti")
    ident = ident.persist()
    try:
        valid_points(ident).write.mode("overwrite").parquet(
            f"{table_dir}/points/cutoff={key}")
        quarantine(ident).write.mode("overwrite").parquet(
            f"{table_dir}/quarantine/cutoff={key}")
    finally:
        ident.unpersist()
    spark.createDataFrame([(cutoff,)], "cutoff timestamp").write.mode("overwrite").parquet(
        f"{table_dir}/_cutoffs/cutoff={key}")


def incremental_point_upsert(spark: SparkSession, base: str, cutoffs: int = 3,
                             table_dir: str | None = None) -> DataFrame:
    """Merge landed feature lines into the points table run by run.

    The runs use increasing cutoffs (landing-time quantiles, the last at the
    greatest landed_at); the table after the last run equals a one-shot
    ingestion: every valid identity once, with its earliest landing.  Given a
    lasting ``table_dir``, a stopped job goes on after its last finished run.
    """
    pl = read_table(spark, base, "point_lines").select(
        "dataset_id", "file_path", "line_no", "line", "landed_at")
    specs = dataset_specs(spark, base)
    probs = [i / cutoffs for i in range(1, cutoffs)]
    marks = pl.agg(F.percentile_approx("landed_at", probs).alias("q") if probs else
                   F.lit(None).alias("q"), F.max("landed_at").alias("top")).first()
    steps = sorted(set((list(marks["q"]) if marks["q"] else []) + [marks["top"]]))
    table_dir = table_dir or work_dir(spark, "incremental_point_upsert")
    done = max(finished_cutoffs(spark, table_dir), default=None)
    for cutoff in steps:
        if done is None or int(cutoff.timestamp() * 1_000_000) > done:
            upsert_points(spark, pl, specs, table_dir, cutoff)
    pts = read_finished(spark, table_dir, "points", finished_cutoffs(spark, table_dir))
    return pts.select("dataset_id", F.col("batch_no").cast("int").alias("batch_no"),
                      "file_path", "line_no", "features", "landed_at")
