"""Jobs over labelled points: the label files joined to the valid points.

A label identity ``(points_file, line_no)`` names the point it labels; the
join to points is an equi-join on the point identity, which has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.functions.vectors import nearest
from lodestone.operators.assign import model_bytes, small_side, with_model
from lodestone.session import work_dir
from lodestone.sources.text_files import vector_line
from lodestone.sources.points import (load_label_identities, load_labelled_points,
                                      load_line_identities, together, valid_points)


def label_join(spark: SparkSession, base: str) -> DataFrame:
    """Each valid point with its label (null when it has no readable label)."""
    return load_labelled_points(spark, base).select(
        "dataset_id", F.col("batch_no").cast("int").alias("batch_no"), "file_path",
        "line_no", "features", "label")


def _labelled(spark, base) -> DataFrame:
    return load_labelled_points(spark, base).where(F.col("label").isNotNull())


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Labelled valid points per dataset and label, with their share."""
    counts = _labelled(spark, base).groupBy("dataset_id", "label").agg(
        F.count(F.lit(1)).alias("points"))
    w = Window.partitionBy("dataset_id")
    return counts.withColumn("share", F.col("points") / F.sum("points").over(w))


def label_means(labelled: DataFrame) -> DataFrame:
    """dataset_id, label, n, center: the mean of each label's points."""
    ex = labelled.select("dataset_id", "label", F.posexplode("features").alias("pos", "v"))
    per = ex.groupBy("dataset_id", "label", "pos").agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("n"))
    return per.groupBy("dataset_id", "label").agg(
        F.max("n").alias("n"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s", "n"))),
                    lambda e: e["s"] / e["n"]).alias("center"))


def label_mean_centers(spark: SparkSession, base: str) -> DataFrame:
    """Each blob's center estimated as the mean of its labelled valid points."""
    return label_means(_labelled(spark, base)).select("dataset_id", "label", "n", "center")


def label_file_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Per feature file of a labelled dataset: valid, labelled and unlabelled
    points, labels without a valid point, and unreadable labels.

    A full outer join on the point identity lines up both sides; everything
    after it is one aggregate per file.
    """
    ident = load_line_identities(spark, base)
    pts = valid_points(ident).select("dataset_id", "file_path", "line_no", F.lit(1).alias("pt"))
    labels = load_label_identities(spark, base)
    lab = labels.select(F.col("points_file").alias("file_path"), "line_no",
                        F.col("dataset_id").alias("l_dataset_id"), "label")
    both = pts.join(lab, ["file_path", "line_no"], "full_outer")
    is_point = F.col("pt").isNotNull()
    has_label_row = F.col("l_dataset_id").isNotNull()
    out = both.groupBy("file_path").agg(
        F.max(F.coalesce("dataset_id", "l_dataset_id")).alias("dataset_id"),
        F.sum(F.when(is_point, 1).otherwise(0)).cast("bigint").alias("valid_points"),
        F.sum(F.when(is_point & F.col("label").isNotNull(), 1).otherwise(0)).cast("bigint")
        .alias("labelled_points"),
        F.sum(F.when(has_label_row & ~is_point, 1).otherwise(0)).cast("bigint")
        .alias("orphan_labels"),
        F.sum(F.when(has_label_row & F.col("label").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("bad_labels"))
    labelled_ds = labels.select("dataset_id").distinct()
    files = ident.select("dataset_id", "file_path").distinct().join(labelled_ds, "dataset_id")
    out = files.join(out.drop("dataset_id"), "file_path", "left").na.fill(
        0, ["valid_points", "labelled_points", "orphan_labels", "bad_labels"])
    return out.select("dataset_id", "file_path", "valid_points", "labelled_points",
                      (F.col("valid_points") - F.col("labelled_points")).alias("unlabelled_points"),
                      "orphan_labels", "bad_labels")


def seed_centers_from_labels(spark: SparkSession, base: str) -> DataFrame:
    """For each dataset and label, the first labelled valid point in point
    order (batch_no, file_path, line_no): its identity and features."""
    lab = _labelled(spark, base)
    order = F.struct("batch_no", "file_path", "line_no")
    first = lab.groupBy("dataset_id", "label").agg(
        F.min_by(F.struct("file_path", "line_no", "features"), order).alias("p"))
    return first.select("dataset_id", "label", "p.file_path", "p.line_no",
                        F.col("p.features").alias("center"))


def density_grid(spark: SparkSession, base: str, cell: float = 0.1) -> DataFrame:
    """Valid points per label (null: unlabelled) on a grid of the first two
    coordinates, the data behind a scatter view."""
    pts = load_labelled_points(spark, base)
    c = F.lit(float(cell))
    return pts.groupBy(
        "dataset_id", "label",
        F.floor(F.col("features")[0] / c).cast("bigint").alias("cell_x"),
        F.floor(F.col("features")[1] / c).cast("bigint").alias("cell_y")).agg(
        F.count(F.lit(1)).alias("points"))


def nearest_center_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Learn one centroid per label from batches before the last labelled one
    and predict that batch by nearest centroid; report accuracy."""
    # labels are joined once; all steps below read the labelled points
    kept = f"{work_dir(spark, 'labelled_points')}/rows"
    _labelled(spark, base).select("dataset_id", "batch_no", "label", "features").write.parquet(kept)
    lab = spark.read.parquet(kept)
    last = lab.groupBy("dataset_id").agg(F.max("batch_no").alias("L"))
    lab = lab.join(small_side(last, last.count() * 16), "dataset_id")
    train = lab.where(F.col("batch_no") < F.col("L"))
    test = lab.where(F.col("batch_no") == F.col("L"))
    means = label_means(train)
    # centroids of all labels as one array per dataset, plus their label ids
    models = means.groupBy("dataset_id").agg(F.array_sort(F.collect_list(
        F.struct("label", "center"))).alias("m"))
    models = models.select("dataset_id", F.transform("m", lambda e: e["center"]).alias("centers"),
                           F.transform("m", lambda e: e["label"]).alias("labels"))
    size = model_bytes(models)
    scored = with_model(test, models, "dataset_id", size)
    scored = scored.withColumn("pred", F.element_at(
        "labels", nearest(F.col("features"), F.col("centers"))["i"] + 1))
    acc = scored.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("test_points"),
        F.sum(F.when(F.col("pred") == F.col("label"), 1).otherwise(0)).alias("correct"))
    n_train = means.groupBy("dataset_id").agg(F.sum("n").alias("train_points"))
    out = n_train.join(acc, "dataset_id", "left")
    return out.select("dataset_id", "train_points",
                      F.coalesce("test_points", F.lit(0)).cast("bigint").alias("test_points"),
                      (F.col("correct") / F.col("test_points")).cast("double").alias("accuracy"))


def export_labelled_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Labelled points as headerless CSV lines (features then the label, each
    written like C's %.18e: the exact binary value rounded to 18 fraction
    digits), written one folder per dataset and batch, and as Parquet with
    features and label."""
    lab = together(_labelled(spark, base)).sortWithinPartitions("dataset_id", "batch_no")
    line = vector_line(F.col("features"), F.col("label"))
    rows = lab.select("dataset_id", F.col("batch_no").cast("int").alias("batch_no"),
                      "file_path", "line_no", line.alias("csv_line"), "features", "label")
    # labels are joined and lines formatted once, for both exports and the result
    kept = f"{work_dir(spark, 'labelled_lines')}/rows"
    rows.write.parquet(kept)
    rows = spark.read.parquet(kept)
    out = out or work_dir(spark, "export_labelled_csv")
    rows.select("dataset_id", "batch_no", "csv_line").write.mode("overwrite").partitionBy(
        "dataset_id", "batch_no").text(f"{out}/csv")
    rows.select("dataset_id", "batch_no", "file_path", "line_no", "features", "label").write.mode(
        "overwrite").partitionBy("dataset_id", "batch_no").parquet(f"{out}/parquet")
    return rows.select("dataset_id", "batch_no", "file_path", "line_no", "csv_line")
