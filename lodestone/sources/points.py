"""Landed feature and label lines turned into validated point tables.

A point is identified by ``(file_path, line_no)``; re-deliveries of a file
repeat identities, so every table here first collapses deliveries with a
partial (map-side) aggregate and then parses each identity once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.text import batch_number, parse_label, with_parsed_vector
from lodestone.sources.tables import dataset_specs, read_table

FILE_LINES = 1_000_000


def line_identities(point_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per ``(file_path, line_no)`` with its parse result.

    Columns: dataset_id, batch_no, file_path, line_no, line, landed_at
    (earliest delivery), last_landed, deliveries, k, dim, reason, features.
    """
    ident = point_lines.groupBy("file_path", "line_no").agg(
        F.max("dataset_id").alias("dataset_id"),
        F.max("line").alias("line"),
        F.min("landed_at").alias("landed_at"),
        F.max("landed_at").alias("last_landed"),
        F.count(F.lit(1)).alias("deliveries"))
    ident = ident.join(specs, "dataset_id", "left")
    ident = ident.withColumn("batch_no", batch_number(F.col("file_path")))
    return with_parsed_vector(ident, "line", F.col("dim"))


def load_line_identities(spark, base: str) -> DataFrame:
    pl = read_table(spark, base, "point_lines").select(
        "dataset_id", "file_path", "line_no", "line", "landed_at")
    return line_identities(pl, dataset_specs(spark, base))


def valid_points(identities: DataFrame) -> DataFrame:
    """Valid point identities: dataset_id, batch_no, file_path, line_no,
    features, landed_at."""
    return identities.where(F.col("reason").isNull()).select(
        "dataset_id", "batch_no", "file_path", "line_no", "features", "landed_at")


def load_valid_points(spark, base: str) -> DataFrame:
    return valid_points(load_line_identities(spark, base))


def quarantine(identities: DataFrame) -> DataFrame:
    """Bad line identities with their reason, one row each."""
    return identities.where(F.col("reason").isNotNull()).select(
        "dataset_id", "batch_no", "file_path", "line_no", "line", "reason",
        "deliveries")


def label_identities(label_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per label identity ``(points_file, line_no)``; ``label`` is null
    when the text is not an integral number in 0..k-1."""
    ident = label_lines.groupBy("points_file", "line_no").agg(
        F.max("dataset_id").alias("dataset_id"), F.max("line").alias("line"))
    ident = ident.join(specs.select("dataset_id", "k"), "dataset_id", "left")
    return ident.withColumn("label", parse_label(F.col("line"), F.col("k")))


def together(points: DataFrame) -> DataFrame:
    """Points dealt so that those of one landed file meet in one task, or those of a million
    lines of a very large file.  Written in folders by dataset and batch, they make about as
    many files as have landed, however many tasks write."""
    return points.repartition("dataset_id", "batch_no", "file_path", F.floor(F.col("line_no") / FILE_LINES))


def load_label_identities(spark, base: str) -> DataFrame:
    ll = read_table(spark, base, "label_lines").select(
        "dataset_id", "points_file", "line_no", "line")
    return label_identities(ll, dataset_specs(spark, base))


def labelled_points(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each valid point's label (null when it has none or it is bad).

    An equi-join on the point identity: both sides shuffle on
    ``(file_path, line_no)``, a key with no hot values.
    """
    lab = labels.where(F.col("label").isNotNull()).select(
        F.col("points_file").alias("file_path"), "line_no", "label")
    return points.join(lab, ["file_path", "line_no"], "left")


def load_labelled_points(spark, base: str) -> DataFrame:
    return labelled_points(load_valid_points(spark, base),
                           load_label_identities(spark, base))
