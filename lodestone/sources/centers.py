"""Seed and true-center files turned into a centers table.

Each dataset may land an initial-centers file (role 'seed') and a
true-centers file (role 'truth'), possibly several times.  The latest landed
version wins; blank lines are dropped; the remaining lines, ranked by line
number, are the cluster ids.  A role is usable only with exactly k lines of
dim finite numbers.  Center files hold about k lines per version, so each
file is gathered and checked as one small group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.functions.text import center_role, is_blank, parse_vector
from lodestone.sources.tables import dataset_specs, read_table

ROLES = ("seed", "truth")


def center_files(center_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per dataset and role that landed a file: its latest version.

    Columns: dataset_id, role, k, dim, versions, lines (kept lines of the
    latest version), bad (lines that are not dim finite numbers), usable,
    centers (array<array<double>> in line order, null unless usable).

    All rows of one file are gathered by a single aggregation; a group holds
    the file's lines times its versions, which does not grow with the data.
    """
    cl = center_lines.withColumn("role", center_role(F.col("file_path"))).where(
        F.col("role").isNotNull())
    g = cl.groupBy("dataset_id", "role").agg(
        F.countDistinct("landed_at").alias("versions"),
        F.max("landed_at").alias("_latest"),
        F.collect_list(F.struct("landed_at", "line_no", "line")).alias("_rows"))
    g = g.join(specs.select("dataset_id", "k", "dim"), "dataset_id", "inner")
    latest = F.filter("_rows", lambda r: r["landed_at"] == F.col("_latest"))
    # each line number once (repeated deliveries are copies), in line order
    kept = F.array_sort(F.array_distinct(F.transform(
        latest, lambda r: F.struct(r["line_no"].alias("line_no"), r["line"].alias("line")))))
    kept = F.filter(kept, lambda r: ~is_blank(r["line"]))
    g = g.withColumn("_parsed", F.transform(kept, lambda r: parse_vector(r["line"], F.col("dim"))))
    g = g.withColumn("lines", F.size("_parsed").cast("bigint")).withColumn(
        "bad", F.size(F.filter("_parsed", lambda p: p["reason"].isNotNull())))
    g = g.withColumn("usable", (F.col("lines") == F.col("k")) & (F.col("bad") == 0))
    return g.select("dataset_id", "role", "k", "dim", "versions", "lines", "bad", "usable",
                    F.when(F.col("usable"), F.transform("_parsed", lambda p: p["features"]))
                    .alias("centers"))


def file_status(center_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per dataset and role: status, lines, versions.

    status is 'missing' (no file), 'wrong_count' (kept lines != k),
    'bad_value' (a line is not dim finite numbers) or 'ok'.
    """
    files = center_files(center_lines, specs)
    roles = F.array(*[F.lit(r) for r in ROLES])
    grid = specs.select("dataset_id", "k", F.explode(roles).alias("role"))
    out = grid.join(files.drop("k"), ["dataset_id", "role"], "left")
    status = (F.when(F.col("versions").isNull(), F.lit("missing"))
              .when(F.col("lines") != F.col("k"), F.lit("wrong_count"))
              .when(F.col("bad") > 0, F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    return out.select(
        "dataset_id", "role", status.alias("status"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"))


def usable_centers(center_lines: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per center of every usable role: dataset_id, role, cluster_id,
    center."""
    files = center_files(center_lines, specs).where(F.col("usable"))
    return files.select("dataset_id", "role", F.posexplode("centers").alias(
        "cluster_id", "center")).withColumn("cluster_id", F.col("cluster_id").cast("int"))


def _center_lines(spark, base: str) -> DataFrame:
    return read_table(spark, base, "center_lines").select(
        "dataset_id", "file_path", "line_no", "line", "landed_at")


def load_usable_centers(spark, base: str) -> DataFrame:
    return usable_centers(_center_lines(spark, base), dataset_specs(spark, base))


def load_center_status(spark, base: str) -> DataFrame:
    return file_status(_center_lines(spark, base), dataset_specs(spark, base))


def load_role(spark, base: str, role: str, out: str) -> DataFrame:
    files = center_files(_center_lines(spark, base), dataset_specs(spark, base))
    return files.where(F.col("usable") & (F.col("role") == role)).select(
        "dataset_id", F.col("centers").alias(out))


def load_seeds(spark, base: str) -> DataFrame:
    """dataset_id, centers: the usable seeds of every dataset."""
    return load_role(spark, base, "seed", "centers")


def load_truth(spark, base: str) -> DataFrame:
    """dataset_id, truth: the usable true centers of every dataset."""
    return load_role(spark, base, "truth", "truth")
