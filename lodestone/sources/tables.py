"""Access to the landed tables of one catalog folder.

A catalog folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Only the columns a job selects are read: Parquet column pruning and filter
pushdown happen in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestone.session import configure

LANDED_TABLES = ("datasets", "point_lines", "label_lines", "center_lines",
                 "stream_lines", "fit_runs", "model_snapshots")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(base, name))


def dataset_specs(spark: SparkSession, base: str) -> DataFrame:
    """The per-dataset settings every parser needs: k and dim (small columns)."""
    return read_table(spark, base, "datasets").select("dataset_id", "k", "dim")


def merge_table(spark: SparkSession, rows: DataFrame, folder: str, keys: list[str]) -> DataFrame:
    """Merge rows into the table kept in ``folder`` and return it.

    All earlier rows of a key that occurs in ``rows`` are replaced, all others
    stay.  Each merge writes a new version next to the earlier ones; a version
    counts once it is complete, so a stopped merge changes nothing.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(root.suffix("/version=*/_SUCCESS")) if fs.exists(root) else []
    last = max((int(f.getPath().getParent().getName().split("=")[1]) for f in found), default=0)
    if last:
        kept = spark.read.parquet(f"{folder}/version={last}")
        rows = rows.unionByName(kept.join(rows.select(keys).distinct(), keys, "left_anti"))
    rows.write.mode("overwrite").parquet(f"{folder}/version={last + 1}")
    return spark.read.parquet(f"{folder}/version={last + 1}")
