"""Readers and writers for plain comma-separated vector files.

These take paths of raw text files, as produced by a generator or an export:
headerless lines of comma-separated decimal numbers, one vector per line.
Parsing uses the same rules as the landed-table jobs
(:func:`lodestone.functions.text.parse_vector`).  A bad line is an error by
default (``on_bad='fail'``), or its rows are dropped and can be read from the
returned quarantine with ``on_bad='quarantine'``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lodestone.functions.text import is_blank, parse_vector
from lodestone.session import configure


def _width(spark: SparkSession, lines: DataFrame, dim: int | None) -> int:
    """The vector width: ``dim`` when given, else the single width found."""
    if dim is not None:
        return int(dim)
    widths = lines.where(~is_blank(F.col("value"))).select(
        F.size(F.split(F.col("value"), ",")).alias("w")).agg(
        F.min("w").alias("lo"), F.max("w").alias("hi")).first()
    if widths["lo"] is None:
        return 0
    if widths["lo"] != widths["hi"]:
        raise ValueError(f"lines have different widths ({widths['lo']} to {widths['hi']})")
    return int(widths["lo"])


def _parsed(lines: DataFrame, dim: int, on_bad: str):
    df = lines.withColumn("_p", parse_vector(F.col("value"), F.lit(dim)))
    if on_bad == "fail":
        checked = df.withColumn("_p", F.when(
            F.col("_p")["reason"].isNotNull(),
            F.raise_error(F.concat(F.lit("bad line ("), F.col("_p")["reason"],
                                   F.lit("): "), F.coalesce(F.col("value"), F.lit("")))))
            .otherwise(F.col("_p")))
        return checked, None
    bad = df.where(F.col("_p")["reason"].isNotNull()).select(
        F.col("value").alias("line"), F.col("_p")["reason"].alias("reason"))
    return df.where(F.col("_p")["reason"].isNull()), bad


def read_points(spark: SparkSession, path: str, dim: int | None = None,
                on_bad: str = "fail"):
    """Vectors from headerless comma-separated text files.

    Returns ``features`` rows (and the quarantine when ``on_bad`` is
    'quarantine', else None).  Lines are read and parsed in the scan tasks.
    """
    configure(spark)
    lines = spark.read.text(path)
    df, bad = _parsed(lines, _width(spark, lines, dim), on_bad)
    return df.select(F.col("_p")["features"].alias("features")), bad


def batch_of(file_name: Column) -> Column:
    """The batch number of ``<prefix>_<n>.csv`` (numeric, so 10 follows 2)."""
    return F.regexp_extract(file_name, r"_([0-9]+)\.csv$", 1).try_cast("int")


def read_batches(spark: SparkSession, prefix: str, dim: int | None = None,
                 on_bad: str = "fail"):
    """Numbered batch files ``<prefix>_1.csv``, ``<prefix>_2.csv``, ... as
    one table with ``batch_id`` from each file name (one glob scan)."""
    configure(spark)
    lines = spark.read.text(f"{prefix}_*.csv").select(
        "value", batch_of(F.col("_metadata.file_name")).alias("batch_id"))
    df, bad = _parsed(lines, _width(spark, lines, dim), on_bad)
    return df.select("batch_id", F.col("_p")["features"].alias("features")), bad


def read_centers(spark: SparkSession, path: str, dim: int | None = None) -> DataFrame:
    """Centers from a small text file, keeping line order: ``cluster_id`` is
    the 0-based position of the line; blank lines (such as a trailing one)
    are dropped and any other bad line is an error."""
    configure(spark)
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "value"))
    lines = lines.where(~is_blank(F.col("value")))
    df, _ = _parsed(lines, _width(spark, lines, dim), "fail")
    ranked = df.select("pos", F.col("_p")["features"].alias("center"))
    # one small file: its k lines are ranked in line order
    order = F.row_number().over(Window.orderBy("pos"))
    return ranked.select((order - 1).cast("int").alias("cluster_id"), "center")


def read_point_stream(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """A streaming DataFrame of vectors from text files as they land in
    ``path`` (bad lines are dropped; use :func:`stream_quarantine` to keep
    them)."""
    configure(spark)
    lines = spark.readStream.text(path)
    df = lines.withColumn("_p", parse_vector(F.col("value"), F.lit(int(dim))))
    return df.where(F.col("_p")["reason"].isNull()).select(
        F.col("_p")["features"].alias("features"))


def stream_quarantine(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """The bad lines of :func:`read_point_stream`, with their reason."""
    lines = spark.readStream.text(path)
    df = lines.withColumn("_p", parse_vector(F.col("value"), F.lit(int(dim))))
    return df.where(F.col("_p")["reason"].isNotNull()).select(
        F.col("value").alias("line"), F.col("_p")["reason"].alias("reason"))


def _format(values, extra=None) -> str | None:
    if values is None:
        return None
    parts = ["%.18e" % v for v in values]
    if extra is not None:
        parts.append("%.18e" % float(extra))
    return ",".join(parts)


_UDFS: dict = {}


def _udfs():
    """The formatting UDFs, created on first use (a session must exist)."""
    if not _UDFS:
        @pandas_udf("string")
        def lines(features: pd.Series) -> pd.Series:
            return pd.Series([_format(v) for v in features])

        @pandas_udf("string")
        def lines_with(features: pd.Series, extra: pd.Series) -> pd.Series:
            return pd.Series([_format(v, e if pd.notna(e) else None)
                              for v, e in zip(features, extra)])

        _UDFS.update(lines=lines, lines_with=lines_with)
    return _UDFS


def vector_line(features: Column, extra: Column | None = None) -> Column:
    """A headerless CSV line: every value written like C's ``%.18e``, the
    exact binary value rounded to 18 fraction digits (for example 0.1 as
    1.000000000000000056e-01), optionally followed by ``extra`` (such as a
    label) in the same format.

    Java's formatter stops at 17 significant digits and pads with zeros, and
    exact expansions can need hundreds of digits, so the formatting runs in
    an Arrow-batched pandas UDF using Python's correctly rounded formatting.
    """
    if extra is None:
        return _udfs()["lines"](features)
    return _udfs()["lines_with"](features, extra.cast("double"))


def write_points(points: DataFrame, path: str, label: str | None = None,
                 partition_by: list[str] | None = None) -> None:
    """Write ``features`` (and ``label``) as headerless CSV text, one folder
    per value of ``partition_by`` (for example ``['batch_id']``)."""
    extra = F.col(label) if label else None
    cols = partition_by or []
    out = points.select(*cols, vector_line(F.col("features"), extra).alias("value"))
    writer = out.write.mode("overwrite")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.text(path)
