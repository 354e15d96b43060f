"""Vector arithmetic on ``array<double>`` columns with built-in expressions.

Vectors are plain arrays so Catalyst, Parquet and SQL engines all read them.
Centers of one model travel together as ``array<array<double>>`` where the
position is the cluster id; assignment is then a projection, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance, summed in coordinate order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def dist(a: Column, b: Column) -> Column:
    return F.sqrt(sq_dist(a, b))


def nearest(features: Column, centers: Column) -> Column:
    """struct(d, i): the squared distance to, and index of, the nearest center.

    Ties go to the lowest index because structs order by d, then i.
    """
    return F.array_min(F.transform(
        centers, lambda c, i: F.struct(sq_dist(c, features).alias("d"), i.alias("i"))))


def centers_array(df: DataFrame, keys: list[str], cid: str = "cluster_id",
                  center: str = "center", out: str = "centers") -> DataFrame:
    """Collect k center rows per model into one ``array<array<double>>``."""
    return df.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(cid).alias("i"),
                                                          F.col(center).alias("c")))),
                    lambda e: e["c"]).alias(out))


def explode_centers(df: DataFrame, centers: str = "centers", cid: str = "cluster_id",
                    center: str = "center") -> DataFrame:
    """One row per center of a model: the inverse of :func:`centers_array`."""
    others = [c for c in df.columns if c != centers]
    return df.select(*others, F.posexplode(centers).alias(cid, center)).withColumn(
        cid, F.col(cid).cast("int"))
