"""Approximate jobs against brute force within their stated error."""

import math
import os

from pyspark.sql import functions as F

from lodestone.plans import ingest
from lodestone.sources.points import load_valid_points


def test_distinct_points_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    got = {r["dataset_id"]: r for r in ingest.approx_distinct_points(spark, base).collect()}
    pts = load_valid_points(spark, base).withColumn(
        "f", F.transform("features", lambda v: v + F.lit(0.0)))
    exact = pts.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("f").alias("d")).collect()
    for r in exact:
        assert got[r["dataset_id"]]["valid_points"] == r["n"]
        assert abs(got[r["dataset_id"]]["distinct_points"] - r["d"]) <= 0.05 * r["d"]


def test_coordinate_quantiles_within_rank_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = ingest.approx_coordinate_quantiles(spark, base).collect()
    values = {}
    for r in load_valid_points(spark, base).select("dataset_id", "features").collect():
        for j, v in enumerate(r["features"]):
            values.setdefault((r["dataset_id"], j), []).append(v)
    for r in got:
        xs = sorted(values[(r["dataset_id"], r["coord"])])
        n = len(xs)
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, col)


def test_distance_quantiles_within_rank_tolerance(spark, data_dir):
    from lodestone.plans import fits

    base = os.path.join(data_dir, "sf0.001")
    got = fits.approx_distance_quantiles(spark, base).collect()
    points, models = fits.fitted_models(spark, base)
    dists = {}
    for r in fits.final_assignment(points, models).select(
            "dataset_id", "cluster_id", "sq_dist").collect():
        dists.setdefault((r["dataset_id"], r["cluster_id"]), []).append(math.sqrt(r["sq_dist"]))
    assert len(got) == len(dists)
    for r in got:
        xs = sorted(dists[(r["dataset_id"], r["cluster_id"])])
        n = len(xs)
        assert r["n"] == n
        slack = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, col)
