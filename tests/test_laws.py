"""Relations between jobs that must hold on any data."""

import os

import pytest
from pyspark.sql import functions as F
from lodestone.plans import fits, streams


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_last_cumulative_step_equals_fit_on_all_points(spark, base):
    cum = fits.cumulative_refit_job(spark, base)
    last = cum.groupBy("dataset_id").agg(F.max("batch_no").alias("b"))
    cum_last = cum.join(last, "dataset_id").where(F.col("batch_no") == F.col("b"))
    all_fit = fits.lloyd_fit_all(spark, base)
    cols = ["dataset_id", "cluster_id", "center", "passes", "size"]
    assert _rows(cum_last, cols) == _rows(all_fit.join(last.select("dataset_id"), "dataset_id"),
                                          cols)


def test_warm_start_and_merge_agree_on_first_batch(spark, base):
    warm = fits.warm_start_job(spark, base).where(F.col("batch_no") == 1)
    merge = fits.weighted_merge_job(spark, base).where(F.col("batch_no") == 1)
    cols = ["dataset_id", "cluster_id", "center", "passes", "size"]
    assert _rows(warm, cols) == _rows(merge, cols)


def test_stream_snapshots_end_at_final_model(spark, base):
    snaps = streams.online_stream_snapshots(spark, base)
    final = streams.online_stream_training(spark, base)
    last = snaps.groupBy("dataset_id").agg(F.max("second").alias("s"))
    tail = snaps.join(last, "dataset_id").where(F.col("second") == F.col("s"))
    cols = ["dataset_id", "cluster_id", "center", "weight", "rows_seen"]
    trained = final.join(last.select("dataset_id"), "dataset_id")
    assert _rows(tail, cols) == _rows(trained, cols)
    w = snaps.groupBy("dataset_id", "second").agg(F.max("rows_seen").alias("r")).orderBy(
        "dataset_id", "second").collect()
    prev = {}
    for r in w:
        assert r["r"] >= prev.get(r["dataset_id"], 0)
        prev[r["dataset_id"]] = r["r"]
