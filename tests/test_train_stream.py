"""Live training: one online update per arriving micro-batch, resumable."""

import os
import tempfile
import time

import pytest

from lodestone.operators.online import final_rows
from lodestone.streaming.train import latest_epoch, latest_model, train_stream
from tests.test_strategies import seeds_df

SCHEMA = "dataset_id bigint, features array<double>"


def land(spark, folder, values):
    spark.createDataFrame([(1, [float(v)]) for v in values], SCHEMA).coalesce(1).write.mode(
        "append").parquet(folder)
    time.sleep(1.1)  # later files get later modification times


def stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def weights_and_centers(spark, state_path):
    rows = final_rows(latest_model(spark, state_path)).orderBy("cluster_id").collect()
    return [r["center"][0] for r in rows], [r["weight"] for r in rows]


def test_two_micro_batches_then_restart(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    state_path = tempfile.mkdtemp(prefix="run-")
    seeds = seeds_df(spark, [0, 10])
    # the seven made-up points of the strategy tests, landing as two files
    land(spark, folder, [0, 2, 10, 12])
    train_stream(stream(spark, folder), seeds, state_path, 1.0, available_now=True)
    centers, weights = weights_and_centers(spark, state_path)
    assert centers == pytest.approx([2 / 3, 32 / 3]) and weights == [3.0, 3.0]
    # stopped; the second file lands; the query resumes from its checkpoint
    land(spark, folder, [4, 14, 16])
    train_stream(stream(spark, folder), seeds, state_path, 1.0, available_now=True)
    centers, weights = weights_and_centers(spark, state_path)
    assert centers == pytest.approx([1.5, 12.4]) and weights == [4.0, 5.0]
    assert latest_epoch(spark, state_path) == 1
    assert os.path.isdir(os.path.join(state_path, "_checkpoint"))
