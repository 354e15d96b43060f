"""Live online training: one model update per arriving micro-batch.

:func:`train_stream` runs a Structured Streaming query whose ``foreachBatch``
applies the online step (see :mod:`lodestone.operators.online`) to the
points of each micro-batch, for every dataset at once.  The model after
micro-batch ``e`` is committed to ``<state_path>/state/epoch=e``; micro-batch
``e`` reads the committed model of ``e - 1`` (the seeds for the first), so a
micro-batch replayed after a failure overwrites its own result, and the
query's checkpoint under ``<state_path>/_checkpoint`` makes a restarted query
resume after the last committed micro-batch.

Use this for models that must follow the stream as it arrives.  Replaying a
stored stream by the second of receipt, with late rows placed in their own
second, is done by the stream jobs of :mod:`lodestone.plans.streams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.operators import online
from lodestone.operators.online import STATE_COLS, is_committed


def _state_dir(state_path: str, epoch: int) -> str:
    return f"{state_path}/state/epoch={epoch}"


def model_after(spark: SparkSession, state_path: str, epoch: int) -> DataFrame:
    """The committed model after micro-batch ``epoch``."""
    return spark.read.parquet(_state_dir(state_path, epoch)).select(*STATE_COLS)


def latest_epoch(spark: SparkSession, state_path: str) -> int | None:
    """The greatest committed micro-batch id, or None."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(f"{state_path}/state")
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    epochs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("epoch=") and is_committed(spark, str(status.getPath())):
            epochs.append(int(name.split("=", 1)[1]))
    return max(epochs) if epochs else None


def latest_model(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The current model of a training run (None before the first commit)."""
    e = latest_epoch(spark, state_path)
    return None if e is None else model_after(spark, state_path, e)


def train_stream(stream: DataFrame, seeds: DataFrame, state_path: str, decay: float = 1.0,
                 processing_time: str | None = None, available_now: bool = False,
                 timeout_s: float | None = None):
    """Train online models on a streaming DataFrame of ``dataset_id, features``.

    ``seeds`` holds ``dataset_id, centers`` (weights start at 1.0).  Returns
    the started query; with ``available_now`` it is awaited (up to
    ``timeout_s``) before returning.
    """
    spark = stream.sparkSession
    seeds = seeds.select("dataset_id", "centers").checkpoint(eager=True)

    def update(batch: DataFrame, epoch: int) -> None:
        if epoch > 0:  # a missing model fails the query rather than starting over
            prev = model_after(spark, state_path, epoch - 1)
        else:
            prev = online.initial_state(seeds, [decay])
        points = batch.select("dataset_id", "features", F.lit(1).alias("step"))
        steps = points.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("m")).select(
            "dataset_id", F.lit(1).alias("step"), F.lit(epoch).cast("bigint").alias("tag"),
            F.lit(0).alias("gap"), "m")
        state, _ = online.fold(points, steps, prev, [decay],
                               f"{state_path}/fold/epoch={epoch}")
        state.write.mode("overwrite").parquet(_state_dir(state_path, epoch))

    writer = stream.select("dataset_id", "features").writeStream.foreachBatch(update).option(
        "checkpointLocation", f"{state_path}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        if timeout_s is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
    return query
