"""Jobs with a lasting folder, started again with or without new data, end like unbroken runs."""

import pytest
from pyspark.sql import functions as F

from lodestone.operators import online as fold
from lodestone.plans import online, streams

JOBS = [(streams.online_stream_training, "stream_lines", "received_at"),
        (online.online_file_stream_training, "point_lines", "landed_at")]


def by_cluster(df):
    return {(r.dataset_id, r.cluster_id): (r.rows_seen, r.batches, [round(x, 7) for x in r.center])
            for r in df.collect()}


@pytest.fixture(scope="module")
def growing(spark, sf_small, tmp_path_factory):
    """Makes a catalog from the chosen rows of one table, to which more can be added."""
    def make(table, rows):
        base = str(tmp_path_factory.mktemp("catalog"))
        for name in ("datasets", "center_lines"):
            spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
        rows.write.parquet(f"{base}/{table}.parquet")
        return base
    return make


@pytest.mark.parametrize("job, table, time", JOBS)
def test_new_data_is_learned_by_each_dataset_from_where_it_stopped(spark, sf_small, tmp_path, growing, job, table, time):
    """Datasets stop at different times, and one gets rows for a micro-batch it has learned already."""
    lines = spark.read.parquet(f"{sf_small}/{table}.parquet")
    cut = F.element_at(F.percentile(F.unix_micros(time), [0.2, 0.45, 0.7, 0.95]), (F.col("dataset_id") % 4 + 1).cast("int"))
    ends = lines.groupBy("dataset_id").agg(F.timestamp_micros(cut.cast("bigint")).alias("end"))
    first = (F.col(time) <= F.col("end")) & (F.hash(lines.columns[1], "line") % 50 != 0)
    parted = lines.join(ends, "dataset_id").withColumn("first", first).select(*lines.columns, "first").checkpoint()
    base = growing(table, parted.where("first").drop("first"))
    stopped = by_cluster(job(spark, base, str(tmp_path)))
    parted.where("not first").drop("first").write.mode("append").parquet(f"{base}/{table}.parquet")
    resumed = by_cluster(job(spark, base, str(tmp_path)))
    assert resumed == by_cluster(job(spark, sf_small)) != stopped
    assert by_cluster(job(spark, base, str(tmp_path))) == resumed


@pytest.mark.parametrize("job", [job for job, _, _ in JOBS])
def test_stopped_training_goes_on_after_its_last_part(spark, sf_small, tmp_path, monkeypatch, job):
    whole, train, parts = job(spark, sf_small), fold._train_part, []
    real = fold.fold
    monkeypatch.setattr(fold, "fold", lambda *a, **b: real(*a, **b, task_values=60))  # many parts, some of them large

    def stop_once(points, layout, ready, kind, *others):
        parts.append(kind["part"])
        if parts == [1, 2]:
            raise RuntimeError("stopped")
        return train(points, layout, ready, kind, *others)

    monkeypatch.setattr(fold, "_train_part", stop_once)
    with pytest.raises(RuntimeError):
        job(spark, sf_small, str(tmp_path))
    resumed = job(spark, sf_small, str(tmp_path))
    assert by_cluster(resumed) == by_cluster(whole)
    assert len(parts) > 2


def test_point_sink_adds_nothing_when_run_again(spark, sf_small, tmp_path):
    first = streams.stream_point_sink(spark, sf_small, str(tmp_path)).count()
    again = streams.stream_point_sink(spark, sf_small, str(tmp_path))
    assert again.count() == first == again.select("conn_id", "seq").distinct().count()
