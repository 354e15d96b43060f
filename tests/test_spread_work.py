"""Large datasets are worked on by many tasks, and landed lines are read once."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lodestone.operators import lloyd
from lodestone.plans import benchmark, generate, labels

AT = datetime(2024, 1, 1)
FILES = {b: f"landing/made/made_features_{b}.csv/part-00000" for b in (1, 2)}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    """Two files of 40 made-up points each, in two blobs."""
    folder = str(tmp_path_factory.mktemp("catalog"))
    points = [(1, file, n, f"{n % 2 * 9},{n / 100}", AT) for file in FILES.values() for n in range(1, 41)]
    tables = {
        "datasets": ([(1, 2, 2)], "dataset_id long, k int, dim int"),
        "point_lines": (points, "dataset_id long, file_path string, line_no long, line string, landed_at timestamp"),
        "label_lines": ([(1, p[1], p[2], str(p[2] % 2)) for p in points],
                        "dataset_id long, points_file string, line_no long, line string"),
        "center_lines": ([(1, f"landing/made/made{kind}.csv", i, f"{x},0", AT) for kind in ("_centers", "_initCenters")
                          for i, x in ((1, 0), (2, 9))],
                         "dataset_id long, file_path string, line_no int, line string, landed_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def tasks(points):
    return points.select(F.spark_partition_id()).distinct().count()


def test_generated_points_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(generate, "CHUNK", 10)
    specs = spark.sql("select 1L dataset_id, 2 k, 2 dim, 3 n_batches, 200L n_points, -9D center_low, 9D center_high, 1D std, 5L seed")
    points = generate.blob_points(specs, generate.true_centers(specs))
    assert points.count() == 200 and tasks(points) > 1


def test_points_of_a_large_dataset_stay_where_they_lie(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(lloyd, "_fit_large", lambda points, init, *_: seen.append(tasks(points)) or init)
    points = spark.range(0, 100, 1, 4).selectExpr("1L dataset_id", "1 batch_no", "array(double(id)) features")
    lloyd.run_fits(points, spark.sql("select 1L dataset_id, array(array(0D)) centers"), ["dataset_id"], task_values=0)
    assert seen == [4]


def test_an_export_writes_one_file_for_each_landed_one(spark, catalog, tmp_path):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}  # as many tasks as for much data
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert labels.export_labelled_csv(spark, catalog, str(tmp_path)).count() == 80
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for kind in ("csv", "parquet"):
        assert sorted(len([*folder.glob("part-*")]) for folder in (tmp_path / kind).glob("*/*")) == [1, 1]


def test_labels_are_joined_once_for_the_classifier(spark, catalog):
    result = labels.nearest_center_classifier(spark, catalog)
    assert [tuple(r) for r in result.collect()] == [(1, 40, 40, 1.0)]
    assert not any("_lines.parquet" in file for file in result.inputFiles())


def test_strategies_share_points_that_are_parsed_once(spark, catalog):
    points, _, _ = benchmark._scorable(spark, catalog)
    assert points.count() == 80
    assert not any("_lines.parquet" in file for file in points.inputFiles())
