"""Joins by dataset split the rows of a dataset that holds most points."""

import pytest
from pyspark.sql import functions as F

from lodestone.operators.assign import with_model
from lodestone.sources.points import line_identities
from lodestone.sources.tables import dataset_specs

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def small_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def is_split(df):
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_hot_dataset_is_split_before_a_grouping(spark, sf_small, small_partitions):
    specs = dataset_specs(spark, sf_small)  # also applies the settings for skewed joins
    hot = spark.range(40_000, numPartitions=8).select(
        F.when(F.col("id") % 20 == 0, F.col("id") % 7).otherwise(F.lit(100)).alias("dataset_id"),
        F.format_string("x_features_%d.csv", F.col("id") % 3 + 1).alias("file_path"), F.col("id").alias("line_no"),
        F.concat(F.col("id"), F.lit(","), F.hash("id")).alias("line"), F.current_timestamp().alias("landed_at"))
    specs = specs.limit(0).unionByName(spark.range(101).selectExpr("id dataset_id", "2 k", "2 dim"))
    lines = line_identities(hot, specs)
    counts = lines.groupBy("dataset_id").agg(F.count("features").alias("n"))
    assert is_split(counts)
    assert {r.dataset_id: r.n for r in counts.collect()}[100] == 38_000

    models = spark.range(101).selectExpr("id dataset_id", "array(array(0D, 0D)) centers")
    points = hot.select("dataset_id", F.array(F.rand(1), F.rand(2)).alias("features")).repartition(8)
    assert is_split(with_model(points, models, "dataset_id", None).groupBy("dataset_id").agg(F.max("features")))
