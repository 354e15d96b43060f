"""Plain text vector files: numbered batches, center files, streams and a
write/read round trip."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestone.sources import text_files


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_batches_in_numeric_order(spark):
    d = tempfile.mkdtemp(prefix="run-")
    # made-up batch files, with padding and CR endings as landed files have
    write(d, "blobs_1.csv", "1.0,2.0\n3.5, -4\r\n")
    write(d, "blobs_2.csv", "5e0,6.000000000000000000e+00\n")
    write(d, "blobs_10.csv", " 7,8 \n")
    pts, bad = text_files.read_batches(spark, os.path.join(d, "blobs"))
    got = sorted((r["batch_id"], tuple(r["features"])) for r in pts.collect())
    assert got == [(1, (1.0, 2.0)), (1, (3.5, -4.0)), (2, (5.0, 6.0)), (10, (7.0, 8.0))]
    assert bad is None


def test_bad_text_fails_or_is_quarantined(spark):
    d = tempfile.mkdtemp(prefix="run-")
    # made-up file with a header, an empty field and an overflow
    path = write(d, "bad.csv", "x0,x1\n1,2\n3,\n1e999,1\n")
    with pytest.raises(Exception):
        text_files.read_points(spark, path, dim=2)[0].collect()
    pts, bad = text_files.read_points(spark, path, dim=2, on_bad="quarantine")
    assert [r["features"] for r in pts.collect()] == [[1.0, 2.0]]
    assert sorted(r["reason"] for r in bad.collect()) == ["not_finite", "not_number", "not_number"]


def test_center_file_keeps_line_order(spark):
    d = tempfile.mkdtemp(prefix="run-")
    path = write(d, "c_initCenters.csv", "9,9\r\n0,0\r\n5,5\r\n\n")
    got = [(r["cluster_id"], r["center"]) for r in
           text_files.read_centers(spark, path).orderBy("cluster_id").collect()]
    assert got == [(0, [9.0, 9.0]), (1, [0.0, 0.0]), (2, [5.0, 5.0])]


def test_write_then_read_round_trip(spark):
    d = tempfile.mkdtemp(prefix="run-")
    rows = [(1, [0.1, -2.5e-7], 0), (2, [1e300, -0.0], 1), (2, [3.0, 4.0], 2)]
    df = spark.createDataFrame(rows, "batch_id int, features array<double>, label int")
    text_files.write_points(df, os.path.join(d, "out"), label="label", partition_by=["batch_id"])
    back, _ = text_files.read_points(spark, os.path.join(d, "out"), dim=3)
    got = sorted(tuple(r["features"]) for r in back.collect())
    assert got == sorted(tuple(f + [float(lab)]) for _, f, lab in rows)
    lines = {r["value"] for r in spark.read.text(os.path.join(d, "out")).collect()}
    assert "1.000000000000000056e-01,-2.499999999999999887e-07,0.000000000000000000e+00" in lines
    assert "1.000000000000000053e+300,-0.000000000000000000e+00,1.000000000000000000e+00" in lines


def test_point_stream(spark):
    d = tempfile.mkdtemp(prefix="run-")
    write(d, "a.csv", "1,2\n3,4\nbad,line\n")
    q = (text_files.read_point_stream(spark, d, 2).writeStream.format("memory")
         .queryName("points_from_files").trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(d + "-ck")).start())
    q.awaitTermination()
    got = sorted(tuple(r["features"]) for r in spark.table("points_from_files").collect())
    assert got == [(1.0, 2.0), (3.0, 4.0)]
