"""Line parsing: valid vectors and the reason for every kind of bad line."""

from pyspark.sql import functions as F

from lodestone.functions.text import REASONS, parse_label, with_parsed_vector

# made-up lines for the test, one per case
CASES = [
    ("1.5,-2,3e2", None, [1.5, -2.0, 300.0]),
    (" 1.000000000000000000e+00, 2.5 ,\t-3.25\r", None, [1.0, 2.5, -3.25]),
    ("1.,.5,+7", None, [1.0, 0.5, 7.0]),
    (None, "empty", None),
    ("", "empty", None),
    ("  \t\r", "empty", None),
    ("1,2", "width", None),
    ("1,2,3,4", "width", None),
    ("x0,x1,x2", "not_number", None),
    ("1,,3", "not_number", None),
    ("nan,1,2", "not_number", None),
    ("1,inf,2", "not_number", None),
    ("1,2,Infinity", "not_number", None),
    ("1,2,0x1p3", "not_number", None),
    ("1,2,1d", "not_number", None),
    ("１．５,1,2", "not_number", None),
    ("1e999,1,2", "not_finite", None),
    ("1,-1e400,2", "not_finite", None),
]


def test_reasons_and_values(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "line string")
    out = with_parsed_vector(df.withColumn("i", F.monotonically_increasing_id()), "line",
                             F.lit(3)).orderBy("i").collect()
    assert {c[1] for c in CASES} - {None} == set(REASONS)
    for row, (line, reason, values) in zip(out, CASES):
        assert row["reason"] == reason, line
        assert row["features"] == values, line


def test_labels(spark):
    rows = [("2.000000000000000000e+00", 2), ("2", 2), (" 2 ", 2), ("2.5", None),
            ("3", None), ("-1", None), ("", None), ("two", None), ("0", 0)]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_label(F.col("t"), F.lit(3))).collect()]
    assert got == [r[1] for r in rows]
