"""Whole jobs on the small catalog folders, checked against brute force,
round trips or an equivalent job."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.plans import fits, generate, ingest, labels
from lodestone.sources.tables import merge_table
from lodestone.sources.centers import load_seeds
from lodestone.sources.points import load_valid_points


def lloyd_numpy(x, c, max_iter=100, tol=1e-4):
    c = c.copy()
    if len(x) == 0:
        return c, 0
    for p in range(1, max_iter + 1):
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        new = c.copy()
        for i in range(len(c)):
            if (a == i).any():
                new[i] = x[a == i].sum(axis=0) / (a == i).sum()
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= tol:
            return c, p
    return c, max_iter


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lloyd_fit_all_matches_brute_force(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {(r["dataset_id"], r["cluster_id"]): r for r in fits.lloyd_fit_all(spark, base).collect()}
    pts = {}
    for r in load_valid_points(spark, base).select("dataset_id", "features").collect():
        pts.setdefault(r["dataset_id"], []).append(r["features"])
    for r in load_seeds(spark, base).collect():
        x = np.array(pts.get(r["dataset_id"], []), dtype=float).reshape(-1, len(r["centers"][0]))
        c, passes = lloyd_numpy(x, np.array(r["centers"], dtype=float))
        for i in range(len(c)):
            row = got[(r["dataset_id"], i)]
            assert row["passes"] == passes
            assert np.allclose(row["center"], c[i], rtol=1e-9, atol=1e-9)
        if len(x):
            d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
            sizes = np.bincount(d.argmin(axis=1), minlength=len(c))
            assert [got[(r["dataset_id"], i)]["size"] for i in range(len(c))] == sizes.tolist()


def test_upsert_equals_ingest(spark, sf_small):
    a = ingest.incremental_point_upsert(spark, sf_small, cutoffs=4)
    b = ingest.ingest_point_files(spark, sf_small)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_round_trip(spark, sf_small):
    out = labels.export_labelled_csv(spark, sf_small)
    back = out.select("file_path", "line_no", F.split("csv_line", ",").alias("f")).select(
        "file_path", "line_no",
        F.transform(F.slice("f", 1, F.size("f") - 1), lambda v: v.cast("double")).alias("features"),
        F.element_at("f", -1).cast("double").cast("int").alias("label"))
    orig = labels.label_join(spark, sf_small).where(F.col("label").isNotNull()).select(
        "file_path", "line_no", "features", "label")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    lines = {(r["file_path"], r["line_no"]): r["csv_line"] for r in out.collect()}
    for r in orig.collect():
        want = ",".join("%.18e" % v for v in list(r["features"]) + [float(r["label"])])
        assert lines[(r["file_path"], r["line_no"])] == want


def test_generation_is_reproducible_and_balanced(spark, sf_small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    p1, _, _ = generate.generate(spark, sf_small)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    p2, _, t2 = generate.generate(spark, sf_small)
    assert p1.exceptAll(p2).count() == 0
    sizes = p2.groupBy("dataset_id", "label").count().groupBy("dataset_id").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    batches = p2.groupBy("dataset_id", "batch_no").count().groupBy("dataset_id").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in batches)


def test_batches_do_not_depend_on_labels(spark):
    specs = spark.createDataFrame(
        [(i, k, 2, 10, 20_000, -1.0, 1.0, 1.0, i) for i, k in enumerate((2, 5, 6))],
        "dataset_id long, k int, dim int, n_batches int, n_points long, center_low double, center_high double, "
        "std double, seed long")
    points = generate.blob_points(specs, generate.true_centers(specs))
    for row in points.groupBy("dataset_id", "batch_no", "label").count().collect():
        expected = 2000 / (2, 5, 6)[row["dataset_id"]]
        assert abs(row["count"] - expected) < 6 * expected ** 0.5


def test_stopped_upsert_resumes(spark, sf_small, tmp_path, monkeypatch):
    table, write, calls = str(tmp_path), ingest.upsert_points, []

    def stop_at_second(spark, lines, specs, table_dir, cutoff):
        calls.append(cutoff)
        if len(calls) == 2:  # leave an unfinished write behind
            (tmp_path / "points" / "cutoff=5").mkdir(parents=True)
            raise RuntimeError("stopped")
        write(spark, lines, specs, table_dir, cutoff)

    monkeypatch.setattr(ingest, "upsert_points", stop_at_second)
    with pytest.raises(RuntimeError):
        ingest.incremental_point_upsert(spark, sf_small, table_dir=table)
    resumed = ingest.incremental_point_upsert(spark, sf_small, table_dir=table)
    assert calls[2] == calls[1]
    whole = ingest.ingest_point_files(spark, sf_small)
    assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0


def test_merged_table_replaces_changed_keys_only(spark, tmp_path):
    rows = lambda *r: spark.createDataFrame(r, "run_id long, cluster_id int, weight double")
    merge_table(spark, rows((1, 0, 1.0), (1, 1, 1.0), (2, 0, 1.0)), str(tmp_path), ["run_id"])
    merged = merge_table(spark, rows((1, 0, 5.0), (3, 0, 1.0)), str(tmp_path), ["run_id"])
    assert sorted(map(tuple, merged.collect())) == [(1, 0, 5.0), (2, 0, 1.0), (3, 0, 1.0)]
