"""Batch strategies on tiny hand-made inputs (d = 1) with known answers."""

import pytest

from lodestone.operators.lloyd import fit_all
from lodestone.plans.fits import chain_history, cumulative_history

# made-up seven points in two batches that tell the strategies apart
SEVEN = [(1, 0.0), (1, 2.0), (1, 10.0), (1, 12.0), (2, 4.0), (2, 14.0), (2, 16.0)]


def points_df(spark, rows, dataset_id=1):
    return spark.createDataFrame(
        [(dataset_id, b, [float(x)]) for b, x in rows],
        "dataset_id bigint, batch_no int, features array<double>")


def seeds_df(spark, centers, dataset_id=1):
    return spark.createDataFrame([(dataset_id, [[float(c)] for c in centers])],
                                 "dataset_id bigint, centers array<array<double>>")


def centers_by_batch(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["batch_no"], {})[r["cluster_id"]] = r["center"][0]
    return {b: [v[i] for i in sorted(v)] for b, v in out.items()}


def test_cumulative(spark):
    got = centers_by_batch(cumulative_history(points_df(spark, SEVEN), seeds_df(spark, [0, 10])))
    assert got == {1: [1.0, 11.0], 2: [2.0, 13.0]}


def test_warm_start(spark):
    got = centers_by_batch(chain_history(points_df(spark, SEVEN), seeds_df(spark, [0, 10]),
                                         "warm_start"))
    assert got == {1: [1.0, 11.0], 2: [4.0, 15.0]}


def test_weighted_merge(spark):
    h = chain_history(points_df(spark, SEVEN), seeds_df(spark, [0, 10]), "weighted_merge")
    got = centers_by_batch(h)
    assert got[1] == [1.0, 11.0]
    assert got[2] == pytest.approx([16 / 7, 89 / 7], abs=1e-12)
    rows = {r["batch_no"]: r["rows_seen"] for r in h.collect()}
    assert rows == {1: 4, 2: 7}


def test_empty_batch_repeats_previous_model(spark):
    pts = [(1, 0.0), (1, 2.0), (1, 10.0), (1, 12.0), (3, 4.0), (3, 14.0), (3, 16.0)]
    h = chain_history(points_df(spark, pts), seeds_df(spark, [0, 10]), "warm_start")
    got = centers_by_batch(h)
    assert got[2] == got[1] == [1.0, 11.0]
    passes = {r["batch_no"]: r["passes"] for r in h.collect()}
    assert passes[2] == 0


def fit(spark, pts, seeds, **kw):
    r = fit_all(points_df(spark, [(1, x) for x in pts]), seeds_df(spark, seeds), **kw).collect()
    return [c[0] for c in r[0]["centers"]], r[0]["passes"]


def test_tie_goes_to_lowest_id(spark):
    assert fit(spark, [1.0], [0, 2], max_iter=1)[0] == [1.0, 2.0]


def test_empty_cluster_keeps_center(spark):
    assert fit(spark, [0, 2, 10, 12], [0, 10, 100])[0] == [1.0, 11.0, 100.0]


def test_empty_input_returns_seeds(spark):
    pts = points_df(spark, [(1, 5.0)], dataset_id=2)
    r = fit_all(pts, seeds_df(spark, [0, 10])).collect()[0]
    assert [c[0] for c in r["centers"]] == [0.0, 10.0] and r["passes"] == 0


def test_pass_limit(spark):
    assert fit(spark, [0, 2, 10, 12], [0, 2], max_iter=1)[0] == [0.0, 8.0]
    assert fit(spark, [0, 2, 10, 12], [0, 2], max_iter=2)[0] == [1.0, 11.0]


def test_tolerance_is_inclusive(spark):
    assert fit(spark, [0, 2, 10, 12], [0, 2], tol=6.0) == ([0.0, 8.0], 1)
    assert fit(spark, [0, 2, 10, 12], [0, 2], tol=5.9)[0] == [1.0, 11.0]


def test_shared_chain_loop_matches_each_strategy(spark):
    from lodestone.plans.fits import chain_histories

    h = chain_histories(points_df(spark, SEVEN), seeds_df(spark, [0, 10]),
                        ["warm_start", "weighted_merge"])
    warm = centers_by_batch(h.where("strategy = 'warm_start'"))
    merge = centers_by_batch(h.where("strategy = 'weighted_merge'"))
    assert warm == {1: [1.0, 11.0], 2: [4.0, 15.0]}
    assert merge[2] == pytest.approx([16 / 7, 89 / 7], abs=1e-12)
