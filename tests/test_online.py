"""Online k-means with decay: hand-made cases and a restarted fold."""

import tempfile

import numpy as np
import pytest

from lodestone.operators.online import final_rows, fold, idle_steps, online_step
from lodestone.plans.online import fold_batches
from tests.test_strategies import SEVEN, points_df, seeds_df

# decay -> (centers after batch 1, centers after batch 2, final weights)
EXPECTED = {
    1.0: ([2 / 3, 32 / 3], [1.5, 12.4], [4.0, 5.0]),
    0.8: ([0.714286, 10.714286], [1.728395, 12.735849], [3.24, 4.24]),
    0.5: ([0.8, 10.8], [2.222222, 13.384615], [2.25, 3.25]),
    0.0: ([1.0, 11.0], [4.0, 15.0], [1.0, 2.0]),
}


def test_fold_over_batches(spark):
    run_dir = tempfile.mkdtemp(prefix="run-")
    state, snaps = fold_batches(points_df(spark, SEVEN), seeds_df(spark, [0, 10]),
                                list(EXPECTED), run_dir)
    hist = {}
    for r in snaps.collect():
        hist.setdefault((r["decay"], r["tag"]), {})[r["cluster_id"]] = r["center"][0]
    for decay, (b1, b2, weights) in EXPECTED.items():
        assert [hist[(decay, 1)][i] for i in (0, 1)] == pytest.approx(b1, abs=1e-6)
        assert [hist[(decay, 2)][i] for i in (0, 1)] == pytest.approx(b2, abs=1e-6)
    final = {(r["decay"], r["cluster_id"]): r["weight"] for r in final_rows(state).collect()}
    for decay, (_, _, weights) in EXPECTED.items():
        assert [final[(decay, 0)], final[(decay, 1)]] == pytest.approx(weights)
    # a second run over the same folder resumes after the last committed round
    again, _ = fold_batches(points_df(spark, SEVEN), seeds_df(spark, [0, 10]),
                            list(EXPECTED), run_dir)
    assert sorted(map(tuple, final_rows(again).select("decay", "cluster_id", "weight").collect())) \
        == sorted(map(tuple, final_rows(state).select("decay", "cluster_id", "weight").collect()))


def test_empty_batch_only_decays():
    c, w, h, _ = online_step(np.array([[0.0], [10.0]]), np.array([4.0, 2.0]), 0.5)
    assert c.tolist() == [[0.0], [10.0]] and w.tolist() == [2.0, 1.0] and h is None


def test_all_weights_reach_zero_without_split():
    c, w, h, _ = online_step(np.array([[5.0], [10.0]]), np.array([4.0, 2.0]), 0.0)
    assert c.tolist() == [[5.0], [10.0]] and w.tolist() == [0.0, 0.0] and h is None


def test_dying_cluster_is_split():
    n = np.array([2, 0])
    s = np.array([[4.0], [0.0]])
    c, w, h, lt = online_step(np.array([[0.0], [10.0]]), np.array([1.0, 1.0]), 0.0, n, s)
    assert (h, lt) == (0, 1)
    assert c[:, 0].tolist() == [2 + 2e-14, 2 - 2e-14] and w.tolist() == [1.0, 1.0]


def test_two_dying_clusters_split_once():
    n = np.array([0, 0, 2])
    s = np.array([[0.0], [0.0], [40.0]])
    c, w, h, lt = online_step(np.array([[0.0], [10.0], [20.0]]), np.array([1.0, 1.0, 1.0]),
                              0.0, n, s)
    assert (h, lt) == (2, 0)
    assert c[:, 0].tolist() == [20 - 2e-13, 10.0, 20 + 2e-13]
    assert w.tolist() == [1.0, 0.0, 1.0]


def test_idle_micro_batches_decay_between_steps(spark):
    # made-up stream: points in seconds 10 and 13, seconds 11 and 12 are empty
    pts = spark.createDataFrame(
        [(1, 1, [0.0]), (1, 1, [10.0]), (1, 2, [2.0])],
        "dataset_id bigint, step int, features array<double>")
    steps = spark.createDataFrame([(1, 1, 10, 0, 2), (1, 2, 13, 2, 1)],
                                  "dataset_id bigint, step int, tag bigint, gap int, m bigint")
    state, snaps = fold(pts, steps, seeds_df(spark, [0, 10]), [0.5], tempfile.mkdtemp(prefix="run-"))
    r = final_rows(state).orderBy("cluster_id").collect()
    # second 10: w = 0.5*1 + 1 = 1.5 each, centers stay 0 and 10
    # seconds 11, 12: w = 0.75, then 0.375
    # second 13: cluster 0 gets 2.0: w = 0.1875 + 1, c = (0.1875 * 0 + 2) / 1.1875
    assert [x["weight"] for x in r] == pytest.approx([1.1875, 0.1875])
    assert r[0]["center"][0] == pytest.approx(2 / 1.1875)
    assert r[0]["batches"] == 4 and r[0]["rows_seen"] == 3
    assert sorted({x["tag"] for x in snaps.collect()}) == [10, 11, 12, 13]


@pytest.mark.parametrize("decay", [1.0, 0.8, 0.0])
def test_long_idle_time_equals_stepping(decay):
    c, w = np.array([[0.0], [10.0], [20.0]]), np.array([5.0, 1e-9, 1e-12])  # two splits come first
    stepped = c, w
    for _ in range(5000):
        stepped = online_step(*stepped, decay)[:2]
    jumped = idle_steps(c, w, decay, 30 * 86_400)
    assert jumped[0].tolist() == stepped[0].tolist() and jumped[1].tolist() == stepped[1].tolist()


def test_fold_without_snapshots_ends_in_the_same_state(spark):
    pts = spark.createDataFrame([(1, 1, [0.0]), (1, 1, [10.0]), (1, 2, [2.0])],
                                "dataset_id bigint, step int, features array<double>")
    steps = spark.createDataFrame([(1, 1, 10, 0, 2), (1, 2, 13, 2, 1)],
                                  "dataset_id bigint, step int, tag bigint, gap int, m bigint")
    ends = []
    for snapshots in (True, False):
        state, kept = fold(pts, steps, seeds_df(spark, [0, 10]), [0.5], tempfile.mkdtemp(prefix="run-"), snapshots)
        ends.append(sorted(map(tuple, final_rows(state).collect())))
        assert (kept is not None) == snapshots
    assert ends[0] == ends[1]
