"""The shuffled, salted layout used when models are too big to broadcast
gives the same answers as the broadcast layout."""

import tempfile

import pytest

from lodestone.operators import assign
from lodestone.operators.online import final_rows
from lodestone.plans.fits import chain_history, cumulative_history
from lodestone.plans.online import fold_batches
from tests.test_online import EXPECTED
from tests.test_strategies import SEVEN, centers_by_batch, fit, points_df, seeds_df


@pytest.fixture
def no_broadcast(monkeypatch):
    monkeypatch.setattr(assign, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(assign, "ROWS_PER_SALT", 2)


def test_layout_spreads_a_dataset_over_salts(spark, no_broadcast):
    pts = points_df(spark, SEVEN)
    layout = assign.PointLayout(pts, assign.model_bytes(seeds_df(spark, [0, 10])))
    try:
        assert not layout.broadcast
        assert layout.salts.first()["salts"] == 4
        joined = layout.attach(seeds_df(spark, [0, 10]))
        assert joined.count() == 7
    finally:
        layout.release()


def test_fits_match_without_broadcast(spark, no_broadcast):
    assert fit(spark, [0, 2, 10, 12], [0, 10, 100])[0] == [1.0, 11.0, 100.0]
    assert fit(spark, [0, 2, 10, 12], [0, 2], tol=6.0) == ([0.0, 8.0], 1)
    got = centers_by_batch(cumulative_history(points_df(spark, SEVEN), seeds_df(spark, [0, 10])))
    assert got == {1: [1.0, 11.0], 2: [2.0, 13.0]}
    h = chain_history(points_df(spark, SEVEN), seeds_df(spark, [0, 10]), "weighted_merge")
    assert centers_by_batch(h)[2] == pytest.approx([16 / 7, 89 / 7], abs=1e-12)


def test_online_fold_matches_without_broadcast(spark, no_broadcast):
    state, _ = fold_batches(points_df(spark, SEVEN), seeds_df(spark, [0, 10]), list(EXPECTED),
                            tempfile.mkdtemp(prefix="run-"))
    final = {(r["decay"], r["cluster_id"]): r["weight"] for r in final_rows(state).collect()}
    for decay, (_, _, weights) in EXPECTED.items():
        assert [final[(decay, 0)], final[(decay, 1)]] == pytest.approx(weights)
