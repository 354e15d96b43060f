"""Datasets that fit in one task give the same models as those that all tasks share."""

import pytest

from lodestone.operators import lloyd
from lodestone.sources.centers import load_seeds
from lodestone.sources.points import load_valid_points
from lodestone.plans.fits import last_batches


def rounded(df, keys):
    return {tuple(r[k] for k in keys): tuple(
        tuple(tuple(round(x, 7) for x in c) for c in v) if isinstance(v, list) else v
        for v in (r[c] for c in df.columns if c not in keys)) for r in df.collect()}


@pytest.mark.parametrize("mode, keys", [("all", ["dataset_id"]), ("prefix", ["dataset_id", "t"]),
                                        ("stage", ["dataset_id", "batch_no"])])
def test_fits_do_not_depend_on_where_they_run(spark, sf_small, mode, keys):
    points = load_valid_points(spark, sf_small).where("batch_no <= 3").checkpoint()
    init = load_seeds(spark, sf_small)
    if mode == "prefix":
        init = init.join(last_batches(points), "dataset_id").selectExpr(
            "dataset_id", "explode(sequence(1, last_batch)) t", "centers")
    elif mode == "stage":
        init = init.selectExpr("*", "centers centers_base")
    models = ["dataset_id"] if mode == "stage" else keys
    found = [rounded(lloyd.run_fits(points, init, models, mode, "weighted_merge", task_values=n), keys)
             for n in (10**9, 500, 0)]
    assert found[0] == found[1] == found[2]
