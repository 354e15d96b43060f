"""Points packed into matrices, and what fits read of them."""

from lodestone.operators.lloyd import sums_without_join
from lodestone.operators.tasks import pack, unpack


def test_few_matrices_hold_all_points(spark):
    # made-up points: two datasets of different width, batches mixed, one without a number
    rows = [(1 + i % 2, [1, 2, None][i % 3], [float(i)] * (1 + i % 2)) for i in range(6000)]
    points = spark.createDataFrame(rows, "dataset_id long, batch_no int, features array<double>").coalesce(1)
    packed = pack(points)
    found = packed.collect()
    assert len(found) == 6
    assert sorted((r.dataset_id, r.batch_no or 0, p) for r in found for p in unpack(r.x, r.n).T.tolist()) == sorted(
        (d, b or 0, p) for d, b, p in rows)

    models = spark.sql("select 2L dataset_id, 1 t, array(array(0D, 0D), array(9999D, 9999D)) centers")
    stats = sums_without_join(packed, models, ["dataset_id", "t"], "prefix", "t").first()["stats"]
    own = [p for d, b, p in rows if d == 2 and b == 1]
    assert sum(e.n for e in stats if e.pos == 0) == len(own)
    assert sum(e.s for e in stats if e.pos == 0) == sum(p[0] for p in own)
