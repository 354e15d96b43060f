import numpy as np
from pyspark.sql import functions as F

from lodestone.llm import neighbours


def nearest(vectors, query, k):
    scores = sorted((-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:k]]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")


def test_recall_against_brute_force(spark):
    vectors = {i: v for i, v in enumerate(np.random.default_rng(1).normal(size=(1500, 16)).astype("float32"))}
    got = neighbours.search(frame(spark, [(i, v.tolist()) for i, v in vectors.items()]), F.col("vec_id") % 20 == 0, 10).toPandas()
    found = got.sort_values("rank").groupby("query_id")["vec_id"].apply(list)
    assert len(found) == 75 and set(map(len, found)) == {10}
    assert np.mean([len({*found[q]} & {*nearest(vectors, q, 10)}) / 10 for q in found.index]) > 0.9


def test_copies_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, [0.0, 2.0]), (41, None), (42, [0.0, 0.0]), (43, [nan, 1.0]), (44, [None, 1.0]), (60, [1.0])]
    got = neighbours.search(frame(spark, rows), F.col("vec_id") % 20 == 0, 5).toPandas()
    found = got.sort_values("rank").groupby("query_id")["vec_id"].apply(list).to_dict()
    assert found == {0: [1, 2, 3, 4, 5], 20: [0, 1, 2, 3, 4], 40: [0, 1, 2, 3, 4]}
    few = neighbours.search(frame(spark, rows[:3]), F.col("vec_id") == 0, 5)
    assert [r.vec_id for r in few.orderBy("rank").collect()] == [1, 2]
    assert neighbours.search(frame(spark, rows).limit(0), F.col("vec_id") == 0).count() == 0


def test_queries_visit_a_smaller_share_of_a_larger_table():
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(60, 24))
    shares = []
    for n in (1000, 10_000, 100_000):
        vectors = centers[rng.integers(0, 60, n)] + 0.4 * rng.normal(size=(n, 24))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        scores = vectors[:40] @ vectors.T
        near = -np.partition(-scores, 10, axis=1)[:, 10]
        tables = neighbours.HashTables(n, 1.0 + 1e-9, float(np.sqrt(2 - 2 * near.min())))
        buckets = tables.buckets(vectors)
        seen = np.array([np.any([np.isin(buckets[:, t], codes) for t, codes in enumerate(visits)], axis=0)
                         for visits in tables.visits(vectors[:40], 0.94)])
        assert seen[scores >= near[:, None]].mean() > 0.9
        shares.append(seen.mean())
    assert shares[0] > shares[1] > shares[2] and shares[2] < 0.5 * shares[0]


def test_full_parts_are_split_and_lonely_queries_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 300)
    monkeypatch.setattr(neighbours, "PART_QUERIES", 10)
    rng = np.random.default_rng(4)
    close = rng.normal(size=(1200, 12)) * 0.05 + 1
    vectors = {i: v for i, v in enumerate(np.concatenate([close, -np.eye(12)[:1]]).astype("float32"))}
    got = neighbours.search(frame(spark, [(i, v.tolist()) for i, v in vectors.items()]), F.col("vec_id") % 20 == 0, 10).toPandas()
    found = got.sort_values("rank").groupby("query_id")["vec_id"].apply(list)
    assert len(found) == 61 and set(map(len, found)) == {10}
    assert found[1200] == nearest(vectors, 1200, 10)


def test_embeddings_of_a_folder_are_searched(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet").toPandas()
    vectors = {i: np.array(v, float) for i, v in zip(table["vec_id"], table["embedding"], strict=True)}
    got = neighbours.search_embeddings(spark, sf_small).toPandas()
    found = got.sort_values("rank").groupby("query_id")["vec_id"].apply(list)
    k = min(20, len(vectors) - 1)
    assert set(found.index) == {i for i in vectors if i % 20 == 0} and set(map(len, found)) == {k}
    assert np.mean([len({*found[q]} & {*nearest(vectors, q, k)}) / k for q in found.index]) > 0.9
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9 for r in got.itertuples())
