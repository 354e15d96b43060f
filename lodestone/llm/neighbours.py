"""Approximate nearest neighbours by multiprobe p-stable hashing.

Every vector is hashed once into each of several tables: a table divides random
Gaussian projections into intervals, and vectors in the same intervals share a
bucket.  A query visits, in each table, the bucket it falls into and those around it
in the order of their estimated chance to hold a near neighbour, until the tables
together reach the wanted recall.  What it finds in the first table sets a mark that candidates from the
others must reach.  It is compared only with the vectors of the buckets
it visits; the candidates of all tables are merged and ranked by their exact inner
product.  A larger table has more projections, so buckets stay of a size.

How far near neighbours lie is measured by comparing a sample of ``SAMPLE`` queries
with all vectors.  Buckets are dealt to parts, and a part that holds many vectors or
is visited by many queries is split over several tasks.  A query whose buckets hold
too few vectors is compared with all.

For inner products, vectors are scaled to at most length 1 and get one more
coordinate that completes them to length 1; the nearest such vectors are those
with the largest inner products.

Equal vectors are hashed once.  Only the ``k + 1`` smallest ids of equal vectors
can be among the nearest ``k``, as ties go to the smaller id, so no more are kept.

Defined results: vectors that are null, empty, all zero, of another length than
most, or hold a null or non-finite component take no part; repeated ids are
vectors of their own but never neighbours of one another; an empty table gives no
rows.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestone.session import configure

TABLES, WIDTH, BUCKET_VECTORS = 10, 1.5, 250
FEWEST_PROJECTIONS, MOST_PROJECTIONS = 4, 7
PART_VECTORS, PART_QUERIES, TOGETHER, SAMPLE = 20_000, 20_000, 256, 64
FOUND = "query_class long, vec_id long, score double"


def normal_cdf(z: np.ndarray) -> np.ndarray:
    """Logistic approximation, within 0.0002."""
    return 1 / (1 + np.exp(-np.clip(z * (1.5976 + 0.070565992 * z * z), -60, 60)))


@dataclass(frozen=True)
class HashTables:
    """The tables' hash functions, which every task draws alike.

    ``longest`` is the length of the longest vector, ``reach`` the distance within
    which near neighbours lie once vectors are scaled.
    """

    n_vectors: int
    longest: float
    reach: float

    @property
    def projections(self) -> int:
        wanted = np.ceil(np.log(max(self.n_vectors, 1) / BUCKET_VECTORS) / np.log(3))
        return int(np.clip(wanted, FEWEST_PROJECTIONS, MOST_PROJECTIONS))

    @property
    def factors(self) -> np.ndarray:
        """A bucket's code is the sum of its interval numbers times these."""
        return np.random.default_rng(1).integers(0, 2**63, (TABLES, self.projections)) | 1

    def place(self, scaled: np.ndarray) -> np.ndarray:
        """Where vectors of length 1 fall on each table's projections, in intervals."""
        rng = np.random.default_rng(0)
        lines = rng.normal(size=(scaled.shape[1], TABLES * self.projections))
        return (scaled @ lines / (WIDTH * self.reach) + rng.uniform(size=lines.shape[1])).reshape(
            len(scaled), TABLES, self.projections)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        return (np.floor(self.place(np.column_stack([scaled, rest]))).astype(np.int64) * self.factors).sum(2)

    def visits(self, queries: np.ndarray, recall: float) -> Iterator[list[np.ndarray]]:
        """For each query the buckets to visit in each table, likeliest first."""
        steps = np.array(list(product((-1, 0, 1), repeat=self.projections)))
        enough = 1 - (1 - recall) ** (1 / TABLES)
        scaled = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = self.place(np.column_stack([scaled, np.zeros(len(queries))]))
        home = np.floor(at)
        # chance that a neighbour's projection lies one interval below, in the same, or one above
        chance = np.diff(normal_cdf((home[..., None] + np.arange(-1, 3) - at[..., None]) * WIDTH), axis=3)
        codes, moves = (home.astype(np.int64) * self.factors).sum(2), steps @ self.factors.T
        for own, code in zip(chance, codes, strict=True):
            success = own[:, np.arange(self.projections), steps + 1].prod(2)
            order = np.argsort(-success, axis=1)
            n_visited = (np.cumsum(np.take_along_axis(success, order, 1), axis=1) < enough).sum(1) + 1
            yield [code[t] + moves[order[t, :n], t] for t, n in enumerate(n_visited)]


def best_in_buckets(
    vectors: np.ndarray, bucket: np.ndarray, queries: np.ndarray, visits: list[np.ndarray | None], k: int,
) -> Iterator[np.ndarray]:
    """For each query the positions of its ``k`` best vectors or more, where scores tie, in the buckets it visits.

    ``bucket`` is sorted; None visits all.
    """
    codes, begins = np.unique(bucket, return_index=True)
    ends = np.append(begins[1:], len(bucket))
    slack = 1e-9 * np.linalg.norm(vectors, axis=1).max()
    for first in range(0, len(queries), TOGETHER):
        some = queries[first:first + TOGETHER]
        own = [np.flatnonzero(np.isin(codes, v)) if v is not None else np.arange(len(codes)) for v in visits[first:first + TOGETHER]]
        visited, query = np.concatenate(own), np.repeat(np.arange(len(own)), [len(o) for o in own])
        order = np.argsort(visited, kind="stable")
        scores: list[list[np.ndarray]] = [[] for _ in own]
        for at in np.split(order, np.flatnonzero(np.diff(visited[order])) + 1):
            if len(at):
                here = slice(begins[visited[at[0]]], ends[visited[at[0]]])
                for q, row in zip(query[at], some[query[at]] @ vectors[here].T, strict=True):
                    scores[q].append(row)
        for q, rows in enumerate(scores):
            if not rows:
                yield np.zeros(0, int)
                continue
            score = np.concatenate(rows)
            position = np.concatenate([np.arange(begins[b], ends[b]) for b in own[q]])
            n = max(len(score) - k, 0)
            yield position[score >= np.partition(score, n)[n] - slack * np.linalg.norm(some[q])]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part."""
    wide = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0))
    length = wide.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return wide.where(F.size("vector") == (length["n"] if length else 0))


def fit_tables(classes: DataFrame, asked: DataFrame, k: int) -> HashTables:
    """Hash tables for these vectors; a sample of the queries is compared with all of them."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    n_vectors, longest = classes.agg(F.count("*"), F.max(norm)).first()
    sample = [row["vector"] for row in asked.orderBy("query_class").limit(SAMPLE).collect()]
    if not sample:
        return HashTables(n_vectors, longest or 1.0, 1.0)
    queries = np.array(sample) / np.linalg.norm(sample, axis=1, keepdims=True)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                near = -np.sort(-(queries @ np.stack(frame["vector"].to_numpy()).T), axis=1)[:, :k]
                yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), near.shape[1]), "near": near.ravel()})

    best = Window.partitionBy("query").orderBy(F.desc("near"))
    least = classes.select("vector").mapInPandas(compare, "query long, near double").withColumn(
        "n", F.row_number().over(best)).where(F.col("n") <= k).agg(F.min("near")).first()[0]
    return HashTables(n_vectors, longest, max(float(np.sqrt(max(0.0, 2 - 2 * least / longest))), 1e-6))


def compare_in_parts(points: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``query_class, vec_id, score`` of the best ``k`` in each part that a query visits, split where a part is full.

    Vectors that score below the query's ``mark``, if it has one, are left out.
    """
    part = ["hash_table", "part"]
    n_tasks = lambda rows, most, name: rows.groupBy(part).agg(F.ceil(F.count("*") / F.lit(most)).alias(name))
    sizes = n_tasks(points, PART_VECTORS, "rows").join(n_tasks(visits, PART_QUERIES, "columns"), part)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    spread_points = points.join(sizes, part).select(
        *part, "bucket", "vector", "ids", F.pmod(F.xxhash64("vector"), F.col("rows")).alias("row"), every("columns").alias("column"))
    spread_visits = visits.join(sizes, part).select(
        *part, "query_class", "vector", "buckets", F.coalesce("mark", F.lit(float("-inf"))).alias("mark"),
        F.pmod(F.xxhash64("query_class"), F.col("columns")).alias("column"), every("rows").alias("row"))

    def compare(held: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(held) and len(queries):
            held = held.sort_values("bucket")
            vectors, wanted, ids = np.stack(held["vector"].to_numpy()), np.stack(queries["vector"].to_numpy()), held["ids"].to_numpy()
            best = best_in_buckets(vectors, held["bucket"].to_numpy(), wanted, queries["buckets"].tolist(), k)
            for name, mark, query, found in zip(queries["query_class"], queries["mark"], wanted, best, strict=True):
                scores = (vectors[found] * query).sum(1)  # the same sum for equal vectors in any task
                listed = sorted((-score, vec) for score, at in zip(scores, found, strict=True) for vec in ids[at] if score >= mark)
                rows += [(name, vec, -minus) for minus, vec in listed[:k]]
        return pd.DataFrame(rows, columns=["query_class", "vec_id", "score"])

    keys = [*part, "row", "column"]
    return spread_points.groupBy(keys).cogroup(spread_visits.groupBy(keys)).applyInPandas(compare, FOUND)


def search(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.94) -> DataFrame:
    """The ``k`` nearest other vectors of each query among ``vec_id, embedding`` rows.

    ``is_query`` tells from ``vec_id`` which rows are queries.  Returns
    ``query_id, rank, vec_id, score``; ``recall`` is the expected share of true
    neighbours found.
    """
    taking_part = usable(vectors)
    first_ids = Window.partitionBy("vector").orderBy("vec_id")
    kept = taking_part.withColumn("_n", F.row_number().over(first_ids)).where(F.col("_n") <= k + 1)
    classes = kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    asking = taking_part.where(is_query).select(F.col("vec_id").alias("query_id"), "vector")
    asked = asking.select("vector", F.xxhash64("vector").alias("query_class")).dropDuplicates(["query_class"]).checkpoint()
    tables = fit_tables(classes, asked, k + 1)
    n_parts = max(1, -(-tables.n_vectors // PART_VECTORS))

    def hash_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(codes=list(tables.buckets(np.stack(frame["vector"].to_numpy()))))

    def plan_visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for i, visits in enumerate(tables.visits(np.stack(frame["vector"].to_numpy()), recall) if len(frame) else ()):
                for table, codes in enumerate(visits):
                    rows += [(i, table, part, codes[codes % n_parts == part]) for part in np.unique(codes % n_parts)]
            if rows:
                who, table, part, codes = zip(*rows, strict=True)
                yield frame.iloc[list(who)].assign(hash_table=table, part=part, buckets=codes)

    points = classes.mapInPandas(hash_vectors, "vector array<double>, ids array<long>, codes array<long>").select(
        "vector", "ids", F.posexplode("codes").alias("hash_table", "bucket")).withColumn(
        "part", F.pmod("bucket", F.lit(n_parts))).checkpoint()
    visits = asked.mapInPandas(
        plan_visits, "vector array<double>, query_class long, hash_table int, part long, buckets array<long>").checkpoint()
    no_mark = F.lit(None).cast("double").alias("mark")
    once = lambda rows: rows.groupBy("query_class", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    first = once(compare_in_parts(points.where("hash_table = 0"), visits.where("hash_table = 0").select("*", no_mark), k + 1)).withColumn(
        "_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).checkpoint()
    marks = first.where(F.col("_n") == k + 1).select("query_class", F.col("score").alias("mark"))
    others = compare_in_parts(
        points.where("hash_table > 0"), visits.where("hash_table > 0").join(marks, "query_class", "left"), k + 1)
    found = once(first.drop("_n").union(others)).checkpoint()

    satisfied = found.groupBy("query_class").count().where(F.col("count") > k)
    lacking = asked.join(satisfied, "query_class", "left_anti").select(
        "vector", "query_class", F.lit(0).alias("hash_table"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))).alias("part"),
        F.lit(None).cast("array<long>").alias("buckets"), no_mark)
    merged = found.join(satisfied, "query_class", "left_semi").union(
        compare_in_parts(points.where("hash_table = 0"), lacking, k + 1))
    nearest = merged.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asking.select("query_id", F.xxhash64("vector").alias("query_class")).dropDuplicates().join(
        nearest, "query_class").where("vec_id != query_id").withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by ``every``."""
    configure(spark)
    return search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % every == 0)
