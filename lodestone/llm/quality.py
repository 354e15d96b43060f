"""Quality scores from random-indexing word vectors and a small neural network.

Each token has a sparse random index vector, derived from its hash.  Over all
documents, the index vectors of its neighbours add up to its context vector.
Tokens share ``BUCKETS`` rows by hash, which bounds the table at any input size.
A document is the mean of its tokens' index vectors and of their normalised
context vectors, with the norms of both means and its length.

A two-layer network is trained on a bounded sample of labelled documents; a part
of the sample is held back to find the temperature that calibrates its
probabilities.  Only texts are inputs of a score.

Defined results: null and empty texts are scored as documents without tokens;
documents without a label are scored like all others; null labels are ignored,
and of contradicting labels of a document the higher one counts; without labels
of both classes every score is the share of label 1 (0.5 without labels); repeated rows are
scored each time; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lodestone.llm.batches import slices
from lodestone.llm.tokens import RUNS, hash_tokens
from lodestone.session import configure

BUCKETS, DIMS, NONZERO, PARTS = 2**14, 32, 4, 16
SLICE_CHARS = 500_000
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 60, 128, 0.003, 0.01
REJECT_BELOW = 0.3


def index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of each token's index vector."""
    bits = hashes[:, None] >> (np.arange(NONZERO, dtype=np.uint64) * np.uint64(8))
    return (bits & np.uint64(DIMS - 1)).astype(np.int64), np.where(bits & np.uint64(128), 1, -1)


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def context_sums(documents: DataFrame) -> np.ndarray:
    """The context vectors of all buckets over all documents."""
    def add_neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS * DIMS, np.int64)
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in slices(texts, SLICE_CHARS):
                hashes, begins = hash_tokens(texts[part], RUNS)
                if len(hashes) < 2:
                    continue
                joined = np.ones(len(hashes), bool)
                joined[begins[:-1][begins[:-1] < len(hashes)]] = False  # no neighbour before a text's first token
                rows, (dims, signs) = bucket_of(hashes) * DIMS, index_vectors(hashes)
                left, right = slice(None, -1), slice(1, None)
                for to, of in ((right, left), (left, right)):
                    at = (rows[to, None] + dims[of])[joined[1:]]
                    total += np.bincount(
                        at.ravel(), signs[of][joined[1:]].ravel(), minlength=len(total)).astype(np.int64)
        yield parts(total)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for part, sums in zip(frame["part"], frame["sums"], strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(sums, np.int64)
        yield pd.DataFrame({"part": list(total), "sums": [t.tobytes() for t in total.values()]})

    def parts(total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"part": range(PARTS), "sums": [t.tobytes() for t in np.split(total, PARTS)]})

    schema = "part int, sums binary"
    added = documents.select("text").mapInPandas(add_neighbours, schema).repartition(PARTS, "part").mapInPandas(add_up, schema)
    table = np.zeros((PARTS, BUCKETS * DIMS // PARTS))
    for row in added.collect():  # PARTS rows of fixed size
        table[row["part"]] = np.frombuffer(row["sums"], np.int64)
    return table.reshape(BUCKETS, DIMS)


def token_vectors(contexts: np.ndarray) -> np.ndarray:
    """Normalised context vectors, centred on their mean direction."""
    norm = np.linalg.norm(contexts, axis=1, keepdims=True)
    unit = contexts / np.maximum(norm, 1e-9)
    used = norm[:, 0] > 0
    return ((unit - (unit[used].mean(0) if used.any() else 0)) * used[:, None]).astype(np.float32)


def document_vectors(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Pooled vectors of whole texts."""
    hashes, begins = hash_tokens(texts, RUNS)
    count = np.diff(begins)
    pooled = np.zeros((len(texts), 2 * DIMS))
    if len(hashes):
        dims, signs = index_vectors(hashes)
        text_of = np.repeat(np.arange(len(texts)), count)
        pooled[:, :DIMS] = np.bincount(
            (text_of[:, None] * DIMS + dims).ravel(), signs.ravel(), minlength=len(texts) * DIMS).reshape(-1, DIMS)
        some = count > 0
        pooled[some, DIMS:] = np.add.reduceat(vectors[bucket_of(hashes)], begins[:-1][some], axis=0)
        pooled /= np.maximum(count, 1)[:, None]
    return np.column_stack([
        pooled, np.linalg.norm(pooled[:, :DIMS], axis=1), np.linalg.norm(pooled[:, DIMS:], axis=1), np.log1p(count)])


@dataclass(frozen=True)
class Network:
    """Standardisation, two layers and a temperature; without layers a constant."""

    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float
    prior: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.full(len(x), self.prior)
        return sigmoid(self.logits(x) / self.temperature)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def train(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
    """Fit the network by Adam on four fifths of the rows, its temperature on the rest."""
    prior = float(y.mean()) if len(y) else 0.5
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (0.0, 1.0)
    if len(np.unique(y)) < 2 or len(y) < 10:
        return Network(mean, scale, (), 1.0, prior)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    held, fit = order[:len(y) // 5], order[len(y) // 5:]
    z = (x - mean) / scale
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // BATCH)):
            hidden = np.tanh(z[rows] @ layers[0] + layers[1])
            error = (sigmoid(hidden @ layers[2] + layers[3][0]) - y[rows]) / max(len(rows), 1)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for i, slope in enumerate([z[rows].T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope**2 - second[i])
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
                layers[i] -= RATE * (move + DECAY * layers[i] * (layers[i].ndim > 1))
    network = Network(mean, scale, tuple(layers), 1.0, prior)
    logits = network.logits(x[held])
    loss = lambda t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean()
    return Network(mean, scale, tuple(layers), float(min(np.geomspace(0.25, 16, 121), key=loss)), prior)


def score_quality(
    documents: DataFrame, labelled: DataFrame, returned: list[str] | None = None, max_labelled: int = 20_000,
) -> DataFrame:
    """Documents with a ``score``, learned from ``doc_id, label`` rows.

    ``returned`` names the columns to keep, all by default; a ``score`` that is
    there already is replaced.

    At most ``max_labelled`` labelled documents, chosen by a hash of their id,
    train the network; word vectors cover all documents.
    """
    vectors = token_vectors(context_sums(documents))
    labels = labelled.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in slices(texts, SLICE_CHARS):
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].array[part], "label": frame["label"].array[part],
                    "vector": list(document_vectors(texts[part], vectors))})

    known = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "text", F.col("label").cast("int")).mapInPandas(
        pool, "doc_id long, label int, vector array<double>").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    network = train(np.array(known["vector"].tolist()), known["label"].to_numpy(float))

    kept = [c for c in returned or documents.columns if c != "score"]
    schema = StructType([*documents.select(kept).schema.fields, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            scores = [network.probabilities(document_vectors(texts[part], vectors)) for part in slices(texts, SLICE_CHARS)]
            values = pa.array(np.concatenate(scores) if scores else [], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), values], names=[*kept, "score"])

    return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(score, schema)


def fold(folds: int = 5) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_labels(labels: DataFrame) -> DataFrame:
    """Quality labels outside the held-out fold 0."""
    return labels.where(fold() != 0).select("doc_id", F.col("quality").alias("label"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, as they are."""
    # a column of that name stays as it is, under a name longer than all others meanwhile
    own = {c: f"own_{max(documents.columns, key=len)}" for c in documents.columns if c == "score"}
    scored = score_quality(documents.withColumnsRenamed(own), training_labels(labels))
    good = scored.where(F.col("score") >= REJECT_BELOW)
    return (good.drop("score") if own else good).withColumnsRenamed({v: k for k, v in own.items()}).select(documents.columns)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the documents table, learned from the labels table."""
    configure(spark)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(documents, training_labels(labels), ["doc_id"]).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
