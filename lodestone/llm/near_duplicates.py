"""Joining near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts are sets of shingles of five lower-cased words.  Documents with equal sets
are one class.  MinHash labels, one for each of ``TREES`` trees, propose which
classes to compare: classes meet where their labels in a tree share a prefix.  All
prefixes have one length, the longest at which a pair at the wanted similarity meets
in some tree with the wanted probability.

Classes that meet, directly or through others, form a neighbourhood.  In it all
pairs are verified on their whole shingle sets.  A large neighbourhood is cut in
blocks of bounded size and each pair of blocks is a task group of its own; a task
returns one row per class with its number of links and the root it is tied to,
never the pairs.

Defined results: texts of fewer than five words are one shingle; null and empty
texts are copies of one another; repeated rows are copies; documents
without an id are compared like all others; an empty table gives no rows.
Columns besides id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.batches import slices
from lodestone.llm.components import connected_components
from lodestone.llm.tokens import WORDS, hash_tokens, mix
from lodestone.session import configure

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.995
TREES, LONGEST_PREFIX = 32, 16
SLICE_CHARS = 500_000
BLOCK_SHINGLES = 500_000
COLUMNS = 2048
LOW_48 = np.uint64(2**48 - 1)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of this similarity meets in a tree with the wanted probability."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 48-bit shingle hashes of all texts in order, and where each text's begin."""
    words, begins = hash_tokens(texts, WORDS, lower=True)
    count = np.diff(begins)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    weights = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = sum(padded[i:i + len(words)] * w for i, w in enumerate(weights))
    text_of = np.repeat(np.arange(len(texts)), count)
    whole = np.arange(len(words)) + SHINGLE <= begins[text_of + 1]
    hashes, owners = [mix(rolled[whole])], [text_of[whole]]
    short = np.flatnonzero(count < SHINGLE)
    hashes.append(np.array([mix(np.append(words[begins[i]:begins[i + 1]], np.uint64(count[i])) * weights[:count[i] + 1]).sum()
                            for i in short], np.uint64))
    owners.append(short)
    keys = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(48)) | (np.concatenate(hashes) & LOW_48))
    return keys & LOW_48, np.searchsorted(keys >> np.uint64(48), np.arange(len(texts) + 1))


def set_names(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One 64-bit name for each set."""
    size = np.diff(begins).astype(np.uint64)
    return mix(np.add.reduceat(mix(shingles + np.uint64(1)), begins[:-1]) + size).view(np.int64)


def tree_nodes(shingles: np.ndarray, begins: np.ndarray, prefix: int) -> np.ndarray:
    """For each set the node of every tree that its MinHash label's prefix leads to."""
    rng = np.random.default_rng(5)
    low = (mix(shingles) & np.uint64(2**32 - 1)).astype(np.uint32)
    nodes = np.zeros((len(begins) - 1, TREES), np.uint64)
    for tree in range(TREES):
        for _ in range(prefix):
            factor, shift = rng.integers(0, 2**32, 2, np.uint32)
            hashed = (low ^ shift) * (factor | np.uint32(1))
            hashed ^= hashed >> np.uint32(15)
            hashed *= np.uint32(0x2C1B3C6D)
            nodes[:, tree] = mix(nodes[:, tree] + np.minimum.reduceat(hashed, begins[:-1]) + np.uint64(1))
        nodes[:, tree] += np.uint64(tree)
    return nodes.view(np.int64)


def sign(documents: DataFrame, prefix: int) -> DataFrame:
    """``doc_id, text_key, class, size, nodes`` of each document."""
    def sign_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in slices(texts, SLICE_CHARS):
                shingles, begins = shingle_sets(texts[part])
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].array[part], "text_key": frame["text_key"].array[part], "class": set_names(shingles, begins),
                    "size": np.diff(begins), "nodes": list(tree_nodes(shingles, begins, prefix))})

    return documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).mapInPandas(
        sign_texts, "doc_id long, text_key long, class long, size long, nodes array<long>")


def links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the ``left`` sets (rows) and ``right`` sets (columns) are similar enough."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[owner[some], column[some] - start] = 1
        common += holds[left] @ holds[right].T
    return common >= similarity * (size[left][:, None] + size[right] - common) - 1e-3


def tie(linked: np.ndarray, left: np.ndarray, right: np.ndarray, names: np.ndarray) -> np.ndarray:
    """The least name that each set is tied to through links of this group."""
    root, before = names.copy(), None
    most = np.iinfo(np.int64).max
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, np.where(linked, root[right], most).min(1, initial=most))
        np.minimum.at(root, right, np.where(linked, root[left][:, None], most).min(0, initial=most))
    return root


def verify(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links and roots of the classes of one group, neighbourhood by neighbourhood."""
    found = []
    for _, near in group.groupby("area", sort=False):
        names, copies = near["class"].to_numpy(), near["copies"].to_numpy()
        sets = [np.frombuffer(s, np.int64) for s in near["shingles"]]
        low, high, block = near["low"].iloc[0], near["high"].iloc[0], near["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(left) or not len(right):
            continue
        linked = links(sets, left, right, similarity)
        if low == high:
            np.fill_diagonal(linked, False)
        count = np.zeros(len(names), np.int64)
        count[left] += linked @ copies[right]
        if low != high:
            count[right] += copies[left] @ linked
        some = count > 0
        found.append(pd.DataFrame({"class": names, "root": tie(linked, left, right, names), "links": count})[some])
    return pd.concat(found) if found else pd.DataFrame({"class": [], "root": [], "links": []}, dtype="int64")


def tie_documents(documents: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``doc_id, text_key, first, n_links, copies`` of each ``doc_id, text`` row.

    ``first`` names the first of all documents that links tie together by its id and
    its text's hash; those without an id come last.
    """
    signed = sign(documents, prefix_length(similarity, recall)).checkpoint()
    classes = signed.groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("nodes").alias("nodes")).checkpoint()

    met = classes.select("class", F.explode("nodes").alias("node"))
    shared = met.groupBy("node").agg(F.min("class").alias("least"), F.count("*").alias("n")).where("n > 1")
    areas = connected_components(met.join(shared, "node").select(F.col("class").alias("a"), F.col("least").alias("b")))

    near = classes.join(areas, F.col("class") == F.col("node")).select(
        "class", "first", "copies", "size", F.col("root").alias("area")).checkpoint()
    held = near.groupBy("area").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).alias("blocks"))
    total = near.agg(F.sum("size")).first()[0] or 0
    bins = max(1, -(-total // BLOCK_SHINGLES)) * 4
    placed = near.join(held, "area").select(
        "*", F.pmod(F.xxhash64("class"), F.col("blocks")).alias("block"),
        F.when(F.col("blocks") > 1, F.col("area")).otherwise(F.pmod(F.xxhash64("area"), F.lit(bins))).alias("bin"))

    def read_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in slices(texts, SLICE_CHARS):
                shingles, begins = shingle_sets(texts[part])
                rows = frame.iloc[part].drop(columns="text").assign(
                    shingles=[s.tobytes() for s in np.split(shingles, begins[1:-1])])
                yield rows[set_names(shingles, begins) == rows["class"]]

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    without_id = texts.where("doc_id IS NULL").groupBy("doc_id", "text_key").agg(F.first("text").alias("text"))
    one = texts.where("doc_id IS NOT NULL").union(without_id)
    sets = one.join(placed.drop("size"), one["doc_id"].eqNullSafe(F.col("first.doc_id")) & (
        one["text_key"] == F.col("first.text_key"))).select(
        "class", "copies", "area", "blocks", "block", "bin", "text").mapInPandas(
        read_sets, "class long, copies long, area long, blocks long, block long, bin long, shingles binary")
    paired = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    verified = paired.groupBy("bin", "blocks", "low", "high").applyInPandas(
        lambda group: verify(group.drop_duplicates("class"), similarity), "class long, root long, links long").checkpoint()

    roots = connected_components(verified.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = classes.join(roots, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    count = verified.groupBy("class").agg(F.sum("links").alias("links"))
    result = named.select("class", "root", "copies").join(least, "root").join(count, "class", "left")
    return signed.select("doc_id", "text_key", "class").join(result, "class").select(
        "doc_id", "text_key", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies")


def join_near_duplicates(
    documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
) -> DataFrame:
    """``doc_id, class_id, n_links, copies`` of each ``doc_id, text`` row.

    ``class_id`` is the least id among all documents that links tie together,
    ``n_links`` the number of other documents that are similar enough, and
    ``copies`` how many documents have the same shingles, itself included.
    """
    return tie_documents(documents, similarity, recall).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", "copies")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each class, as it is; rows with the same id and text stay or go together."""
    gone = tie_documents(documents, SIMILARITY, RECALL).where(
        ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))).select(
        F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key"))
    return documents.join(gone, documents["doc_id"].cast("long").eqNullSafe(gone["gone_id"]) & (
        F.xxhash64(documents["text"]) == gone["gone_key"]), "left_anti").select(documents.columns)


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    configure(spark)
    return join_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
