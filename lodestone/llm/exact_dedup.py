"""Exact de-duplication of document batches against immutable snapshots.

Documents arrive in batches.  Within a batch, equal texts are grouped by digest.
What is left is screened by static binary fuse filters, one per snapshot and
bucket of digests.  Only digests that a filter lets pass are looked up in the
snapshots, and only their texts are compared byte by byte.  Each finished batch
becomes the next snapshot.

Texts are equal when they are identical after white space (space, tab, line
feed, vertical tab, form feed, carriage return) is deleted.  Of equal texts, the
longest original stays, then the one with the smallest id, and of repeated rows any one.

Defined results: a null text counts as empty, and empty texts equal one another;
null ids come after all others; a repeated row is a copy like any other; an empty
table gives no rows.  Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import fuse_filter
from lodestone.llm.columns import number_columns
from lodestone.session import configure

WHITE_SPACE = " \t\n\x0b\f\r"
FILTER_KEYS = 500_000
FILTER = "bucket long, seed int, segment int, starts int, slots binary"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def build_filters(snapshot: DataFrame, n_buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's ``digest`` values."""
    def build(group: pd.DataFrame) -> pd.DataFrame:
        made = fuse_filter.build(group["key"].to_numpy().view(np.uint64))
        return pd.DataFrame([(group["bucket"].iloc[0], *made)], columns=["bucket", "seed", "segment", "starts", "slots"])

    return _keyed(snapshot, n_buckets).select("bucket", "key").groupBy("bucket").applyInPandas(build, FILTER)


def screen(incoming: DataFrame, filters: DataFrame, n_buckets: int) -> DataFrame:
    """The incoming digests that a snapshot may hold; no digest that it holds is missed."""
    def probe(group: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if group.empty or found.empty:
            return group[["digest"]].iloc[:0]
        passed = fuse_filter.probe(
            group["key"].to_numpy().view(np.uint64), *found.iloc[0][["seed", "segment", "starts", "slots"]])
        return group.loc[passed, ["digest"]]

    return _keyed(incoming, n_buckets).groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
        probe, "digest string")


def _keyed(digests: DataFrame, n_buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select("digest", key.alias("key"), F.pmod(F.xxhash64(key), F.lit(n_buckets)).alias("bucket"))


def same_bytes(documents: DataFrame, digests: DataFrame) -> DataFrame:
    """Of the digests, those whose texts in ``documents`` are all the same bytes."""
    texts = documents.select(F.sha2(normalised(F.col("text")), 256).alias("digest"), normalised(F.col("text")).alias("text"))
    return texts.join(digests, "digest", "left_semi").groupBy("digest").agg(
        F.min("text").alias("least"), F.max("text").alias("most")).where("least = most").select("digest")


def group_copies(documents: DataFrame, n_batches: int = 2) -> DataFrame:
    """Group ``doc_id, text`` rows by equal text, batch after batch.

    Returns every row as ``doc_id, keep_id, group_size, kept, text_sha256``.
    ``n_batches`` deals documents to deliveries by a hash of their id.
    """
    text = F.col("text")
    slim = documents.select(
        "doc_id", F.sha2(normalised(text), 256).alias("digest"),
        F.length(F.coalesce(text, F.lit(""))).alias("chars"),
        F.pmod(F.xxhash64("doc_id", F.lit("delivery")), F.lit(n_batches)).alias("batch"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"), "doc_id", "row")).alias("best")
    groups = slim.groupBy("batch", "digest").agg(best, F.count("*").alias("rows")).checkpoint()

    n_buckets = max(1, -(-groups.count() // FILTER_KEYS))
    again = None
    for batch in range(1, n_batches):
        incoming = groups.where(F.col("batch") == batch)
        for earlier in range(batch):
            snapshot = groups.where(F.col("batch") == earlier)
            passed = screen(incoming, build_filters(snapshot, n_buckets), n_buckets)
            held = passed.join(snapshot.select("digest"), "digest", "left_semi")
            again = held if again is None else again.union(held)
    merged = groups.withColumn("part", F.lit(-1))
    if again is not None:
        verified = same_bytes(documents, again.distinct()).withColumn("same", F.lit(True))
        merged = groups.join(verified, "digest", "left").withColumn("part", F.when(F.col("same"), -1).otherwise(F.col("batch")))
    whole = merged.groupBy("digest", "part").agg(
        F.max("best").alias("best"), F.sum("rows").alias("group_size"), F.collect_set("batch").alias("batches"))
    classes = whole.select("digest", F.explode("batches").alias("batch"), F.col("best.doc_id").alias("keep_id"),
        F.col("best.row").alias("keep_row"), "group_size")
    return slim.join(classes, ["digest", "batch"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def keep_first(documents: DataFrame) -> DataFrame:
    """One document of each text, as it is."""
    stays = group_copies(documents).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    rows, own = number_columns(
        documents, id=F.col("doc_id"), digest=F.sha2(normalised(F.col("text")), 256),
        chars=F.length(F.coalesce("text", F.lit(""))))
    found = rows.join(stays, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_semi")
    # rows that share id and text can't be told apart by the join
    row = F.max_by(F.struct(*own), "chars").alias("row")
    return found.groupBy("id", "digest").agg(row).select("row.*").toDF(*documents.columns)


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    configure(spark)
    return group_copies(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
