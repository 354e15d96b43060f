"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 and
1, then normalised: 1 keeps the natural mix, 0 makes all sources equal.  The
exponent is bisected to the flattest mix that stays within a repetition limit,
or to the mix whose entropy reaches a target.

The weights are realised under a token budget.  Each source's documents lie in
blocks of bounded size; each pass over a source visits its blocks, and the
documents in them, in a new pseudo-random order.  Passes are whole until the
source's budget ends, which cuts the last pass at a document.  ``position`` is
the place of a document in its source's budget (0 to 1); sorted by it, every
stretch of the mix has the target weights.

Without a given budget the smallest one is used that shows every document at
least once, so nothing is lost.

The driver sees one row per source.  Defined results: null and empty texts hold
no words but count as one token; a null source is a source of its own; repeated
rows keep together and are mixed each time; an empty table gives no rows; a column named like one
that ``mix`` adds is replaced by it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestone.llm.columns import number_columns
from lodestone.session import configure

BLOCK_TOKENS = 500_000
BISECTIONS = 50
REPETITION_LIMIT = 2.0
ADDED = ["pass", "block", "tokens", "weight", "position"]


@dataclass(frozen=True)
class SourcePlan:
    source: str | None
    weight: float
    budget: float
    passes: int
    blocks: int


def weights_at(tokens: list[int], exponent: float) -> list[float]:
    raised = [(t / max(tokens)) ** exponent for t in tokens]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    """In nats."""
    return -sum(w * math.log(w) for w in weights if w)


def bisect_exponent(holds: Callable[[float], bool]) -> float:
    """The least exponent in 0 to 1 from which ``holds`` is true."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(BISECTIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if holds(mid) else (mid, high)
    return high


def plan_sources(
    tokens: dict[str | None, int], budget: int | None, repetition_limit: float, target_entropy: float | None,
) -> list[SourcePlan]:
    """Weight, token budget and number of passes of each source."""
    if not tokens:
        return []
    names, sizes = list(tokens), list(tokens.values())

    def shown(weights: list[float]) -> list[float]:
        whole = budget or max(size / w for size, w in zip(sizes, weights, strict=True))
        return [w * whole / size for size, w in zip(sizes, weights, strict=True)]

    if target_entropy is None:
        exponent = bisect_exponent(lambda e: max(shown(weights_at(sizes, e))) <= repetition_limit)
    else:
        exponent = bisect_exponent(lambda e: entropy(weights_at(sizes, e)) <= target_entropy)
    weights = weights_at(sizes, exponent)
    return [
        SourcePlan(name, w, times * size, max(1, math.ceil(times - 1e-9)), -(-size // BLOCK_TOKENS))
        for name, size, w, times in zip(names, sizes, weights, shown(weights), strict=True)]


def word_count(text: Column) -> Column:
    """White-space separated words, at least one."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")), F.lit(1)).cast("long")


def row_name() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def find_places(
    documents: DataFrame, budget: int | None, repetition_limit: float, target_entropy: float | None, seed: int,
) -> DataFrame:
    """``_row, pass, block, tokens, weight, position``: where the mix shows each row of that name."""
    spark = documents.sparkSession
    # places are found on ids and lengths alone, so texts move only once
    slim = documents.select(row_name().alias("_row"), "doc_id", "source", "text").groupBy("_row", "doc_id", "source").agg(
        F.max(word_count(F.col("text"))).alias("tokens"), F.count("*").alias("_copies")).withColumn(
        "_held", F.col("tokens") * F.col("_copies")).checkpoint()
    tokens = {r["source"]: r["held"] for r in slim.groupBy("source").agg(F.sum("_held").alias("held")).collect()}
    plans = plan_sources(tokens, budget, repetition_limit, target_entropy)
    table = spark.createDataFrame(
        [(p.source, p.weight, p.budget, p.passes, p.blocks) for p in plans],
        "_source string, weight double, _budget double, _passes int, _blocks long")
    dealt = slim.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_blocks"))).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1))).drop("_source")

    # where each block of each pass begins in its source's stream
    blocks = dealt.groupBy("source", "pass", "block").agg(F.sum("_held").alias("_held"))
    earlier = Window.partitionBy("source").orderBy(
        "pass", F.xxhash64("block", "pass", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(
        F.col("source").alias("_source"), F.col("pass").alias("_pass"), F.col("block").alias("_block"),
        F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("source", "pass", "block").orderBy(
        F.xxhash64("doc_id", "pass", F.lit(seed)), "_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_inside", F.coalesce(F.sum("_held").over(inside), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("pass") == F.col("_pass"))
        & (F.col("block") == F.col("_block")))
    begins = F.col("_start") + F.col("_inside")
    return placed.where(begins < F.col("_budget") - 1e-6).select(
        "_row", "pass", "block", "tokens", "weight", (begins / F.col("_budget")).alias("position"))


def mix(
    documents: DataFrame, budget: int | None = None, repetition_limit: float = REPETITION_LIMIT,
    target_entropy: float | None = None, seed: int = 0,
) -> DataFrame:
    """Documents of the mix with ``pass, block, tokens, weight, position``.

    ``documents`` needs ``doc_id, source, text``; all its columns are returned.
    """
    places = find_places(documents, budget, repetition_limit, target_entropy, seed)
    kept = documents.drop(*ADDED)
    rows, own = number_columns(kept, _row=row_name())
    return rows.join(places, "_row").select(*own, *ADDED).toDF(*kept.columns, *ADDED)


def in_mixed_order(documents: DataFrame) -> DataFrame:
    """The documents of the mix in its order, with their own columns."""
    places = find_places(documents, None, REPETITION_LIMIT, None, seed=0)
    rows, own = number_columns(documents, _row=row_name())
    return rows.join(places, "_row").orderBy("position").select(*own).toDF(*documents.columns)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents, by id."""
    configure(spark)
    mixed = mix(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", *ADDED)
