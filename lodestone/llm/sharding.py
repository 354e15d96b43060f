"""Sharding by sampled splitters.

Records are ordered by the hash of a key, cut into many ranges at the quantiles
of a size-weighted sample, and whole ranges are dealt to shards, largest first,
each to the lightest shard.  Records with equal keys share a range and so a
shard.  Only a range that outgrows half a shard is subdivided, first between
keys and then, where one key alone fills it, between its records.

The driver sees the sample and one row per range, both bounded by parameters.
Rows are numbered within small cells of a range, so no task sorts a whole shard.

Defined results: a null key is a key of its own; sizes must be positive; equal
records are all placed, in any order among themselves; an empty table gives no
rows.  Columns of the input are returned as they are, except that ``shard`` and
``slot`` are replaced.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodestone.llm.columns import number_columns
from lodestone.session import configure

CELL_ROWS = 1_000_000
MAX_SPLITS = 8

Splitter = tuple[int, int]


def draw_splitters(records: DataFrame, total: int, n_ranges: int, samples: int, within_keys: bool) -> list[Splitter]:
    """Quantile boundaries of a sample in which a record's chance follows its size.

    ``samples`` bounds the expected number of sampled rows.  Records larger than
    the sampling step are always drawn and count with their size.
    """
    step = max(total / samples, 1.0)
    chance = F.shiftrightunsigned(F.xxhash64("_key", "_record", F.lit("draw")), 11) / F.lit(float(2**53))
    drawn = sorted(
        (r["_key"], r["_record"] if within_keys else -2**63, max(r["_size"], step))
        for r in records.where(chance * F.lit(step) < F.col("_size")).select("_key", "_record", "_size").collect())
    weight, share, passed, splitters = sum(d[2] for d in drawn), 1, 0.0, []
    for key, record, size in drawn:
        if passed >= share * weight / n_ranges:
            splitters.append((key, record))
            share = int(passed * n_ranges / weight) + 1
        passed += size
    return sorted(set(splitters))


def range_of(splitters: list[Splitter], first: int = 0) -> Column:
    """Number of splitters at or below a record, by binary search."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    key, record = splitters[mid]
    below = (F.col("_key") < key) | ((F.col("_key") == key) & (F.col("_record") < record))
    return F.when(below, range_of(splitters[:mid], first)).otherwise(range_of(splitters[mid + 1:], first + mid + 1))


def measure(records: DataFrame, splitters: list[Splitter]) -> dict[int, int]:
    """Total size of each range that holds records."""
    sums = records.groupBy(range_of(splitters).alias("part")).agg(F.sum("_size").alias("size")).collect()
    return {r["part"]: r["size"] for r in sums}


def deal_ranges(sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """Shard of each range: largest first, each to the lightest shard."""
    load = [(0, shard) for shard in range(n_shards)]
    dealt = {}
    for part in sorted(sizes, key=lambda p: (-sizes[p], p)):
        size, shard = heapq.heappop(load)
        dealt[part] = shard
        heapq.heappush(load, (size + sizes[part], shard))
    return dealt


def assign_shards(
    records: DataFrame, n_shards: int, size: str, key: str, record_id: str,
    ranges_per_shard: int = 32, samples: int = 16_384,
) -> DataFrame:
    """Give each record a ``shard`` with near equal total ``size``, and a gapless ``slot`` in it.

    ``key`` names what keeps records together, ``record_id`` what tells records
    of one key apart.  ``records`` should hold only the columns to return; it is
    checkpointed once and read several times.
    """
    spark = records.sparkSession
    kept = records.drop("shard", "slot")
    keyed, own = number_columns(
        kept, _key=F.xxhash64(key), _record=F.xxhash64(record_id), _size=F.col(size).cast("long"))
    keyed = keyed.checkpoint()
    total = keyed.agg(F.sum("_size")).first()[0] or 0
    splitters = draw_splitters(keyed, total, n_shards * ranges_per_shard, samples, within_keys=False)
    sizes = measure(keyed, splitters)
    for attempt in range(MAX_SPLITS):
        overfull = [p for p, held in sizes.items() if held > total / n_shards / 2]
        if not overfull:
            break
        inside = keyed.where(range_of(splitters).isin(overfull))
        held = sum(sizes[p] for p in overfull)
        wanted = max(2, round(ranges_per_shard * n_shards * held / total))
        more = draw_splitters(inside, held, wanted, samples, within_keys=attempt > 0)
        if set(more) <= set(splitters) and attempt:
            break
        splitters = sorted({*splitters, *more})
        sizes = measure(keyed, splitters)
    dealt = deal_ranges(sizes, n_shards)
    shards = spark.createDataFrame([(p, s) for p, s in dealt.items()], "_range int, shard int")

    cells = F.ceil(F.count("*") / F.lit(CELL_ROWS))
    ranged = keyed.withColumn("_range", range_of(splitters)).join(F.broadcast(shards), "_range")
    n_cells = ranged.groupBy("_range").agg(cells.alias("_cells"))
    placed = ranged.join(F.broadcast(n_cells), "_range").withColumn(
        "_cell", F.pmod(F.xxhash64("_record", "_key", F.lit("cell")), F.col("_cells")))
    counts = placed.groupBy("shard", "_range", "_cell").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_range", "_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("_range", "_cell").orderBy("_key", "_record")
    numbered = placed.withColumn("_row", F.row_number().over(order)).join(starts, ["_range", "_cell"])
    return numbered.select(*own, "shard", (F.col("_start") + F.col("_row") - 1).alias("slot")).toDF(
        *kept.columns, "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """All documents in shards of near equal bytes, equal texts together."""
    configure(spark)
    text = F.coalesce("text", F.lit(""))
    records = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = assign_shards(records, n_shards, "size", "text_hash", "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
