"""Ranked lexical search with MaxScore and bounds for pairs of terms.

A document's score for an item is the sum of the impacts of the item's terms in it;
the formulas are at ``impacts`` and ``weights``.  One pass over the texts keeps, for
each document, its length and how often it holds each term of the items.  Then every
task turns its share of the documents into posting lists, and searches them:

* terms are read by descending greatest impact, until those left over can't lift a
  document that holds nothing but them to the tenth best score so far;
* documents read by then that can't reach that score either are let go, and only the
  others are looked up in the remaining lists.

What the terms left over can add is bounded by more than the sum of their greatest
impacts: for neighbouring terms of an item, the intersection of their lists gives the
greatest impact that they have *together*, which is less than the sum of both maxima
unless one document has both.  The least combination of single and joint maxima counts.
Joint maxima are made once for each share and serve all items.

The bounds only save work: the results are those of scoring every document.

Items are searched in blocks of limited size, so that the terms sent to the tasks
don't grow with their number.

Defined results: null texts hold no terms; items without terms, or whose terms occur
nowhere, get no rows; equal items count once; rows with equal ids are ranked one by
one; documents without an id count in all statistics, but are never returned.  Columns
besides id and text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.batches import slices
from lodestone.llm.tokens import hash_tokens
from lodestone.session import configure, work_dir

# Terms are runs of ASCII letters, ASCII digits and all characters outside ASCII.
TERMS = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128, np.uint8)
SLICE_CHARS = 1_000_000
ITEM_CHARS = 4_000_000
SHARE_DOCUMENTS = 100_000
INDEX = "doc_id long, n long, terms array<int>, counts array<int>"


def weights(df: np.ndarray, n_documents: int) -> np.ndarray:
    """floor(1000 * ln((2N + 2) / (2df + 1))) of each term."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(d) + 1))) for d in df], np.int64)


def impacts(weight: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score; ``m`` grows with the document's length."""
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))


def index_texts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and its counts of those in ``vocabulary`` (sorted hashes)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in slices(texts, SLICE_CHARS):
                hashes, begins = hash_tokens(texts[part], TERMS, lower=True)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
                found, counts = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
                stops = np.searchsorted(found, np.arange(len(begins)) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(stops, v.astype(np.int32)) for v in (found % len(vocabulary), counts)]
                ids = batch.column("doc_id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(begins)), *lists], ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


class Share:
    """Posting lists of some documents, and the greatest impacts in them."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, documents: np.ndarray, impact: np.ndarray) -> None:
        order = np.argsort(terms, kind="stable")
        present, starts = np.unique(terms[order], return_index=True)
        cut = lambda values: dict(zip(present.tolist(), np.split(values[order], starts[1:])))
        self.ids, self.documents, self.impact = ids, cut(documents), cut(impact)
        self.greatest = {t: int(v.max()) for t, v in self.impact.items()} if len(terms) else {}
        self.joint: dict[tuple[int, int], int] = {}

    def lookup(self, term: int, documents: np.ndarray) -> np.ndarray:
        """The term's impact in each of the documents, 0 where it doesn't occur."""
        held = self.documents[term]
        at = np.minimum(np.searchsorted(held, documents), len(held) - 1)
        return np.where(held[at] == documents, self.impact[term][at], 0)

    def together(self, a: int, b: int) -> int:
        """The most that two terms add to one document."""
        key = (a, b) if len(self.documents[a]) <= len(self.documents[b]) else (b, a)
        if key not in self.joint:
            both = self.impact[key[0]] + self.lookup(key[1], self.documents[key[0]])
            self.joint[key] = max(int(both.max()), self.greatest[key[1]])
        return self.joint[key]

    def search(self, terms: list[int], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best documents for an item with these terms."""
        terms = sorted((t for t in terms if t in self.greatest), key=self.greatest.get)
        bound = [0]  # of what the first terms add together
        for i, term in enumerate(terms):
            alone = bound[i] + self.greatest[term]
            bound.append(min(alone, bound[i - 1] + self.together(terms[i - 1], term)) if i else alone)
        score, least, left = np.zeros(len(self.ids), np.int64), 0, len(terms)
        while left and bound[left] >= least:
            left -= 1
            score[self.documents[terms[left]]] += self.impact[terms[left]]
            if len(score) > most:
                least = max(least, int(np.partition(score, -most)[-most]))
        kept = np.flatnonzero((score > 0) & (score + bound[left] >= least))
        score = score[kept]
        for i in reversed(range(left)):
            score = score + self.lookup(terms[i], kept)
            if len(score) > most:
                least = max(least, int(np.partition(score, -most)[-most]))
            able = score + bound[i] >= least
            kept, score = kept[able], score[able]
        best = np.lexsort((self.ids[kept], -score))[:most]
        return self.ids[kept[best]], score[best]


def _search_shares(items: list[list[int]], weight: np.ndarray, most: int):
    """Function that searches a task's documents share by share."""
    def best_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks()
        terms, counts = (np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks] or [np.empty(0)]).astype(np.int64)
                         for name in ("terms", "counts"))
        document = np.repeat(np.arange(len(rows)), rows["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
        share = Share(rows["doc_id"].to_numpy(), terms, document,
                      impacts(weight[terms], counts, rows["m"].to_numpy()[document]))
        found = [share.search(item, most) for item in items]
        number = np.repeat(np.arange(len(items)), [len(ids) for ids, _ in found])
        ids, scores = (np.concatenate([f[i] for f in found]).astype(np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= SHARE_DOCUMENTS:
                yield best_of(held)
                held, size = [], 0
        if size:
            yield best_of(held)
    return run


def _blocks(items: DataFrame) -> Iterator[list]:
    """The items in blocks of limited size."""
    held, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        held.append(row)
        size += len(row["text"] or "") + 1
        if size >= ITEM_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(documents: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents with a score above 0 for each ``item_id, text`` row of
    ``items``: item_id, rank, doc_id, score."""
    kind = dict(items.dtypes)["item_id"]
    empty = documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, (_search_block(documents, block, kind, most) for block in _blocks(items)), empty)


def _search_block(documents: DataFrame, block: list, kind: str, most: int) -> DataFrame:
    spark = documents.sparkSession
    hashes, begins = hash_tokens([row["text"] or "" for row in block], TERMS, lower=True)
    vocabulary, at = np.unique(hashes, return_inverse=True)
    terms = [np.unique(at[a:b]).tolist() for a, b in zip(begins, begins[1:])]
    folder = f"{work_dir(spark, 'ranked_search')}/index"
    # with no terms at all, one that no text holds keeps the lookup simple
    index_texts(documents, vocabulary if len(vocabulary) else np.zeros(1, np.uint64)).write.parquet(folder)
    index = spark.read.schema(INDEX).parquet(folder)
    n_documents, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(max(1, len(vocabulary)), np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = count
    length = F.expr(f"cast(10 + (cast(90 as decimal(20, 0)) * n * {n_documents}L) div {max(1, n_terms)}L as long)")
    shares = index.where("doc_id is not null and size(terms) > 0").withColumn("m", length).drop("n")
    found = shares.mapInArrow(_search_shares(terms, weights(df, n_documents), most), "item long, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"item long, item_id {kind}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item."""
    configure(spark)
    return search(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark")))
