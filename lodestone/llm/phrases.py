"""Collocations: phrases whose words occur together more than apart, by language.

Texts become rows of word numbers once, and later passes read only those.  Phrases
grow by a word at a time.  A phrase can be frequent only if the phrases without its last
and without its first word are (the Apriori rule), so each pass sends the tasks a
double-array trie of the frequent phrases found so far.  NumPy walks it from all
positions of a text at once; positions where one frequent phrase starts and the next
one starts a word later hold a candidate.  Tasks count those by the phrase that they
extend, and Spark sums the counts.

A trie holds a limited number of phrases.  If more are frequent, they are dealt to several
tries that are sent one after the other; the rule for the phrase without its first word
is then left to the counts.  The result is the same.

All counts are exact.  A phrase scores by its weakest cut into two parts; phrases that
occur mostly inside a longer one are dropped.

Defined results: null texts hold no words, a null language is ``und``, ids and repeated rows
don't matter (each row's text counts), and an empty table gives no rows.  Columns besides
text and language are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestone.llm.double_array import DoubleArray
from lodestone.session import configure, work_dir

BREAK = b"."
# Marks that end a piece become a break, a tab becomes a space.
SEPARATORS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", BREAK * 9 + b" ")
SLICE_CHARS = 2_000_000
# Readers and writers hold a group of rows at once, and a slice is a row of some MB.
GROUP_SLICES = 8
TRIE_PHRASES = 2_000_000
SLICES = "lang string, words array<string>, counts array<long>, codes array<int>"


def read_words(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words of the texts, and all their words as places in that list; 0 is a break."""
    data = "\n".join(texts).encode().lower().translate(SEPARATORS)
    words = data.replace(BREAK, b" . ").split()
    distinct = [BREAK, *(set(words) - {BREAK})]
    place = dict(zip(distinct, range(len(distinct))))
    return distinct, np.fromiter(map(place.__getitem__, words), np.int32, len(words))


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many texts of one language: their distinct words with counts, and their codes."""
    def row(lang: str, texts: list[str]) -> pa.RecordBatch:
        words, codes = read_words(texts)
        counts = np.bincount(codes, minlength=len(words))[1:]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([words[1:]], pa.list_(pa.binary())).cast(pa.list_(pa.string())),
             pa.array([counts], pa.list_(pa.int64())), pa.array([codes], pa.list_(pa.int32()))],
            ["lang", "words", "counts", "codes"])

    held, sizes = {}, {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= SLICE_CHARS:
                yield row(lang, held.pop(lang))
                del sizes[lang]
    for lang, texts in held.items():
        yield row(lang, texts)


def _numbered(slices: pa.Table, places: pa.Table) -> pa.Table:
    """The codes of a slice replaced by the numbers of frequent words; all else is 0."""
    found = []
    for codes in slices["codes"]:
        codes = codes.values.to_numpy()
        table = np.zeros(int(codes.max(initial=0)) + 1, np.int32)
        table[places["place"].to_numpy()] = places["number"].to_numpy()
        found.append(table[codes])
    return pa.table([pa.array(found, pa.list_(pa.int32()))], ["numbers"])


def number_texts(documents: DataFrame, least: int, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Texts as word numbers; the frequent words (lang, word, number, f); words in all by lang."""
    spark = documents.sparkSession

    def kept(frame: DataFrame, name: str, limit: int = 1_000_000) -> DataFrame:
        frame.write.option("parquet.block.row.count.limit", limit).parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    slices = kept(texts.mapInArrow(_sliced, SLICES).withColumn("slice", F.monotonically_increasing_id()), "slices", GROUP_SLICES)
    totals = slices.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    words = slices.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", "w.words").agg(
        F.sum("w.counts").alias("f")).where(F.col("f") >= least).withColumnRenamed("words", "word")
    words = kept(words.withColumn("bucket", F.pmod(F.hash("lang", "word"), F.lit(1024))), "words")
    # numbers without gaps: each bucket's words follow those of the buckets before it
    before = words.groupBy("bucket").count().withColumn("before", F.coalesce(F.sum("count").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("bucket", "before")
    within = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    words = kept(words.join(F.broadcast(before), "bucket").select(
        "lang", "word", (F.col("before") + within).cast("int").alias("number"), "f"), "vocabulary")
    places = slices.select("slice", "lang", F.posexplode("words").alias("place", "word")).join(
        words.select("lang", "word", "number"), ["lang", "word"]).select("slice", F.col("place") + 1, "number").toDF(
        "slice", "place", "number")
    numbered = slices.select("slice", "codes").groupBy("slice").cogroup(places.groupBy("slice")).applyInArrow(
        _numbered, "numbers array<int>")
    return kept(numbered, "texts", GROUP_SLICES), words, totals


def _count_extensions(trie: DoubleArray, phrases: np.ndarray, whole: bool):
    """Function that counts, slice by slice, the phrases that go on from those in the trie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column("numbers"):
                numbers = np.r_[row.values.to_numpy(), 0]
                at, phrase = trie.find(numbers)
                following = numbers[at + trie.length]
                able = following > 0
                if whole:
                    starts = np.zeros(len(numbers) + 1, bool)
                    starts[at] = True
                    able &= starts[at + 1]
                key, counts = np.unique(phrase[able].astype(np.int64) << 32 | following[able], return_counts=True)
                found = np.column_stack([phrases[key >> 32], key & 0xFFFFFFFF]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, found.T), pa.array(counts)], [*(f"w{i}" for i in range(found.shape[1])), "a"])
    return run


def extend(texts: DataFrame, frequent: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases of ``length`` + 1 words that occur ``least`` times, from those of ``length`` (w0, w1, ...)."""
    spark, names = texts.sparkSession, [f"w{i}" for i in range(length + 1)]
    schema = ", ".join(f"{name} int" for name in names) + ", a long"
    shares = math.ceil(frequent.count() / TRIE_PHRASES)
    found = [spark.createDataFrame([], schema)]
    for share in range(shares):
        part = frequent.where(F.pmod(F.hash(*names[:-1]), F.lit(shares)) == share).select(names[:-1]).toArrow()
        phrases = np.column_stack([c.to_numpy() for c in part.columns]).astype(np.int32)
        sent = spark.sparkContext.broadcast((DoubleArray(phrases), phrases))
        count = lambda batches, sent=sent: _count_extensions(*sent.value, shares == 1)(batches)
        found.append(texts.mapInArrow(count, schema))
    return reduce(DataFrame.unionByName, found).groupBy(names).agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _parts(phrase: str):
    """All phrases of two or more words inside a longer one."""
    n = F.size(phrase)
    return F.flatten(F.transform(F.sequence(F.lit(2), n - 1), lambda size: F.transform(
        F.sequence(F.lit(1), n - size + 1), lambda start: F.slice(phrase, start, size))))


def mine_phrases(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000,
                 inside_percent: int = 80) -> DataFrame:
    """The ``top`` collocations of 2 to ``longest`` words in each language of ``text, lang`` rows.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the two parts at its
    weakest cut), n (all words of the language), score (floor(2000000 * a / (l + r))).
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "phrases")
    texts, words, totals = number_texts(documents, least, folder)
    level = words.select(F.col("number").alias("w0"), F.col("f").alias("a"))
    levels = [level.select(F.array("w0").alias("phrase"), "a")]
    for length in range(1, longest):
        extend(texts, level, length, least).write.parquet(f"{folder}/frequent={length + 1}")
        level = spark.read.parquet(f"{folder}/frequent={length + 1}")
        levels.append(level.select(F.array(*[f"w{i}" for i in range(length + 1)]).alias("phrase"), "a"))
    counts = reduce(DataFrame.unionByName, levels)
    candidates = counts.where(F.size("phrase") > 1)

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("first"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase")).alias("rest"))
    cuts = cuts.join(counts.toDF("first", "l"), "first").join(counts.toDF("rest", "r"), "rest")
    score = F.expr("cast(cast(2000000 as decimal(18, 0)) * cast(a as decimal(20, 0)) div (l + r) as long)")
    best = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = candidates.where(F.size("phrase") > 2).select(F.col("a").alias("longer"), F.explode(_parts("phrase")).alias("phrase"))
    best = best.join(longer.groupBy("phrase").agg(F.max("longer").alias("longer")), "phrase", "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * inside_percent, F.lit(True)))

    spelled = best.withColumn("id", F.col("phrase")).select("id", "a", "cut", F.posexplode("phrase").alias("at", "number"))
    spelled = spelled.join(words.select("number", "lang", "word"), "number").groupBy("id").agg(
        F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("cut").alias("cut"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # a language may hold most phrases, so the best of each share of them are found first
    share = F.pmod(F.hash("phrase"), F.lit(256))
    spelled = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(
        F.col("rank") <= top)
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents by language."""
    configure(spark)
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
