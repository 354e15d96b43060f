"""Scoring texts, word by word in their order, with a mixing model learned from the corpus.

Four predictors say how likely the next word is: its share of all words, its share of
the words of similar texts, its share of the words that follow the preceding word, and
its spelling (``bit_mixer``), which knows new words too.  A gate picks the weights that
mix them by how often the preceding word was seen, and the weights are refined along
each text by how well each predictor did so far.  Texts are similar if their most
frequent words fall in the same of ``GROUPS`` groups; naming the group costs a text
log10(GROUPS).

Every context is counted exactly over the whole corpus, whatever its size.  Texts are
split into words once and packed in slices, which hold each distinct word once and the
texts as places among these.  A slice sends the hashes of its contexts, once each, to the tasks
that add them up, and gets back their counts.  Only the spelling model has a fixed
size: it learns every distinct word once, and knows no context longer than five bytes.

Words are longest runs without white space, with A-Z in lower case, and every text
ends with an end token.  Next to the model's score stands a plain baseline with
add-one smoothing.

Defined results: null and empty texts hold the end token alone; a null id is
trained on; repeated rows are learned and scored each time; an empty table gives no
rows.  Columns besides id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm.batches import slices
from lodestone.llm.bit_mixer import SpelledWords, Speller
from lodestone.llm.tokens import WORDS, hash_tokens, mix
from lodestone.session import configure

GROUPS = 64
SLICE_CHARS, HELD_WORDS, SPELLED_WORDS = 3_000_000, 300_000, 2_000_000
PARTS, WORDS_PER_TASK, BYTES_PER_PART = 64, 1_000_000, 6_000_000
END = np.uint64(0x5851F42D4C957F2D)
KNOWN = np.array([1, 10, 100, 1000, 10_000])  # sights of the preceding word that open the next gate
FIRST_WEIGHTS = np.array([2.0, 2.0, 4.0, 2.0])  # in words: all texts, similar texts, preceding word, spelling
FIRST_STEP, STEP_GROWTH = 16, 1.25
SCORES = "doc_id long, n_tokens long, n_known long, text_bytes long, base double, score double"


class Contexts(NamedTuple):
    """The contexts of several texts, and where each word finds its own among them."""

    keys: np.ndarray
    order: np.ndarray  # that sorts the keys
    word: np.ndarray
    before: np.ndarray
    in_group: np.ndarray
    group: np.ndarray
    pair: np.ndarray


def number_words(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The distinct words, the place of each word among them, and how many each text has.

    A text's end counts as a word, the empty one, which has place 0.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(["", *texts], pa.string())))
    coded = split.values.dictionary_encode()
    places, distinct = coded.indices.to_numpy(), coded.dictionary
    ends = np.append(0, np.cumsum(places > 0))[split.offsets.to_numpy()[1:]]
    words = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), " ")[0].as_py()
    return words.encode(), np.insert(places[places > 0].astype(np.int64), ends[1:], 0), np.diff(ends) + 1


def hash_words(words: bytes) -> np.ndarray:
    return np.append(END, hash_tokens([words.decode()], WORDS)[0])


def read_contexts(hashes: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> Contexts:
    """Contexts of texts of these lengths, given the hashes of their distinct words."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    held = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))[places])
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    times = np.diff(np.append(first, len(held))).astype(np.uint64)
    owner, word = held[first] >> np.uint64(40), held[first] & np.uint64(2**40 - 1)
    times[word == END >> np.uint64(24)] = 0
    leading = np.zeros(len(lengths), np.uint64)  # the largest count of each text above its word's hash
    np.maximum.at(leading, owner.astype(np.int64), (times << np.uint64(40)) | word)
    group = ((leading & np.uint64(2**40 - 1)) % np.uint64(GROUPS)).astype(np.int64)

    before, n = np.append(0, places[:-1]), len(hashes)  # a text's first word follows an end
    in_group, grouped = pd.factorize(group[text] * n + places)
    pair, paired = pd.factorize(before * n + places)
    groups = mix(np.arange(1, GROUPS + 1, dtype=np.uint64))
    keys = np.concatenate([
        mix(hashes), mix(hashes[grouped % n] + groups[grouped // n]),
        mix(hashes[paired % n] + mix(hashes + np.uint64(1))[paired // n] * np.uint64(3)), groups])
    starts = np.cumsum([n, len(grouped), len(paired)])
    return Contexts(keys, np.argsort(keys), places, before, in_group + starts[0], group[text] + starts[2], pair + starts[1])


def pack_numbers(values: np.ndarray, level: int = 1) -> bytes:
    """Whole numbers from 0 on, compressed: the first bytes of all, then the second bytes, and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.Codec("zstd", level).compress(planes, asbytes=True)


def unpack_numbers(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def unpack_places(packed: bytes, lengths: np.ndarray) -> np.ndarray:
    return unpack_numbers(packed, lengths.sum()).view(np.int64)


def part_bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the sorted keys of each part begin: parts are equal ranges of keys."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def pack_texts(documents: DataFrame) -> DataFrame:
    """Rows of many texts, as numbers of the distinct words that stand once in each row."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].fillna("").tolist()
            for part in slices(texts, SLICE_CHARS):
                words, places, lengths = number_words(texts[part])
                ids = frame["doc_id"].iloc[part].astype("Int64")
                yield pd.DataFrame({
                    "ids": [ids.fillna(0).tolist()], "no_id": [ids.isna().tolist()], "held_out": [frame["held_out"].iloc[part].tolist()],
                    "sizes": [[len(t.encode()) for t in texts[part]]], "lengths": [lengths.tolist()],
                    "words": [pa.Codec("zstd", 3).compress(words, asbytes=True)], "size": [len(words)], "places": [pack_numbers(places, 3)]})

    return documents.mapInPandas(
        pack, "ids array<long>, no_id array<boolean>, held_out array<boolean>, sizes array<long>, lengths array<long>, "
        "words binary, size long, places binary").select(F.monotonically_increasing_id().alias("slice"), "*")


def pack_words(words: list[bytes]) -> tuple[bytes, int]:
    joined = b" ".join(words)
    return pa.compress(joined, "zstd", asbytes=True), len(joined)


def unpack_text(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def unpack_words(packed: bytes, size: int) -> list[bytes]:
    return unpack_text(packed, size).split(b" ")


def count_words(packed: DataFrame, parts: int) -> DataFrame:
    """``words, n, times``: all words of the texts that aren't held out, many in a row; ``times`` adds up to their occurrences.

    A text's end is an empty word.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: set[bytes] = set()
        times = 0
        for frame in frames:
            for row in frame.itertuples():
                words, places = unpack_words(row.words, row.size), unpack_places(row.places, row.lengths)
                learned = places[np.repeat(~row.held_out.astype(bool), row.lengths)]
                held.update(compress(words, np.bincount(learned, minlength=len(words))))
                times += len(learned)
                if len(held) > HELD_WORDS:
                    yield deal(held, times)
                    held, times = set(), 0
        yield deal(held, times)

    def deal(held: set[bytes], times: int) -> pd.DataFrame:
        rows = [(0, *pack_words([b""]), times)] if times else []
        words = sorted(held - {b""})
        part = (hash_tokens([b" ".join(words).decode()], WORDS)[0] % np.uint64(parts)).astype(int)
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(own):
                rows.append((part[own[0]], *pack_words([words[i] for i in own]), 0))
        return pd.DataFrame(rows, columns=["part", "words", "size", "times"])

    def merge(dealt: pd.DataFrame) -> pd.DataFrame:
        words = sorted({w for packed, size in zip(dealt["words"], dealt["size"], strict=True) for w in unpack_words(packed, size)})
        return pd.DataFrame([(*pack_words(words), len(words), dealt["times"].sum())], columns=["words", "size", "n", "times"])

    return packed.select("held_out", "lengths", "words", "size", "places").mapInPandas(
        count, "part int, words binary, size long, times long").groupBy("part").applyInPandas(
        merge, "words binary, size long, n long, times long")


def learn_spelling(vocabulary: DataFrame, n_tasks: int) -> Speller:
    """A spelling model that learned every word once: counts are added up over tasks, weights averaged."""
    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = sorted(w for frame in frames for packed, size in zip(frame["words"], frame["size"], strict=True)
                       for w in unpack_words(packed, size))
        speller, learned = Speller(), len(words)
        speller.learn([words[i] for i in np.random.default_rng(0).permutation(learned)])
        weights = np.append(speller.weights.ravel() * learned, learned)
        for part, values in enumerate([*np.split(speller.counts.ravel(), PARTS), weights]):
            yield pd.DataFrame({"part": [part], "added": [values.astype(np.float32).tobytes()]})

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for part, added in zip(frame["part"], frame["added"], strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(added, np.float32)
        for part, added in total.items():
            yield pd.DataFrame({"part": [part], "added": [added.tobytes()]})

    schema = "part int, added binary"
    added = vocabulary.select("words", "size").coalesce(n_tasks).mapInPandas(learn, schema).repartition(PARTS, "part").mapInPandas(
        add_up, schema)
    speller = Speller()
    counts = speller.counts.reshape(PARTS, -1)
    for row in added.collect():  # PARTS + 1 rows of fixed size
        values = np.frombuffer(row["added"], np.float32)
        if row["part"] < PARTS:
            counts[row["part"]] = values
        elif values[-1]:
            speller.weights = (values[:-1] / values[-1]).reshape(speller.weights.shape).astype(float)
    return speller


def count_contexts(packed: DataFrame, text_bytes: int) -> DataFrame:
    """``slice, part, counts``: how often the corpus has each context of a slice, in the order of its keys.

    A context comes once from each slice, so a frequent one doesn't fill a task.  Keys
    travel as steps from one to the next, with as many bits as tell all contexts apart.
    """
    parts = max(8, -(-text_bytes // BYTES_PER_PART))
    spare = np.uint64(min(12, max(0, 66 - 2 * (text_bytes // 4).bit_length())))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                found = read_contexts(hash_words(unpack_text(row.words, row.size)),
                                      unpack_places(row.places, row.lengths), row.lengths)
                learned = np.repeat(~row.held_out.astype(bool), row.lengths)
                times = sum(np.bincount(places[learned], minlength=len(found.keys))
                            for places in (found.word, found.in_group, found.group, found.pair))[found.order]
                keys = found.keys[found.order]
                bounds = part_bounds(keys, parts)
                some = np.flatnonzero(np.diff(bounds))
                own = [slice(bounds[p], bounds[p + 1]) for p in some]
                yield pd.DataFrame({
                    "slice": row.slice, "part": some, "n": np.diff(bounds)[some],
                    "keys": [pack_numbers(np.diff(keys[o] >> spare, prepend=np.uint64(0))) for o in own],
                    "times": [pack_numbers(times[o]) for o in own]})

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.cumsum(unpack_numbers(k, n)) for k, n in zip(asked["keys"], asked["n"], strict=True)])
        times = np.concatenate([unpack_numbers(t, n) for t, n in zip(asked["times"], asked["n"], strict=True)])
        place, _ = pd.factorize(keys)
        total = np.bincount(place, times)[place]
        return asked[["slice", "part", "n"]].assign(
            counts=[pack_numbers(c) for c in np.split(total, np.cumsum(asked["n"])[:-1])])

    return packed.select("slice", "held_out", "lengths", "words", "size", "places").mapInPandas(
        ask, "slice long, part int, n long, keys binary, times binary").groupBy("part").applyInPandas(
        answer, "slice long, part int, n long, counts binary")


def mix_in_order(predicted: np.ndarray, gate: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 of each word's mixed probability, in texts of these lengths.

    ``predicted`` has a row for each predictor.  A text's weights at a gate are the
    words there that each predictor accounts for so far, on top of ``FIRST_WEIGHTS``.
    They are refined at steps that grow with the text.
    """
    begins = np.cumsum(lengths) - lengths
    steps = [0, FIRST_STEP]
    while steps[-1] < lengths.max(initial=0):
        steps.append(int(steps[-1] * STEP_GROWTH) + 1)
    step_at = np.repeat(np.arange(len(steps) - 1), np.diff(steps)).astype(np.int16)
    step = step_at[np.arange(len(gate)) - np.repeat(begins, lengths)]
    order = np.argsort(step, kind="stable")
    gates = len(KNOWN) + 1
    held = (np.repeat(np.arange(len(lengths)) * gates, lengths) + gate)[order]
    predicted = predicted[:, order]
    weights = np.repeat(FIRST_WEIGHTS[:, None], len(lengths) * gates, axis=1)
    mixed = np.empty(len(order))
    ends = np.cumsum(np.bincount(step))
    for now in map(slice, np.append(0, ends[:-1]), ends):
        share = weights.take(held[now], axis=1)
        whole = share.sum(0)
        share *= predicted[:, now]
        total = share.sum(0)
        mixed[now] = total / whole
        share /= total
        for own, more in zip(weights, share, strict=True):
            np.add.at(own, held[now], more)
    result = np.empty(len(order))
    result[order] = np.log10(mixed)
    return result


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score ``doc_id, text`` rows with a model of those for which ``held_out`` is false.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` (log10
    probabilities) and ``bits_per_byte``.
    """
    packed = pack_texts(documents.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))).checkpoint()
    text_bytes = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    vocabulary = count_words(packed, max(8, -(-text_bytes // BYTES_PER_PART))).checkpoint()
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    speller = learn_spelling(vocabulary, max(1, -(-distinct // WORDS_PER_TASK)))
    below = np.log10(tokens + distinct + 1)
    spelled = SpelledWords(speller.finish(), SPELLED_WORDS)  # each task's own

    def score(given: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = given.iloc[0]
        words, lengths = unpack_text(row["words"], row["size"]), row["lengths"]
        hashes = hash_words(words)
        found = read_contexts(hashes, unpack_places(row["places"], lengths), lengths)
        answers = answers.sort_values("part")
        counts = np.empty(len(found.keys))
        counts[found.order] = np.concatenate([unpack_numbers(c, n) for c, n in zip(answers["counts"], answers["n"], strict=True)])
        spelling = np.maximum(10.0 ** spelled.log10_probability(words.split(b" "), hashes), 1e-300)
        seen, before = counts[found.word], counts[found.before]
        predicted = np.array([
            seen / max(tokens, 1), counts[found.in_group] / np.maximum(counts[found.group], 1),
            counts[found.pair] / np.maximum(before, 1), spelling[found.word]])
        scores = mix_in_order(predicted, np.searchsorted(KNOWN, before, side="right"), lengths)
        total = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(np.array(row["ids"], np.int64), np.array(row["no_id"], bool)),
            "n_tokens": lengths, "n_known": total((seen > 0).astype(np.int64)), "text_bytes": row["sizes"],
            "base": total(np.log10(counts[:len(hashes)] + 1)[found.word] - below), "score": total(scores) - np.log10(GROUPS)})

    answers = count_contexts(packed, text_bytes)
    scored = packed.groupBy("slice").cogroup(answers.groupBy("slice")).applyInPandas(score, SCORES)
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        "score", (-F.col("score") / F.lit(float(np.log10(2))) / F.greatest("text_bytes", F.lit(1))).alias("bits_per_byte"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, scored by a model that a seventh of them is held out from."""
    configure(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
