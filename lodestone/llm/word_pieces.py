"""SentencePiece encoding by a table of distinct words, and decoding.

The encoder marks each space and puts a mark before the text.  In the vocabularies
used here no piece goes on past a mark that follows another character, so a text is
segmented word by word, a word being a run of marks and what follows it.  Each task
keeps a table of the distinct words that it has met, segments each of them once and
joins the ids back to the words' positions.  Words recur so often that few are left
to segment, and no row is moved between tasks.

``encoder_of`` refuses a vocabulary for which this doesn't hold.

Defined results: null and empty texts have the end id alone; null and repeated ids
are returned as they are, one row for each input row; an empty table gives no rows.
Columns besides id and text are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lodestone.llm.batches import slices
from lodestone.session import configure

MARK = "▁"
END = "\n"  # stands for the end of a text among its words, which all start with a mark
WORD = re.compile(f"{MARK}+[^{MARK}]*")
SLICE_CHARS = 1_000_000
# A task forgets its table once it holds this many words or characters.
MOST_WORDS, MOST_CHARS = 400_000, 20_000_000


class Encoder:
    """A vocabulary with the ids of the words met so far."""

    def __init__(self, model: bytes) -> None:
        self.pieces = SentencePieceProcessor(model_proto=model)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        crossing = [p for p in pieces if re.search(f"[^{MARK}]{MARK}", p)]
        probe = "  two  words "
        if crossing or self.pieces.decode(self.pieces.encode(probe)) != probe:
            raise ValueError("this vocabulary doesn't keep white space or has pieces that cross it")
        self.start_table()

    def start_table(self) -> None:
        """A table of two words: the end of a text, and a mark alone, which the encoder can't be given."""
        self.rows, self.held_chars = {END: 0, MARK: 1}, 0
        self.ids = np.array([self.pieces.eos_id(), self.pieces.piece_to_id(MARK)], np.int32)
        self.stops = np.array([0, 1, 2])

    def learn(self, words: set[str]) -> None:
        """Segment the words that the table lacks."""
        if len(self.rows) > MOST_WORDS or self.held_chars > MOST_CHARS:
            self.start_table()
        new = [w for w in words if w not in self.rows]
        if not new:
            return
        # the encoder adds the first mark itself
        found = self.pieces.encode([w[1:] for w in new], num_threads=1)
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.stops = np.concatenate([self.stops, self.stops[-1] + np.cumsum([len(ids) for ids in found])])
        self.held_chars += sum(map(len, new))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text and the end id."""
        words, stops = [], [0]
        for text in texts:
            if text:
                words += WORD.findall(MARK + text.replace(" ", MARK))
            words.append(END)
            stops.append(len(words))
        self.learn(set(words))
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        starts, n = self.stops[rows], self.stops[rows + 1] - self.stops[rows]
        stop = np.cumsum(n)
        values = self.ids[np.arange(n.sum()) + np.repeat(starts - (stop - n), n)]
        return pa.ListArray.from_arrays(np.concatenate([[0], stop])[stops].astype(np.int32), values)

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of ids."""
        ids = lists.flatten().to_numpy().tolist()
        stops = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())]).tolist()
        return [self.pieces.decode(ids[a:b]) for a, b in zip(stops, stops[1:])]


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> Encoder:
    return Encoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` of each ``doc_id, text`` row, an end id last."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices([t or "" for t in texts], SLICE_CHARS):
                ids = batch.column("doc_id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, encoder.encode(texts[part])], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` rows with the ``text`` that the ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            lists = batch.column("ids")
            for part in slices([range(n or 0) for n in lists.value_lengths().to_pylist()], SLICE_CHARS):
                rows = batch.slice(part.start, part.stop - part.start)
                texts = pa.array(encoder.decode(rows.column("ids")), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Number and digest of each text's ids, and digest of the text decoded from them."""
    return decode_ids(encode_texts(documents, model), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded with the vocabulary in ``TOKENIZER_DIR``, and decoded again."""
    configure(spark)
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
