"""Packing of tokenised documents into training sequences of balanced cost.

The cost of a piece of n tokens is estimated as n + n * n / attention_scale: a
linear part for the layers and a quadratic part for attention inside the piece.
Documents are cut at full sequences; what is left of each is assigned in
descending order to the sequence of lowest cost that still has room for it.  A
piece that fits nowhere whole is cut over the sequences with the most room, so
all sequences of a window are full but for less than one in all.

A window is a stretch of at most ``WINDOW_TOKENS`` tokens of one input partition,
packed in one task without a shuffle, so memory doesn't grow with the input.

Defined results: a null or empty text is its end token alone; long texts span
several sequences; repeated rows are packed each time; an empty table gives no
rows.  Columns besides id and text are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.session import configure

# The published split pattern of the byte-level vocabulary, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END_ID = 0
WINDOW_TOKENS = 4_000_000
PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, "
    "sequence_cost double")


@lru_cache(maxsize=1)
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level encoding whose rank file lies at ``path``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(text: str | None, encoding: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text and the end id."""
    ids = encoding.encode(text or "", allowed_special="all")
    ids.append(END_ID)
    return np.array(ids, "<u4")


def place(lengths: np.ndarray, capacity: int, attention_scale: float) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with these lengths."""
    n_sequences = -(-int(lengths.sum()) // capacity)
    full = lengths // capacity
    pieces, taken = [], 0
    for doc in np.flatnonzero(full):
        for part in range(full[doc]):
            pieces.append((doc, part * capacity, capacity, taken, 0))
            taken += 1
    rest = lengths % capacity
    room = np.full(n_sequences - taken, capacity)
    cost = np.zeros(n_sequences - taken)

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, taken + sequence, capacity - room[sequence]))
        room[sequence] -= length
        cost[sequence] += length + length * length / attention_scale

    for doc in np.argsort(-rest, kind="stable"):
        start, left = full[doc] * capacity, rest[doc]
        if not left:
            break
        fits = np.flatnonzero(room >= left)
        if len(fits):
            put(doc, start, left, fits[np.argmin(cost[fits])])
            continue
        while left:
            widest = int(np.argmax(room))
            length = min(left, room[widest])
            put(doc, start, length, widest)
            start, left = start + length, left - length
    return pieces


def pack_window(
    ids: list[int], tokens: list[np.ndarray], first_sequence: int, capacity: int, attention_scale: float,
) -> tuple[pd.DataFrame, int]:
    """Rows of one window, and the number of the next free sequence."""
    lengths = np.array([len(t) for t in tokens])
    pieces = np.array(place(lengths, capacity, attention_scale))
    doc, start, length, sequence, offset = pieces.T
    costs = np.bincount(sequence, length + length * length / attention_scale)
    rows = pd.DataFrame({
        "doc_id": pd.array([ids[d] for d in doc], "Int64"), "start": start, "length": length,
        "token_ids": [tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)],
        "doc_tokens": lengths[doc], "sequence_id": first_sequence + sequence, "offset": offset,
        "sequence_cost": costs[sequence]})
    return rows, first_sequence + len(costs)


def pack(
    documents: DataFrame, rank_file: str, capacity: int = 1024, attention_scale: float = 4096.0,
) -> DataFrame:
    """Pack ``doc_id, text`` rows; returns pieces with their ``token_ids`` (little-endian 32-bit)."""
    def pack_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer(rank_file)
        ids, tokens, held = [], [], 0
        sequence = TaskContext.get().partitionId() << 36
        for frame in frames:
            for doc, text in zip(frame["doc_id"].array, frame["text"].array, strict=True):
                ids.append(None if pd.isna(doc) else int(doc))
                tokens.append(encode(text, encoding))
                held += len(tokens[-1])
                if held >= WINDOW_TOKENS:
                    rows, sequence = pack_window(ids, tokens, sequence, capacity, attention_scale)
                    ids, tokens, held = [], [], 0
                    yield rows
        if ids:
            yield pack_window(ids, tokens, sequence, capacity, attention_scale)[0]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack_partition, PIECES)


def packed_pieces(documents: DataFrame, rank_file: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return pack(documents, rank_file, capacity).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "sequence_cost")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens with the vocabulary in ``TOKENIZER_DIR``."""
    configure(spark)
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), rank_file)
