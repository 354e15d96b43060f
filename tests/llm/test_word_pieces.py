"""Encoding by distinct words equals encoding whole texts."""

import hashlib
import os
import random

import pytest

from lodestone.llm import word_pieces
from tests.llm.helpers import ODD, documents

PARTS = [" ", "  ", "\t", "\n", "▁", "a", "the", "token", "</s>", "<0x0A>", "é", "漢字", "\U0001f600", " ", "42", ".", "\x00"]


@pytest.fixture(scope="module")
def model():
    return word_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_words_give_the_ids_of_whole_texts(model):
    rng = random.Random(1)
    texts = ["", " ", "   "] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(4000)]
    encoder = word_pieces.Encoder(model)
    assert encoder.encode(texts).to_pylist() == encoder.pieces.encode(texts, add_eos=True)


def test_a_full_table_is_started_anew(model, monkeypatch):
    monkeypatch.setattr(word_pieces, "MOST_WORDS", 3)
    encoder = word_pieces.Encoder(model)
    for text in ("one two three four five", "five six one", "two"):
        assert encoder.encode([text]).to_pylist() == encoder.pieces.encode([text], add_eos=True)
    assert len(encoder.rows) < 7


def test_each_document_has_the_digests_of_its_ids_and_text(spark, tmp_path, model):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    pieces, want = word_pieces.encoder_of(model).pieces, []
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc, text in ODD:
        ids = pieces.encode(text or "", add_eos=True)
        want.append((doc, len(ids), digest(" ".join(map(str, ids))), digest(pieces.decode(ids))))
    got = word_pieces.encode_documents(spark, str(tmp_path))
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(want, key=key)
    assert word_pieces.piece_digests(documents(spark, []), model).count() == 0
