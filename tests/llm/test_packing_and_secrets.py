import hashlib
import os
import random
import re
import time

import numpy as np
import pytest

from lodestone.llm import packing, secrets
from lodestone.llm.automaton import compile_patterns
from tests.llm.helpers import ODD, documents

# Made up for the test: none of these parts is a real credential.
PARTS = ["token", "password", "=", ":", " ", '"', "'", "secret", "api_key", "API_KEY", "abc", "AKIA", "ABCD1234",
         "0123456789abcdef", "é", "AKIAAKIA", "deadbeef"]
BASE = (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+"))


def brute_force(text):
    found = [(m.start(), m.end(), i) for i, rule in enumerate(BASE) for m in rule.finditer(text)
             if (len(m[1]) >= 8 if i == 0 else len(m[0]) >= (16, 32)[i - 1])]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_one_pass_finds_the_spans_of_each_regex():
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    got = secrets.scanner(secrets.RULES).scan([t.encode() for t in texts])
    for text, spans in zip(texts, got, strict=True):
        point = lambda at, raw=text.encode(): len(raw[:at].decode())
        assert [(point(a), point(b), i) for a, b, i in spans if i < 3] == brute_force(text)


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_texts_read_in_pieces_have_the_same_spans(monkeypatch, piece):
    monkeypatch.setattr(secrets, "PIECE_BYTES", piece)
    rng = random.Random(piece)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += ["", "a" * 300, "-----BEGIN " + "AB " * 90 + "PRIVATE KEY-----", "token" + " " * 200 + "= abcdefgh1"]
    got = secrets.scanner(secrets.RULES).scan([t.encode() for t in texts])
    for text, spans in zip(texts, got, strict=True):
        point = secrets.in_code_points(text.encode(), {at for a, b, _ in spans for at in (a, b)})
        assert [(point[a], point[b], i) for a, b, i in spans if i < 3] == brute_force(text)
    assert [i for *_, i in got[-2]] == [4]


def test_a_long_text_is_scanned_in_seconds():
    rng = random.Random(9)
    text = " ".join(rng.choice(PARTS) + rng.choice(["word", ", ", "\n"]) for _ in range(1_000_000))
    began = time.perf_counter()
    found = secrets.scanner(secrets.RULES).scan([text.encode()])[0]
    assert time.perf_counter() - began < 60
    point = secrets.in_code_points(text.encode(), {at for a, b, _ in found for at in (a, b)})
    assert [(point[a], point[b], i) for a, b, i in found if i < 3] == brute_force(text)


def test_documents_of_a_folder_are_scanned(spark, sf_small):
    """Counts and digests of the three basic kinds equal those of the regular expressions."""
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = secrets.scan_documents(spark, sf_small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        spans = brute_force(texts[row.doc_id])
        listed = ",".join(f"{('assign', 'access', 'hex')[i]}:{a}:{b}" for a, b, i in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(i == kind for *_, i in spans) for kind in range(3)]


@pytest.mark.parametrize("pattern", ["a", "ab?c*", "(ab|a)+d", "[a-c]{2,3}d", "x{2,}|a{3}", r"\x61b"])
def test_automaton_accepts_what_re_accepts(pattern):
    made = compile_patterns([(pattern, False)], anchored=True)
    for n in range(4000):
        text = "".join("abcdx"[int(d)] for d in np.base_repr(n, 5))
        state = 0
        for b in text.encode():
            state = made.table[state * made.n_classes + made.class_of[b]]
        assert bool(made.accepts[state]) == bool(re.fullmatch(pattern, text)), text


def test_secrets_of_odd_documents(spark):
    rows = secrets.secret_digests(documents(spark, [*ODD, (20, "é token: abcdefgh1")])).collect()
    assert len(rows) == len(ODD) + 1
    assert [r.spans for r in rows if r.spans] == ["assign:2:18"]
    assert secrets.find_secrets(documents(spark).limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i, t) for i, t in enumerate(t for _, t in ODD)]
    pieces = packing.pack(documents(spark, rows), rank_file, capacity=128).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["token_ids"]), "<u4")
        assert (own["start"].to_numpy() == np.cumsum([0, *own["length"]])[:-1]).all()
        assert packing.tokenizer(rank_file).decode(ids[:-1].tolist()) == (rows[doc][1] or "") and ids[-1] == 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"].to_numpy() == np.cumsum([0, *own["length"]])[:-1]).all() and own["length"].sum() <= 128
    partitions = pieces["sequence_id"].to_numpy() >> 36
    assert pieces["sequence_id"].nunique() <= pieces["length"].sum() / 128 + len(set(partitions))


def test_costs_are_balanced():
    lengths = np.random.default_rng(0).integers(10, 500, 2000)
    pieces = np.array(packing.place(lengths, 1024, 4096.0))
    cost = np.bincount(pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / 4096)
    assert cost.std() < 0.05 * cost.mean()
