"""Collocations equal those counted phrase by phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from lodestone.llm import phrases
from lodestone.llm.double_array import DoubleArray

WORDS = ["The", "of", "new", "york", "é", "Ä", "x", "machine", "learning", "a b", "\x1c", "it's"]


def brute_force(rows, least=30, top=2000):
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        scored = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]])
                                 for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng, made = random.Random(4), []
    for i in range(300):
        words = [WORDS[min(11, int(rng.expovariate(0.3)))] for _ in range(rng.randint(0, 60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for w in words)
        made.append((text + " new york city hall" * (i % 3), rng.choice(["en", "en", "de", None])))
    return made + [(None, "en"), ("", "fr"), (" .", None), ("a b", "fr"), ("zig zag " * 20_000, "es")] + made[:20]


@pytest.mark.parametrize("held", [2_000_000, 9])
def test_phrases_equal_those_counted_one_by_one(spark, tmp_path, monkeypatch, rows, held):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", held)
    monkeypatch.setattr(phrases, "SLICE_CHARS", 3000)
    spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 number", "'x' phrase").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = phrases.mine_documents(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_tasks_hold_few_slices_of_text_at_once(spark, tmp_path):
    # each language has slices of its own
    texts = spark.range(100).selectExpr("'some words' text", "cast(id as string) lang").coalesce(1)
    phrases.number_texts(texts, 1, str(tmp_path))
    for name in ("slices", "texts"):
        files = [pq.read_metadata(file) for file in (tmp_path / name).glob("*.parquet")]
        assert sum(file.num_rows for file in files) == 100
        assert max(file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)) <= 8


def test_an_empty_table_gives_no_rows(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("n, most, length", [(0, 9, 2), (1, 5, 1), (50, 9, 2), (2000, 70_000, 3), (20_000, 3000, 2)])
def test_trie_finds_each_sequence_wherever_it_starts(n, most, length):
    rng = np.random.default_rng(n)
    sequences = np.unique(rng.zipf(1.3, (n, length)) % most + 1, axis=0)
    text = rng.zipf(1.3, 20_000) % most
    rows = {tuple(s): i for i, s in enumerate(sequences.tolist())}
    windows = (tuple(text[i:i + length].tolist()) for i in range(len(text) - length + 1))
    at, row = DoubleArray(sequences).find(text)
    assert list(zip(at.tolist(), row.tolist())) == [(i, rows[w]) for i, w in enumerate(windows) if w in rows]
