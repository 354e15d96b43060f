"""Search with bounds returns what scoring every document returns."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lodestone.llm import ranked_search
from tests.llm.helpers import ODD, WORDS, documents, text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(value):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in value or ""))


def brute_force(docs, items, most=10):
    bags = [(doc, Counter(terms_of(value))) for doc, value in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    rows = []
    for item, value in items:
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // max(1, n_terms)
            total = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms_of(value)) if bag[t])
            if total > 0 and doc is not None:
                scores.append((-total, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def skewed(seed, n):
    """Text in which some words are everywhere and others rare."""
    rng = random.Random(seed)
    return " ".join(WORDS[min(len(WORDS) - 1, int(rng.expovariate(0.2)))] for _ in range(n))


@pytest.mark.parametrize("share", [7, 100_000])
def test_results_equal_those_of_scoring_every_document(spark, tmp_path, monkeypatch, share):
    monkeypatch.setattr(ranked_search, "SHARE_DOCUMENTS", share)
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 400)
    docs = ODD + [(100 + i, skewed(i, 5 + i % 60)) for i in range(150)] + [(900 + i, skewed(3, 8)) for i in range(15)]
    items = [(i, skewed(1000 + i, 12)) for i in range(12)] + [(50, None), (51, "!?"), (52, "absent"), (53, "KABEL ééé, one"),
                                                             (54, text(1, 9) + " É"), (53, "KABEL ééé, one")]
    documents(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = ranked_search.search_benchmark(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == brute_force(docs, sorted(set(items), key=str))


def test_empty_tables_give_no_rows(spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.search(documents(spark, []), items).count() == 0
    assert ranked_search.search(documents(spark), items.limit(0)).count() == 0


def test_joint_maxima_leave_more_lists_unread():
    """Two terms that never meet count once, so a third term's best documents suffice."""
    ids, rare = np.arange(40), np.arange(12)
    docs = np.concatenate([rare, np.arange(12, 26), np.arange(26, 40)])
    terms = np.repeat([0, 1, 2], [12, 14, 14])
    share = ranked_search.Share(ids, terms, docs, np.repeat([100, 60, 60], [12, 14, 14]))
    assert share.together(1, 2) == 60 < share.greatest[1] + share.greatest[2]
    share.together(2, 0)  # made before the search, which then looks up documents only
    looked_up, lookup = [], share.lookup
    share.lookup = lambda term, documents: looked_up.append((term, len(documents))) or lookup(term, documents)
    found, scores = share.search([0, 1, 2], 10)
    assert found.tolist() == list(range(10)) and set(scores) == {100}
    assert sorted(looked_up) == [(1, 12), (2, 12)]
