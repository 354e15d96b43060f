"""Jobs on documents, each against a brute-force version on small odd rows."""

import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestone.llm import exact_dedup, fuse_filter, lm_scoring, mixing, near_duplicates, quality, sharding
from tests.llm.helpers import ODD, WORDS, documents, text


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.mark.parametrize("n", [0, 1, 2, 7, 5000])
def test_fuse_filter_finds_all_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = rng.integers(0, 2**64, (2, max(n, 2000)), np.uint64)
    made = fuse_filter.build(keys[:n])
    assert fuse_filter.probe(keys[:n], *made).all()
    assert fuse_filter.probe(others, *made).mean() < 0.02


@pytest.mark.parametrize("batches", [1, 3])
def test_copies_are_those_equal_without_white_space(docs, batches):
    groups = defaultdict(list)
    for doc, words in ODD:
        groups[re.sub(r"[\x20\x09-\x0D]", "", words or "")].append((-len(words or ""), doc is None, doc))
    want = Counter((doc, min(g)[2], len(g)) for g in groups.values() for _, _, doc in g)
    rows = exact_dedup.group_copies(docs, batches).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)


def test_one_document_of_each_text_stays_as_it_is(docs):
    stays = exact_dedup.keep_first(docs)
    assert stays.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in stays.collect()) == [0, 3, 6, 7, 8, 9, 10, 11, 12]


def test_links_match_brute_force(spark):
    base = text(20, 200).split()
    near = [(100 + i, " ".join(base[:i * 6] + ["changed"] + base[i * 6 + 1:])) for i in range(12)]
    rows = [r for r in ODD if r[0] is not None] + near + near[:2]
    def shingles(t):
        words = (t or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    sets, links = [shingles(t) for _, t in rows], Counter()
    for i, j in combinations(range(len(rows)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links.update([i, j])
    got = near_duplicates.join_near_duplicates(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((rows[i][0], links[i]) for i in range(len(rows)))
    assert {r.class_id for r in got if r.doc_id >= 100} == {100}


def test_documents_without_or_with_shared_ids_are_compared_too(spark):
    words = text(22, 200).split()
    near = [" ".join(words[:i * 6] + ["changed"] + words[i * 6 + 1:]) for i in range(5)]
    rows = [(5, near[0]), (None, near[1]), (None, near[2]), (5, near[3]), (6, near[4]), (None, text(23, 90)), (7, text(24, 90))]
    docs = documents(spark, rows)
    got = near_duplicates.join_near_duplicates(docs).collect()
    assert Counter((r.class_id, r.n_links) for r in got) == {(5, 4): 5, (None, 0): 1, (7, 0): 1}
    stays = {(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(docs).collect()}
    assert len(stays) == 3 and {rows[5], rows[6]} < stays and len(stays & {rows[0], rows[3]}) == 1


def test_large_neighbourhoods_are_verified_in_blocks(spark, monkeypatch):
    base = text(21, 200).split()
    rows = [(i, " ".join(base[:i * 3] + ["new"] + base[i * 3 + 1:])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    got = near_duplicates.join_near_duplicates(documents(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_shards_are_near_equal_gapless_and_keep_keys_together(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 7 * 50 + 1).alias("size"),
        F.when(F.col("id") < 1200, 0).otherwise(F.floor(F.col("id") / 3)).alias("key"), F.lit("old").alias("shard"))
    got = sharding.assign_shards(rows, 8, "size", "key", "doc_id").toPandas()
    assert len(got) == 3000
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert (got[got.key > 0].groupby("key")["shard"].nunique() == 1).all()  # the hot key alone is split
    assert sharding.assign_shards(rows.limit(0), 8, "size", "key", "doc_id").count() == 0


def test_temperature_meets_repetition_limit_and_entropy():
    plans = mixing.plan_sources({"big": 1000, "small": 100, None: 10}, None, 2.0, None)
    shown = [p.budget / size for p, size in zip(plans, (1000, 100, 10), strict=True)]
    assert min(shown) == pytest.approx(1) and max(shown) == pytest.approx(2)
    plans = mixing.plan_sources({"big": 1000, "small": 100}, 500, 2.0, 0.5)
    assert mixing.entropy([p.weight for p in plans]) == pytest.approx(0.5, abs=1e-6)
    assert sum(p.budget for p in plans) == pytest.approx(500)


def test_mix_shows_every_document_and_fills_each_budget(docs):
    rows = mixing.mix(docs).collect()
    first = Counter(r.doc_id for r in rows if r["pass"] == 0)
    assert first == Counter(doc for doc, _ in ODD)
    assert all(0 <= r.position < 1 for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_quality_is_learned_on_held_out_documents(spark):
    rows = [(i, text(i, 80) if i % 2 else " ".join(w + "$$$" for w in text(i, 80).split())) for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(0, None), (None, 1)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in quality.score_quality(documents(spark, rows + [(999, None), (998, "")]), labels).collect()}
    assert np.mean([(got[i] > 0.5) == i % 2 for i in range(200, 300)]) > 0.95
    assert 0 <= got[999] == got[998] <= 1


def test_stages_return_documents_with_their_own_columns(spark, docs):
    """All columns keep their values, those named like columns of a result too."""
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    given = Counter(map(tuple, docs.collect()))
    for kept in (quality.keep_good(docs, labels), near_duplicates.keep_one_of_each(docs), mixing.in_mixed_order(docs)):
        assert kept.columns == docs.columns
        rows = set(map(tuple, kept.collect()))
        assert rows and rows <= set(given)
    empty = docs.limit(0)
    assert quality.keep_good(empty, labels).count() == exact_dedup.keep_first(empty).count() == 0
    assert near_duplicates.keep_one_of_each(empty).count() == near_duplicates.join_near_duplicates(empty).count() == 0


def test_columns_named_like_those_used_inside_stay_as_they_are(spark, docs):
    names = ("_row _held _source _copies _0 _1 _id _digest _key _record _size _range _cell _score id digest chars row "
             "tokens position pass block weight budget label vector size nodes stays").split()
    wide = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    given = set(map(tuple, wide.collect()))
    for stage in (lambda d: quality.keep_good(d, labels), exact_dedup.keep_first, near_duplicates.keep_one_of_each,
                  mixing.in_mixed_order):
        kept = stage(wide)
        assert kept.columns == wide.columns
        rows = set(map(tuple, kept.collect()))
        assert rows and rows <= given
    sharded = sharding.assign_shards(wide.withColumn("bytes", F.lit(1)), 3, "bytes", "text", "doc_id")
    assert set(map(tuple, sharded.select(wide.columns).collect())) == given
    assert mixing.mix(wide).select("position").first()[0] < 1


def test_quality_without_labels_or_documents(docs):
    none = docs.select("doc_id", F.lit(1).alias("label")).limit(0)
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_corpus_scores_match_counts_and_beat_them_on_held_out_texts(spark):
    rows = [r for r in ODD] + [(i, text(i, 300)) for i in range(50, 130)]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in rows]
    counts = Counter(w for (i, _), ws in zip(rows, words, strict=True) if not held(i) for w in ws)
    total = sum(counts.values())
    want = sorted((i or 0, len(ws), sum(counts[w] > 0 for w in ws), total,
                   round(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), 4))
                  for (i, _), ws in zip(rows, words, strict=True))
    got = lm_scoring.score_texts(
        documents(spark, rows), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in got)
    left_out = [r for r in got if held(r.doc_id) and r.n_tokens > 200]
    assert left_out and np.mean([r.score / r.base_score for r in left_out]) < 1.02  # words in random order hold nothing more


def test_held_out_documents_are_likelier_than_by_their_word_counts(spark, sf_small):
    left_out = [r for r in lm_scoring.score_documents(spark, sf_small).collect() if r.held_out]
    assert sum(r.score for r in left_out) > 0.99 * sum(r.base_score for r in left_out)


def test_words_are_told_apart_by_more_than_their_last_letters(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(["a", "b"], 14)) for _ in range(30)]
    rows = [(i, " ".join(rng.choice(words, 60))) for i in range(60)]
    got = lm_scoring.score_texts(documents(spark, rows), F.col("doc_id") % 6 == 0).where("doc_id % 6 = 0").collect()
    assert np.mean([r.score / r.base_score for r in got]) < 1.3


def test_words_in_a_known_order_are_likelier_than_shuffled_ones(spark):
    """Every word is followed by one of two others."""
    rng = np.random.default_rng(4)
    def walk():
        at = [int(rng.integers(40))]
        while len(at) < 80:
            at.append((at[-1] * 2 + int(rng.integers(2))) % 40)
        return [WORDS[i] for i in at]
    texts = [walk() for _ in range(80)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100 + i, " ".join(rng.permutation(texts[i]))) for i in range(10)]
    held_out = (F.col("doc_id") < 10) | (F.col("doc_id") >= 100)
    got = {r.doc_id: r for r in lm_scoring.score_texts(documents(spark, rows), held_out).collect()}
    assert all(got[i].score > got[100 + i].score + 20 for i in range(10))
    assert all(got[i].base_score == pytest.approx(got[100 + i].base_score) for i in range(10))


def test_scores_do_not_depend_on_slices_or_parts(spark, monkeypatch):
    held_out = F.col("doc_id") % 3 == 0
    score = lambda: sorted((r.doc_id or 0, r.n_known, round(r.score, 6)) for r in lm_scoring.score_texts(
        documents(spark), held_out).collect())
    whole = score()
    monkeypatch.setattr(lm_scoring, "SLICE_CHARS", 500)
    monkeypatch.setattr(lm_scoring, "BYTES_PER_PART", 4000)
    assert [r[:2] for r in score()] == [r[:2] for r in whole]
    assert [r[2] for r in score()] == pytest.approx([r[2] for r in whole], rel=0.02)


def test_scores_of_an_empty_table_and_of_texts_that_are_all_held_out(spark):
    assert lm_scoring.score_texts(documents(spark).limit(0), F.lit(False)).count() == 0
    got = lm_scoring.score_texts(documents(spark), F.lit(True)).collect()
    assert len(got) == len(ODD) and all(r.train_tokens == r.n_known == 0 and np.isfinite(r.score) for r in got)


def test_registered_scores_leave_a_seventh_out(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    got = lm_scoring.score_documents(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in ODD)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in got)
