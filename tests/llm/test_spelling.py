"""The spelling model: what it predicts, and how often."""

import numpy as np

from lodestone.llm import bit_mixer, lm_scoring


def test_bytes_in_the_same_context_are_predicted_once(monkeypatch):
    speller = bit_mixer.Speller()
    speller.learn([b"reading", b"leading", b"heading"])
    model = speller.finish()
    words = [b"%dheading" % i for i in range(100, 1000)]  # made up for the test
    alone = np.concatenate([model.log10_probability([w]) for w in words[:20]])
    predicted, real = [], bit_mixer.bits
    monkeypatch.setattr(bit_mixer, "bits", lambda data, contexts: predicted.append(len(data)) or real(data, contexts))
    together = model.log10_probability(words)
    assert np.allclose(together[:20], alone)
    assert sum(predicted) < sum(map(len, words)) / 2


def test_learning_predicts_equal_bytes_in_the_same_context_once_and_counts_all(monkeypatch):
    words = [b"understanding%d" % i for i in range(100, 1000)]  # made up for the test
    predicted, real = [], bit_mixer.bits
    monkeypatch.setattr(bit_mixer, "bits", lambda data, contexts: predicted.append(len(data)) or real(data, contexts))
    speller = bit_mixer.Speller()
    speller.learn(words)
    n_bytes = sum(len(w) + 1 for w in words)
    assert sum(predicted) < n_bytes / 2
    assert speller.counts.sum(dtype=float) == n_bytes * 8 * bit_mixer.CONTEXTS


def test_words_met_before_are_not_predicted_again(monkeypatch):
    speller = bit_mixer.Speller()
    speller.learn([b"reading", b"leading"])
    model = speller.finish()
    words = [b"", b"reading", b"heading", b"lead", b"bread"]
    hashes = np.array([90, 20, 70, 40, 50], np.uint64)
    for most in (100, 3):
        spelled = bit_mixer.SpelledWords(model, most)
        assert np.allclose(spelled.log10_probability(words[:3], hashes[:3]), model.log10_probability(words[:3]))
        asked, real = [], model.log10_probability
        with monkeypatch.context() as patched:
            patched.setattr(model, "log10_probability", lambda some: asked.extend(some) or real(some))
            got = spelled.log10_probability(words[::-1], hashes[::-1])
            assert sorted(asked) == [b"bread", b"lead"]
            spelled.log10_probability(words[:1], hashes[:1])
            assert len(asked) == 2
        assert np.allclose(got, model.log10_probability(words[::-1]))


def test_packed_texts_hold_each_word_once_and_all_words_in_order():
    texts = ["", " The cat\x0b\x0cthe\that ", "\n", "\u00c9t\u00e9 a\x1cb a\u00a0b CAT"]
    words, places, lengths = lm_scoring.number_words(texts)
    distinct = words.split(b" ")
    want = [[*t.encode().lower().split(), b""] for t in texts]
    assert len(set(distinct)) == len(distinct) and distinct[0] == b""
    assert [distinct[i] for i in places] == [w for text in want for w in text]
    assert lengths.tolist() == [len(text) for text in want]
