import random
import re
from collections import Counter

import numpy as np
import pytest

from msglog.llm import common
from msglog.llm import toxicity as X

WORDS = "the a of and garden river stone letter winter house music number window yellow market".split()
# Made up for the test: stems that only toxic texts use, with endings that differ.
BAD = ["grobble", "snarkit", "blurgh"]


def text(rng, bad, size=60):
    words = rng.choices(WORDS, k=size)
    if bad:
        for i in range(0, size, 12):
            words[i] = rng.choice(BAD) + rng.choice(["", "s", "ing", "ed"])
    return " ".join(words)


@pytest.fixture(scope="module")
def learned(rows, spark):
    rng = random.Random(4)
    kinds = [i % 8 == 0 for i in range(600)]
    docs = rows([(i, text(rng, bad)) for i, bad in enumerate(kinds)])
    # Only a part of the toxic documents is labelled.
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(kinds) if i % 5 < 2], "doc_id long, toxic int")
    return X.learned_toxicity(docs, labels)


def test_new_documents_are_told_apart(rows, learned):
    rng = random.Random(9)
    docs = rows([(i, text(rng, i % 2, rng.choice([48, 60, 120]))) for i in range(300)])
    got = X.score_toxicity(docs, learned).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in got) >= 294


def test_odd_rows(rows, learned):
    docs = rows([(1, None), (2, ""), (3, "grobble " * 300_000), (3, "grobble " * 300_000), (None, "the house"), (4, "\x00 12 !")],
                {"score": "'clash'", "predicted": "7", "doc": "8"})
    got = X.score_toxicity(docs, learned)
    assert got.columns == ["doc_id", "lang", "source", "n_chars", "doc", "score", "predicted"]
    found = sorted((r.doc_id or 0, r.predicted) for r in got.collect())
    assert found == [(0, 0), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0)] and {r.doc for r in got.collect()} == {8}


def test_nothing_to_learn_from(rows, spark):
    docs, labels = rows([(1, "a"), (2, None)]), spark.createDataFrame([(1, 0), (5, 1), (2, None)], "doc_id long, toxic int")
    assert X.learned_toxicity(docs, labels) is None
    assert [r.score for r in X.score_toxicity(docs, None).collect()] == [0.0, 0.0]
    assert X.score_toxicity(rows([]), None).count() == 0


@pytest.mark.parametrize("block", [32, 1 << 21])
def test_shares_match_a_count_by_word(monkeypatch, block):
    monkeypatch.setattr(X, "BLOCK_BYTES", block)
    monkeypatch.setattr(common, "BLOCK_BYTES", block)
    texts = ["The the garden gardener's GARDENING, äöüß-äöüßen 12", "", "one", "river " * 50 + "rivers"]
    owner, feature, share = X.shares([np.frombuffer(t.encode(), np.uint8) for t in texts])
    for i, t in enumerate(texts):
        words = [w.encode() for w in re.findall(r"[a-z\x80-￿]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))]
        counts = Counter(w for w in words) + Counter(w[:n] for w in words for n in X.BEGINNINGS if len(w) > n)
        want = sorted(min(2, n * 50 / (len(words) + 20)) for n in counts.values())
        assert np.allclose(sorted(share[owner == i]), want)
    assert len(set(feature.tolist())) > 10


def test_risk_gradient_matches_differences():
    rng = np.random.default_rng(3)
    scores, toxic, prior = rng.normal(size=12), np.arange(12) < 5, 0.3

    def risk(z):
        harmless = np.logaddexp(0, z)
        return prior * np.logaddexp(0, -z)[toxic].mean() + harmless[~toxic].mean() - prior * harmless[toxic].mean()

    value, step = X.risk_gradient(scores, toxic, prior)
    near = [(risk(scores + e) - risk(scores - e)) / 2e-5 for e in np.eye(12) * 1e-5]
    assert value > 0 and np.allclose(step, near, atol=1e-6)
    low = np.where(toxic, 9.0, -9.0)
    value, step = X.risk_gradient(low, toxic, prior)
    assert value < 0 and X.risk_gradient(low - step, toxic, prior)[0] > value


def test_held_out_documents(spark, sf001):
    got = X.document_toxicity(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    toxic, harmless = ([r.score for r in got if r.toxic == kind] for kind in (1, 0))
    above = np.mean([(a > b) + (a == b) / 2 for a in toxic for b in harmless])
    assert above > 0.8 and sum(r.predicted for r in got if not r.toxic) <= 0.02 * len(harmless)
