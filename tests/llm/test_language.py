import numpy as np
from pyspark.sql import functions as F

from msglog.llm import language
from msglog.tables import load


def test_gradient_equals_differences():
    rng = np.random.default_rng(4)
    weights = {k: w.astype(np.float64) for k, w in language.new_weights(3, states=3).items()}
    codes, labels = rng.integers(97, 102, (9, 5)), rng.integers(0, 3, 5)
    _, gradient = language.loss_and_gradient(weights, codes, labels)
    for name, w in weights.items():
        for at in [tuple(rng.integers(0, s) for s in w.shape) for _ in range(4)] + ([(1, 98)] if "table" in name else []):
            losses = []
            for step in (1e-3, -1e-3):
                moved = {k: v.copy() for k, v in weights.items()}
                moved[name][at] += step
                losses.append(language.loss_and_gradient(moved, codes, labels)[0])
            assert abs((losses[0] - losses[1]) / 2e-3 - gradient[name][at]) < 2e-4, (name, at)


def test_stretches_count_every_byte_once():
    rng = np.random.default_rng(5)
    texts = [rng.integers(33, 127, n).astype(np.uint8) for n in (0, 1, 63, 64, 65, 200, 128)]
    codes, counted, owner = language.stretches(texts)
    for i, text in enumerate(texts):
        assert codes[owner == i][counted[owner == i]].tolist() == text.tolist()


def test_held_out_documents_are_recognised(spark, sf001):
    truth = load(spark, sf001, "documents").select("doc_id", "lang")
    got = language.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(got) > 150
    assert np.mean([r["lang_pred"] == r["lang"] for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)


def test_odd_texts(rows):
    text = {"en": "the thing of that and with ", "fr": "été que les à leçon où ça "}
    labelled = rows([(i, text[k] * (1 + i % 5)) for i in range(40) for k in text]).withColumn(
        "lang", F.when(F.col("text").startswith("the"), "en").otherwise("fr"))
    names, weights = language.learned_languages(labelled)
    docs = rows([(1, None), (2, ""), (3, "12 + 34 !!"), (4, text["fr"] * 9000), (5, "the"), (5, "the")], {"score": "'clash'", "doc": "1"})
    got = {r["doc_id"]: r for r in language.identify_languages(docs, names, weights).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["und", "und", "und", "fr", "en"]
    none = language.learned_languages(labelled.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(docs, *none).collect()} == {"und"}
