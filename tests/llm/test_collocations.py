import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from msglog.llm import collocations as C
from msglog.llm import common

ODD = [None, "", " \t ", "...", "a", "A b\tC  d", "é ß É, a b", "a b a b a b a b a b", "x" * 300 + " a b", "a\x00b a\x00b", "a b\x0bc d"]


def brute_force(texts, least, longest, top, covered=100):
    """Every phrase of every text, counted one at a time."""
    counts, words = Counter(), Counter()
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, *found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    hidden = {(p[0], *p[i:j]) for p, a in kept.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and 100 * a >= covered * counts[(p[0], *p[i:j])]}
    scored = {}
    for p, a in kept.items():
        if p not in hidden:
            cuts = [(1000 * a * words[p[0]] // (counts[p[: k + 1]] * counts[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            scored.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]))
    return {(lang, rank, p.decode(), -a, l, r, words[lang], -s)
            for lang, found in scored.items() for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


def with_lang(rows, texts):
    docs = rows([(i, text, lang) for i, (lang, text) in enumerate(texts)], {"phrase": "'clash'", "words": "1", "n": "2"})
    return docs.withColumn("lang", F.col("source"))


@pytest.mark.parametrize("mass", [50, 1 << 24])
def test_matches_a_count_of_every_phrase(rows, monkeypatch, mass):
    monkeypatch.setattr(C, "BUCKET_MASS", mass)
    monkeypatch.setattr(C, "SLICE_HASHES", 100)
    random.seed(5)
    signs = ["a", "B", "the", "THE", "é", "c", ",", "\n", "\t", "of", *map(str, range(30))]
    texts = [(random.choice(["en", "de", None, "und"]), " ".join(random.choices(signs, [9] * 10 + [1] * 30, k=random.randint(1, 60)))) for _ in range(200)]
    texts += [("en", t) for t in ODD for _ in range(5)]
    got = {tuple(r) for r in C.collocations(with_lang(rows, texts), least=5, top=40).collect()}
    assert got == brute_force(texts, 5, 5, 40) and len(got) > 60


def test_long_texts_are_cut_between_phrases(rows, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_BYTES", 64)
    monkeypatch.setattr(common, "BLOCK_BYTES", 64)
    texts = [("en", "one two three, four five. " * 40 + "six " * 100 + "end; one two")]
    assert {tuple(r) for r in C.collocations(with_lang(rows, texts), least=3).collect()} == brute_force(texts, 3, 5, 2000)


def test_a_task_hands_on_each_phrase_once(rows, monkeypatch):
    monkeypatch.setattr(C, "BLOCK_BYTES", 64)
    docs = with_lang(rows, [("en", "one two three")] * 200).coalesce(1)
    everything = np.full(1 << (C.MAP_BITS - 6), -1, np.int64).view(np.uint64)
    want = {"": 600, "one": 200, "two": 200, "three": 200, "one two": 200, "two three": 200}
    found = C.part_counts(docs, 2, everything).collect()
    assert len(found) == len(want) and {r.phrase: r.n for r in found} == want
    monkeypatch.setattr(C, "HELD_PHRASES", 4)
    assert {r.phrase: r.a for r in C.phrase_counts(docs, 100, 2).collect()} == want


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    items = np.concatenate([rng.integers(0, 100_000, 90_000), np.repeat(np.arange(20), 500)])
    rng.shuffle(items)
    capacity, held = len(items) // 500 + 1, [[], [], 0, 0]
    for part in np.array_split(items, 40):
        held[0].append(part)
        held[1].append(np.ones(len(part), np.int64))
        C._lower(held, capacity)
    exact = Counter(items.tolist())
    assert held[2] < 500 and len(held[0][0]) <= capacity
    kept = dict(zip(held[0][0].tolist(), held[1][0].tolist()))
    assert all(k in kept and n - held[2] <= kept[k] <= n for k, n in exact.items() if n >= 500)


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = brute_force([(r.lang, r.text) for r in docs.collect()], 100, 5, 2000)
    assert {tuple(r) for r in C.document_collocations(spark, sf0001).collect()} == want and want


def test_large_counts_stay_exact(spark):
    row = spark.sql("SELECT (1000BD * cast(a AS decimal(17)) * cast(n AS decimal(17))) div (cast(a AS decimal(17)) * cast(a AS decimal(17))) AS s FROM VALUES (99999999999999L, 9999999999999999L) AS t(a, n)").first()
    assert row.s == 1000 * 99999999999999 * 9999999999999999 // 99999999999999**2


def test_empty_table(rows):
    assert C.collocations(rows([])).count() == 0
