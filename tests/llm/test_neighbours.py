import functools
import math
import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from msglog.llm import neighbours
from msglog.tables import load


def cosine(a, b):
    """In double precision, one component after the other."""
    def total(x):
        return functools.reduce(operator.add, x, 0.0)

    return total(x * y for x, y in zip(a, b)) / (math.sqrt(total(x * x for x in a)) * math.sqrt(total(y * y for y in b)))


def brute(rows, asks, k=5):
    """Rank all other usable vectors of the same length by cosine."""
    good = {i: [float(x) for x in v] for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    for q in filter(asks, good):
        scores = [(-cosine(good[q], v), i) for i, v in good.items() if i != q and len(v) == len(good[q])]
        yield from ((q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1))


def same(got, want):
    got, want = sorted(map(tuple, got)), sorted(want)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == [w[3] for w in want]


def test_exact_search_equals_brute_force(spark, odd):
    table = load(spark, odd, "embeddings").dropDuplicates(["vec_id"])
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    same(neighbours.nearest(table, F.col("vec_id") % 10 == 0, relax=1.0).collect(), brute(rows, lambda i: i % 10 == 0))


def test_recall_of_the_relaxed_search(spark, sf001):
    table = load(spark, sf001, "embeddings")
    want = {w[:3:2] for w in brute([(r["vec_id"], r["embedding"]) for r in table.collect()], lambda i: i % 50 == 0)}
    got = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_vectors(spark, sf001).collect()}
    assert len(got & want) / len(want) >= 0.95


def test_ties_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(200)] + [(i, [2.0, 4.0 + i % 3]) for i in range(200, 400)]
    rows += [(500, None), (501, [0.0, 0.0]), (502, [nan, 1.0]), (503, [inf, 1.0]), (504, [None, 1.0]), (550, [1.0, 2.0, 3.0]), (600, [1e200, -1e200])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("shard", F.lit("clash"))
    got = [r for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, relax=1.0).collect() if r["query_id"] != 600]
    same(got, [w for w in brute(rows, lambda i: i % 50 == 0) if w[0] != 600])


@pytest.mark.parametrize("dimensions", [8, 64])
def test_recall_on_a_full_shard(dimensions):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(neighbours.SHARD_ROWS, dimensions)) @ rng.normal(size=(dimensions, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    search = neighbours.Search(ids, vectors, ids[:300], vectors[:300], 10, neighbours.RELAX)
    search.run()
    scores = vectors[:300] @ vectors.T
    scores[ids[:300], ids[:300]] = -2
    best = np.argsort(-scores, 1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(search.found, best)]) > 0.97


def test_scores_fall_with_rank_and_repeated_ids_count_once(spark):
    one = [0.3, 0.7, 0.11]
    rows = [(i, [x * f for x in one]) for i, f in enumerate([1.0, 3.0, 7.0, 0.1, 1.7, 2.3, 0.9])]
    rows += [(7, [1.0, 0.0, 0.0]), (7, one), (8, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") == 0, k=8).orderBy("rank").collect()
    same(got, brute([(7, one), *[r for r in rows if r[0] != 7]], lambda i: i == 0, 8))
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True) and len({r.vec_id for r in got}) == 8


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 1.0), (0, 2, 2, -1.0)]
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
