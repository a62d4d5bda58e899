from collections import defaultdict

import pytest

from msglog.llm import mixing
from msglog.tables import load


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; hand on what a source cannot take until nothing is left over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def check(report):
    got = report.collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    want = brute_targets(sizes)
    for s in sizes:
        assert targets[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1
    return got


def test_budgets_are_met_exactly_per_source(spark, sf001):
    docs = load(spark, sf001, "documents")
    report = mixing.mix_report(docs).join(docs.select("doc_id", "source"), "doc_id")
    assert len(check(report)) == docs.count()
    assert sorted(report.collect()) == sorted(report.collect())


def test_small_sources_repeat_and_excess_is_shared(rows):
    docs = rows(
        [(i, "w " * (i % 7), "big") for i in range(60)] + [(100, "one two three", "a"), (101, None, "a"), (102, "", None), (103, "x", None)],
        {"_size": "'clash'", "_key": "1", "target": "2"},
    )
    report = mixing.mix_report(docs).join(docs.select("doc_id", "source"), "doc_id")
    by_id = {r["doc_id"]: r for r in check(report)}
    assert by_id[100]["taken"] == 9 and by_id[101]["taken"] == 0 and by_id[103]["source_size"] == 1


def test_mixed_documents_hold_the_reported_words(rows):
    docs = rows([(i, "a b\n c  d" * (1 + i % 3), s) for i, s in enumerate("xyz" * 9)] + [(0, "a b\n c  d", "x")] * 2, {"doc": "7"})
    report = mixing.mix_report(docs)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = sum(len(r["text"].split()) for r in mixed.collect())
    assert words == sum(r["taken"] for r in report.collect())


def test_texts_are_not_shuffled(rows):
    mixed = mixing.mix_sources(rows([(i, "a b c", s) for i, s in enumerate("xyz" * 9)]))
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_empty_table(rows):
    assert mixing.mix_report(rows([])).count() == 0
    assert mixing.mix_sources(rows([(1, None), (2, " ")])).count() == 0
