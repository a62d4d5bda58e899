import pytest

from msglog.operators.chains import chain_roots


def test_chains_with_cycles_and_dangling_links(spark):
    # Made-up ids for the test: a chain of five, a two-node cycle with a tail,
    # and a dangling link.
    rows = [
        ("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "d"),
        ("x", "y"), ("y", "x"), ("t", "x"),
        ("k", "missing"), ("l", "k"),
    ]
    got = {r.id: (r.root_id, r.depth, r.dangling) for r in chain_roots(
        spark.createDataFrame(rows, "id string, parent string")).collect()}
    assert got == {
        "a": ("a", 0, False), "b": ("a", 1, False), "c": ("a", 2, False), "d": ("a", 3, False),
        "e": ("a", 4, False),
        "x": ("x", 2, False), "y": ("y", 2, False), "t": ("x", 3, False),
        "k": ("k", 0, True), "l": ("k", 1, True),
    }
