import random
import re
from collections import Counter

import numpy as np

from msglog.llm import jaccard
from msglog.llm.components import connected_components
from msglog.tables import load


def brute(docs, percent=90):
    """Compare all pairs of sets of word triples and join the links."""
    sets = {}
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root, links = {i: i for i in sets}, Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), links[i]) for i in ids}


def result(df):
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def test_whole_table_matches_all_pairs(spark, sf001):
    docs = load(spark, sf001, "documents")
    want = brute([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert result(jaccard.near_duplicates(spark, sf001)) == want


def test_chains_of_edits_and_odd_rows(rows):
    random.seed(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "ONE", "one two", "one  two", "two one", "a b c", "a b c", "a b c d", "É é", "É é É é É"]
    for size in (40, 300, 900):
        base = random.choices(words, k=size)
        for _ in range(60):
            if random.random() < 0.8:
                base = list(base)
                base[random.randrange(size)] = random.choice(words)
            texts.append(" ".join(base).upper() if random.random() < 0.2 else "\t".join(base))
    texts += [" ".join(random.choices(words[:12], k=30)) for _ in range(60)]
    docs = list(enumerate(texts))
    random.shuffle(docs)
    assert result(jaccard.similar_documents(rows(docs, {"set_id": "'clash'", "n": "1"}))) == brute(docs)


def test_blocks_of_a_large_group_find_the_same_links(rows, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    base = [f"w{i}" for i in range(100)]
    docs = [(i, " ".join(base[: 60 + i])) for i in range(40)]
    assert result(jaccard.similar_documents(rows(docs))) == brute(docs)


def test_sets_of_a_large_group_are_not_written_once_per_block(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 2000, np.uint64)
    sets = [np.unique(np.append(base[rng.random(2000) > 0.01], rng.integers(0, 1 << 63, 20, np.uint64))) for _ in range(160)]
    members = spark.createDataFrame([(i, 1, 5, len(s), s.tobytes()) for i, s in enumerate(sets)], "set_id long, copies long, component long, n long, shingles binary")
    spread = jaccard.in_blocks(members).selectExpr("count(DISTINCT own) AS blocks", "sum(length(shingles)) AS size").first()
    # Twenty blocks, and yet less is written than the sets themselves hold.
    assert spread.blocks == 20 and spread.size < sum(s.nbytes for s in sets)


def test_empty_table(rows):
    assert jaccard.similar_documents(rows([])).count() == 0


def test_derived_overlaps_equal_direct_ones():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 500, 200)
    sets = [np.unique(np.where(rng.random(200) < rng.choice([0.02, 0.5]), rng.integers(0, 500, 200), base)).astype(np.uint64) for _ in range(30)]
    assert jaccard.overlaps(sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 500), (901, 900), (900, 902)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 900: 900, 901: 900, 902: 900}
