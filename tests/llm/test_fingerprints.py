import hashlib
import random

import numpy as np

from msglog.llm import fingerprints as fp
from msglog.tables import load


def expected(docs):
    docs = sorted(docs)
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        changed = fp.edited(text, following)
        own = fp.sketch(text)
        yield i, len(text), hashlib.sha256(changed.encode()).hexdigest(), fp.likeness(own, fp.sketch(changed)), fp.likeness(own, fp.sketch(following))


def test_whole_table_in_order_of_ids(spark, sf001):
    docs = load(spark, sf001, "documents")
    got = {(r[0], r[1], r[2], r[5], r[6]) for r in fp.fingerprints(spark, sf001).collect()}
    assert got == set(expected([(r["doc_id"], r["text"]) for r in docs.collect()]))
    long = [g for g in got if g[1] > 200]
    assert np.mean([g[3] for g in long]) > 0.3 and np.mean([g[4] for g in long]) < 0.1


def test_odd_rows(rows):
    docs = rows([(3, None), (1, ""), (9, "ab"), (7, "\U0001f600é" * 40_000), (8, "x" * 30_000), (5, "same text here"), (6, "same text here")], {"part": "'clash'"})
    got = {r["doc_id"]: r for r in fp.compare_with_next(docs).collect()}
    assert len(got) == 7 and got[3]["n_chars"] == 0 and got[7]["n_chars"] == 80_000
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[5]["near_next"] == 1.0
    assert got[9]["edited_sha256"] == hashlib.sha256(b"ab").hexdigest()
    assert fp.compare_with_next(rows([])).count() == 0
    assert fp.compare_with_next(rows([(1, "alone")])).first()["near_next"] == 1.0


def test_likeness_falls_with_edits_and_with_moved_halves():
    random.seed(1)
    text = "".join(random.choices("abcdefgh ", k=4000))
    near = text[:2000] + "#" + text[2000:]
    moved = text[2000:] + text[:2000]
    own = fp.sketch(text)
    assert fp.likeness(own, fp.sketch(near)) > 0.9 > 0.7 > fp.likeness(own, fp.sketch(moved)) > 0.2


def brute_picks(text):
    """The picked places, from a plain list of numbered k-mers."""
    kmers, marks = fp._kmers(text), fp._numbered(fp._kmers(text))
    return [sorted(sorted(range(len(kmers)), key=lambda i: (int(np.uint32(marks[i]) * f), i))[:2]) for f in fp._FACTORS]


def test_blocks_pick_the_smallest_of_the_whole_text(monkeypatch):
    text = "abcabcabd" * 50
    whole = fp.sketch(text)
    monkeypatch.setattr(fp, "BLOCK", 37)
    assert fp.sketch(text).tolist() == whole.tolist()
    kmers = fp._kmers(text)
    element = np.zeros(fp.SKETCHES, np.uint64)
    for column in np.array(brute_picks(text)).T:
        element = fp.mix64(element * np.uint64(3) + kmers[column])
    assert (element >> np.uint64(48)).tolist() == whole.tolist()
