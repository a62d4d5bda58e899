"""Toxic documents, learned from confirmed examples and unlabelled text.

Labels name some toxic documents, but most text is unlabelled and holds toxic documents
too.  Counting all of it as harmless would teach a classifier to miss them.
Positive-unlabelled learning corrects for the share of toxic documents, the class prior:
the risk on harmless documents is the risk on unlabelled ones less what the toxic ones
among them add.  That estimate can fall below zero when the classifier learns its
examples by heart; the training then steps back (non-negative risk).

A document is described by the beginnings of its words and how large a share of all
words has each.  The classifier is linear in these shares and trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.llm.common import BLOCK_BYTES, BYTE_CODES, fitted, part_hashes, parts_at, runs_of, utf8_rows, whole_text, word_sums
from msglog.tables import load

# Training sees at most so many confirmed toxic documents and so many of unknown kind.
TOXIC_SAMPLE = 2000
UNLABELLED_SAMPLE = 6000

# Word beginnings of so many bytes count, and whole words.
BEGINNINGS = (5, 7)
FEATURE_BITS = 18
# Those in this share of the toxic examples are learned from, the most frequent ones at most.
LEAST_SHARE = 0.05
MOST_FEATURES = 4096

ROUNDS = 2000
RATE = 30.0
DECAY = 1e-5

_CODES = np.where(np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)]), BYTE_CODES, np.uint64(0))
_BETWEEN = _CODES == 0


# The features learned from, by their hash, the weight of each, and the score of a text without any.
Model = tuple[np.ndarray, np.ndarray, float]


def shares(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, share) of every word beginning of some texts, given as UTF-8; 1 is two words in a hundred, 2 the most."""
    parts = [(i, part) for i, text in enumerate(texts) for part in parts_at(text, _BETWEEN)]
    words, keys, counts = np.zeros(len(texts)), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, end in runs_of([len(part) + 1 for _, part in parts], BLOCK_BYTES):
        run = parts[start:end]
        total, starts, ends = word_sums(np.frombuffer(b" ".join(part for _, part in run), np.uint8), _CODES)
        firsts = np.cumsum([0, *[len(part) + 1 for _, part in run[:-1]]])
        owner = np.array([i for i, _ in run], np.int64)[np.searchsorted(firsts, starts, "right") - 1]
        words += np.bincount(owner, minlength=len(texts))
        marks = [owner << FEATURE_BITS | (part_hashes(total, starts, ends) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
        for size in BEGINNINGS:
            long = ends - starts > size
            hashes = part_hashes(total, starts[long], starts[long] + size)
            marks.append(owner[long] << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        found = np.unique(np.concatenate(marks), return_counts=True)
        keys.append(found[0])
        counts.append(found[1])
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    owner = key >> FEATURE_BITS
    share = np.bincount(place, np.concatenate(counts), len(key)) * 50 / (words[owner] + 20)
    return owner, key & ((1 << FEATURE_BITS) - 1), np.minimum(share, 2).astype(np.float32)


def risk_gradient(scores: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """The risk on harmless documents as estimated from toxic and unlabelled ones, and the step for each document's score.

    While that estimate is not negative, the step lowers the whole risk, else it only raises the estimate again.
    """
    chance = 1 / (1 + np.exp(-np.clip(scores, -40, 40)))
    known, other = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    harmless = np.logaddexp(0, scores)
    risk = float(harmless @ other - prior * (harmless @ known))
    if risk < 0:
        return risk, chance * (prior * known - other)
    return risk, prior * known * (chance - 1) + chance * (other - prior * known)


def train(owner: np.ndarray, feature: np.ndarray, share: np.ndarray, toxic: np.ndarray, prior: float, rounds: int = ROUNDS) -> Model:
    """Fit a linear classifier to the word beginnings of toxic and unlabelled documents."""
    often = np.bincount(feature[toxic[owner]], minlength=1 << FEATURE_BITS)
    features = np.argsort(-often, kind="stable")[:MOST_FEATURES]
    features = np.sort(features[often[features] >= max(3, LEAST_SHARE * toxic.sum())])
    column = np.full(1 << FEATURE_BITS, -1)
    column[features] = np.arange(len(features))
    kept = column[feature] >= 0
    table = np.zeros((len(toxic), len(features)), np.float32)
    table[owner[kept], column[feature[kept]]] = share[kept]
    # The last weight is the bias; the mean over the later rounds evens out the steps back.
    table = np.concatenate((table, np.ones((len(table), 1), np.float32)), 1)
    rate = np.float32(RATE / max((table**2).sum(1).mean(), RATE))
    weights = np.zeros(len(features) + 1, np.float32)
    weights[-1] = -2
    moved, mean = np.zeros_like(weights), np.zeros(len(weights))
    for i in range(rounds):
        _, step = risk_gradient(table @ weights, toxic, prior)
        moved = np.float32(0.9) * moved + step.astype(np.float32) @ table + np.float32(DECAY) * weights
        weights = weights - rate * moved
        # A word may speak for toxicity but not against it, so a text without telling words is harmless.
        np.maximum(weights[:-1], 0, out=weights[:-1])
        if i >= rounds // 2:
            mean += weights / (rounds - rounds // 2)
    return features, mean[:-1], float(mean[-1])


def learned_toxicity(docs: DataFrame, labels: DataFrame, prior: Optional[float] = None) -> Optional[Model]:
    """Learn from the ``docs`` whose ``toxic`` label is 1 and from a sample of all of them; None without such labels.

    ``prior`` is the share of toxic documents, by default that among the labels.  Documents
    are drawn by a hash of their id, so a rerun learns the same; rows that repeat an id count once.
    """
    known = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    marked = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.min("toxic").alias("toxic")).join(known, "doc_id", "left_semi")
    share = marked.agg(F.avg("toxic")).first()[0]
    if not share:
        return None
    prior = min(0.9, share if prior is None else prior)
    drawn = F.xxhash64("doc_id")
    toxic = marked.where("toxic = 1").orderBy(drawn).limit(TOXIC_SAMPLE).select("doc_id", F.lit(True).alias("toxic"))
    other = known.orderBy(drawn).limit(UNLABELLED_SAMPLE).select("doc_id", F.lit(False).alias("toxic"))
    texts = docs.select("doc_id", whole_text().alias("text"))
    sample = texts.join(F.broadcast(toxic.unionByName(other)), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(utf8_rows(batch.column(2)))
            for start, end in runs_of([len(t) for t in texts], BLOCK_BYTES):
                owner, feature, share = shares(texts[start:end])
                ends = pa.array(np.searchsorted(owner, np.arange(end - start + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (feature.astype(np.int32), share)]
                yield pa.RecordBatch.from_arrays([*(c.slice(start, end - start) for c in batch.columns[:2]), *lists], ["doc_id", "toxic", "feature", "share"])

    def fit(table: pa.Table) -> Model:
        table = table.sort_by([("toxic", "descending"), ("doc_id", "ascending")]).combine_chunks()
        feature, share = (table[c].combine_chunks() for c in ("feature", "share"))
        owner = np.repeat(np.arange(len(table)), feature.value_lengths().to_numpy())
        return train(owner, feature.flatten().to_numpy(), share.flatten().to_numpy(), table["toxic"].to_numpy(), prior)

    id_type = sample.schema["doc_id"].dataType.simpleString()
    return fitted(sample.mapInArrow(describe, f"doc_id {id_type}, toxic boolean, feature array<int>, share array<float>"), fit)


def score_toxicity(docs: DataFrame, model: Optional[Model], carry: Optional[Sequence[str]] = None) -> DataFrame:
    """How likely each document's whole text is toxic, as ``score`` from 0 to 1, and ``predicted``: 1 from a score of 0.5.

    ``carry`` names the columns to keep, by default all but the text.  A null text reads as
    empty and scores as a text without words; without a model every score is 0.  Columns that
    already have these names are replaced; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, learned, bias = shared.value
        weights = np.zeros(1 << FEATURE_BITS)
        weights[features] = learned
        for batch in batches:
            texts = list(utf8_rows(batch.column(1)))
            for start, end in runs_of([len(t) for t in texts], BLOCK_BYTES):
                owner, feature, share = shares(texts[start:end])
                total = np.bincount(owner, share * weights[feature], end - start) + bias
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], ["doc", "score"])

    keep = [c for c in docs.columns if c != "text"] if carry is None else list(carry)
    keep = [c for c in keep if c not in ("score", "predicted")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), whole_text().alias("text"))
    schema = T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())])
    scored = rows.mapInArrow(score, schema) if model else rows.select("doc", F.lit(0.0).alias("score"))
    return scored.select(*[F.col(f"doc.`{c}`") for c in keep], "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fold kept back from training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score a folder's ``documents`` with a classifier that learned from four fifths of them."""
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    model = learned_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")
