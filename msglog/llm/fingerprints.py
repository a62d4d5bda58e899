"""Order MinHash fingerprints: likeness of texts that follows their edit distance.

The k-mers of a text (runs of ``KMER`` characters) are numbered by occurrence, so
that repeats stay apart.  Each of ``SKETCHES`` hash functions picks the ``PICKED``
smallest of them, puts these back into text order and hashes the tuple.  Two
fingerprints agree in an element if the same k-mers were picked in the same order,
so moved passages count as differences, unlike with plain MinHash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.llm.common import mix64, whole_text, written
from msglog.tables import load

KMER = 8
SKETCHES = 48
PICKED = 2

# K-mers that are hashed by all functions at once.
BLOCK = 8192

_FACTORS = (mix64(np.arange(1, SKETCHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _kmers(text: str) -> np.ndarray:
    """A 64-bit hash per k-mer; a shorter text is one k-mer, an empty one has none."""
    hashes = mix64(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    width = 1
    while width < min(KMER, len(text)):
        step = min(width, min(KMER, len(text)) - width)
        joined = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + (hashes[step:] ^ np.uint64(width))
        hashes, width = joined ^ (joined >> np.uint64(29)), width + step
    return hashes


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """A 32-bit hash of each k-mer with its occurrence number, by sorting hashes and places together."""
    bits = np.uint64(max(1, int(len(kmers)).bit_length()))
    packed = np.sort((kmers >> bits << bits) | np.arange(len(kmers), dtype=np.uint64))
    kmer, place = packed >> bits, (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    index = np.arange(len(kmers))
    first = np.where(np.concatenate(([True], kmer[1:] != kmer[:-1])), index, 0)
    number = np.empty(len(kmers), np.uint64)
    number[place] = index - np.maximum.accumulate(first)
    return (mix64(kmers + number * np.uint64(0xD1342543DE82EF95)) >> np.uint64(32)).astype(np.uint32)


def sketch(text: str) -> np.ndarray:
    """The fingerprint of a whole text as 16-bit elements; equal texts have equal ones."""
    kmers = _kmers(text)
    if not len(kmers):
        return np.zeros(SKETCHES, np.uint16)
    marks = _numbered(kmers)
    best = np.empty((SKETCHES, 0), np.uint32)
    places = np.empty((SKETCHES, 0), np.int64)
    rows = np.arange(SKETCHES)
    for start in range(0, len(marks), BLOCK):
        hashed = marks[None, start : start + BLOCK] * _FACTORS[:, None]
        for _ in range(min(PICKED, hashed.shape[1])):
            at = hashed.argmin(1)
            best = np.column_stack((best, hashed[rows, at]))
            places = np.column_stack((places, at + start))
            hashed[rows, at] = 0xFFFFFFFF
        if best.shape[1] > PICKED:
            smallest = np.argsort(best, 1, kind="stable")[:, :PICKED]
            best, places = np.take_along_axis(best, smallest, 1), np.take_along_axis(places, smallest, 1)
    places.sort(1)
    element = np.zeros(SKETCHES, np.uint64)
    for column in places.T:
        element = mix64(element * np.uint64(3) + kmers[column])
    return (element >> np.uint64(48)).astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal elements, from 0 to 1."""
    return float(np.mean(one == other))


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    tail = len(text) // 4
    return text[: len(text) - tail] + following[:tail]


def _compare(doc_id, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> dict:
    changed = edited(text, following)
    other = sketch(changed) if changed != text else own
    return {
        "doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
        "fingerprint": own.astype(">u2").tobytes().hex(), "edited_fingerprint": other.astype(">u2").tobytes().hex(),
        "near_edited": likeness(own, other), "near_next": likeness(own, next_own),
    }


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited text and the next document's text in order of ``doc_id``.

    Texts are put in order by one range shuffle; a task compares neighbours as they
    pass.  The first and the last text of each task are kept aside and compared
    across tasks in a second, small step.  The last document is followed by the
    first, a single one by itself.  Null texts are empty, and empty texts are all
    alike.  Repeated ids are ordered by a hash of their text, null ids come first.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *[(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
                        ("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int64()), ("head", pa.string()), ("tail", pa.string())])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                own = sketch(text)
                if last is None:
                    found.append({"part": part, "head": text})
                else:
                    found.append(_compare(*last, text, own))
                last = doc_id, text, own
            yield pa.RecordBatch.from_pylist(found, schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "doc_id": last[0], "tail": last[1]}], schema)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_compare(r["doc_id"], r["tail"], sketch(r["tail"]), r["following"], sketch(r["following"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(found, pa.schema(list(schema)[:7]))

    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    # Spark samples the keys of a range shuffle on the driver, so whole texts are none.
    text_hash = F.xxhash64("text")
    inside = written(
        rows.repartitionByRange("doc_id", text_hash).sortWithinPartitions("doc_id", text_hash, "text")
        .mapInArrow(neighbours, f"{RESULT}, part long, head string, tail string"), "fingerprints")
    parts = Window.orderBy("part")
    edges = inside.where("part IS NOT NULL").groupBy("part").agg(F.max("head").alias("head"), F.max("tail").alias("tail"), F.max("doc_id").alias("doc_id"))
    every = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("head").over(parts), F.first("head").over(every))
    return inside.where("part IS NULL").drop("part", "head", "tail").unionByName(
        edges.select("doc_id", "tail", following.alias("following")).mapInArrow(across, RESULT))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of a folder's ``documents``, with their likeness to an edited and to an unrelated text."""
    return compare_with_next(load(spark, folder, "documents"))
