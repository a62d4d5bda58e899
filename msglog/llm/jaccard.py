"""Exact Jaccard join of documents on word shingles, by index lists and set relations.

A document's set is its distinct shingles of ``width`` words.  Two sets that are
similar enough share a shingle in their prefixes: the first few shingles in one
order for all, common shingles last.  The join runs in three steps:

1. An index list per prefix shingle holds the sets that have it, ordered by size
   and then by the shingle's position.  A set looks through the entries after it
   and skips, as a block, all entries of one size once their positions leave too
   few shingles to share.  A short signature sorts out sets that differ too much.
2. What remains ties sets into groups of highly similar sets.  In a group, the
   overlaps of one set with all others are derived from those already computed
   for its most similar set: only the shingles in which the two differ are looked up.
   A group too large for one task is compared block by block; its sets then travel as
   their differences from a common centre, which are short.
3. Linked sets form components.

Documents with equal sets count as one set until the end, so copies are never
paired.  Sets are compared by 64-bit hashes of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.llm.common import mix64, spans, utf8_rows, whole_runs, whole_text, word_hashes, written
from msglog.llm.components import connected_components
from msglog.tables import load

WIDTH = 3
PERCENT = 90

# Shingles are counted in this many counters; only the very common ones stand out.
COUNTERS_LOG2 = 16
# Bits that mark which sets have a possible partner.
FILTER_LOG2 = 24
# Signatures have 256 bits and cover about this many shingles.
SIGNED = 256
# Texts whose index entries a task holds at once.
INDEXED_TEXTS = 512
# A task compares two blocks of at most so many sets and shingles.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 21
# About so many sets of a large group decide what its centre holds.
CENTRE_SETS = 32

_U64 = np.uint64


def shingle_set(text: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; fewer words than ``width`` are one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(width, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        hashes = mix64(hashes * _U64(3) + words[i : len(words) - size + 1 + i])
    return np.unique(hashes)


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit id per set, as a signed integer."""
    return int(mix64(np.array([np.sum(mix64(shingles + _U64(7)), dtype=np.uint64)])).view(np.int64)[0])


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's id and size, and per task how often each counter was hit."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(1 << COUNTERS_LOG2, np.int64)
        for batch in batches:
            ids, sizes, counters = [], [], [np.empty(0, np.int64)]
            for text in utf8_rows(batch.column(1)):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                counters.append((shingles >> _U64(64 - COUNTERS_LOG2)).astype(np.int64))
            hits += np.bincount(np.concatenate(counters), minlength=len(hits))
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), none, none], names)
        used = np.flatnonzero(hits)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(used), pa.array(hits[used])], names)

    names = ["doc_id", "set_id", "n", "counter", "hits"]
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return written(rows.mapInArrow(describe, "doc_id long, set_id long, n long, counter long, hits long"), "shingle-sets")


def _common_classes(sets: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, on a scale of powers of two."""
    table = sets.where("counter IS NOT NULL").groupBy("counter").agg(F.sum("hits").alias("hits")).toArrow()
    hits = np.zeros(1 << COUNTERS_LOG2)
    hits[table["counter"].to_numpy()] = table["hits"].to_numpy()
    return np.log2(1 + hits / max(hits.mean(), 1)).astype(np.uint64)


def _level(n: int) -> int:
    """Signatures of sets of this size cover one shingle in 2**level."""
    return max(0, int(np.ceil(np.log2(n / SIGNED))))


def _signature(shingles: np.ndarray, level: int) -> np.ndarray:
    """256 bits: each says whether an odd number of the covered shingles falls on it."""
    marks = mix64(shingles + _U64(11))
    marks = marks[(marks & _U64((1 << level) - 1)) == 0] >> _U64(56)
    return np.packbits(np.bincount(marks.astype(np.int64), minlength=256).astype(np.uint8) & 1).view(np.int64)


def _entries(docs: DataFrame, classes: np.ndarray, width: int, percent: int) -> DataFrame:
    """The index entries of every set: its prefix shingles with size, position and signature."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value, set()
        for texts in (b.column(0).slice(i, INDEXED_TEXTS) for b in batches for i in range(0, len(b), INDEXED_TEXTS)):
            parts: list[tuple] = []
            for text in utf8_rows(texts):
                shingles = shingle_set(text, width)
                n = len(shingles)
                if not n or (set_id := _set_id(shingles)) in seen:
                    continue
                seen.add(set_id)
                rank = (common[(shingles >> _U64(64 - COUNTERS_LOG2)).astype(np.int64)] << _U64(58)) | (shingles >> _U64(6))
                length = n - -(-percent * n // 100) + 1
                lead = np.argpartition(rank, length - 1)[:length]
                first = shingles[lead[np.argsort(rank[lead])]]
                for level in {_level(n), _level(100 * n / percent)}:
                    parts.append((mix64(first + _U64(level)).view(np.int64), set_id, n, _signature(shingles, level)))
            if not parts:
                continue
            lengths = [len(p[0]) for p in parts]
            each = [np.repeat(np.array(x, np.int64), lengths) for x in ([p[1] for p in parts], [p[2] for p in parts], *np.array([p[3] for p in parts]).T)]
            place = np.concatenate([np.arange(k) for k in lengths])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.concatenate([p[0] for p in parts]), each[0], each[1], place, *each[2:])], names)

    names = ["shingle", "set_id", "n", "place", "s0", "s1", "s2", "s3"]
    return docs.select(whole_text().alias("text")).mapInArrow(index, ", ".join(f"{c} long" for c in names))


def _most_marks(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many bits the signatures of two similar sets can differ in, by the sum of their sizes.

    Similar sets differ in at most a fixed share of their shingles.  If a signature
    covers only some, the covered part of these exceeds its mean by eight standard
    deviations in less than one of 10**12 cases.
    """
    differ = (100 - percent) * sizes / (100 + percent)
    level = np.maximum(0, np.ceil(np.log2(sizes / 2 / SIGNED)))
    mean = differ / 2.0**level
    return np.where(level == 0, differ, mean + 8 * np.sqrt(mean) + 4)


def _similar_pairs(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that tie together all sets of the given whole index lists which may be similar."""
    shingle, ids, n, place, *signs = [table[c].to_numpy() for c in table.column_names]
    new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (ids[1:] != ids[:-1]) | (n[1:] != n[:-1])))
    shingle, ids, n, place, *signs = [x[new] for x in (shingle, ids, n, place, *signs)]
    count = len(ids)
    marks = np.stack(signs, 1).view(np.uint64)
    # Where the block of entries with the same shingle and size ends.
    starts = np.flatnonzero(np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (n[1:] != n[:-1]))))
    block_end = np.repeat(np.append(starts[1:], count), np.diff(np.append(starts, count)))
    _, node = np.unique(ids, return_inverse=True)
    label = np.arange(node.max() + 1 if count else 0)
    at, to = np.arange(count - 1), np.arange(1, count)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at):
        near = (shingle[at] == shingle[to]) & (100 * n[at] >= percent * n[to])
        at, to = at[near], to[near]
        least = -(-percent * (n[at] + n[to]) // (100 + percent))
        fits = np.minimum(n[at] - place[at], n[to] - place[to]) >= least
        a, b = at[fits], to[fits]
        apart = label[node[a]] != label[node[b]]
        a, b = a[apart], b[apart]
        close = np.bitwise_count(marks[a] ^ marks[b]).sum(1, dtype=np.int64) <= _most_marks(n[a] + n[b], percent)
        a, b = a[close], b[close]
        if len(a):
            found.append((ids[a], ids[b]))
            label = _merged(label, node[a], node[b])
        to = np.where(fits, to + 1, block_end[to])
        inside = to < count
        at, to = at[inside], to[inside]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after tying each a to its b; every label is the smallest node of its group."""
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        label = label[label]
        if np.array_equal(label[a], label[b]) and np.array_equal(label, label[label]):
            return label


def _ties(entries: DataFrame, percent: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["shingle"]):
            a, b = _similar_pairs(table, percent)
            pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    lists = entries.repartition("shingle").sortWithinPartitions("shingle", "n", "place", "set_id")
    return lists.mapInArrow(scan, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles any two of the sets share.

    The counts of a set are those of the most similar set before it, less the
    sets on the lists of shingles that only that one has, plus the sets on the
    lists of shingles that only this one has.
    """
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    owner = np.repeat(np.arange(len(sets)), sizes)[order]
    count = np.bincount(token)
    start = np.cumsum(count) - count
    own = np.split(token, np.cumsum(sizes)[:-1])
    shared = np.zeros((len(sets), len(sets)), np.int32)

    def holders(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(owner[spans(start[tokens], count[tokens])], minlength=len(sets))

    for i, tokens in enumerate(own):
        like = int(np.argmax(shared[:i, i] / (sizes[:i] + sizes[i] - shared[:i, i]))) if i else 0
        if i and 2 * shared[like, i] > sizes[like]:
            gone = np.setdiff1d(own[like], tokens, assume_unique=True)
            more = np.setdiff1d(tokens, own[like], assume_unique=True)
            shared[i] = shared[like] - holders(gone) + holders(more)
        else:
            shared[i] = holders(tokens)
    return shared


def _linked(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links that connect the sets of two blocks, and for each set how many documents it links to there.

    Two sets share half of what their sizes exceed their differences from the centre by, and
    all that these differences have in common.
    """
    ids, block, n = (table[c].to_numpy() for c in ("set_id", "own", "n"))
    differences = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    like = n - np.array([len(d) for d in differences])
    shared = (like[:, None] + like[None, :]) // 2 + overlaps(differences)
    link = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
    np.fill_diagonal(link, False)
    if table["low"][0] != table["high"][0]:
        link &= block[:, None] != block[None, :]
    a, b = np.nonzero(np.triu(link))
    label, keep = np.arange(len(ids)), np.zeros(len(a), bool)
    for i in np.unique(a):
        mine = np.flatnonzero(a == i)
        _, first = np.unique(label[b[mine]], return_index=True)
        first = first[label[b[mine[first]]] != label[i]]
        keep[mine[first]] = True
        label[np.isin(label, label[b[mine[first]]])] = label[i]
    return ids[a[keep]], ids[b[keep]], link @ table["copies"].to_numpy()


def _centre(members: pa.Table) -> pa.Table:
    """The shingles that more than half of the given sets of a group have."""
    shingles, holders = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in members["shingles"].to_pylist()]), return_counts=True)
    return pa.table({"component": members["component"][:1], "centre": pa.array([shingles[2 * holders > len(members)].tobytes()], pa.binary())})


def _from_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put in place of each set the shingles that only it or only its group's centre has."""
    for batch in batches:
        rows = zip(batch.column("shingles"), batch.column("centre"))
        differences = [np.setxor1d(*(np.frombuffer(x.as_py() or b"", np.uint64) for x in row), assume_unique=True).tobytes() for row in rows]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(differences, pa.binary())], batch.schema.names[:-1])


def _blocks(size: Column) -> Column:
    """How many blocks the sets of a group need if ``size`` shingles stand for each."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(size) / BLOCK_SHINGLES)).cast("int")


def in_blocks(members: DataFrame) -> DataFrame:
    """Give each set of a group to the tasks ``(component, low, high)`` that compare its block ``own`` with another.

    ``members`` has the columns set_id, copies, component, n and shingles.  A set of a large group
    goes to as many tasks as there are blocks, so there it is replaced by its difference from the centre.
    """
    parts = F.ceil(F.greatest(F.count("*") / CENTRE_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("parts")
    sizes = written(members.groupBy("component").agg(_blocks(F.col("n")).alias("blocks"), parts), "group-sizes")
    large = members.join(sizes.where("blocks > 1"), "component")
    centres = written(
        large.where(F.pmod("set_id", "parts") == 0).select("component", "shingles").groupBy("component")
        .applyInArrow(_centre, "component long, centre binary"), "group-centres")
    columns = ["set_id", "copies", "component", "n", "shingles"]
    near = written(
        large.join(centres, "component", "left").select(*columns, "centre")
        .mapInArrow(_from_centre, members.select(*columns).schema), "set-differences")
    blocks = near.groupBy("component").agg(_blocks(F.length("shingles") / 8).alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = near.join(blocks, "component").withColumn("own", own).withColumn("other", other).select(
        *columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    small = members.join(sizes.where("blocks = 1"), "component")
    return small.select(*columns, *[F.lit(0).alias(c) for c in ("own", "low", "high")]).unionByName(spread)


def _links(docs: DataFrame, groups: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between sets (a, b), and rows (set_id, links) with the documents that a set links to."""
    spark = docs.sparkSession
    bits = (
        groups.select(F.col("node").bitwiseAND((1 << FILTER_LOG2) - 1).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")).toArrow()
    )
    words = np.zeros(1 << (FILTER_LOG2 - 6), np.int64)
    words[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(words)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shared.value, set()
        for batch in batches:
            ids, found = [], []
            for text in utf8_rows(batch.column(0)):
                shingles = shingle_set(text, width)
                set_id = _set_id(shingles) if len(shingles) else None
                if set_id is None or set_id in seen:
                    continue
                bit = set_id & ((1 << FILTER_LOG2) - 1)
                if int(wanted[bit >> 6]) >> (bit & 63) & 1:
                    seen.add(set_id)
                    ids.append(set_id)
                    found.append(shingles.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["set_id", "shingles"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, ["component", "low", "high"]):
            keys = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(table)]
            for start, end in zip(cuts, cuts[1:]):
                part = table.slice(start, end - start)
                a, b, links = _linked(part, percent)
                none, ids = pa.nulls(len(part), pa.int64()), part["set_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids, none, pa.array(links, pa.int64())], ["a", "b", "links"])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "links"])

    nodes = groups.withColumnRenamed("node", "set_id").join(described, "set_id")
    sets = docs.select(whole_text().alias("text")).mapInArrow(pick, "set_id long, shingles binary").dropDuplicates(["set_id"])
    members = written(nodes.join(sets, "set_id").select("set_id", "copies", "component", F.col("n").cast("long").alias("n"), "shingles"), "group-sets")
    return written(
        in_blocks(members).repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "set_id")
        .mapInArrow(solve, "a long, b long, links long"), "set-links")


def similar_documents(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """Per document: its set's size, its component and the number of documents it links to.

    Two documents link when 100 * |both| >= percent * |either|.  A component is named
    by its smallest ``doc_id``.  Texts that are null or have no word have an empty set,
    link with nothing and stand alone.  Repeated rows link like any equal texts; an
    empty table gives no rows; other columns play no part.
    """
    sets = _sets(docs, width)
    documents = sets.where("counter IS NULL")
    described = written(
        documents.where("set_id IS NOT NULL").groupBy("set_id")
        .agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc")), "distinct-sets")
    ties = written(_ties(_entries(docs, _common_classes(sets), width, percent), percent).distinct(), "set-ties")
    found = _links(docs, connected_components(ties, "a", "b"), described, width, percent)
    linked = connected_components(found.where("b IS NOT NULL"), "a", "b").withColumnRenamed("node", "set_id")
    names = described.join(linked, "set_id").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    links = found.where("b IS NULL").groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("links"))
    by_set = (
        described.join(linked.join(names, "component"), "set_id", "left").join(links, "set_id", "left")
        .select("set_id", F.coalesce("component_id", "first_doc").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return documents.select("doc_id", F.col("n").alias("n_shingles"), "set_id").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near copies among a folder's ``documents``, at 90 % of shared three-word shingles."""
    return similar_documents(load(spark, folder, "documents"))
