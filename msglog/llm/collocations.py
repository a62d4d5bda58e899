"""Phrases whose words occur together more often than chance would have it.

Counting every phrase of a large corpus would shuffle almost as many rows as it has
words, most of them for phrases that occur once.  Three passes avoid that:

1. Every task counts the hashes of its words and word pairs.  The counts are merged
   into one Misra-Gries summary per hash bucket.  A summary holds more counters than
   the bucket's occurrences divided by the least frequency asked for, so it drops no
   phrase that is frequent enough.
2. The same for longer phrases, but only for those whose word pairs all survived.
3. The survivors are counted exactly, by their text.  A task adds up its counts before it
   hands them on, so their number follows the different phrases, not the occurrences.

The survivors reach the tasks as a bit map of fixed size.  Phrases that share a bit with
one only cost time: the exact counts sort them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.llm.common import BLOCK_BYTES, BYTE_CODES, mix64, part_hashes, parts_at, runs_of, utf8_rows, whole_text, word_sums, written
from msglog.tables import load

LEAST = 100
LONGEST = 5
TOP = 2000
# A phrase goes if a longer one that holds it occurs at least this often, in per cent.
COVERED = 100

UNKNOWN = "und"

# Phrase occurrences that one summary takes in, and hashes that a task counts at once.
BUCKET_MASS = 1 << 24
SLICE_HASHES = 1 << 22
# Counted phrases that a task holds before it hands them on.
HELD_PHRASES = 1 << 20

# The survivors' bit map takes two to this power bits.
MAP_BITS = 27

_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_CODES = np.where(_ENDS | np.isin(np.arange(256), list(b" \t")), np.uint64(0), BYTE_CODES)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Texts joined to blocks of bytes: the languages of a batch, each block, and (start, language) of its texts."""
    coded = batch.column(0).dictionary_encode()
    parts = [(lang, part) for lang, text in zip(coded.indices.to_pylist(), utf8_rows(batch.column(1))) for part in parts_at(text, _ENDS)]
    for start, end in runs_of([len(part) + 1 for _, part in parts], BLOCK_BYTES):
        run = parts[start:end]
        starts = np.cumsum([0, *[len(part) + 1 for _, part in run[:-1]]])
        yield coded.dictionary.to_pylist(), np.frombuffer(b"\n".join(part for _, part in run), np.uint8), np.stack((starts, [lang for lang, _ in run]))


class Words:
    """The words of a block: hash, language, first and last byte, and whether the next one continues the phrase."""

    def __init__(self, langs: list[str], block: np.ndarray, texts: np.ndarray):
        total, self.starts, self.ends = word_sums(block, _CODES)
        hashes = part_hashes(total, self.starts, self.ends)
        self.langs = texts[1][np.searchsorted(texts[0], self.starts, "right") - 1]
        seeds = np.array([int.from_bytes(hashlib.sha256(lang.encode()).digest()[:8], "little") for lang in langs], np.uint64)
        self.hashes = mix64(hashes ^ seeds[self.langs]) if len(hashes) else hashes
        breaks = np.cumsum(_ENDS[block], dtype=np.int32)[self.starts]
        self.joined = breaks[1:] == breaks[:-1]

    def phrases(self, longest: int, known: int, survivors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(width, first words, hashes) of the phrases up to ``longest`` words whose parts up to ``known`` words survived."""
        hashes, kept = self.hashes, np.ones(len(self.hashes), bool)
        for width in range(1, longest + 1):
            if width > 1:
                hashes = mix64(hashes[:-1] * _ODD + self.hashes[width - 1 :])
                kept = kept[:-1] & kept[1:] & (self.joined if width == 2 else True)
            if width <= known:
                kept = kept & survives(hashes, survivors)
            first = np.flatnonzero(kept)
            yield width, first, hashes[first]


def survives(hashes: np.ndarray, survivors: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; hashes that share a bit can't be told apart."""
    bit = hashes >> np.uint64(64 - MAP_BITS)
    return (survivors[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def merged(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge Misra-Gries counters into at most ``capacity``, and by how much each was lowered for it."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    keys, counts, lowered = keys[first], np.add.reduceat(counts, first) if len(first) else counts, 0
    if len(keys) > capacity:
        lowered = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
        keys, counts = keys[counts > lowered], counts[counts > lowered] - lowered
    return keys, counts, lowered


def _tables(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN)).alias("lang"), whole_text().alias("text"))


def _hash_counts(docs: DataFrame, widths: range, survivors: np.ndarray) -> DataFrame:
    """``(phrase, n)``: hashes of the phrases of these widths, counted within each slice of a task."""
    shared = docs.sparkSession.sparkContext.broadcast(survivors)

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in _blocks(batch):
                for width, _, hashes in Words(*block).phrases(widths[-1], widths[0] - 1, shared.value):
                    if width in widths:
                        held.append(hashes)
                        size += len(hashes)
                if size >= SLICE_HASHES:
                    yield tally(held)
                    held, size = [], 0
        if held:
            yield tally(held)

    return _tables(docs).mapInArrow(count, "phrase long, n long")


def summarised(counts: DataFrame, least: int) -> DataFrame:
    """``(phrase)``: every hash that occurs ``least`` times or more, and few others, by Misra-Gries summaries."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = total // BUCKET_MASS + 1
    rows = counts.withColumn("bucket", F.pmod(F.col("phrase"), F.lit(buckets)))
    # One number for many millions of phrases.
    masses = dict(rows.groupBy("bucket").agg(F.sum("n")).collect())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            keys, n, bucket = (c.to_numpy() for c in batch.columns)
            for b in np.unique(bucket):
                mine = held.setdefault(int(b), [[], [], 0, 0])
                at, capacity = bucket == b, masses[int(b)] // least + 1
                mine[0].append(keys[at])
                mine[1].append(n[at])
                mine[3] += int(at.sum())
                if mine[3] > 4 * capacity + (1 << 16):
                    _lower(mine, capacity)
        for b, mine in held.items():
            _lower(mine, masses[b] // least + 1)
            yield pa.RecordBatch.from_arrays([pa.array(mine[0][0][mine[1][0] + mine[2] >= least])], ["phrase"])

    return rows.repartition(buckets, "bucket").mapInArrow(merge, "phrase long")


def _lower(held: list, capacity: int) -> None:
    keys, counts, lowered = merged(np.concatenate(held[0]), np.concatenate(held[1]), capacity)
    held[:] = [[keys], [counts], held[2] + lowered, len(keys)]


def bit_map(phrases: DataFrame) -> np.ndarray:
    """A bit for every hash; its size is fixed, however many there are."""
    bit = F.shiftrightunsigned("phrase", 64 - MAP_BITS)
    words = phrases.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    found, bits = words.toArrow(), np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def added_up(counts: list[pa.Table]) -> pa.Table:
    """Tables of ``(lang, phrase, n)`` as one, with a single row per phrase of a language."""
    return pa.concat_tables(counts).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).rename_columns(["lang", "phrase", "n"])


def part_counts(docs: DataFrame, longest: int, survivors: np.ndarray) -> DataFrame:
    """``(lang, phrase, n)``: each task's counts of the phrases up to ``longest`` words that survived."""
    shared = docs.sparkSession.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for langs, block, texts in (part for batch in batches for part in _blocks(batch)):
            words, text = Words(langs, block, texts), block.tobytes().lower()
            totals = np.bincount(words.langs, minlength=len(langs))
            found = [(np.arange(len(langs)), [b""] * len(langs), totals)]
            for width, first, hashes in words.phrases(longest, longest, shared.value):
                _, at, n = np.unique(hashes, return_index=True, return_counts=True)
                at = first[at]
                spelt = [text[x:y] for x, y in zip(words.starts[at].tolist(), words.ends[at + width - 1].tolist())]
                found.append((words.langs[at], [b" ".join(s.split()) for s in spelt] if width > 1 else spelt, n))
            lang, phrase, n = (np.concatenate([f[0] for f in found]), [p for f in found for p in f[1]], np.concatenate([f[2] for f in found]))
            held.append(pa.table({"lang": pa.array(langs, pa.string()).take(pa.array(lang)), "phrase": pa.array(phrase, pa.binary()).cast(pa.string()), "n": n.astype(np.int64)}))
            if sum(map(len, held)) > 2 * HELD_PHRASES:
                held = [added_up(held)]
                if len(held[0]) > HELD_PHRASES:
                    yield from held.pop().to_batches()
        if held:
            yield from added_up(held).to_batches()

    return _tables(docs).mapInArrow(count, "lang string, phrase string, n long")


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``(lang, phrase, a)``: how often each phrase of up to ``longest`` words occurs that does so ``least`` times.

    The empty phrase has the number of all words of the language.
    """
    survivors = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    for widths in (range(1, 3), range(3, longest + 1)):
        if widths:
            survivors = survivors | bit_map(summarised(written(_hash_counts(docs, widths, survivors), "phrase-hashes"), least))
    exact = part_counts(docs, longest, survivors).groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    return written(exact.where((F.col("a") >= least) | (F.col("phrase") == "")), "phrase-counts")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """Each language's ``top`` phrases of two words or more by how much more often they occur than their parts would by chance.

    Cut in two, a phrase that occurs ``a`` times among ``n`` words scores ``1000 a n / (l r)``, rounded
    down, where ``l`` and ``r`` are its parts' counts; its lowest cut counts.  A phrase goes if a longer one
    that holds it occurs at least ``covered`` per cent as often.  Ties go to the more frequent phrase, then to
    the first by its bytes.  A null language is ``und``; a null or empty text has no words; repeated rows
    count each; other columns are ignored.
    """
    counts = phrase_counts(docs, least, longest)
    # Written, so that Spark sees how small it is.
    totals = written(counts.where("phrase = ''").select("lang", F.col("a").alias("n")), "language-words")
    found = counts.where("phrase != ''")
    words = F.split("phrase", " ")
    phrases = found.withColumn("words", words).where(F.size("words") > 1)

    inner = F.expr("""flatten(transform(sequence(2, size(words)), w -> transform(
        sequence(1, size(words) - w + 1), i -> array_join(slice(words, i, w), ' '))))""")
    longer = phrases.select("lang", F.col("phrase").alias("whole"), F.col("a").alias("inside"), F.explode(inner).alias("phrase"))
    highest = longer.where("phrase != whole").groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    free = phrases.join(highest, ["lang", "phrase"], "left").where(F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * covered))

    cuts = free.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
    parts = (
        cuts.join(found.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(found.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    score = F.expr("(1000BD * cast(a AS decimal(17)) * cast(n AS decimal(17))) div (cast(l AS decimal(17)) * cast(r AS decimal(17)))")
    lowest = parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language in a folder's ``documents``."""
    return collocations(load(spark, folder, "documents"))
