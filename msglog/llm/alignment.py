"""Aligning the tokens of a byte-level tokenizer with those of a piece tokenizer.

Both encode the same texts.  Byte offsets at which a token of either side ends cut
a text into groups, and the last tokens of a group form a link.  How often each pair
of ids is linked makes a translation table from one vocabulary to the other.

Most groups are one token against one token of the same bytes.  Which id has the same
bytes in the other vocabulary is worked out once, as an array, so these links are
counted in a vector of the vocabulary's length; only the pairs of other groups are
shuffled as pairs.  Two linked tokens end together, so one's bytes end with the
other's.  That limits the pairs that can occur to the vocabularies' total length in
bytes, however long the corpus is, and lets every task hold the finished table.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.llm.common import runs_of, utf8_rows, whole_row, whole_text, written
from msglog.llm.encoding import piece_bytes, read_tokenizer, tokenizer_file
from msglog.tables import load

PIECES = "piece_bpe_32k.model"

# Text that a task encodes at once, and links that it counts at once.
SLICE_BYTES = 1 << 20
SLICE_LINKS = 1 << 19

# The byte-level split rule; no group of characters that it splits off spans a cut.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile(r"(?<=[A-Za-z]) (?=[A-Za-z])")
# The split rule runs out of stack on longer runs of white space.
_LONG_SPACE = re.compile(r"\s{2000}")

ALIGNED = ("ids_a", "ids_b", "sizes_a", "sizes_b")

Encode = Callable[[list[str]], list[np.ndarray]]


def piece_file(folder: str | None = None) -> str:
    """The piece tokenizer below ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES)


def byte_ranks(tokenizer: str) -> list[bytes]:
    """The bytes of a byte-level tokenizer's ids; special tokens, whose strings are plain text here, have none."""
    model = read_tokenizer(tokenizer)
    added = {t["id"] for t in model["added_tokens"]}
    return [b"" if i in added else piece for i, piece in enumerate(piece_bytes(model))]


def byte_encoder(tokenizer: str, pieces: list[bytes]) -> Encode:
    """Encode texts, each with a space before it, by a byte-level tokenizer; special tokens' strings are plain text."""
    import tiktoken

    ranks = {piece: i for i, piece in enumerate(pieces) if piece}
    fast = tiktoken.Encoding("texts", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    slow: list = []

    def encode(text: str) -> np.ndarray:
        if not _LONG_SPACE.search(text):
            return fast.encode_to_numpy(text).astype(np.int32)
        if not slow:
            from tokenizers import Tokenizer

            slow.append(Tokenizer.from_file(tokenizer))
            slow[0].encode_special_tokens = True
            slow[0].no_truncation()
            slow[0].no_padding()
        return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.int32)

    return lambda texts: [encode(" " + t) for t in texts]


def piece_encoder(model: str) -> tuple[Encode, list[bytes]]:
    """Encode texts by a piece tokenizer, which puts a space before each, and the bytes that every id stands for."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in name.lstrip("▁") for name in names):
        raise ValueError(f"{model} has pieces that run over several words")
    empty = [pieces.is_control(i) or pieces.is_unknown(i) for i in range(len(names))]
    stand_for = [
        b"" if none else bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
        for i, (name, none) in enumerate(zip(names, empty))
    ]
    return lambda texts: [np.array(ids, np.int32) for ids in pieces.encode(texts, num_threads=1)], stand_for


def same_bytes(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """For every id of the first vocabulary the id of the second that has the same bytes, else -1.

    A byte that is also a piece of its own is written as that piece, which has the higher id.
    """
    ids = {piece: i for i, piece in enumerate(second) if piece}
    return np.array([ids.get(piece, -1) for piece in first], np.int64)


def _stretches(text: str) -> Iterator[str]:
    """A long text cut at spaces between letters, where neither tokenizer joins what lies before and after."""
    at = 0
    while cut := _CUT.search(text, at + SLICE_BYTES):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values, pa.int32()))


def aligned_texts(texts: list[str], sides: list[tuple[Encode, pa.Array]]) -> list[pa.ListArray]:
    """The columns of ``ALIGNED`` for some texts; ``sides`` holds each tokenizer and the bytes of its ids.

    A text whose tokens on either side do not spell a space and the text has empty lists.
    """
    parts = [(i, part) for i, text in enumerate(texts) if text for part in _stretches(text)]
    owner, whole, found = np.array([i for i, _ in parts], np.int64), np.array([t != "" for t in texts]), []
    for encode, pieces in sides:
        runs = encode([part for _, part in parts])
        ids = np.concatenate([np.empty(0, np.int32), *runs])
        counts = np.bincount(owner, [len(r) for r in runs], len(texts)).astype(np.int64)
        spelt = pieces.take(pa.array(ids))
        offsets = np.frombuffer(spelt.buffers()[1], np.int64)[: len(ids) + 1]
        data, ends = memoryview(spelt.buffers()[2] or b""), np.concatenate(([0], np.cumsum(counts)))
        whole &= [bytes(data[offsets[a] : offsets[b]]) == (" " + t).encode() for t, a, b in zip(texts, ends, ends[1:])]
        found.append((ids, counts, np.diff(offsets)))
    kept = [(ids[at := np.repeat(whole, counts)], counts * whole, np.cumsum(lengths[at])) for ids, counts, lengths in found]
    (ids_a, counts_a, ends_a), (ids_b, counts_b, ends_b) = kept
    both = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.int8)
    both[ends_a] += 1
    both[ends_b] += 1
    last_a, last_b = np.flatnonzero(both[ends_a] == 2), np.flatnonzero(both[ends_b] == 2)
    groups = np.diff(np.searchsorted(last_a, np.concatenate(([0], np.cumsum(counts_a)))))
    return [_lists(ids_a, counts_a), _lists(ids_b, counts_b), _lists(np.diff(last_a, prepend=-1), groups), _lists(np.diff(last_b, prepend=-1), groups)]


def _sides(tokenizer: str, bytes_a: list[bytes], pieces: str) -> list[tuple[Encode, pa.Array]]:
    encode_b, bytes_b = piece_encoder(pieces)
    return [(byte_encoder(tokenizer, bytes_a), pa.array(bytes_a, pa.large_binary())), (encode_b, pa.array(bytes_b, pa.large_binary()))]


def align_documents(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Add the token ids of both tokenizers and how many tokens of each make up every group.

    ``ids_a`` holds the byte-level ids of a space and the text, ``ids_b`` the piece ids;
    ``sizes_a`` and ``sizes_b`` say how many of them each group takes, in order.  The
    lists are empty for a null or empty text and for one that a tokenizer does not keep
    byte for byte.  Repeated rows are aligned each; columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(byte_ranks(tokenizer))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(tokenizer, shared.value, pieces)
        for batch in batches:
            for start, end in runs_of([len(t) for t in utf8_rows(batch.column(1))], SLICE_BYTES):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *aligned_texts(part.column(1).to_pylist(), sides)], ["doc", *ALIGNED])

    rows = docs.select(whole_row(docs), whole_text().alias("text"))
    schema = T.StructType([rows.schema["doc"], *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ALIGNED]])
    return rows.mapInArrow(align, schema).select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in ALIGNED], *ALIGNED)


def _listed_groups(columns: list[pa.ListArray], labels: pa.Array, first: int, second: int) -> list[str]:
    """A digest of every text's groups written as ``a1,a2|b1;a3|b2``; empty for a text without tokens."""
    ids_a, ids_b, sizes_a, sizes_b = (c.values.to_numpy() for c in columns)
    at_a = np.arange(len(ids_a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)
    at_b = np.arange(len(ids_b)) + np.repeat(np.cumsum(sizes_a), sizes_b)
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[at_a], order[at_b] = ids_a, ids_b + 2 * first
    order[at_a[np.cumsum(sizes_a) - 1]] += first
    order[at_b[np.cumsum(sizes_b) - 1]] += second
    text = labels.take(pa.array(order))
    starts, data = np.frombuffer(text.buffers()[1], np.int64)[: len(order) + 1], memoryview(text.buffers()[2] or b"")
    ends = columns[0].offsets.to_numpy() + columns[1].offsets.to_numpy()
    return [hashlib.sha256(data[starts[x] : starts[y] - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]


def aligned_links(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Per document: its tokens and groups, a digest of the groups, and its links.

    ``links`` holds the two ids with which each group ends, as 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(byte_ranks(tokenizer))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(tokenizer, shared.value, pieces)
        first, second = (len(bytes_of) for _, bytes_of in sides)
        labels = pa.array([f"{i}{end}" for size, ends in ((first, ",|"), (second, ",;")) for end in ends for i in range(size)], pa.large_string())
        for batch in batches:
            for start, end in runs_of([len(t) for t in utf8_rows(batch.column(1))], SLICE_BYTES):
                part = batch.slice(start, end - start)
                lists = aligned_texts(part.column(1).to_pylist(), sides)
                ids_a, ids_b, sizes_a, sizes_b = (c.values.to_numpy() for c in lists)
                links = np.stack((ids_a[np.cumsum(sizes_a) - 1], ids_b[np.cumsum(sizes_b) - 1]), 1)
                groups = lists[2].offsets.to_numpy()
                packed = pa.array([links[x:y].tobytes() for x, y in zip(groups, groups[1:])], pa.binary())
                counts = [x.value_lengths().cast(pa.int64()) for x in lists[:3]]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(_listed_groups(lists, labels, first, second), pa.string()), packed], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]
    rows = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return rows.mapInArrow(align, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary")


def _unpacked(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with the ids of their links and the row of each link."""
    sizes = [len(x) // 8 for x in (v.as_buffer() for v in column)] if len(column) else []
    for start, end in runs_of(sizes, SLICE_LINKS):
        pairs = np.frombuffer(b"".join(v.as_buffer() for v in column[start:end]), np.int32).astype(np.int64)
        yield start, end, pairs[::2], pairs[1::2], np.repeat(np.arange(end - start), sizes[start:end])


def translation_table(linked: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """``(id_a, id_b, n_links)``: how many links of all ``linked`` documents hold each pair of ids."""
    straight = same_bytes(byte_ranks(tokenizer), piece_encoder(pieces)[1])

    def rows(a: np.ndarray, b: np.ndarray, n: np.ndarray, direct: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n), pa.array(np.full(len(a), direct))], ["id_a", "id_b", "n", "direct"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(straight), np.int64)
        for batch in batches:
            for _, _, a, b, _ in _unpacked(batch.column(0)):
                same = straight[a] == b
                vector += np.bincount(a[same], minlength=len(vector))
                codes, n = np.unique(a[~same] << 32 | b[~same], return_counts=True)
                yield rows(codes >> 32, codes & 0xFFFFFFFF, n, False)
        ids = np.flatnonzero(vector)
        yield rows(ids, straight[ids], vector[ids], True)

    counted = written(linked.select("links").mapInArrow(count, "id_a long, id_b long, n long, direct boolean"), "links")
    total = F.sum("n").alias("n_links")
    vectors = counted.where("direct").groupBy("id_a").agg(F.max("id_b").alias("id_b"), total)
    return vectors.unionByName(counted.where("NOT direct").groupBy("id_a", "id_b").agg(total))


def alignment_report(linked: DataFrame, table: DataFrame) -> DataFrame:
    """Per document of :func:`aligned_links`: its counts and digest, and how usual its links are by ``table``.

    ``n_best`` counts the links whose pair is the most frequent one of its piece id.
    """
    # The pairs that can occur are bounded by the vocabularies, not by the corpus.
    pairs = table.toArrow()
    a, b, n = (pairs[c].to_numpy() for c in ("id_a", "id_b", "n_links"))
    order, highest = np.argsort(a << 32 | b), np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, n)
    shared = linked.sparkSession.sparkContext.broadcast(((a << 32 | b)[order], n[order], highest))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, most = shared.value
        for batch in batches:
            for start, end, a, b, owner in _unpacked(batch.column(1)):
                n = counts[np.searchsorted(known, a << 32 | b)]
                best, total = np.zeros(end - start, np.int64), np.zeros(end - start, np.int64)
                np.add.at(best, owner, n == most[b])
                np.add.at(total, owner, n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(best), pa.array(total)], ["doc", "n_best", "count_sum"])

    kept = F.struct("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "groups_sha256").alias("doc")
    rows = linked.select(kept, "links")
    schema = T.StructType([rows.schema["doc"], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    counted = rows.mapInArrow(report, schema)
    return counted.select("doc.doc_id", "doc.n_a", "doc.n_b", "doc.n_groups", "doc.n_links", "n_best", "count_sum", "doc.groups_sha256")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the two public tokenizers' tokens line up in a folder's ``documents``."""
    tokenizer, pieces = tokenizer_file(), piece_file()
    linked = written(aligned_links(load(spark, folder, "documents"), tokenizer, pieces), "aligned")
    return alignment_report(linked, translation_table(linked, tokenizer, pieces))
