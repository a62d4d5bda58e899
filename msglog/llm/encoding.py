"""Byte-level BPE encoding and decoding by distinct words.

Spark splits every text into the words that the tokenizer's split rule gives,
and counts the distinct ones.  The most frequent words, up to ``TABLE_WORDS``,
form a table of word and token ids in which each is encoded once; its bounded
size lets every task hold it.  Documents then get their ids by joining their
words to that table by position.  The rest, which occur a few times each, is
encoded where it stands, once per batch.  Decoding joins ids to the fixed
id-to-piece table of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.llm.common import spans, whole_text, written
from msglog.tables import load

TABLE_WORDS = 1 << 17

# Words that a task encodes at once.
SLICE_WORDS = 1 << 18

# Texts that a task decodes at once.
SLICE_ROWS = 256

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer below ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def split_pattern(special: Iterable[str] = ()) -> str:
    """The tokenizer's split rule as a Java pattern; special tokens are words of their own.

    Letters, digits and other signs with one leading space each, contractions, and
    white space, whose last character goes to a word that follows.
    """
    space, other = r"\p{IsWhite_Space}", r"[^\p{IsWhite_Space}\p{L}\p{N}]"
    whole = "|".join(rf"\Q{t}\E" for t in sorted(special, key=len, reverse=True))
    first, signs, follows = "", f" ?{other}+", r"\P{IsWhite_Space}"
    if whole:
        first, signs, follows = f"|{whole}", f" ?(?:(?!{whole}){other})++", rf"(?!{whole})\P{{IsWhite_Space}}"
    return rf" ?\p{{L}}+{first}|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}+|{signs}|{space}+(?!{follows})|{space}+"


def piece_bytes(model: dict) -> list[bytes]:
    """The bytes of every token id, in order of the ids.

    Byte-level vocabularies write a byte as the character of its code if that is
    printable, and the others, in order, as the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    code = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    pieces = {i: bytes(code[c] for c in word) for word, i in model["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in model["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _encoder(pieces: list[bytes], special: dict[str, int]) -> Callable[[list[str]], list[list[int]]]:
    """Byte-pair encoding of words that are already split; a pair's rank is the id of what it merges into."""
    import tiktoken

    whole = set(special.values())
    ranks = {piece: i for i, piece in enumerate(pieces) if i not in whole and piece}
    merges = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    return lambda words: [[special[w]] if w in special else merges.encode_ordinary(w) for w in words]


def _special(model: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in model["added_tokens"]}


def _words(docs: DataFrame, model: dict, column: str):
    return F.regexp_extract_all(whole_text(column), F.lit(split_pattern(_special(model))), F.lit(0))


def word_table(docs: DataFrame, model: dict, column: str = "text", most: int = TABLE_WORDS) -> pa.Table:
    """The most frequent distinct words of all texts, ``most`` of them at most, each with its token ids.

    Words are taken by classes of frequency (eight to a doubling), the highest first, as long as a class fits.
    """
    level = F.floor(F.log2("count") * 8).alias("level")
    counts = written(docs.select(F.explode(_words(docs, model, column)).alias("word")).groupBy("word").count().select("word", level), "word-counts")
    least, total = None, 0
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    words = counts.where(F.col("level") >= F.lit(least)).select("word").toArrow()["word"].combine_chunks()
    return pa.table({"word": words, "ids": pa.array(_encoder(piece_bytes(model), _special(model))(words.to_pylist()), pa.list_(pa.int32()))})


def _join_ids(words: pa.Array, table: pa.Table, encode: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of a run of words, and how many each word has."""
    known, ids = table["word"].combine_chunks(), table["ids"].combine_chunks()
    at = pc.index_in(words, value_set=known)
    if at.null_count:
        rest = words.filter(at.is_null()).unique()
        ids = pa.concat_arrays([ids, pa.array(encode(rest.to_pylist()), ids.type)])
        at = pc.coalesce(at, pc.add(pc.index_in(words, value_set=rest), len(known)))
    at, starts = at.to_numpy(zero_copy_only=False).astype(np.int64), ids.offsets.to_numpy()
    counts = np.diff(starts)[at]
    return ids.values.to_numpy()[spans(starts[at], counts)], counts


def _encoded(words: pa.ListArray, table: pa.Table, encode: Callable) -> Iterator[tuple[int, pa.ListArray]]:
    """The ids of each text, given as its words, in runs of texts with the row that each run starts at."""
    offsets, start = words.offsets.to_numpy(), 0
    while start < len(words):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_WORDS, "right")) - 1)
        ids, counts = _join_ids(words.values[offsets[start] : offsets[end]], table, encode)
        ends = np.concatenate(([0], np.cumsum(counts)))[offsets[start : end + 1] - offsets[start]]
        yield start, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
        start = end


def _decoded(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The texts that lists of ids stand for; ``pieces`` ends with the empty piece of unknown ids."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    flat = np.where((flat >= 0) & (flat < len(pieces)), flat, len(pieces) - 1).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces.take(pa.array(flat))), pa.scalar(b"", pa.binary()))
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())


def read_tokenizer(tokenizer: str) -> dict:
    """The tokenizer's file; only byte-level vocabularies whose ids follow the order of merges are read."""
    with open(tokenizer, encoding="utf-8") as file:
        model = json.load(file)
    merged = [model["model"]["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["model"]["merges"]]
    if (model["pre_tokenizer"] or {}).get("type") != "ByteLevel" or None in merged or merged != sorted(merged):
        raise ValueError(f"{tokenizer} is not a byte-level vocabulary in the order of its merges")
    return model


def encode_documents(docs: DataFrame, tokenizer: str, column: str = "text", out: str = "ids", carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``out``: the token ids of each whole text, as the tokenizer itself gives them without added tokens.

    A null or empty text has no ids; a column already named ``out`` is replaced;
    rows that repeat are encoded each.  ``carry`` names the columns to keep beside
    the ids, all by default; leave out the text if it is not needed, as every kept
    column passes through the Python workers.
    """
    model = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((piece_bytes(model), _special(model), word_table(docs, model, column)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that ran other tasks before still holds their memory.
        pa.default_memory_pool().release_unused()
        bpe, table = _encoder(*shared.value[:2]), shared.value[2]
        for batch in batches:
            for start, ids in _encoded(batch.column(1), table, bpe):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(ids)), ids], ["doc", "ids"])

    keep = [F.col(f"`{c}`") for c in (docs.columns if carry is None else carry) if c != out]
    rows = docs.select(F.struct(*keep).alias("doc"), _words(docs, model, column).alias("words"))
    schema = T.StructType([rows.schema["doc"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema).select("doc.*", F.col("ids").alias(out))


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` of every document's whole text, one row each."""
    model = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((piece_bytes(model), _special(model), word_table(docs, model)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, table = _encoder(*shared.value[:2]), shared.value[2]
        for batch in batches:
            for _, ids in _encoded(batch.column(0), table, bpe):
                yield pa.RecordBatch.from_arrays([pc.list_value_length(ids).cast(pa.int64())], ["n_tokens"])

    return docs.select(_words(docs, model, "text").alias("words")).mapInArrow(count, "n_tokens long")


def decode_documents(encoded: DataFrame, tokenizer: str, column: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text that the token ids of ``column`` stand for, special tokens included.

    Null ids and ids outside the vocabulary stand for nothing; null or no ids give
    an empty text; bytes that are not UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(piece_bytes(read_tokenizer(tokenizer)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array([*shared.value, b""], pa.binary())
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), _decoded(part.column(1), pieces)], ["doc", "decoded"])

    keep = [F.col(f"`{c}`") for c in encoded.columns if c != out]
    rows = encoded.select(F.struct(*keep).alias("doc"), F.col(column).alias("ids"))
    schema = T.StructType([rows.schema["doc"], T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(decode, schema).select("doc.*", F.col("decoded").alias(out))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them.

    Encodes and decodes in one pass, so that ids and decoded texts stay in the task that made them.
    """
    model = read_tokenizer(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((piece_bytes(model), _special(model), word_table(docs, model)))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, table = _encoder(*shared.value[:2]), shared.value[2]
        pieces = pa.array([*shared.value[0], b""], pa.binary())
        numbers = pa.array([str(i) for i in range(len(pieces))])
        for batch in batches:
            for start, ids in _encoded(batch.column(1), table, bpe):
                numbered = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, numbers.take(ids.values)), ",")
                sha = [pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in texts]) for texts in (numbered, _decoded(ids, pieces))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(ids)), pc.list_value_length(ids).cast(pa.int64()), *sha], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(F.col("doc_id").cast("long"), _words(docs, model, "text").alias("words"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and decoded texts of a folder's ``documents``."""
    return round_trip(load(spark, folder, "documents"), tokenizer_file())
