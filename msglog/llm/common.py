"""Helpers shared by the text operators: whole texts, word hashes and written stages."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglog.session import written

# A word is a run of anything but the space and the five ASCII line and tab controls.
WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text that the hashing code works on at once; bounds a task's memory.
BLOCK_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_U64 = np.uint64


def whole_text(column: str = "text") -> Column:
    """The full text of a row: null reads as empty, ill-formed UTF-8 is repaired."""
    return F.coalesce(F.make_valid_utf8(F.col(column)), F.lit(""))


def fitted(sample: DataFrame, fit: Callable[[pa.Table], object]) -> object:
    """What ``fit`` makes of a sample of bounded size, computed in one task; None for an empty sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(pa.Table.from_batches(rows)))])], ["model"])

    found = sample.repartition(1).mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``doc``, so that no name can clash with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _byte_codes() -> np.ndarray:
    """A random code per byte; separators get 0 and A-Z the codes of a-z."""
    codes = mix64(np.arange(1, 257, dtype=np.uint64) * _U64(_ODD))
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


BYTE_CODES = _byte_codes()


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word of one text, given as its UTF-8 bytes, A-Z lower-cased.

    Works through the text in blocks cut at separators, so a very long text
    needs no more memory than its longest word and its list of hashes.
    """
    out, at = [], 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        while end < len(text) and BYTE_CODES[text[end]]:
            step = np.flatnonzero(BYTE_CODES[text[end : end + BLOCK_BYTES]] == 0)
            end = end + int(step[0]) if len(step) else min(end + BLOCK_BYTES, len(text))
        out.append(part_hashes(*word_sums(text[at:end])))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def word_sums(block: np.ndarray, byte_codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The running sum of a block's byte hashes, and where each word starts and ends; bytes with code 0 are between words."""
    codes = byte_codes[block]
    inside = codes != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.zeros(1, np.uint64), starts, starts
    ends = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False]))) + 1
    # Each byte is hashed with its place in the word; a word's hash is a difference of the running sum.
    index = np.arange(len(block), dtype=np.int64)
    first = np.zeros(len(block), np.int64)
    first[starts] = starts
    place = (index - np.maximum.accumulate(first)).astype(np.uint64)
    total = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(mix64(codes + place * _U64(_ODD)) * inside, out=total[1:])
    return total, starts, ends


def part_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each part, where every part starts with a word and lies in it."""
    return mix64((total[ends] - total[starts]) ^ (ends - starts).astype(np.uint64)) if len(starts) else np.empty(0, np.uint64)


def parts_at(text: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """A text of any length cut at bytes that ``ends`` marks, so that few parts exceed ``BLOCK_BYTES``; the cuts are left out."""
    while len(text) > BLOCK_BYTES:
        found = np.flatnonzero(ends[text[:BLOCK_BYTES]])
        at = int(found[-1]) if len(found) else BLOCK_BYTES + int(np.argmax(np.append(ends[text[BLOCK_BYTES:]], True)))
        yield text[:at]
        text = text[at + 1 :]
    yield text


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each string of an Arrow column, without copying them."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]]


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup the batches of a partition sorted by ``keys`` so that rows of equal keys stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys]
        last = np.ones(len(batch), bool)
        for c in columns:
            last &= c == c[-1]
        first_of_last = len(batch) - int(last.sum())
        if first_of_last or (held and any(held[-1].column(held[-1].schema.get_field_index(k))[-1].as_py() != c[0] for k, c in zip(keys, columns))):
            ready = pa.Table.from_batches([*held, batch.slice(0, first_of_last)], batch.schema)
            if len(ready):
                yield ready
            held = []
        held.append(batch.slice(first_of_last))
    if held:
        yield pa.Table.from_batches(held)


def runs_of(lengths: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut rows of the given lengths into runs (start, end) of at most ``most`` in all; a longer row is a run of its own."""
    start, held = 0, 0
    for i, length in enumerate(lengths):
        if i > start and held + length > most:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield start, len(lengths)
