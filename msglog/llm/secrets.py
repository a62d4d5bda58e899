"""Finding secrets: fixed rules, and a character network for what the rules miss.

Three rules find assignments, cloud access keys and long hexadecimal strings.
Every other string that could be a credential is shown to a small convolutional
network, together with the characters around it.  The network learns, in numpy,
from the findings of the rules, also with other letters and in other surroundings,
against the ordinary strings of the same documents.

A few documents give it its first weights.  Then every task goes on learning from
all strings of its own documents, and the mean of the tasks' weights is kept.  A
fifth of the documents is held back from that.  On all their strings the scores are
calibrated, and the threshold is the highest that still finds the asked share of
secrets.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.llm.common import BLOCK_BYTES, fitted, runs_of, whole_row, whole_text
from msglog.tables import load

# The kinds of findings in the order in which they are listed; rules first.
ASSIGN, ACCESS, HEX, LEARNED = KINDS = ("assign", "access", "hex", "learned")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_KEYWORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# What the network looks at: 16 or more characters of keys and encodings, with a digit and a letter.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
# Ordinary strings are runs of at least so many characters other than white space.
ORDINARY = 10
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"))

BEFORE, INSIDE, AFTER = 12, 32, 4
FILTERS, WIDTH = 16, 4

# Documents that give the first weights, and the training steps on them.
FIRST_DOCS = 3000
ROUNDS = 240
# Strings made up for each document: secrets in its surroundings, and harmless ones of its words.
MADE_UP, HARMLESS = 1, 2
RECALL = 0.98

# All other documents are learned from in steps of so many strings.  Those whose score is this close to right change nothing.
STEP_STRINGS = 1024
SETTLED = 0.02
RATE = 0.002
# Scores are counted in steps of one 64th up to this size.
SCORE_STEPS, HIGHEST = 64, 50
# Weights are added up as whole numbers of this fraction, so that their order doesn't matter.
FRACTION = 1 << 24

_ALPHABETS = tuple(np.array(list(x)) for x in (
    "0123456789abcdef", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "0123456789+/ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))

Span = tuple[int, int, str]


@dataclass
class Detector:
    """The network's weights, the line that calibrates its score, and the least probability of a finding."""

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    slope: float
    shift: float
    threshold: float


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find, as (start, end, kind) in order."""
    low = text.lower()
    spans = [(*m.span(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12] if any(k in low for k in _KEYWORDS) else []
    spans += [(*m.span(), ACCESS) for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), HEX) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a part of the text from start to end touches one of the spans, which are in order of their start."""
    starts, reach = [a for a, _, _ in spans], list(accumulate((b for _, b, _ in spans), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def windows(before: str, candidate: str, after: str) -> np.ndarray:
    """A candidate's characters in pieces, each between the surroundings; codes from 128 on are surroundings."""
    sides = [np.frombuffer(x.encode("ascii", "replace"), np.uint8).astype(np.int64) + 128 for x in (before[-BEFORE:].rjust(BEFORE), after[:AFTER].ljust(AFTER))]
    inside = np.frombuffer(candidate.encode("ascii", "replace"), np.uint8).astype(np.int64)
    pieces = [inside[max(0, min(i, len(inside) - INSIDE)) :][:INSIDE] for i in range(0, len(inside), INSIDE)]
    return np.stack([np.concatenate((sides[0], np.pad(p, (0, INSIDE - len(p))), sides[1])) for p in pieces])


def _forward(table: np.ndarray, bias: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filters' responses at every place, and their largest and mean response."""
    steps = codes.shape[1] - WIDTH + 1
    response = np.maximum(0, sum(table[k][codes[:, k : k + steps]] for k in range(WIDTH)) + bias)
    return response, np.hstack((response.max(1), response.mean(1)))


class Training:
    """Gradient steps from given weights, each as large as the steps before it suggest (Adam)."""

    def __init__(self, params: list[np.ndarray], rate: float):
        self.params, self.rate, self.steps = [np.array(p, np.float32) for p in params], rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.params]

    def step(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> None:
        table, bias, out = self.params
        response, pooled = _forward(table, bias, codes)
        error = ((_chance(pooled @ out[:-1] + out[-1]) - labels) * weight).astype(np.float32)
        steps = response.shape[1]
        to_pooled = error[:, None] * out[:-1]
        back = np.repeat(to_pooled[:, None, FILTERS:] / steps, steps, 1)
        peak = response.argmax(1)
        back[np.arange(len(codes))[:, None], peak, np.arange(FILTERS)] += to_pooled[:, :FILTERS]
        back *= response > 0
        to_table = np.zeros_like(table)
        for k in range(WIDTH):
            np.add.at(to_table[k], codes[:, k : k + steps], back)
        gradients = [to_table, back.sum((0, 1)), np.append(error @ pooled, error.sum())]
        self.steps += 1
        for p, g, (first, second) in zip(self.params, gradients, self.moments):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            p -= self.rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _raw_scores(table: np.ndarray, bias: np.ndarray, out: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.concatenate([_forward(table, bias, codes[i : i + 256])[1] @ out[:-1] + out[-1] for i in range(0, len(codes), 256)])


def harmless(words: list[str], rng: np.random.Generator) -> str:
    """A string that looks technical but opens nothing: a path, address, UUID, name, number or time, made of ordinary words."""
    some = [words[i] for i in rng.integers(len(words), size=rng.integers(2, 7))]
    digits = "".join(map(str, rng.integers(0, 10, 24)))
    places = rng.integers(len(some) + 1, size=2)
    numbered = [*some[: places[0]], digits[: rng.integers(1, 5)], *some[places[0] :]]
    kind = rng.integers(8)
    if kind < 2:
        return "/" * kind + "/".join([*some[:-1], some[-1] + digits[:2], *numbered[: places[1]]])
    if kind == 2:
        return "/" + "/".join((digits[:4], digits[4:6], "-".join(numbered)))
    if kind == 3:
        return "-".join("".join(f"{x:x}" for x in rng.integers(0, 16, n)) for n in (8, 4, 4, 4, 12))
    if kind == 4:
        return ("_", "-")[rng.integers(2)].join(numbered)
    if kind == 5:
        return "".join(w.capitalize() for w in some) + digits[:3]
    cuts = np.sort(rng.integers(1, 14, 3))
    groups = "-".join(filter(None, (digits[: cuts[0]], digits[cuts[0] : cuts[1]], digits[cuts[1] : cuts[2]], digits[cuts[2] : 16])))
    if kind == 6:
        return some[0][:5].upper() + "-" + groups
    return f"20{digits[:2]}-{digits[2:4]}-{digits[4:6]}T{digits[6:12]}Z-{some[0]}"


def labelled_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Training examples: secrets that the rules find and variants of them, against all other strings of the texts and harmless ones."""
    # A byte per character; the gaps between texts are as wide as the surroundings.
    gap = " " * BEFORE
    joined = gap + gap.join(texts) + " " * INSIDE
    block = np.frombuffer(joined.encode("ascii", "replace"), np.uint8)
    rng = np.random.default_rng(zlib.crc32(block))
    secrets, taken, at = [], np.zeros(len(block) + 1, np.int32), BEFORE
    for text in texts:
        for start, end, kind in rule_spans(text):
            taken[at + start + 1 : at + end + 1] = 1
            if kind != HEX:
                secrets.append((text[max(0, start - BEFORE) : start], text[start:end].split("=")[-1].strip(" \"':"), text[end : end + AFTER]))
        at += len(text) + BEFORE
    edges = np.flatnonzero(np.diff(_SPACE[block]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    taken = np.cumsum(taken)
    free = (ends - starts >= ORDINARY) & (taken[ends] == taken[starts])
    starts, ends = starts[free], ends[free]
    inside = starts[:, None] + np.arange(INSIDE)
    ordinary = np.hstack((block[starts[:, None] - np.arange(BEFORE, 0, -1)] + np.uint8(128), block[np.minimum(inside, len(block) - 1)] * (inside < ends[:, None]), block[ends[:, None] + np.arange(AFTER)] + np.uint8(128)))

    def some(n: int) -> list[tuple[str, str, str]]:
        return [(joined[x - BEFORE : x], joined[x:y], joined[y : y + AFTER]) for x, y in ((starts[i], ends[i]) for i in rng.integers(len(starts), size=n))] if len(starts) else [("", "word" * 4, "")] * n

    around = some(HARMLESS * len(texts))
    words = [w[: rng.integers(2, 10)] for _, x, _ in around for w in re.findall("[a-z]{2,}", x)] or ["word"]
    made_up = [(before, harmless(words, rng), after) for before, _, after in around]
    sides = [secrets, around] if secrets else [around]
    for _ in range(MADE_UP * len(texts)):
        group = sides[rng.integers(len(sides))]
        before, _, after = group[rng.integers(len(group))]
        secrets.append((before, "".join(rng.choice(_ALPHABETS[rng.integers(len(_ALPHABETS))], rng.integers(16, 48))), after))
    codes = [windows(*x)[:1].astype(np.uint8) for x in made_up + secrets]
    return np.concatenate((ordinary, *codes)), np.repeat([0, 1], [len(ordinary) + len(made_up), len(secrets)])


def _balanced(labels: np.ndarray) -> np.ndarray:
    """Weights by which secrets and other strings count the same in all."""
    return np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))


def first_weights(texts: list[str]) -> list[np.ndarray]:
    """Weights to start from, learned from a few texts."""
    codes, labels = labelled_windows(texts)
    rng = np.random.default_rng(3)
    training = Training([rng.normal(0, 0.3, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS + 1)], 0.02)
    # Half of the other strings are made-up harmless ones, which are the hardest to tell from secrets.
    secrets, made_up = int(labels.sum()), HARMLESS * len(texts)
    groups = [(0, len(labels) - secrets, 32), (len(labels) - secrets - made_up, len(labels) - secrets, 32), (len(labels) - secrets, len(labels), 64)]
    for _ in range(ROUNDS):
        rows = np.concatenate([rng.integers(start, end, n) for start, end, n in groups])
        training.step(codes[rows], labels[rows], np.full(len(rows), 1 / len(rows)))
    return training.params


def _example_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for start, end in runs_of([len(t) for t in texts], BLOCK_BYTES):
            yield labelled_windows(texts[start:end])


def improved(texts: DataFrame, params: list[np.ndarray]) -> list[np.ndarray]:
    """Go on learning from every string of all texts: each task from its own, and then the mean by their number."""
    shared = texts.sparkSession.sparkContext.broadcast(params)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, seen, rng = Training(shared.value, RATE), 0, np.random.default_rng(5)
        for codes, labels in _example_runs(batches):
            order = rng.permutation(len(labels))
            for rows in np.array_split(order, -(-len(order) // STEP_STRINGS)):
                weight = _balanced(labels[rows])
                open_ = np.abs(_chance(_raw_scores(*training.params, codes[rows])) - labels[rows]) > SETTLED
                if open_.any():
                    training.step(codes[rows[open_]], labels[rows[open_]], weight[open_])
            seen += len(labels)
        if seen:
            total = np.concatenate([p.ravel() for p in training.params]).astype(np.float64) * FRACTION
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.rint(total).astype(np.int64)), pa.array(np.full(len(total), seen))], ["at", "weight", "n"])

    sums = texts.mapInArrow(learn, "at long, weight long, n long").groupBy("at").agg(F.sum(F.col("weight").cast("decimal(20)") * F.col("n")).alias("total"), F.sum("n").alias("n"))
    found = sums.select("at", (F.col("total").cast("double") / F.col("n") / FRACTION).alias("weight")).toArrow().sort_by("at")["weight"].to_numpy()
    if not len(found):
        return params
    cuts = np.cumsum([p.size for p in params])[:-1]
    return [x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(found, cuts), params)]


def calibrated(texts: DataFrame, params: list[np.ndarray], recall: float) -> Detector | None:
    """Turn scores into probabilities and set the threshold by every string of these texts; None without texts."""
    shared = texts.sparkSession.sparkContext.broadcast(params)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, labels in _example_runs(batches):
            score = np.floor(np.clip(_raw_scores(*shared.value, codes), -HIGHEST, HIGHEST) * SCORE_STEPS).astype(np.int64)
            keys, n = np.unique(np.stack((score, labels)), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(keys[1]), pa.array(n)], ["score", "label", "n"])

    counts = texts.mapInArrow(count, "score long, label long, n long").groupBy("score", "label").agg(F.sum("n").alias("n")).toArrow().sort_by([("score", "ascending"), ("label", "ascending")])
    if not len(counts):
        return None
    raw, label, n = counts["score"].to_numpy() / SCORE_STEPS, counts["label"].to_numpy(), counts["n"].to_numpy()
    weight = n * np.where(label == 1, 0.5 / max(n[label == 1].sum(), 1), 0.5 / max(n[label == 0].sum(), 1))
    slope, shift = 1.0, 0.0
    for _ in range(200):
        error = (_chance(slope * raw + shift) - label) * weight
        slope, shift = slope - 0.5 * (error @ np.clip(raw, -5, 5)), shift - 0.5 * error.sum()
    missed = np.cumsum(n[label == 1])
    least = raw[label == 1][np.searchsorted(missed, (1 - recall) * missed[-1], "right")]
    return Detector(*params, slope, shift, float(_chance(slope * least + shift)))


def learned_detector(docs: DataFrame, recall: float = RECALL) -> Detector | None:
    """A detector that learned from all documents; None if there are none.

    Equal texts are all learned from or all held back.
    """
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(FIRST_DOCS).distinct()
    first = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(drawn), "doc_id")
    params = fitted(first, lambda table: first_weights(table.sort_by([("doc_id", "ascending"), ("text", "ascending")])["text"].to_pylist()))
    if params is None:
        return None
    texts = docs.select(whole_text().alias("text"))
    held_back = F.pmod(F.xxhash64("text"), F.lit(5)) == 4
    params = improved(texts.where(~held_back), params)
    return calibrated(texts.where(held_back), params, recall) or calibrated(texts, params, recall)


def all_spans(texts: list[str], detector: Detector | None) -> list[tuple[list[Span], list[Span]]]:
    """Per text what the rules find, and that together with what the network adds."""
    base, codes, owner = [rule_spans(t) for t in texts], [], []
    for i, text in enumerate(texts if detector else []):
        overlaps = _overlap_test(base[i])
        for m in _CANDIDATE.finditer(text):
            if not overlaps(*m.span()):
                pieces = windows(text[max(0, m.start() - BEFORE) : m.start()], m[0], text[m.end() : m.end() + AFTER])
                codes.append(pieces)
                owner += [(i, m.start(), m.end())] * len(pieces)
    more: dict[int, set[Span]] = {}
    if codes:
        raw = _raw_scores(detector.table, detector.bias, detector.out, np.concatenate(codes))
        likely = _chance(detector.slope * raw + detector.shift)
        for (i, start, end), p in zip(owner, likely):
            if p >= detector.threshold:
                more.setdefault(i, set()).add((start, end, LEARNED))
    return [(b, sorted([*b, *more.get(i, ())], key=lambda s: (s[0], KINDS.index(s[2])))) for i, b in enumerate(base)]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _mapped(docs: DataFrame, detector: Detector | None, fields: list[T.StructField], columns) -> DataFrame:
    """All columns but the text as ``doc``, and what ``columns(texts, spans)`` makes of each run of texts and their findings.

    ``none`` marks null texts, which have no findings.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                texts = pc.fill_null(part.column(1), "").to_pylist()
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(texts, all_spans(texts, detector)), pc.is_null(part.column(1))], ["doc", *[f.name for f in fields], "none"])

    rows = docs.select(whole_row(docs.drop("text")), F.make_valid_utf8("text").alias("text"))
    return rows.mapInArrow(scan, T.StructType([rows.schema["doc"], *fields, T.StructField("none", T.BooleanType())]))


def find_secrets(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """Per document the findings of each rule, a digest of them, and all findings as kind:start:end.

    Places are code points, the end exclusive.  Null and empty texts have none;
    without a detector only the rules apply; repeated rows are reported each.
    """
    fields = [T.StructField(c, T.LongType()) for c in ("n_assign", "n_access", "n_hex")] + [T.StructField(c, T.StringType()) for c in ("base_sha256", "spans")]

    def report(texts: list[str], found: list[tuple[list[Span], list[Span]]]) -> list[pa.Array]:
        counts = [pa.array([sum(s[2] == kind for s in base) for base, _ in found], pa.int64()) for kind in (ASSIGN, ACCESS, HEX)]
        return [*counts, pa.array([hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in found]), pa.array([listed(every) for _, every in found], pa.string())]

    return _mapped(docs.select("doc_id", "text"), detector, fields, report).select("doc.doc_id", *[f.name for f in fields])


def redact_secrets(docs: DataFrame, detector: Detector | None, mark: str = "<secret>") -> DataFrame:
    """The documents in their own columns, with ``mark`` in place of every finding.  Null texts stay null."""
    def redact(texts: list[str], found: list[tuple[list[Span], list[Span]]]) -> list[pa.Array]:
        clean = []
        for text, (_, spans) in zip(texts, found):
            parts, at = [], 0
            for start, end, _ in spans:
                if end > at:
                    parts += [text[at:start], mark] if start >= at else []
                    at = end
            clean.append("".join(parts) + text[at:])
        return [pa.array(clean, pa.string())]

    rows = _mapped(docs, detector, [T.StructField("clean", T.StringType())], redact)
    text = F.when(~F.col("none"), F.col("clean")).alias("text")
    return rows.select(*[text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in a folder's ``documents``."""
    docs = load(spark, folder, "documents")
    return find_secrets(docs, learned_detector(docs))
