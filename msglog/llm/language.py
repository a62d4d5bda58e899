"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read in stretches of ``STEPS`` bytes.  One recurrent layer runs over a
stretch from the left and one from the right, and at every byte their two states
give a probability for each language.  The mean over all bytes of the whole text is
the document's prediction.  The network is trained in numpy by backpropagation
through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from msglog.llm.common import fitted, spans, utf8_rows, whole_row, whole_text
from msglog.tables import load

UNKNOWN = "und"
STEPS = 64
STATES = 8

# Training sees at most so many texts per language, and of each a piece of so many characters.
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 240
ROUNDS = 260
BATCH = 192

# Stretches that run through the network at once.
STRETCHES = 2048

Weights = dict[str, np.ndarray]


def _gates(before: np.ndarray, table: np.ndarray, inner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a layer: the new state, and what its gradient needs."""
    size = len(before)
    given, carried = table.take(codes, axis=1), inner @ before
    gate = given[: 2 * size] + carried[: 2 * size]
    gate *= 0.25
    gate += 0.5
    np.clip(gate, 0, 1, out=gate)
    keep, reset = gate[:size], gate[size:]
    raw = given[2 * size :] + reset * carried[2 * size :]
    scale = np.abs(raw)
    scale += 1
    new = raw / scale
    return new + keep * (before - new), keep, reset, carried[2 * size :], new, scale


def _layer_gradient(steps: list[tuple], states: list[np.ndarray], outer: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients with respect to a layer's inputs at every step and to its inner weights."""
    size = len(inner[0])
    given = np.empty((len(steps), 3 * size, states[0].shape[1]), np.float32)
    inner_gradient, later = np.zeros_like(inner), np.zeros_like(states[0])
    for t in range(len(steps) - 1, -1, -1):
        _, keep, reset, carried, new, scale = steps[t]
        later = later + outer[t]
        raw = later * (1 - keep) / scale**2
        given[t, :size] = later * (states[t] - new) * 0.25 * ((keep > 0) & (keep < 1))
        given[t, size : 2 * size] = raw * carried * 0.25 * ((reset > 0) & (reset < 1))
        given[t, 2 * size :] = raw
        through = given[t].copy()
        through[2 * size :] *= reset
        inner_gradient += through @ states[t].T
        later = later * keep + inner.T @ through
    return given, inner_gradient


def loss_and_gradient(weights: Weights, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy over all bytes of the given stretches (one per column) and its gradient."""
    length, count = codes.shape
    runs, gradient = {}, {}
    for side, order in (("l", range(length)), ("r", range(length - 1, -1, -1))):
        states, steps = [np.zeros((weights["inner_l"].shape[1], count), np.float32)], []
        for t in order:
            steps.append(_gates(states[-1], weights[f"table_{side}"], weights[f"inner_{side}"], codes[t]))
            states.append(steps[-1][0])
        runs[side] = steps, states
    both = np.concatenate((np.stack(runs["l"][1][1:]), np.stack(runs["r"][1][1:])[::-1]), 1)
    scores = weights["out"] @ both + weights["bias"][:, None]
    scores = np.exp(scores - scores.max(1, keepdims=True))
    scores /= scores.sum(1, keepdims=True)
    right = scores[:, labels, np.arange(count)]
    wrong = scores / (length * count)
    wrong[:, labels, np.arange(count)] -= 1 / (length * count)
    gradient["out"] = np.einsum("tlb,thb->lh", wrong, both)
    gradient["bias"] = wrong.sum((0, 2))
    back = weights["out"].T @ wrong
    size = both.shape[1] // 2
    hot = np.zeros((length * count, 256), np.float32)
    hot[np.arange(length * count), codes.ravel()] = 1
    for side, outer in (("l", back[:, :size]), ("r", back[::-1, size:])):
        given, gradient[f"inner_{side}"] = _layer_gradient(*runs[side], outer, weights[f"inner_{side}"])
        given = given if side == "l" else given[::-1]
        gradient[f"table_{side}"] = given.transpose(1, 0, 2).reshape(3 * size, -1) @ hot
    return float(-np.log(np.maximum(right, 1e-12)).mean()), gradient


def new_weights(languages: int, states: int = STATES, seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"table_l": (3 * states, 256), "table_r": (3 * states, 256), "inner_l": (3 * states, states), "inner_r": (3 * states, states), "out": (languages, 2 * states)}
    weights = {k: (rng.normal(size=s) * (0.5 if "table" in k else states**-0.5)).astype(np.float32) for k, s in shapes.items()}
    return weights | {"bias": np.zeros(languages, np.float32)}


def stretches(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into stretches: their bytes (one row each), which bytes count, and the text of each.

    The last stretch of a text ends with it and overlaps the one before, where its
    bytes count once; a text shorter than a stretch is filled up with spaces.
    """
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + STEPS) - lengths - STEPS
    data = np.full(int((lengths + STEPS).sum()), 32, np.uint8)
    data[spans(starts, lengths)] = np.concatenate(texts) if len(texts) else data
    counts = -(-lengths // STEPS)
    owner = np.repeat(np.arange(len(texts)), counts)
    wanted = spans(np.zeros(len(texts), np.int64), counts) * STEPS
    first = np.minimum(wanted, np.maximum(lengths[owner] - STEPS, 0))
    place = first[:, None] + np.arange(STEPS)
    return data[starts[owner][:, None] + place], (place >= wanted[:, None]) & (place < lengths[owner][:, None]), owner


def train(texts: list[bytes], labels: np.ndarray, languages: int, rounds: int = ROUNDS) -> Weights:
    """Fit the network by Adam; every round draws the languages evenly."""
    codes, _, owner = stretches([np.frombuffer(t, np.uint8) for t in texts])
    label, weights, rng = labels[owner], new_weights(languages), np.random.default_rng(2)
    first, second = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    by_label = [np.flatnonzero(label == i) for i in range(languages)]
    by_label = [x for x in by_label if len(x)]
    for step in range(1, rounds + 1):
        rows = np.concatenate([rng.choice(x, -(-BATCH // len(by_label))) for x in by_label])
        _, gradient = loss_and_gradient(weights, codes[rows].T, label[rows])
        rate = 0.02 * min(1, 2 * (1 - (step - 1) / rounds))
        for k, g in gradient.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights[k] = weights[k] - (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def byte_labels(weights: Weights, codes: np.ndarray) -> np.ndarray:
    """The probability of every language at every byte: (step, language, stretch)."""
    length, count = codes.shape
    size = weights["inner_l"].shape[1]
    scores = np.empty((length, len(weights["bias"]), count), np.float32)
    scores[:] = weights["bias"][:, None]
    for side, order, out in (("l", range(length), weights["out"][:, :size]), ("r", range(length - 1, -1, -1), weights["out"][:, size:])):
        state = np.zeros((size, count), np.float32)
        for t in order:
            state = _gates(state, weights[f"table_{side}"], weights[f"inner_{side}"], codes[t])[0]
            scores[t] += out @ state
    np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def pooled(weights: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Per text the mean probability of each language over all its bytes."""
    totals = np.zeros((len(texts), len(weights["bias"])))
    codes, counted, owner = stretches(texts)
    for start in range(0, len(codes), STRETCHES):
        part = slice(start, start + STRETCHES)
        marks = byte_labels(weights, np.ascontiguousarray(codes[part].T)) * counted[part].T[:, None]
        np.add.at(totals, owner[part], marks.sum(0).T)
    return totals / np.maximum([[len(t)] for t in texts], 1)


def learned_languages(labelled: DataFrame) -> tuple[list[str], Weights]:
    """Train on a sample of ``labelled`` texts, of bounded size per language, drawn by hash."""
    pick = F.xxhash64("text")
    piece = F.substring(F.col("text"), (F.pmod(pick, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    drawn = Window.partitionBy("lang").orderBy("pick", "piece")
    rows = (
        labelled.where("lang IS NOT NULL").select("lang", whole_text().alias("text")).where(F.col("text").rlike(r"\p{L}"))
        .select("lang", pick.alias("pick"), piece.alias("piece")).withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= SAMPLE_TEXTS)
    )

    def fit(table: pa.Table) -> tuple[list[str], Weights]:
        table = table.sort_by([("lang", "ascending"), ("n", "ascending")])
        names = sorted(set(table["lang"].to_pylist()))
        labels = np.array([names.index(x) for x in table["lang"].to_pylist()])
        return names, train([x.encode() for x in table["piece"].to_pylist()], labels, len(names))

    return fitted(rows, fit) or ([], {})


def identify_languages(docs: DataFrame, languages: list[str], weights: Weights) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if
    no language was learned.  Columns that already have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Texts without letters are not looked at.
            texts, start = [t if spoken else t[:0] for t, spoken in zip(utf8_rows(batch.column(1)), batch.column(2).to_pylist())], 0
            ends = np.cumsum([len(t) for t in texts])
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STRETCHES * STEPS * 4)))
                means = pooled(shared.value, texts[start:end])
                best = means.argmax(1)
                known = [len(t) > 0 for t in texts[start:end]]
                names = pa.array([languages[i] if k else UNKNOWN for i, k in zip(best, known)])
                kept = [c.slice(start, end - start) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*kept, names, pa.array(np.minimum(means.max(1), 1) * known)], ["doc", "text", "lang_pred", "score"])
                start = end

    rows = docs.select(whole_row(docs.drop("text")), "text", whole_text().rlike(r"\p{L}").alias("spoken"))
    keep = [F.col("text" if c == "text" else f"doc.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    if not languages:
        return rows.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = T.StructType([rows.schema["doc"], rows.schema["text"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(predict, schema).select(*keep, "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fold kept back from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of a folder's ``documents`` with a network that learned from three quarters of them."""
    docs = load(spark, folder, "documents")
    languages, weights = learned_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), languages, weights).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
