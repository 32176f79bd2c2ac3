"""A learned quality score: random-indexing word vectors, pooled per document, and
a small neural network with calibrated probabilities.

Each word hashes to a slot with a sparse random index vector. A slot's word vector adds
the index vectors of the words seen around it, so words used alike are alike. How
a word is written (case, digits, punctuation) has vectors of its own, because
unseen words are common in poor texts. A document is the mean of its words' vectors,
with its length and how often words repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm import segments as sg
from riverbank.llm.frames import held_out, keep_rows, map_texts


@dataclass(frozen=True)
class ClassifierSettings:
    """``sample``: about how many labelled documents are learned from.
    ``context_documents``: about how many of them build the word vectors.
    ``accept``: least probability of good quality."""

    sample: int = 20_000
    context_documents: int = 1000
    dimensions: int = 32
    window: int = 2
    hidden: int = 32
    epochs: int = 40
    accept: float = 0.7


SLOTS = 1 << 15
SHAPES = 1 << 12
_CLASS = np.full(256, 15, np.uint16)  # of a byte: lower case, upper case, digit, not ASCII, then punctuation
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 3
for _i, _group in enumerate((b".", b",;:", b"!?", b"|", b"#", b"$&", b"%", b"*", b"<>", b"-_", b"()[]{}")):
    _CLASS[list(_group)] = 4 + _i


def _index_vectors(n: int, dimensions: int, seed: int) -> np.ndarray:
    """Four entries of each row are 1 or -1, the others 0."""
    rng = np.random.default_rng(seed)
    out = np.zeros((n, dimensions), np.float32)
    for _ in range(4):
        out[np.arange(n), rng.integers(0, dimensions, n)] += rng.choice(np.array([-1, 1], np.float32), n)
    return out


def _word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's slot, its shape, whether it equals the word before, and where each text's words begin."""
    data, offsets = sg.text_bytes(texts)
    words = sg.words(sg.LOWER[data], offsets)
    hashes, at = words.hashes(), words.row_offsets
    kinds = _CLASS[data]
    second = kinds[np.minimum(words.starts + 1, words.ends - 1)]
    shape = kinds[words.starts] | second << np.uint16(4) | kinds[words.ends - 1] << np.uint16(8)
    again = np.zeros(len(words), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    return (hashes >> np.uint64(49)).astype(np.uint16), shape, again, at


@dataclass
class QualityModel:
    words: np.ndarray
    shapes: np.ndarray
    settings: ClassifierSettings
    layers: list[np.ndarray] | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    temperature: float = 1.0

    def features(self, texts: pa.Array) -> np.ndarray:
        slots, shapes, again, at = _word_codes(texts)
        sizes = np.diff(at)
        d = self.settings.dimensions
        out = np.zeros((len(sizes), 2 * d + 3), np.float32)
        full = np.flatnonzero(sizes)
        step, begin = 1 << 16, 0
        while begin < len(full):  # bounds the gathered vectors
            end = max(begin + 1, int(np.searchsorted(at[full + 1], at[full[begin]] + step, side="right")))
            rows = full[begin:end]
            lo, hi = at[rows[0]], at[rows[-1] + 1]
            for a in range(lo, hi, step):  # a longer text is summed in parts
                b = min(a + step, hi)
                own = rows if b - a == hi - lo else rows[:1]
                cuts = at[own] - a if b - a == hi - lo else np.zeros(1, np.int64)
                out[own, :d] += np.add.reduceat(self.words[slots[a:b]], cuts, axis=0)
                out[own, d:2 * d] += np.add.reduceat(self.shapes[shapes[a:b]], cuts, axis=0)
            begin = end
        out[:, :2 * d] /= np.maximum(sizes, 1)[:, None]
        out[:, 2 * d] = np.log1p(sizes)
        out[:, 2 * d + 1] = sg.sum_by_row(again, at) / np.maximum(sizes, 1)
        out[:, 2 * d + 2] = np.log1p(np.linalg.norm(out[:, :d], axis=1))
        return out

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def probability(self, texts: pa.Array) -> np.ndarray:
        if self.layers is None:
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-np.clip(self.logits(self.features(texts)).astype(np.float64) / self.temperature, -30, 30)))


def _word_vectors(sample: DataFrame, settings: ClassifierSettings) -> np.ndarray:
    """Index vectors plus what stands around each slot in the sample."""
    def slots(texts: pa.Array) -> list[pa.Array]:
        codes, _, _, at = _word_codes(texts)
        return [pa.array([codes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())]

    index = _index_vectors(SLOTS, settings.dimensions, 1)
    around = np.zeros_like(index)
    seen = np.ones(SLOTS, np.float32)
    for row in map_texts(sample, "text", "slots binary", slots).select("slots").toLocalIterator():
        codes = np.frombuffer(row[0], np.uint16)
        for k in range(1, settings.window + 1):
            np.add.at(around, codes[k:], index[codes[:-k]])
            np.add.at(around, codes[:-k], index[codes[k:]])
        np.add.at(seen, codes, 1)
    return index + around / seen[:, None]


def _fit_network(model: QualityModel, x: np.ndarray, y: np.ndarray) -> None:
    """Two layers by Adam on four fifths of the rows; the temperature on the others."""
    rng = np.random.default_rng(5)
    order = rng.permutation(len(x))
    check, learn = order[:len(x) // 5], order[len(x) // 5:]
    model.centre, model.spread = x[learn].mean(axis=0), x[learn].std(axis=0) + 1e-3
    d, h = x.shape[1], model.settings.hidden
    layers = [rng.normal(0, d ** -0.5, (d, h)), np.zeros(h), rng.normal(0, h ** -0.5, h), np.zeros(1)]
    model.layers = layers = [w.astype(np.float32) for w in layers]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    scaled, step = (x - model.centre) / model.spread, 0
    for epoch in range(model.settings.epochs):
        rate = 0.004 * (1 - epoch / model.settings.epochs) + 1e-4
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // 256)):
            step += 1
            inner = np.tanh(scaled[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * layers[2] * (1 - inner ** 2)
            for i, g in enumerate((scaled[rows].T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error, error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] -= rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(check):
        logit, sign = model.logits(x[check]), 2 * y[check] - 1
        model.temperature = float(min(np.geomspace(0.5, 5, 40), key=lambda t: np.logaddexp(0, -sign * logit / t).mean()))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", settings: ClassifierSettings = ClassifierSettings()) -> QualityModel:
    """Learn from a bounded sample of the labelled rows. Rows without a label or id don't count."""
    marks = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    draw = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) / float(1 << 30)
    chosen = marks.where(draw < min(1.0, settings.sample / max(1, marks.count())))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    few = sample.where(draw < min(1.0, settings.context_documents / max(1, marks.count())))
    model = QualityModel(_word_vectors(few, settings), _index_vectors(SHAPES << 1, settings.dimensions, 2), settings)

    def features(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([x.tobytes() for x in model.features(texts)], pa.binary())]

    rows = map_texts(sample, "text", "x binary", features).select("x", "label", F.col("id").cast("string").alias("id")).toPandas().sort_values("id")
    if rows["label"].nunique() > 1:
        _fit_network(model, np.stack([np.frombuffer(b, np.float32) for b in rows["x"]]), rows["label"].to_numpy(np.float32))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``score``, the probability of good quality, and
    ``predicted`` (1 from ``accept`` on). Null counts as empty; both get a score.
    A model that saw fewer than two labels says 0.5."""
    def score(texts: pa.Array) -> list[pa.Array]:
        p = model.probability(texts)
        return [pa.array(p), pa.array((p >= model.settings.accept).astype(np.int32))]

    return map_texts(docs, text_col, "score double, predicted int", score)


def drop_low_scores(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model accepts. A model that has learned nothing accepts all."""
    if model.layers is None:
        return docs
    return keep_rows(docs, text_col, lambda texts: pa.array(model.probability(texts) >= model.settings.accept))


def quality_of_documents(spark, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    fold = held_out("doc_id", 4, 2)
    model = train_quality_model(docs, labels.where(~fold))
    return score_quality(docs.select("doc_id", fold.alias("held_out"), "text"), model)
