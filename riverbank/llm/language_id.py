"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit, over hashed
character n-grams, tells which half of the languages a text belongs to. The
language whose codeword loses least against all bits wins, with more weight on the
bits that are right more often. One wrong bit does not change the answer. When two
codewords are about equally near, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm import segments as sg
from riverbank.llm.frames import held_out, map_texts

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageSettings:
    """``sample``: about how many labelled documents of each language are learned
    from. ``buckets``: hashed n-gram features. ``ambiguous_below``: least lead of the best
    language's score over the second."""

    sample: int = 1000
    buckets: int = 4096
    most_bits: int = 31
    steps: int = 300
    ambiguous_below: float = 0.2


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray    # languages x bits, -1 or 1
    weights: np.ndarray  # buckets + 1 x bits
    trust: np.ndarray    # per bit
    settings: LanguageSettings

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Per text and language, a share of 1."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        loss = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.codes[None], -30, 30))) @ self.trust
        share = np.exp(-(loss - loss.min(axis=1, keepdims=True)))
        return share / share.sum(axis=1, keepdims=True)


def ngram_features(texts: pa.Array, buckets: int) -> np.ndarray:
    """Relative frequencies of hashed 2- and 3-byte sequences, scaled to unit length."""
    data, offsets = sg.text_bytes(texts)
    n = len(offsets) - 1
    wide = sg.LOWER[np.where(sg.SPACE[data], np.uint8(32), data)].astype(np.uint32)
    row = np.repeat(np.arange(n, dtype=np.int64) * buckets, np.diff(offsets))
    out = np.zeros(n * buckets, np.float32)
    for width in (2, 3):
        if len(wide) < width:
            continue
        code = wide[:len(wide) - width + 1] + np.uint32(width << 24)
        for k in range(1, width):
            code = code * np.uint32(257) + wide[k:len(wide) - width + 1 + k]
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
        inside = row[:len(code)] == row[width - 1:]
        out += np.bincount((row[:len(code)] + code % buckets)[inside], minlength=n * buckets).astype(np.float32)
    out = np.sqrt(out.reshape(n, buckets))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(n: int, most_bits: int) -> np.ndarray:
    """``n`` codewords of -1 and 1: all different splits of few languages, else random even ones."""
    if n < 2:
        return np.ones((n, 1))
    if 2 ** (n - 1) - 1 <= most_bits:
        splits = np.arange(1, 2 ** (n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    rng = np.random.default_rng(n)
    return np.stack([rng.permutation(np.where(np.arange(n) % 2, 1.0, -1.0)) for _ in range(max(most_bits, 8 * int(np.log2(n))))], axis=1)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         settings: LanguageSettings = LanguageSettings()) -> LanguageModel:
    """Learn from a bounded sample of each language's different texts. Rows without text or language don't count."""
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = {r["lang"]: r["count"] for r in usable.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((settings.buckets + 1, 1)), np.ones(1), settings)
    shares = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, settings.sample / counts[lang])))])
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) / float(1 << 20)
    sample = usable.where(draw < shares[F.col("lang")]).distinct()

    def features(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([x.tobytes() for x in ngram_features(texts, settings.buckets).astype(np.float16)], pa.binary())]

    rows = map_texts(sample, "text", "x binary", features).toPandas()
    codes = codewords(len(languages), settings.most_bits)
    weights, trust = np.zeros((settings.buckets + 1, codes.shape[1]), np.float32), np.ones(codes.shape[1])
    if len(rows):
        x = np.stack([np.frombuffer(b, np.float16) for b in rows["x"]]).astype(np.float32)
        label = rows["lang"].map(languages.index).to_numpy()
        each = 1.0 / np.bincount(label, minlength=len(languages))[label]
        each = (each / each.sum()).astype(np.float32)[:, None]
        target = codes[label].astype(np.float32)
        for step in range(settings.steps):  # logistic regression for all bits at once
            pull = each * target / (1 + np.exp(np.clip(target * (x @ weights[:-1] + weights[-1]), -30, 30)))
            rate = np.float32(40 / (1 + step / 100))
            weights[:-1] += rate * (x.T @ pull - 1e-5 * weights[:-1])
            weights[-1] += np.float32(0.5) * pull.sum(axis=0)
        right = (each * (np.sign(x @ weights[:-1] + weights[-1]) == target)).sum(axis=0)
        trust = np.log(np.clip(right, 0.501, 0.999) / (1 - np.clip(right, 0.501, 0.999)))
        trust = trust / trust.mean()
    return LanguageModel(languages, codes, weights, trust, settings)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A null text and one without letters are ``und`` with score 0; so is every
    text if the model has learned no language."""
    def predict(texts: pa.Array) -> list[pa.Array]:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not model.languages:
            lettered = np.zeros(len(texts), bool)
        names = np.full(len(texts), UNKNOWN, object)
        score, doubt = np.zeros(len(texts)), ~lettered
        if lettered.any():
            share = model.scores(ngram_features(texts.filter(pa.array(lettered)), model.settings.buckets))
            names[lettered] = np.array(model.languages, object)[share.argmax(axis=1)]
            ordered = np.sort(share, axis=1)
            score[lettered] = ordered[:, -1]
            doubt[lettered] = (ordered[:, -1] - (ordered[:, -2] if share.shape[1] > 1 else 0)) < model.settings.ambiguous_below
        return [pa.array(names, pa.string()), pa.array(score), pa.array(doubt)]

    return map_texts(docs, text_col, "lang_pred string, score double, ambiguous boolean", predict)


def language_of_documents(spark, base_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    fold = held_out("doc_id", 4, 2)
    model = train_language_model(docs.where(~fold))
    return identify_language(docs.select("doc_id", fold.alias("held_out"), "text"), model)
