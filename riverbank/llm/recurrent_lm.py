"""Score whole documents with a gated recurrent language model.

The model reads a text word by word. Before each word it gives a probability to the word's
class, and then to the word within the class, so no softmax runs over the whole
vocabulary. Frequent words have classes whose members the network tells
apart. All other words fall into classes by their first letters, in which each has the
share that its count in the whole corpus gives it; a word that was never seen gets a
tenth of a count. The state is carried from window to window, so a text of any length is one sequence.

The network learns by truncated backpropagation from every training text. The first lessons are
bounded and set it up in one place. Then every task goes on from the same weights with texts of its own,
and the mean of what they learned starts the next round, until all texts have been read. The word counts
and the list of frequent words cover every training text too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm import segments as sg
from riverbank.llm.frames import held_out, map_texts
from riverbank.session import checkpoint


@dataclass(frozen=True)
class ModelSettings:
    """``first_lessons``: about how many texts set the network up, in batches of ``batch`` rows. After them it
    learns from all texts in ``rounds``, with at least ``task_chars`` characters per task if there are
    as many, in batches of ``shared_batch`` rows. ``frequent`` words are told apart
    by it, in ``word_classes``; the others share ``other_classes``. ``window``: words per
    step of backpropagation. ``range_chars``: characters of text per range of words counted in one task."""

    first_lessons: int = 1500
    rounds: int = 3
    task_chars: int = 3_000_000
    hidden: int = 24
    frequent: int = 1000
    word_classes: int = 32
    other_classes: int = 64
    window: int = 32
    batch: int = 64
    shared_batch: int = 256
    epochs: int = 3
    range_chars: int = 32_000_000
    unseen: float = 0.1


END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text among word hashes


def _tokens(texts: pa.Array, other_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every token, its class if it isn't a frequent word, and where each text's tokens begin."""
    data, offsets = sg.text_bytes(texts)
    data = sg.LOWER[data]
    words = sg.words(data, offsets)
    at = words.row_offsets
    second = np.where(words.ends - words.starts > 1, data[np.minimum(words.starts + 1, len(data) - 1)], 0).astype(np.uint32) if len(words) else np.zeros(0, np.uint32)
    letters = (data[words.starts].astype(np.uint32) * 257 + second) * np.uint32(0x9E3779B1)
    other = ((letters >> np.uint32(16)) % other_classes).astype(np.uint8)
    return np.insert(words.hashes(), at[1:], END), np.insert(other, at[1:], 0), at + np.arange(len(at))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class RecurrentModel:
    """Gated recurrent units. Token 0 is the end, then come frequent words in the order of their
    classes, then one token for each class of other words."""

    def __init__(self, settings: ModelSettings, hashes: np.ndarray, counts: np.ndarray):
        self.settings = settings
        order = np.argsort(-counts, kind="stable")[:settings.frequent]
        hashes, counts = hashes[order], counts[order]
        mass = np.cumsum(np.sqrt(counts.astype(np.float64)))  # classes of even weight
        classes = np.minimum((mass / max(mass[-1] if len(mass) else 1, 1) * settings.word_classes).astype(np.int64), settings.word_classes - 1)
        self.n_frequent = len(hashes)
        self.bounds = 1 + np.searchsorted(classes, np.arange(settings.word_classes + 1))
        self.class_of = np.concatenate([[0], 1 + classes, 1 + settings.word_classes + np.arange(settings.other_classes)]).astype(np.int64)
        sort = np.argsort(hashes)
        self.sorted_hashes, self.sorted_tokens = hashes[sort], (1 + sort).astype(np.uint16)
        n, h, rng = len(self.class_of), settings.hidden, np.random.default_rng(3)
        k = 1 + settings.word_classes + settings.other_classes
        self.weights = {
            "inputs": rng.normal(0, 0.1, (n, 3 * h)), "state": rng.normal(0, h ** -0.5, (h, 3 * h)),
            "classes": rng.normal(0, 0.1, (h, k)), "class_bias": np.zeros(k),
            "words": rng.normal(0, 0.1, (h, 1 + self.n_frequent)), "word_bias": np.log(np.append(1, counts) + 1.0)}
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def encode(self, hashes: np.ndarray, other: np.ndarray) -> np.ndarray:
        tokens = (1 + self.n_frequent + other.astype(np.uint16)).astype(np.uint16)
        if self.n_frequent:
            at = np.minimum(np.searchsorted(self.sorted_hashes, hashes), self.n_frequent - 1)
            tokens = np.where(self.sorted_hashes[at] == hashes, self.sorted_tokens[at], tokens)
        tokens[hashes == END] = 0
        return tokens

    def frequent(self, hashes: np.ndarray) -> np.ndarray:
        return self.encode(hashes, np.zeros(len(hashes), np.uint8)) <= self.n_frequent

    def _step(self, h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        n = self.settings.hidden
        a, g = h @ self.weights["state"], self.weights["inputs"][tokens]
        gates = _sigmoid(a[:, :2 * n] + g[:, :2 * n])
        z, r = gates[:, :n], gates[:, n:]
        c = np.tanh(g[:, 2 * n:] + r * a[:, 2 * n:])
        return h + z * (c - h), z, r, c, a

    def _outputs(self, states: np.ndarray, tokens: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probabilities of tokens given the states before them. Other words count with their class only."""
        w = self.weights
        classes, rows = self.class_of[tokens], np.arange(len(tokens))
        x = states @ w["classes"]
        x += w["class_bias"]
        x -= x.max(axis=1, keepdims=True)
        own = x[rows, classes]
        np.exp(x, out=x)
        total = x.sum(axis=1)
        score, back = own - np.log(total), None
        if gradient is not None:
            x /= total[:, None]
            x[rows, classes] -= 1
            gradient["classes"] += states.T @ x
            gradient["class_bias"] += x.sum(axis=0)
            back = x @ w["classes"].T
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        cuts = np.searchsorted(classes[order], np.arange(1, self.settings.word_classes + 2))
        for k, (lo, hi) in enumerate(zip(self.bounds, self.bounds[1:])):
            which = order[cuts[k]:cuts[k + 1]]
            if hi - lo < 2 or not len(which):
                continue
            held, inner = states[which], np.arange(len(which))
            y = held @ w["words"][:, lo:hi] + w["word_bias"][lo:hi]
            y -= y.max(axis=1, keepdims=True)
            own = y[inner, tokens[which] - lo]
            np.exp(y, out=y)
            total = y.sum(axis=1)
            score[which] += own - np.log(total)
            if gradient is not None:
                y /= total[:, None]
                y[inner, tokens[which] - lo] -= 1
                gradient["words"][:, lo:hi] += held.T @ y
                gradient["word_bias"][lo:hi] += y.sum(axis=0)
                back[which] += y @ w["words"][:, lo:hi].T
        return score, back

    def log_probability(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log-probability of each text, read from start to end."""
        sizes, out = np.diff(offsets), np.zeros(len(offsets) - 1)
        order, width = np.argsort(-sizes, kind="stable"), self.settings.window
        for at in range(0, len(order), 1024):  # texts of about the same length go together
            rows = order[at:at + 1024]
            state = np.zeros((len(rows), self.settings.hidden), np.float32)
            for begin in range(0, int(sizes[rows[0]]), width):
                live = int(np.searchsorted(-sizes[rows], -begin))
                rows, state = rows[:live], state[:live]
                span = min(width, int(sizes[rows[0]]) - begin)
                place = offsets[rows][None, :] + begin + np.arange(span)[:, None]
                valid = begin + np.arange(span)[:, None] < sizes[rows][None, :]
                ids = tokens[np.minimum(place, len(tokens) - 1)].astype(np.int64)
                before = np.empty((span, live, self.settings.hidden), np.float32)
                for t in range(span):
                    before[t] = state
                    state = self._step(state, ids[t])[0]
                flat = valid.ravel()
                score, _ = self._outputs(before.reshape(-1, self.settings.hidden)[flat], ids.ravel()[flat])
                out[rows] += np.bincount(np.tile(np.arange(live), span)[flat], score, live)
        return out

    def train(self, texts: list[np.ndarray], epochs: int, rate: float, batch: int) -> None:
        """Truncated backpropagation with Adam. Texts are laid end to end in ``batch`` rows."""
        s, w = self.settings, self.weights
        if not texts:
            return
        first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        rng, step, n = np.random.default_rng(4), 0, s.hidden
        for epoch in range(epochs):
            stream = np.concatenate([texts[i] for i in rng.permutation(len(texts))])
            length = max(1, len(stream) // batch)
            rows = stream[:length * (len(stream) // length)].reshape(-1, length).T.astype(np.int64)
            state = np.zeros((rows.shape[1], n), np.float32)
            for begin in range(0, length, s.window):
                ids = rows[begin:begin + s.window]
                kept, before = [], np.empty((*ids.shape, n), np.float32)
                for t, now in enumerate(ids):
                    before[t] = state
                    state, *rest = self._step(state, now)
                    state[now == 0] = 0  # the next text starts afresh
                    kept.append(rest)
                gradient = {k: np.zeros_like(v) for k, v in w.items()}
                _, back = self._outputs(before.reshape(-1, n), ids.ravel(), gradient)
                back, onward = back.reshape(before.shape), np.zeros_like(state)
                inputs = np.empty((*ids.shape, 3 * n), np.float32)
                for t in range(len(ids) - 1, -1, -1):
                    onward[ids[t] == 0] = 0
                    h, (z, r, c, a) = before[t], kept[t]
                    to_c = onward * z * (1 - c * c)
                    to_z, to_r = onward * (c - h) * z * (1 - z), to_c * a[:, 2 * n:] * r * (1 - r)
                    inner = np.concatenate([to_z, to_r, to_c * r], axis=1)
                    inputs[t] = np.concatenate([to_z, to_r, to_c], axis=1)
                    gradient["state"] += h.T @ inner
                    onward = onward * (1 - z) + inner @ w["state"].T + back[t]
                order = np.argsort(ids.ravel(), kind="stable")  # sums per token, faster than adding row by row
                tokens, first_of = np.unique(ids.ravel()[order], return_index=True)
                gradient["inputs"][tokens] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first_of, axis=0)
                step += 1
                pace = rate / (1 + 2 * epoch)
                for k, g in gradient.items():
                    g = g / ids.size ** 0.5
                    norm = float(np.linalg.norm(g))
                    g *= min(1.0, 5 / max(norm, 1e-9))
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    w[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)


def _drawn(texts: DataFrame, share: float, salt: int) -> DataFrame:
    """A share of the texts by a hash of each, so that copies are drawn together, and then one of each."""
    key = F.xxhash64("text", F.lit(salt))
    drawn = texts.where(F.pmod(key, F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    return drawn.groupBy(key.alias("key")).agg(F.first("text").alias("text"))


def _frequent_words(texts: DataFrame, settings: ModelSettings) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words of ``texts`` and their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sg.text_slices(batches, "text"):
            hashes = _tokens(batch.column("text"), settings.other_classes)[0]
            words, counts = np.unique(hashes[hashes != END], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    total = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = total.orderBy(F.col("n").desc(), "word").limit(settings.frequent).collect()
    return np.array([r.word for r in rows], np.int64).view(np.uint64), np.array([r.n for r in rows], np.int64)


def _learn_together(texts: DataFrame, model: RecurrentModel) -> None:
    """Rounds that together read all ``texts``: each task trains a copy of the model on its own, and the model takes the mean."""
    s, names = model.settings, list(model.weights)
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lessons = []
        for batch in sg.text_slices(batches, "text"):
            hashes, other, at = _tokens(batch.column("text"), s.other_classes)
            ids = model.encode(hashes, other)
            lessons += [ids[a:b] for a, b in zip(at, at[1:])]
        if lessons:
            model.train(lessons, 1, 0.002, s.shared_batch)
            flat = np.concatenate([model.weights[name].ravel() for name in names]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), pa.array(flat))], ["weights"])

    for k in range(s.rounds):
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(s.rounds)) == k).select("text").coalesce(max(1, math.ceil(chars / s.rounds / s.task_chars)))
        mean = own.mapInArrow(learn, "weights array<double>").agg(Summarizer.mean(array_to_vector("weights"))).first()[0]
        if mean is not None and mean.size:
            parts = np.split(mean.toArray().astype(np.float32), np.cumsum([w.size for w in model.weights.values()])[:-1])
            model.weights = {name: part.reshape(model.weights[name].shape) for name, part in zip(names, parts)}


def train_recurrent_model(texts: DataFrame, text_col: str = "text", settings: ModelSettings = ModelSettings()) -> RecurrentModel:
    """Learn from all of the given texts."""
    source = texts.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    few = settings.first_lessons / max(1, source.count())
    model = RecurrentModel(settings, *_frequent_words(source, settings))

    def tokens(column: pa.Array) -> list[pa.Array]:
        hashes, other, at = _tokens(column, settings.other_classes)
        ids = model.encode(hashes, other)
        return [pa.array([ids[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())]

    first = sorted(r.ids for r in map_texts(_drawn(source, few, 6).select("text"), "text", "ids binary", tokens).collect())
    if first:  # in one order everywhere
        model.train([np.frombuffer(ids, np.uint16) for ids in first], settings.epochs, 0.01, settings.batch)
    if few < 1:
        _learn_together(source, model)
    return model


def _count_words(source: DataFrame, model: RecurrentModel, ranges: int) -> DataFrame:
    """Per range of words and piece of the texts: for each text the sum of the logs of its words'
    counts and how many of them were counted. Rows with piece -1 hold a range's totals."""
    s = model.settings

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in sg.text_slices(batches, "text"):
            hashes, other, at = _tokens(batch.column("text"), s.other_classes)
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(batch.num_rows), np.diff(at))
            distinct, first, code = np.unique(hashes, return_index=True, return_inverse=True)
            counts = np.bincount(code, learn[rows], len(distinct)).astype(np.uint32)
            kind = np.where(model.frequent(distinct), 255, other[first]).astype(np.uint8)
            pair, times = np.unique(code.astype(np.int64) << 16 | rows, return_counts=True)
            word, row = pair >> 16, (pair & 0xFFFF).astype(np.uint16)
            part = ((distinct >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
            pair_cuts = np.searchsorted(word, cuts)
            keys = batch.column("key").to_numpy()
            out = []
            for p in range(ranges):
                a, b, c, d = cuts[p], cuts[p + 1], pair_cuts[p], pair_cuts[p + 1]
                out.append((p, piece, keys.tobytes(), distinct[a:b].tobytes(), counts[a:b].tobytes(), kind[a:b].tobytes(),
                            (word[c:d] - a).astype(np.uint32).tobytes(), row[c:d].tobytes(), times[c:d].astype(np.uint32).tobytes()))
            piece += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), *[pa.binary()] * 7])],
                                             ["part", "piece", "keys", "hashes", "counts", "kinds", "words", "rows", "times"])

    def count(table: pa.Table) -> pa.Table:
        hashes, counts, kinds = (np.concatenate([np.frombuffer(x, t) for x in table.column(n).to_pylist()])
                                 for n, t in (("hashes", np.uint64), ("counts", np.uint32), ("kinds", np.uint8)))
        distinct, first, code = np.unique(hashes, return_index=True, return_inverse=True)
        total = np.bincount(code, counts, len(distinct))
        kinds = kinds[first]
        mass = np.bincount(kinds, np.where(total > 0, total + s.unseen, 0), 256)
        logs = np.log10(total + s.unseen)
        out = [(-1, b"", np.array([total.sum(), (total > 0).sum(), *mass]).tobytes(), b"", b"")]
        begin = 0
        for piece, keys, own, words, rows, times in zip(*[table.column(n).to_pylist() for n in ("piece", "keys", "hashes", "words", "rows", "times")]):
            at = code[begin:begin + len(own) // 8][np.frombuffer(words, np.uint32)]
            begin += len(own) // 8
            rows, times, n = np.frombuffer(rows, np.uint16), np.frombuffer(times, np.uint32), len(keys) // 8
            out.append((piece, keys, np.bincount(rows, times * logs[at], n).tobytes(), np.bincount(rows, times * logs[at] * (kinds[at] != 255), n).tobytes(),
                        np.bincount(rows, times * (total[at] > 0), n).astype(np.int64).tobytes()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), *[pa.binary()] * 4])], ["piece", "keys", "base", "other", "known"])

    rows = source.mapInArrow(emit, "part int, piece long, keys binary, hashes binary, counts binary, kinds binary, words binary, rows binary, times binary")
    return rows.groupBy("part").applyInArrow(count, "piece long, keys binary, base binary, other binary, known binary")


def _network_scores(source: DataFrame, model: RecurrentModel, class_logs: np.ndarray) -> DataFrame:
    """(id, held_out, key, n_tokens, network): the log10 probability of all that the network tells apart."""
    s = model.settings

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:  # a batch is encoded piece by piece, then scored at once
            tokens, sizes, norms = [], [], []
            for batch in sg.text_slices(iter([whole]), "text"):
                hashes, other, at = _tokens(batch.column("text"), s.other_classes)
                ids = model.encode(hashes, other)
                rest = np.where(ids > model.n_frequent, class_logs[np.maximum(ids.astype(np.int64) - 1 - model.n_frequent, 0)], 0.0)
                tokens.append(ids)
                sizes.append(np.diff(at))
                norms.append(np.add.reduceat(rest, at[:-1]))
            if not tokens:
                continue
            size = np.concatenate(sizes)
            score = model.log_probability(np.concatenate(tokens), np.append(0, np.cumsum(size))) / math.log(10) - np.concatenate(norms)
            yield pa.RecordBatch.from_arrays([whole.column("id"), whole.column("held_out"), whole.column("key"), pa.array(size), pa.array(score)],
                                             ["id", "held_out", "key", "n_tokens", "network"])

    schema = source.select("id", "held_out", "key").schema.add("n_tokens", "long").add("network", "double")
    return source.select("id", "held_out", "key", "text").mapInArrow(run, schema)


def score_texts(docs: DataFrame, held: Column, id_col: str = "doc_id", text_col: str = "text",
                settings: ModelSettings = ModelSettings()) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` of
    them seen in training texts, ``train_tokens``, ``base_score`` (log10 probability by word counts
    alone) and ``score`` (by the model).

    Only rows where ``held`` is false are learned from. Null counts as an empty text, which is one end.
    Repeated rows each get the same scores."""
    source = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"), held.alias("held_out"))
    source = source.withColumn("key", F.xxhash64("id", "text")).withColumn("learn", (~F.col("held_out")).cast("double"))
    model = train_recurrent_model(source.where("not held_out"), "text", settings)
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    counted = checkpoint(_count_words(source.select("key", "text", "learn"), model, max(1, math.ceil(chars / settings.range_chars))))
    totals = np.sum([np.frombuffer(r["base"], np.float64) for r in counted.where("piece = -1").select("base").collect()] or [np.zeros(258)], axis=0)
    n_tokens, vocabulary, mass = totals[0], totals[1], totals[2:2 + settings.other_classes]
    norm = math.log10(n_tokens + settings.unseen * (vocabulary + 1))

    def per_text(table: pa.Table) -> pa.Table:
        sums = [np.sum([np.frombuffer(x, t) for x in table.column(n).to_pylist()], axis=0) for n, t in (("base", np.float64), ("other", np.float64), ("known", np.int64))]
        return pa.table([pa.array(np.frombuffer(table.column("keys")[0].as_py(), np.int64)), *map(pa.array, sums)], ["key", "base", "other", "n_known"])

    counts = (counted.where("piece >= 0").groupBy("piece").applyInArrow(per_text, "key long, base double, other double, n_known long")
              .dropDuplicates(["key"]))
    scored = _network_scores(source, model, np.log10(mass + settings.unseen))
    return scored.join(counts, "key").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * norm).alias("base_score"), (F.col("network") + F.col("other")).alias("score"))


def scored_documents(spark, base_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model that has not seen the held-out tenth."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return score_texts(docs, held_out("doc_id", 10, 0))
