"""Encoding and decoding with a SentencePiece BPE model, in whole numpy arrays.

The symbols of many words lie in one flat array. Each round finds, for every word, the
best pair of neighbours and merges its leftmost place in all words at once. Then the
array is packed together, and words without a pair leave it. Characters outside
the vocabulary become their bytes.
"""

from __future__ import annotations

import hashlib
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riverbank.llm import segments as sg
from riverbank.llm.frames import map_texts
from riverbank.llm.word_ids import WordEncoder

_NO_PAIR = np.int32(2**31 - 1)
LONG_WORD = 2000
_MARK = "▁"  # stands for a space in pieces


class PieceVocabulary:
    """The pieces, merges and byte pieces of a model given as the bytes of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = source.vocab_size()
        pieces = [source.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        scores = np.array([source.get_score(i) for i in range(n)])
        order = np.unique(-scores, return_inverse=True)[1].astype(np.int32)  # equal scores tie
        ids = {pieces[i]: i for i in plain}
        self.end = source.eos_id()
        self.byte_ids = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.chars = np.full(0x110000, -1, np.int32)
        for i in plain:
            if len(pieces[i]) == 1:
                self.chars[ord(pieces[i])] = i
        self.chars[32] = self.chars[ord(_MARK)]
        pairs = sorted((ids[p[:k]] * n + ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.size = n
        self.pair_keys = np.array([k for k, _ in pairs] or [-1], np.int64)
        self.pair_pieces = np.array([i for _, i in pairs] or [0], np.int32)
        self.pair_ranks = order[self.pair_pieces]
        shown = [b"" if source.is_control(i) else bytes([int(pieces[i][3:5], 16)]) if source.is_byte(i)
                 else " ⁇ ".encode() if source.is_unknown(i) else pieces[i].replace(_MARK, " ").encode() for i in range(n)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_begins = np.append(0, np.cumsum([len(s) for s in shown]))
        numbers = [b"%d " % i for i in range(n)]
        self.numbers = np.frombuffer(b"".join(numbers), np.uint8)
        self.number_begins = np.append(0, np.cumsum([len(s) for s in numbers]))

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair and the piece it becomes."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at], _NO_PAIR), self.pair_pieces[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left. ``word`` says which word holds each symbol."""
        rank, piece = np.full(len(symbols), _NO_PAIR, np.int32), np.zeros(len(symbols), np.int32)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner], piece[inner] = self.pairs(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            finished = best == _NO_PAIR
            if finished.any():
                done.append((word[finished], symbols[finished]))
                symbols, word, rank, piece, best = (x[~finished] for x in (symbols, word, rank, piece, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])]  # the leftmost of each word
            symbols[at] = piece[at]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # one symbol goes for each merge further left
            symbols, word, rank, piece = (x[stay] for x in (symbols, word, rank, piece))
            left = at[at > 0] - 1
            for i in (left, at):  # pairs with the new symbol
                i = i[i + 1 < len(symbols)]
                same = word[i] == word[i + 1]
                ranks, pieces = self.pairs(symbols[i], symbols[i + 1])
                rank[i], piece[i] = np.where(same, ranks, _NO_PAIR), pieces
            rank[-1] = _NO_PAIR
        if not done:
            return symbols, word
        word, symbols = np.concatenate([w for w, _ in done]), np.concatenate([s for _, s in done])
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    @cached_property
    def _pair_table(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.pair_keys.tolist(), zip(self.pair_ranks.tolist(), self.pair_pieces.tolist())))

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """What ``merge`` does, for one long word: rounds that merge one place each would take
        quadratic time, so the places wait in a heap by rank and position."""
        pairs, size, n = self._pair_table, self.size, len(symbols)
        ranks, _ = self.pairs(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks != _NO_PAIR)
        own, after, before = symbols.tolist(), [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = list(zip(ranks[at].tolist(), at.tolist(), symbols[at].tolist(), symbols[at + 1].tolist()))
        heapify(heap)
        gone = -(2**31)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if j == n or own[i] != left or own[j] != right:
                continue
            own[i], own[j] = pairs[left * size + right][1], gone
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and own[a] >= 0 and own[b] >= 0 and (found := pairs.get(own[a] * size + own[b])):
                    heappush(heap, (found[0], a, own[a], own[b]))
        merged = np.array(own, np.int64)
        return merged[merged != gone].astype(symbols.dtype)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after another, and how many each has."""
        texts = [w.decode("utf-8") for w in words]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, texts), np.int64, len(texts)))
        symbols = self.chars[chars]
        unknown = symbols < 0
        symbols[unknown] = -1 - chars[unknown].astype(np.int32)
        lengths = np.bincount(word, minlength=len(words))
        long = np.flatnonzero(lengths > LONG_WORD)
        if len(long):
            ends = np.cumsum(lengths)
            done = [self.merge_long(symbols[ends[i] - lengths[i]:ends[i]]) for i in long.tolist()]
            short = lengths[word] <= LONG_WORD
            merged, owner = self.merge(symbols[short], word[short])
            owner = np.concatenate([owner, np.repeat(long, [len(d) for d in done])])
            order = np.argsort(owner, kind="stable")
            symbols, word = np.concatenate([merged, *done])[order], owner[order]
        else:
            symbols, word = self.merge(symbols, word)
        if unknown.any():
            rest = np.flatnonzero(symbols < 0)
            raw = [chr(-1 - c).encode("utf-8") for c in symbols[rest].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[rest] = [len(r) for r in raw]
            symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
            symbols[symbols < 0] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return symbols, np.bincount(word, minlength=len(words))


def _cut(data: np.ndarray) -> np.ndarray:
    """Begin a word at the first of several spaces, and at and after control characters."""
    begins = np.zeros(len(data), bool)
    begins[1:] = ((data[1:] == 32) & (data[:-1] != 32)) | (data[1:] < 32) | (data[:-1] < 32)
    return begins


class PieceCodec:
    """Encodes and decodes text columns with one model."""

    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self.words = WordEncoder(_cut, self.vocabulary.encode_words)

    def encode(self, texts: pa.Array, end: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's begin. ``end`` adds the end id to each."""
        data, offsets = sg.text_bytes(pa.compute.replace_substring(texts, _MARK, " "))
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)  # texts begin like words
        ids, at = self.words.ids(data, offsets + np.append(0, np.cumsum(full)))
        if end:
            ids, at = np.insert(ids, at[1:], self.vocabulary.end), at + np.arange(len(at))
        return ids, at

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The text of each list of ids in UTF-8. Bytes that aren't UTF-8 become U+FFFD."""
        data, at = sg.gather_ranges(self.vocabulary.shown, self.vocabulary.shown_begins, ids)
        raw, cuts = data.tobytes(), at[offsets].tolist()
        out = [raw[a + (raw[a:a + 1] == b" " and a < b):b] for a, b in zip(cuts, cuts[1:])]
        return [t.decode("utf-8", "replace").encode() for t in out]


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """One codec per Python process and model."""
    key = hashlib.sha256(model).digest()
    if key not in _codecs:
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def read_file(path: str) -> bytes:
    """A vocabulary file's bytes, read where the session's plan is made."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``ids``, ending in the end id. Null counts as empty."""
    def run(texts: pa.Array) -> list[pa.Array]:
        ids, at = codec(model).encode(texts, end=True)
        return [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))]

    return map_texts(docs, text_col, "ids array<int>", run)


def encoding_digests(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_tokens``, ``ids_sha256`` of the decimal ids
    joined by spaces, and ``decoded_sha256`` of the text that they decode to."""
    def run(texts: pa.Array) -> list[pa.Array]:
        own = codec(model)
        ids, at = own.encode(texts, end=True)
        numbers, cuts = sg.gather_ranges(own.vocabulary.numbers, own.vocabulary.number_begins, ids)
        raw, cuts = memoryview(numbers.tobytes()), cuts[at].tolist()
        return [pa.array(np.diff(at)), pa.array([hashlib.sha256(raw[a:b - 1]).hexdigest() for a, b in zip(cuts, cuts[1:])]),
                pa.array([hashlib.sha256(t).hexdigest() for t in own.decode(ids, at)])]

    return map_texts(docs, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", run)


def encoded_documents(spark, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    import os

    model = read_file(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return encoding_digests(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), model)
