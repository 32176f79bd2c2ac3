"""Token ids of whole text columns, word by word.

Tokenizers never merge across the start of a word, so a word always has the same
ids. Each piece of a column is cut into words, equal words are found by Arrow, and only
words not met before are encoded. What was met is remembered for as long as the Python
worker lives. When the memory is full, words that came only once are forgotten.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken

from riverbank.llm import segments as sg

MOST_WORDS = 300_000


class WordEncoder:
    """``cut`` marks the bytes where words begin. ``encode`` turns words into their
    ids, one after another, and the number of ids of each word."""

    def __init__(self, cut: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.cut, self.encode = cut, encode
        self.known: dict[bytes, int] = {}
        self.uses = np.zeros(0, np.int32)  # in how many pieces of a column each word was
        self.pool, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep at most half of the words, the more used ones."""
        least = max(2, int(np.partition(self.uses, -(MOST_WORDS // 2))[-(MOST_WORDS // 2)]) + 1) if len(self.uses) > MOST_WORDS // 2 else 2
        keep = np.flatnonzero(self.uses >= least)
        words = list(self.known)
        self.known = {words[i]: n for n, i in enumerate(keep.tolist())}
        self.pool, self.begins = sg.gather_ranges(self.pool, self.begins, keep)
        self.uses = self.uses[keep] // 2

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin (one more for the end)."""
        words = sg.split_at(data, offsets, self.cut(data))
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        bounds = np.append(words.starts, len(data)).astype(np.int64)
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > MOST_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            ids, sizes = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
            self.pool = np.append(self.pool, ids.astype(np.int32))
            self.uses = np.append(self.uses, np.zeros(len(new), np.int32))
        slots = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[slots] += 1
        out, at = sg.gather_ranges(self.pool, self.begins, slots[coded.indices.to_numpy()])
        return out, at[words.row_offsets]


# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

_SPACE_TAIL = np.zeros(256, bool)  # last bytes of white space outside ASCII
_SPACE_TAIL[[*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_SPACE_MIDDLE = np.zeros(256, bool)  # and the bytes before those
_SPACE_MIDDLE[[0xC2, 0x80, 0x81, 0x9A]] = True


_LETTER, _POINT = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_POINT[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def spaced_words(data: np.ndarray) -> np.ndarray:
    """Begin a word at each space that follows something other than white space, and
    at punctuation or a line end after a letter or punctuation mark."""
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == 32) & ~sg.SPACE[data[:-1]]
    begins[2:] &= ~(_SPACE_TAIL[data[1:-1]] & _SPACE_MIDDLE[data[:-2]])
    if END_OF_TEXT.encode() not in data.tobytes():  # else the marker would be cut
        letter, point = _LETTER[data], _POINT[data]
        begins[1:] |= letter[:-1] & point[1:]
        begins[1:] |= (data[1:] == 10) & (letter[:-1] | point[:-1])
    return begins


# The longest tokens of repeated white space are made by doubling, so cuts at multiples of a large power of
# two leave its tokens as they are. The splitting pattern overflows on about a million white-space characters.
_BLANKS_AT_ONCE = 1024
_LONG_BLANKS = re.compile(r"([ \t-\r])\1{%d,}" % (4 * _BLANKS_AT_ONCE))


def _parts(word: str) -> list[str]:
    """``word``, cut inside long runs of one white-space character."""
    if len(word) <= 4 * _BLANKS_AT_ONCE:
        return [word]
    cuts = [at for m in _LONG_BLANKS.finditer(word) for at in range(m.start() + _BLANKS_AT_ONCE, m.end() - _BLANKS_AT_ONCE, _BLANKS_AT_ONCE)]
    return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]


_encoders: dict[str, WordEncoder] = {}


def byte_bpe_encoder(rank_file: str) -> WordEncoder:
    """The encoder of a byte-level vocabulary in ``.tiktoken`` form; one per Python
    process and file. The end-of-text marker is one id, as it is for other libraries."""
    if rank_file not in _encoders:
        from tiktoken.load import load_tiktoken_bpe

        ranks = load_tiktoken_bpe(rank_file)
        core = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            marker = END_OF_TEXT.encode()
            lists = [core.encode(t, allowed_special="all") if marker in w else core.encode_ordinary(t) if len(parts := _parts(t)) == 1
                     else [*chain.from_iterable(map(core.encode_ordinary, parts))] for w in words for t in (w.decode("utf-8"),)]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            return np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes

        _encoders[rank_file] = WordEncoder(spaced_words, encode)
    return _encoders[rank_file]
