"""Passages that repeat themselves word for word, such as looping output or stuck templates.

A run is a stretch of words with a period: words that far apart are equal, the stretch
holds two periods at least, and no neighbouring word extends it.

The words of a text are appended one after another. Every completed block of a
power-of-two size keeps a catcher, which waits for the block to recur between two and four
block sizes later. For each appended word, and for each size, the suffix that the word
completes is compared with just two catchers, by a name of its words that is put together from the names
of its halves. A recurring block is the inside of a square of that distance. Blocks that recur side by side
merge into one run, and its ends are found by ever smaller suffix comparisons.
Work per word grows with the logarithm of the text's length, whatever it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm import segments as sg
from riverbank.llm.frames import map_texts

MIN_WORDS = 12
PORTION = 1 << 19
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class SquareCatcher:
    """Finds the runs of a growing sequence of 64-bit codes. ``longest`` bounds the length
    of a run where that is known, as for many short texts behind one another."""

    def __init__(self, longest: int | None = None):
        self.longest = longest
        self.names = [np.zeros(0, np.uint64)]  # names[k][i]: the 2**k codes from i on
        self.caught: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]  # per size: distances, blocks

    def append(self, codes: np.ndarray) -> None:
        """Advance all catchers over new codes."""
        fresh, level = codes, 0
        while len(fresh):
            size = 1 << level
            known = len(self.names[level])
            names = self.names[level] = np.concatenate([self.names[level], fresh])
            at = np.arange(known, len(names))
            for back in range(2 if level else 1, 4):
                late = at[at >= back * size]
                block = (late // size - back) * size
                hit = np.flatnonzero(names[late] == names[block])
                self.caught[level].append((late[hit] - block[hit], block[hit]))
            level += 1
            if self.longest is not None and 8 * size > self.longest:
                break
            if level == len(self.names):
                self.names.append(np.zeros(0, np.uint64))
                self.caught.append([])
            halves = names[len(self.names[level]):]
            fresh = sg.mix(halves[:max(0, len(halves) - size)] * _LEFT + halves[size:] * _RIGHT)

    def _advance(self, level: int, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
        """Move ``at`` by at most ``2**level - 1`` places while codes ``distance`` apart stay equal:
        onwards for ``step`` 1, backwards for -1."""
        for k in range(level - 1, -1, -1):
            names, size = self.names[k], 1 << k
            here = at if step > 0 else at - size
            inside = (here >= 0) & (here + distance < len(names))
            here = np.where(inside, here, 0)
            equal = inside & (names[here] == names[np.where(inside, here + distance, 0)])
            at = at + step * size * equal
        return at

    def runs(self, min_length: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and smallest period of every run so far, in this order."""
        found = [(np.zeros(0, np.int64),) * 3]
        for level, caught in enumerate(self.caught):
            if not caught:
                continue
            distance, block = (np.concatenate(x) for x in zip(*caught))
            order = np.lexsort((block, distance))
            distance, block = distance[order], block[order]
            begins = np.append(True, (distance[1:] != distance[:-1]) | (block[1:] != block[:-1] + (1 << level)))[:len(block)]
            first = np.flatnonzero(begins)
            last = np.append(first[1:], len(block))[:len(first)] - 1
            distance, left, right = distance[first], block[first], block[last] + (1 << level)
            left, right = self._advance(level, left, distance, -1), self._advance(level, right, distance, 1)
            whole = (right - left >= distance) & (right - left + distance >= min_length)
            found.append((left[whole], (right - left + distance)[whole], distance[whole]))
        start, length, period = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        smallest = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]  # others are its multiples
        start, length, period = start[smallest], length[smallest], period[smallest]
        order = np.lexsort((period, start))
        return start[order], length[order], period[order]


def _runs_of_texts(found: sg.Segments, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of many texts, as places in their common list of words. A code that
    occurs once stands between texts, so no run crosses from one to the next."""
    sizes = np.diff(found.row_offsets)
    codes = np.insert(found.hashes(), found.row_offsets[1:-1], sg.mix(np.arange(1, found.n_rows, dtype=np.uint64)))
    catcher = SquareCatcher(int(sizes.max(initial=0)))
    for at in range(0, len(codes), PORTION):
        catcher.append(codes[at:at + PORTION])
    start, length, period = catcher.runs(min_words)
    gaps = found.row_offsets[1:-1] + np.arange(found.n_rows - 1)
    return start - np.searchsorted(gaps, start), length, period


def _without_repeats(found: sg.Segments, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """The texts' words, joined by one space, without those that repeat a run's first period."""
    change = np.bincount(start + period, minlength=len(found) + 1) - np.bincount(start + length, minlength=len(found) + 1)
    kept = np.flatnonzero(np.cumsum(change)[:len(found)] == 0)
    follows = np.flatnonzero(np.diff(found.rows[kept]) == 0)
    spaces = found.ends[kept[follows]]
    shown = np.zeros(len(found.data) + 1, np.int8)
    np.add.at(shown, found.starts[kept], 1)
    np.add.at(shown, found.ends[kept], -1)
    shown = np.cumsum(shown[:-1], dtype=np.int8).astype(bool)
    data = found.data.copy()
    data[spaces], shown[spaces] = 32, True
    bytes_of = found.ends[kept] - found.starts[kept]
    bytes_of[follows] += 1
    offsets = np.append(0, np.cumsum(np.bincount(found.rows[kept], bytes_of, found.n_rows).astype(np.int64)))
    return pa.LargeStringArray.from_buffers(found.n_rows, pa.py_buffer(offsets), pa.py_buffer(data[shown])).cast(pa.string())


def find_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without its text, plus ``runs`` (start and length in words, smallest period;
    by start, then period) and ``collapsed``, the text's words joined by one space, where
    each run keeps its first period only.

    Words are separated by ASCII white space. A null, empty or blank text has no runs and
    collapses to an empty text. Repeated rows each get their own result, an empty table an
    empty one, and columns of ``docs`` keep their values even if they share a result's name."""
    def run(texts: pa.Array) -> list[pa.Array]:
        found = sg.words(*sg.text_bytes(texts))
        start, length, period = _runs_of_texts(found, min_words)
        row = found.rows[start]
        parts = [pa.array(x.astype(np.int64)) for x in (start - found.row_offsets[row], length, period)]
        offsets = np.searchsorted(row, np.arange(found.n_rows + 1)).astype(np.int32)
        runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
        return [runs, _without_repeats(found, start, length, period)]

    return map_texts(docs, text_col, "runs array<struct<start: long, length: long, period: long>>, collapsed string", run)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per text: the number of runs, the longest one (ties: the first, then the smallest
    period) and how often it repeats in thousandths, and digests of all runs and of the collapsed text."""
    runs = find_runs(docs.select(F.col(id_col), F.col(text_col)), text_col, min_words)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return runs.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"), F.floor(F.expr("1000 * longest.length div -longest.shorter")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
