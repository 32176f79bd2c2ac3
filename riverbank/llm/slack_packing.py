"""Pack documents into as few training sequences as possible: minimum bin slack.

Only the number of pieces of each length matters for which lengths share a
sequence, and there are no more lengths than tokens in a sequence. So the plan is made
from that small histogram, whatever the number of documents: for the longest
length left, subset sums over the others, as one bitset, find the fullest sequence
that can be made. It is taken as often as the pieces allow. Then every piece finds its
place by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbank.llm import segments as sg
from riverbank.llm.word_ids import byte_bpe_encoder
from riverbank.session import checkpoint


@dataclass(frozen=True)
class PackingSettings:
    """``capacity``: tokens of a sequence. ``end_id`` closes every document."""

    capacity: int = 2048
    end_id: int = 0


def fullest(counts: list[int], room: int) -> list[int]:
    """Lengths, longest first, that fill ``room`` as far as possible, none more
    often than ``counts`` has it."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in range(min(room, len(counts) - 1), 0, -1):
        left = min(counts[length], room // length)
        part = 1
        while left > 0:  # 1, 2, 4... pieces at once reach every number of them
            take = min(part, left)
            before = reach
            reach = (reach | reach << (take * length)) & within
            steps.append((length, take, before))
            left, part = left - take, part * 2
        if reach >> room & 1:
            break
    total, out = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            out += [length] * take
            total -= length * take
    return sorted(out, reverse=True)


def plan_sequences(counts: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """(how many sequences, the lengths in each of them) that use up ``counts``, where
    ``counts[n]`` pieces have ``n`` tokens."""
    counts, plan = list(counts), []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            lengths = [longest, *fullest(counts, capacity - longest)]
            counts[longest] += 1
            times = min(counts[n] // lengths.count(n) for n in set(lengths))
            for n in lengths:
                counts[n] -= times
            plan.append((times, lengths))
    return plan


def _pieces(docs: DataFrame, id_col: str, text_col: str, rank_file: str, settings: PackingSettings) -> DataFrame:
    """One row per piece; ``part`` and ``nth`` number the pieces of a length."""
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("t"))
    size = settings.capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = byte_bpe_encoder(rank_file), TaskContext.get().partitionId()
        met = np.zeros(size + 1, np.int64)
        for batch in sg.text_slices(batches, "t"):
            ids, at = encoder.ids(*sg.text_bytes(batch.column("t")))
            ids = np.insert(ids, at[1:], settings.end_id).astype("<u4")
            at = at + np.arange(len(at))
            totals = np.diff(at)
            pieces = -(-totals // size)
            row = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (totals - (pieces - 1) * size)[row]  # the first piece takes what is over
            length = np.where(piece == 0, head, size)
            start = np.where(piece == 0, 0, head + (piece - 1) * size)
            begin = at[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(row), np.int64)
            nth[order] = met[ranked] + np.arange(len(row)) - np.searchsorted(ranked, ranked)
            met += np.bincount(length, minlength=size + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64()), pa.array(np.full(len(row), part, np.int32)), pa.array(nth)],
                ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    numbers = StructType.fromDDL("piece int, start long, length long, ids_crc32 long, part int, nth long")
    return source.mapInArrow(run, StructType([source.schema["id"], *numbers.fields]))


def _places(plan: list[tuple[int, list[int]]]) -> list[np.ndarray]:
    """For runs of pieces of one length: length, first number, pieces per sequence, first
    sequence and the offset of the first of them."""
    used: dict[int, int] = {}
    rows, first = [], 0
    for times, lengths in plan:
        offset = 0
        for length in dict.fromkeys(lengths):
            each = lengths.count(length)
            rows.append((length, used.get(length, 0), each, first, offset))
            used[length] = used.get(length, 0) + times * each
            offset += each * length
        first += times
    return [np.array(c, np.int64) for c in zip(*sorted(rows))] if rows else [np.zeros(0, np.int64)] * 5


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   settings: PackingSettings = PackingSettings()) -> DataFrame:
    """One row per piece of a document: its id, ``piece``, ``start`` (the document's ids before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that sequence.

    Only documents longer than a sequence are cut. Null and empty texts are one
    end id. Repeated rows and null ids are packed like any other."""
    pieces = checkpoint(_pieces(docs, id_col, text_col, rank_file, settings))  # fixes the numbers
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = [0] * (settings.capacity + 1)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        counts[row["length"]] = row["n"]
    lengths, firsts, each, sequences, offsets = _places(plan_sequences(counts, settings.capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(per_part.select("part", "length", before.alias("before")), ["part", "length"]).select(
        F.col("id"), "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth"))
    group = np.searchsorted(lengths, np.arange(settings.capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = group[n] + np.searchsorted(firsts[group[n]:group[n + 1]], nth[own], side="right") - 1
            rank = nth - firsts[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank // each[at]), pa.array(offsets[at] + rank % each[at] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    schema = StructType(numbered.schema.fields[:5]).add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in sequences of 2,048 tokens."""
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), rank_file)
