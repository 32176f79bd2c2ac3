"""Token ids as fixed-length rows that a trainer can map into memory.

Every task packs its own documents, a bounded number of tokens at a time, so no
text crosses the network. Pieces go from the longest to the shortest into the
open row with the least room that still takes them (best-fit decreasing). A segment
tree over the amounts of room finds that row in a few steps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructType

from riverbank.llm import segments as sg
from riverbank.llm.word_ids import byte_bpe_encoder


@dataclass(frozen=True)
class MatrixSettings:
    """``length``: ids of a row. ``end_id`` closes each document, ``pad_id`` fills rows.
    ``block_tokens``: about how many tokens are packed together."""

    length: int = 2048
    end_id: int = 50256
    pad_id: int = 0
    block_tokens: int = 4_000_000


class RoomTree:
    """How many open rows have each amount of room, in a segment tree."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)

    def add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def least(self, need: int) -> int:
        """The smallest room of at least ``need`` that a row has; -1 if none."""
        node = need + self.size
        if self.count[node]:
            return need
        while node > 1:  # up until a right neighbour holds rows, then down to its first
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.size:
                    node *= 2
                    node += not self.count[node]
                return node - self.size
            node >>= 1
        return -1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The row and the offset of every piece, and the number of rows."""
    tree, open_rows = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    row, offset, rows = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        room = tree.least(length)
        if room < 0:
            own, room = rows, capacity
            rows += 1
        else:
            own = open_rows[room].pop()
            tree.add(room, -1)
        row[i], offset[i] = own, capacity - room
        if room > length:
            open_rows[room - length].append(own)
            tree.add(room - length, 1)
    return row, offset, rows


def token_matrix(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                 settings: MatrixSettings = MatrixSettings()) -> DataFrame:
    """One row per packed sequence: ``sequence_id``; ``ids``, ``length`` little-endian unsigned
    32-bit ids; ``positions``, 16 or 32 bits each, that start again at 0 with each segment;
    ``segment_ends``, the cumulative lengths from 0; and per segment its document's id and ``segment_starts``,
    the document's ids before it. Ids after the last segment end are padding.

    Documents longer than a row are cut, and nothing is lost: the segments of a
    document, in order of their starts, are its ids and one end id. Null and empty texts
    are one end id."""
    source = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("t"))
    size, small = settings.length, np.dtype("<u2" if settings.length <= 1 << 16 else "<u4")

    def pack(owners: pa.Array, ids: np.ndarray, totals: np.ndarray, first: int) -> pa.RecordBatch:
        pieces = -(-totals // size)
        doc = np.repeat(np.arange(len(totals)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
        length = np.minimum(totals[doc] - start, size)
        row, offset, rows = best_fit_decreasing(length, size)
        order = np.lexsort((offset, row))
        doc, start, length, row, offset = (x[order] for x in (doc, start, length, row, offset))
        begins = np.cumsum(totals) - totals
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        to = place + np.repeat(row * size + offset, length)
        matrix, positions = np.full(rows * size, settings.pad_id, "<u4"), np.zeros(rows * size, small)
        matrix[to] = ids[place + np.repeat(begins[doc] + start, length)]
        positions[to] = place
        cuts = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
        ends = np.insert(offset + length, cuts[:-1], 0).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(first + np.arange(rows)), _fixed(matrix, rows, 4 * size), _fixed(positions, rows, small.itemsize * size),
             pa.ListArray.from_arrays(pa.array(cuts + np.arange(rows + 1, dtype=np.int32)), pa.array(ends)),
             pa.ListArray.from_arrays(pa.array(cuts), owners.take(pa.array(doc))), pa.ListArray.from_arrays(pa.array(cuts), pa.array(start))],
            ["sequence_id", "ids", "positions", "segment_ends", "segment_docs", "segment_starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe_encoder(rank_file)
        first = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        tokens = 0
        for batch in sg.text_slices(batches, "t"):
            ids, at = encoder.ids(*sg.text_bytes(batch.column("t")))
            held.append((batch.column("id"), np.insert(ids, at[1:], settings.end_id), np.diff(at) + 1))
            tokens += len(held[-1][1])
            if tokens >= settings.block_tokens:
                out = pack(*_joined(held), first)
                first, tokens, held = first + out.num_rows, 0, []
                yield from _in_parts(out)
        if held:
            yield from _in_parts(pack(*_joined(held), first))

    schema = StructType.fromDDL("sequence_id long, ids binary, positions binary, segment_ends array<int>")
    schema = schema.add("segment_docs", ArrayType(source.schema["id"].dataType)).add("segment_starts", ArrayType(LongType()))
    return source.mapInArrow(run, schema)


def _fixed(values: np.ndarray, rows: int, width: int) -> pa.Array:
    """A binary column of ``rows`` equally long values."""
    offsets = np.arange(rows + 1, dtype=np.int64) * width
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())


def _joined(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return pa.concat_arrays([h[0] for h in held]), np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])


def _in_parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def write_token_matrix(docs: DataFrame, path: str, rank_file: str, **options) -> DataFrame:
    """Write the packed rows as Parquet under ``path``, which must not exist yet, and read them back."""
    token_matrix(docs, rank_file, **options).write.mode("errorifexists").parquet(path)
    return docs.sparkSession.read.parquet(path)


def token_matrix_of_documents(spark, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as packed rows of 2,048 ids."""
    rank_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return token_matrix(spark.read.parquet(f"{base_dir}/documents.parquet"), rank_file)
