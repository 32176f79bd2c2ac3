"""Reading CSV exports whose quoted values hold line breaks, in as many tasks as their size asks for.

Spark's multi-line reader gives each file to one task, and its line reader tears such records
apart. Here files are split into blocks of lines as plain text is. A line break ends a record only
if an even number of quotes stands before it, so counting the quotes of each block tells whether
the next one begins inside a value. Each block then puts its own records together, and only those that cross
from one block into another, one per block at most, are joined across tasks.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbank.session import checkpoint

# Cells that mean "no value" in the bank's exports, quoted or not.
NULL_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_WHOLE, _OPENS, _CONTINUES = range(3)


def _joined(lines: pa.Array, begins: np.ndarray, end: int) -> pa.Array:
    """One text for the lines from each of ``begins`` to the next, and to ``end`` for the last."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(begins, end).astype(np.int32)), lines), "\n")


class _Block:
    """Puts the records of one block of lines together; it may begin and end inside a record."""

    def __init__(self, inside: bool):
        self.inside = inside
        self.open: list[str] = []  # what has been read of a record that may go on
        self.kind = _CONTINUES     # whether that record began in this block

    def add(self, lines: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        inside = (np.append(0, np.cumsum(quotes)) + self.inside) % 2 == 1  # before each line, and after the last
        begins = np.flatnonzero(~inside[:-1])
        head = begins[0] if len(begins) else len(lines)
        self.inside = bool(inside[-1])
        if head:
            self.open += _joined(lines, np.zeros(1), head).to_pylist()
        if len(begins):
            yield from self.close(ended=True)
            last = begins[-1] if self.inside else len(lines)
            yield _WHOLE, _joined(lines, begins[begins < last], last)
            if self.inside:
                self.open, self.kind = _joined(lines, begins[-1:], len(lines)).to_pylist(), _OPENS

    def close(self, ended: bool) -> Iterator[tuple[int, pa.Array]]:
        if self.open:
            yield _WHOLE if ended and self.kind == _OPENS else self.kind, pa.array(["\n".join(self.open)])
        self.open, self.kind = [], _CONTINUES


def _block_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, place = None, None
    for batch in batches:
        file, start = batch.column("file").to_numpy(), batch.column("start").to_numpy()
        cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
        for at, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            out = []
            if place != (file[at], start[at]):
                out += [(*place, found) for found in block.close(not block.inside)] if block else []
                block, place = _Block(batch.column("inside")[at].as_py()), (file[at], start[at])
                at += start[at] == 0  # the header
            out += [(*place, found) for found in block.add(batch.column("value").slice(at, end - at))]
            yield from map(_record_rows, out)
    if block:
        yield from (_record_rows((*place, found)) for found in block.close(not block.inside))


def _record_rows(found: tuple) -> pa.RecordBatch:
    file, start, (kind, texts) = found
    same = [pa.array(np.full(len(texts), x, t)) for x, t in ((file, np.int64), (start, np.int64), (kind, np.int32))]
    return pa.RecordBatch.from_arrays([*same, texts], ["file", "start", "kind", "record"])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block of lines: whether it begins ``inside`` a value, and its file's ``header`` if it is the first."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.withColumn("at", F.monotonically_increasing_id()).groupBy("file", "start").agg(
        F.sum(quotes).alias("quotes"), F.min_by(F.when(F.col("start") == 0, F.col("value")), "at").alias("header"))
    return counted.select("file", "start", "header", F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False)).alias("inside"))


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """``file`` and ``record`` (the text with its quotes) of all records but the headers. Blank lines between records are left out."""
    begun_inside = F.broadcast(blocks.where("inside").select("file", "start", "inside"))  # at most one short row per block of input
    found = lines.join(begun_inside, ["file", "start"], "left").withColumn("inside", F.coalesce("inside", F.lit(False))).mapInArrow(
        _block_records, "file long, start long, kind int, record string")
    up_to = Window.partitionBy("file").orderBy("start", F.col("kind").desc()).rowsBetween(Window.unboundedPreceding, 0)
    pieces = found.where(F.col("kind") != _WHOLE).withColumn("number", F.count_if(F.col("kind") == _OPENS).over(up_to))
    piece = F.struct("start", F.col("kind") == _OPENS, "record")
    crossing = pieces.groupBy("file", "number").agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(piece)), lambda p: p["record"]), "\n").alias("record"))
    whole = found.where(F.col("kind") == _WHOLE).select("file", "record").unionByName(crossing.select("file", "record"))
    return whole.withColumn("record", F.regexp_replace("record", "\r\\z", "")).where("record <> ''")


def read_csv_export(spark: SparkSession, path: str, columns: list[str], null_tokens=NULL_TOKENS) -> DataFrame:
    """A CSV export as text columns: commas, UTF-8, a header line in every file, and quotes, doubled inside
    values. Columns are bound by header name, whatever their order, and others are ignored; a missing
    one is an error. Empty cells and cells that are exactly one of ``null_tokens`` are null. All
    else stays as it is: spaces, quotes, backslashes and line breaks."""
    lines = _lines(spark, path)
    blocks = checkpoint(_blocks(lines))
    headers = blocks.where(F.col("header").isNotNull())
    records, parts = _records(lines, blocks), []
    orders = [r.header for r in headers.select("header").distinct().collect()]  # one per order of columns
    for header in orders:
        names = next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]))
        if missing := [c for c in columns if c not in names]:
            raise ValueError(f"{path} lacks columns {missing}")
        own = records if len(orders) == 1 else records.join(headers.where(F.col("header") == header), "file", "left_semi")
        cells = own.select(F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))), {"escape": '"'}).alias("r"))
        values = {c: F.col(f"r.c{names.index(c)}") for c in columns}
        parts.append(cells.select(*[F.when((v != "") & ~v.isin(*null_tokens), v).alias(c) for c, v in values.items()]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
