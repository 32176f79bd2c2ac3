"""Groups of identical texts, found through an index of texts already known.

The index holds the SHA-256 digest of every distinct known text, dealt into buckets of some
2,000. A bucket has a minimal perfect hash: a few bits per text that send each of its digests to
a slot of its own, with no slot empty. The slot holds the whole digest, so a text is known only if all
32 bytes agree, and says which row stays of that text and how many there are.

New texts are counted per digest first, so a text with a billion copies is looked up once. Those
found in the index join the group of their slot; the others form groups of their own, which get a second
perfect hash beside the first. Then every row finds its group through the slots. Buckets with many rows are
split over several tasks, each with its own copy of the bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbank.llm import segments as sg
from riverbank.llm.frames import held_out
from riverbank.session import checkpoint

PER_BUCKET = 2048
SPACE_PER_KEY = 1.5


@dataclass
class PerfectHash:
    """A minimal perfect hash of distinct digests, given as rows of four 64-bit numbers.

    Each level sends the remaining digests to places of a bit array and keeps those that
    have a place to themselves. A digest's slot is the number of kept places before its own."""

    sizes: np.ndarray
    bits: np.ndarray

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (sg.mix(digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        sizes, bits = [], [np.zeros(0, bool)]
        while len(digests):
            sizes.append(int(SPACE_PER_KEY * len(digests)) + 8)
            place = cls._places(digests, len(sizes), sizes[-1])
            bits.append(np.bincount(place, minlength=sizes[-1]) == 1)
            digests = digests[~bits[-1][place]]
        return cls(np.array(sizes, np.int64), np.concatenate(bits))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, and any slot or -1 for digests that the hash was not built from."""
        out, rank, begin = np.full(len(digests), -1), np.cumsum(self.bits) - 1, 0
        open_ = np.arange(len(digests))
        for level, size in enumerate(self.sizes.tolist(), 1):
            place = begin + self._places(digests[open_], level, size)
            kept = self.bits[place]
            out[open_[kept]] = rank[place[kept]]
            open_, begin = open_[~kept], begin + size
        return out


def _numbers(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


class Slots:
    """A perfect hash with the groups in its slots: digest, row and id that stay, number of rows."""

    def __init__(self, hashed: PerfectHash, digests: np.ndarray, groups: pa.Table):
        self.hashed, self.digests, self.groups = hashed, digests, groups

    @classmethod
    def of(cls, groups: pa.Table) -> Slots:
        digests = _numbers(groups.column("digest"))
        hashed = PerfectHash.of(digests)
        order = np.argsort(hashed.slots(digests))
        return cls(hashed, digests[order], groups.select(["row", "id", "size"]).take(order))

    @classmethod
    def stored(cls, row: dict, kind: pa.DataType) -> Slots:
        n = int(np.sum(row["levels"])) if row["levels"] else 0
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=n).astype(bool)
        groups = pa.table({"row": pa.array(row["rows"], pa.int64()), "id": pa.array(row["ids"], kind), "size": pa.array(row["sizes"], pa.int64())})
        return cls(PerfectHash(np.array(row["levels"], np.int64), bits), np.frombuffer(row["digests"], np.uint64).reshape(-1, 4), groups)

    def row(self, bucket: int, part: int) -> dict:
        return {"bucket": bucket, "part": part, "levels": self.hashed.sizes.tolist(), "bits": np.packbits(self.hashed.bits).tobytes(),
                "digests": self.digests.tobytes(), **{f"{c}s": self.groups.column(c).to_pylist() for c in ("row", "id", "size")}}

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot whose digest equals each given one in every byte, or -1."""
        slots = self.hashed.slots(digests)
        known = np.flatnonzero(slots >= 0)
        return np.where(np.isin(np.arange(len(digests)), known[(self.digests[slots[known]] == digests[known]).all(1)]), slots, -1)


def _digests(docs: DataFrame, id_col: str, text_col: str, known: Column, row: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(row.alias("row"), F.col(id_col).alias("id"), F.coalesce(known, F.lit(False)).alias("known"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _groups(rows: DataFrame) -> DataFrame:
    """One row per bucket and digest: the row with the largest id (then the last) and the number of rows."""
    found = rows.groupBy("bucket", "digest").agg(F.max(F.struct("id", "row")).alias("last"), F.count(F.lit(1)).alias("size"))
    return found.select("bucket", "digest", "last.row", "last.id", "size")


def _index_table(rows: list[dict], id_type: pa.DataType) -> pa.Table:
    numbers = pa.list_(pa.int64())
    return pa.Table.from_pylist(rows, pa.schema({"bucket": pa.int64(), "part": pa.int32(), "levels": numbers, "bits": pa.binary(), "digests": pa.binary(),
                                                 "rows": numbers, "ids": pa.list_(id_type), "sizes": numbers}))


def index_groups(groups: DataFrame) -> DataFrame:
    """The index of known texts: one row per bucket with its perfect hash and slots."""
    def build(table: pa.Table) -> pa.Table:
        return _index_table([Slots.of(table).row(table.column("bucket")[0].as_py(), 0)], table.column("id").type)

    return groups.groupBy("bucket").applyInArrow(build, StructType.fromDDL(
        "bucket long, part int, levels array<long>, bits binary, digests binary, rows array<long>, "
        f"ids array<{groups.schema['id'].dataType.simpleString()}>, sizes array<long>"))


def extend_index(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Look up newly arrived groups. Known texts grow the group in their slot, and the largest id
    stays; unknown ones get slots of their own, as part 1 of the bucket."""
    def merge(stored: pa.Table, arrived: pa.Table) -> pa.Table:
        kind = stored.column("ids").type.value_type if stored.num_rows else arrived.column("id").type
        bucket = (stored if stored.num_rows else arrived).column("bucket")[0].as_py()
        old = Slots.stored(stored.to_pylist()[0], kind) if stored.num_rows else None
        slot = old.find(_numbers(arrived.column("digest"))) if old and arrived.num_rows else np.full(arrived.num_rows, -1)
        out = []
        if old:
            row = old.row(bucket, 0)
            for at, last, id_, size in zip(slot.tolist(), *(arrived.column(c).to_pylist() for c in ("row", "id", "size"))):
                if at >= 0:
                    row["sizes"][at] += size
                    before = row["ids"][at]
                    if id_ is not None and (before is None or (id_, last) > (before, row["rows"][at])) or id_ is before is None and last > row["rows"][at]:
                        row["ids"][at], row["rows"][at] = id_, last
            out.append(row)
        if (slot < 0).any():
            out.append(Slots.of(arrived.filter(pa.array(slot < 0))).row(bucket, 1))
        return _index_table(out, kind)

    return index.groupBy("bucket").cogroup(groups.groupBy("bucket")).applyInArrow(merge, index.schema)


def _resolve(rows: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """Each row with the group that its digest's slot holds."""
    most = max(2 * PER_BUCKET, n // 10_000)  # so at most 10,000 buckets are split
    full = F.broadcast(rows.groupBy("bucket").count().where(F.col("count") > most).select("bucket", F.ceil(F.col("count") / most).cast("int").alias("tasks")))
    tasks = F.coalesce("tasks", F.lit(1))
    rows = rows.join(full, "bucket", "left").withColumn("task", F.pmod(F.xxhash64("row"), tasks)).drop("tasks")
    index = index.join(full, "bucket", "left").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), tasks.cast("long") - 1))).drop("tasks")
    schema = rows.select("row", "id", "digest").schema.add("keep_id", rows.schema["id"].dataType).add("group_size", "long").add("kept", "boolean")

    def look_up(own: pa.Table, stored: pa.Table) -> pa.Table:
        own = own.select(["row", "id", "digest"])
        digests, out = _numbers(own.column("digest")), []
        for row in stored.to_pylist():
            slots = Slots.stored(row, own.column("id").type)
            found = slots.find(digests)
            mine = np.flatnonzero(found >= 0)
            part, group = own.take(mine), slots.groups.take(found[mine])
            kept = pa.compute.equal(part.column("row"), group.column("row"))
            out.append(part.append_column("keep_id", group.column("id")).append_column("group_size", group.column("size")).append_column("kept", kept))
        return pa.concat_tables(out)

    return rows.groupBy("bucket", "task").cogroup(index.groupBy("bucket", "task")).applyInArrow(look_up, schema)


def _grouped(digests: DataFrame) -> DataFrame:
    stored = checkpoint(digests)  # row numbers have to stay as they are
    n = stored.count()
    rows = stored.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(-(-n // PER_BUCKET) or 1).cast("long")))
    index = extend_index(index_groups(_groups(rows.where("known"))), _groups(rows.where("NOT known")))
    return _resolve(rows, checkpoint(index), n)


def identical_texts(docs: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the row that stays of its text),
    ``group_size``, ``kept`` and ``text_sha256``.

    ``known`` marks the rows that the index of known texts is built from; the others are looked up
    in it. The result is the same whichever they are. Of equal texts, exactly one row stays: the one with
    the largest id. A null id counts as smaller than any other. A null text counts as empty.
    Other columns are left out. An empty table gives an empty one."""
    found = _grouped(_digests(docs, id_col, text_col, known, F.monotonically_increasing_id()))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_identical(docs: DataFrame, known: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    at, text = names[docs.columns.index(id_col)], names[docs.columns.index(text_col)]
    stored = checkpoint(docs.withColumn("is known", known).toDF(*names, "known").withColumn("row", F.monotonically_increasing_id()))
    kept = _grouped(_digests(stored, at, text, F.col("known"), F.col("row"))).where("kept").select("row")
    return stored.join(kept, "row", "left_semi").select(*names).toDF(*docs.columns)


def identical_documents(spark, base_dir: str) -> DataFrame:
    """Identical texts among all documents. Half of them, by a hash of their ids, serve as the known ones."""
    return identical_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), held_out("doc_id", 2, 0))
