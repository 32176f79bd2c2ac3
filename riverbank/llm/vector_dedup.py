"""Near-duplicate vectors by exact cosine similarity, with 8-bit products first.

Different vectors are packed into tiles, and every pair of tiles is compared once. Unit vectors are
rounded to 8-bit integers. The length of each one's rounding error is known, which bounds
how far the product of two rounded vectors can be from the true one. Only pairs that may
reach the threshold within that bound are computed again in double precision, so
no link is lost or made up. Equal vectors are compared once, however many there are.

The work grows with the square of the number of different vectors. What is written grows only with
their number: tasks read the stored tiles that they compare, so no tile is copied for each of its partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from riverbank.llm.links import connected_components
from riverbank.session import checkpoint

TILE_VECTORS = 6000
# Numbers of one tile, which bounds its vectors if they are long.
TILE_VALUES = 1 << 21
_ROWS = 256


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit whole numbers, kept as floats in which their products are exact, the scale of
    each vector and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole.astype(np.float32 if unit.shape[1] <= 1000 else np.float64), scale, error + 1e-12


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """A matrix that is true where the cosine of a left and a right unit vector reaches ``threshold``."""
    a, a_scale, a_error = _quantised(left)
    b, b_scale, b_error = _quantised(right)
    out, across = np.zeros((len(left), len(right)), bool), np.ascontiguousarray(b.T)
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, where |x'| <= 1 + |x - x'|
    needed, slack = (threshold - a_error) / a_scale, (1 + a_error) / a_scale
    # What the product must reach with any right vector: one comparison rules out most pairs.
    least = needed - slack * b_error.max()
    least = np.where(least > 0, least / b_scale.max(), least / b_scale.min())
    least = (least - 1e-6 * np.abs(least)).astype(a.dtype)
    for at in range(0, len(left), _ROWS):
        rows = slice(at, at + _ROWS)
        product = a[rows] @ across
        near = np.flatnonzero(product >= least[rows, None])
        if len(near) > 0.02 * product.size:
            out[rows] = left[rows] @ right.T >= threshold
            continue
        i, j = np.divmod(near, len(right))
        may = product[i, j] * b_scale[j] + slack[at + i] * b_error[j] >= needed[at + i]
        i, j = at + i[may], j[may]
        out[i, j] = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return out


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few links (row, column) that connect all that ``linked`` connects."""
    links, rows_left = [], linked.any(axis=1)
    columns_left = np.ones(linked.shape[1], bool)
    while rows_left.any():
        front = np.array([int(np.argmax(rows_left))])
        rows_left[front] = False
        while len(front):
            new = np.flatnonzero(linked[front].any(axis=0) & columns_left)
            columns_left[new] = False
            links += [(int(front[k]), int(j)) for j, k in zip(new, linked[np.ix_(front, new)].argmax(axis=0))]
            more = np.flatnonzero(linked[:, new].any(axis=1) & rows_left) if len(new) else new
            rows_left[more] = False
            links += [(int(i), int(new[k])) for i, k in zip(more, linked[np.ix_(more, new)].argmax(axis=1))] if len(more) else []
            front = more
    return links


def _link_counts(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many copies each left and each right vector is linked with."""
    of_left, of_right = np.zeros(len(left)), np.zeros(len(right))
    for at in range(0, len(left), _ROWS):
        i, j = np.nonzero(linked[at:at + _ROWS])
        of_left[at:at + _ROWS] = np.bincount(i, right[j], len(of_left[at:at + _ROWS]))
        of_right += np.bincount(j, left[at + i], len(right))
    return of_left.astype(np.int64), of_right.astype(np.int64)


def _tiles(different: DataFrame, tile_vectors: int, number: type) -> DataFrame:
    """Pack rows (key, copies, v) into one row per tile of vectors with the same length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, made = {}, TaskContext.get().partitionId() << 32

        def tile(size: int, parts: list, rows: int) -> pa.RecordBatch:
            nonlocal made
            made += 1
            joined = [np.concatenate(column) for column in zip(*parts)]
            waiting[size] = [tuple(column[rows:] for column in joined)]
            return pa.RecordBatch.from_arrays([pa.array([made]), pa.array([size], pa.int32()), *[pa.array([c[:rows].tobytes()], pa.binary()) for c in joined]],
                                              ["tile", "size", "keys", "copies", "vectors"])

        for batch in batches:
            sizes = pc.list_value_length(batch.column("v"))
            for size in pc.unique(sizes).to_pylist():
                rows = batch.filter(pc.equal(sizes, size))
                most = max(1, min(tile_vectors, TILE_VALUES // size))
                waiting.setdefault(size, []).append((rows.column("key").to_numpy(), rows.column("copies").to_numpy(),
                                                     rows.column("v").flatten().to_numpy().astype(number, copy=False).reshape(-1, size)))
                while sum(len(part[0]) for part in waiting[size]) >= most:
                    yield tile(size, waiting[size], most)
        for size, parts in list(waiting.items()):
            if rows := sum(len(part[0]) for part in parts):
                yield tile(size, parts, rows)

    return different.select("key", "copies", "v").mapInArrow(pack, "tile long, size int, keys binary, copies binary, vectors binary")


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.95, tile_vectors: int = TILE_VECTORS) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other rows with a cosine of at
    least ``threshold``), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own).

    Null, empty and zero vectors and those with null or non-finite parts have no links;
    vectors of different lengths have none with each other. Repeated rows are linked."""
    kind = vectors.schema[vector_col].dataType.elementType
    kind, number = ("float", np.float32) if isinstance(kind, FloatType) else ("double", np.float64)
    good = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast(f"array<{kind}>").alias("v"))
    rows = rows.select("id", F.when(good, F.col("v")).alias("v")).withColumn("key", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    different = rows.where("key is not null").groupBy("key").agg(F.first("v").alias("v"), F.count("*").alias("copies"))
    # Few tasks pack the tiles, so that most tiles are full.
    tiles = checkpoint(_tiles(different.coalesce(math.ceil(max(1, vectors.count()) / (4 * tile_vectors))), tile_vectors, number))

    def units(size: int, data: bytes) -> np.ndarray:
        v = np.frombuffer(data, number).reshape(-1, size).astype(np.float64)
        v = v / np.abs(v).max(axis=1, keepdims=True)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, root = np.zeros(0, np.int64), np.zeros(0, np.int64), {}  # of all pairs of tiles in this task

        def find(key: int) -> int:
            while (up := root.setdefault(key, key)) != key:
                root[key] = key = root[up]
            return key

        for batch in batches:
            for pair in range(len(batch)):
                row = {name: batch.column(name)[pair].as_py() for name in batch.schema.names}
                same = row["tile"] == row["tile_2"]
                a, b = (np.frombuffer(row[name], np.int64) for name in ("keys", "keys_2"))
                linked = linked_pairs(units(row["size"], row["vectors"]), units(row["size"], row["vectors_2"]), threshold)
                if same:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                of_a, of_b = _link_counts(linked, *(np.frombuffer(row[name], np.int64) for name in ("copies", "copies_2")))
                more, n = (a, of_a) if same else (np.append(a, b), np.append(of_a, of_b))
                keys, place = np.unique(np.append(keys, more[n > 0]), return_inverse=True)
                total = np.zeros(len(keys), np.int64)
                np.add.at(total, place, np.append(counts, n[n > 0]))
                counts = total
                for i, j in _spanning(linked):
                    root[find(int(a[i]))] = find(int(b[j]))
        up = np.array([find(key) for key in root], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(keys, np.array(list(root), np.int64))), pa.array(np.append(keys, up)),
                                          pa.array(np.append(counts, np.zeros(len(up), np.int64)))], ["a", "b", "n"])

    # Each task reads the tiles of two partitions and compares them, without a shuffle. Two tiles meet
    # twice, once each way round; a hash picks the way, so that all tasks have about as many pairs to compare.
    others = tiles.toDF(*[f"{name}_2" for name in tiles.columns])
    way = F.xxhash64(F.least("tile", "tile_2"), F.greatest("tile", "tile_2")) % 2 == 0
    once = (F.col("tile") == F.col("tile_2")) | ((F.col("tile") < F.col("tile_2")) == way)
    pairs = tiles.join(others.hint("shuffle_replicate_nl"), (F.col("size") == F.col("size_2")) & once)
    found = checkpoint(pairs.drop("size_2").mapInArrow(compare, "a long, b long, n long"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("n = 0").select("a", "b"))
    ids = checkpoint(rows.select("id", "key"))
    named = ids.where("key is not null").groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    named = named.join(counts, "key", "left").join(groups.withColumnRenamed("item", "key"), "key", "left").select(
        "key", "least", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "key").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("key", "n_links", "component_id")
    return ids.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def similar_embeddings(spark, base_dir: str) -> DataFrame:
    """Links and groups of all vectors whose cosine is 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
