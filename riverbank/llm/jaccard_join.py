"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact up to collisions of 64-bit hashes. It runs in four steps:

1. Every shingle is counted over all documents. Only shingles of two or more
   different documents matter from here on: the others cannot be in an
   intersection. A document whose own shingles are too many drops out.
2. Shingles are ordered from rare to common. Each remaining document takes a
   prefix of that order. Two similar documents must share ``m`` shingles
   when their prefixes are ``m - 1`` longer than the shortest safe one. Each
   document picks the ``m`` with the least estimated cost.
3. Documents that share a prefix shingle meet in the cell of that shingle's most
   typical document. Members similar to it are linked at once. Only the others are
   compared with the rest of the cell, so a large group of copies does not
   become a list of all its pairs. Large cells are cut into tiles.
4. Links become components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm import segments as sg
from riverbank.llm.links import connected_components
from riverbank.session import checkpoint


@dataclass(frozen=True)
class JaccardSettings:
    """``similarity`` is in hundredths, so that thresholds are exact integers.
    ``range_chars``: text characters per range of shingle hashes that one task counts.
    ``tile_documents`` and ``tile_shingles`` bound what one task compares.
    ``verify_cost``: cost of checking a candidate, in list entries read."""

    width: int = 5
    similarity: int = 75
    longest_match: int = 4
    verify_cost: float = 8.0
    range_chars: int = 10_000_000
    tile_documents: int = 1500
    tile_shingles: int = 1_000_000


def _shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (hash, row) pairs sorted by hash, each text's number of distinct
    shingles, and a hash of its whole set (0: no shingles)."""
    data, offsets = sg.text_bytes(column)
    found = sg.words(sg.LOWER[data], offsets)
    hashes, at = found.hashes(), found.row_offsets
    n_rows = len(offsets) - 1
    values, first = sg.window_hashes(hashes, at, width)
    rows = found.rows[first]
    counts = np.diff(at)
    short = np.flatnonzero((counts > 0) & (counts < width))  # a short text is one shingle
    if len(short):
        placed = np.append(sg.mix(hashes + (np.arange(len(hashes)) - at[found.rows] + 1).astype(np.uint64)), np.uint64(0))
        whole = np.bitwise_xor.reduceat(placed, np.stack([at[short], at[short + 1]], axis=1).ravel())[::2]
        values, rows = np.append(values, sg.mix(whole)), np.append(rows, short)
    order = np.argsort(rows, kind="stable")
    order = order[np.argsort(values[order], kind="stable")]
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[new], rows[new]
    sizes = np.bincount(rows, minlength=n_rows)
    by_row = np.argsort(rows, kind="stable")
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sg.mix(values[by_row] ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(sizes)
    sets = sg.mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64))
    return values, rows, sizes, np.where(sizes > 0, sets, np.uint64(0))


def shingle_sets(docs: DataFrame, text_col: str = "text", settings: JaccardSettings = JaccardSettings()) -> DataFrame:
    """``docs`` without its text, plus ``n_shingles`` and ``set_id`` (equal for
    equal shingle sets, null for a text without words)."""
    keep = [c for c in docs.columns if c != text_col]
    names = [f"c{i}" for i in range(len(keep))]
    source = docs.select(*[docs[c].alias(n) for c, n in zip(keep, names)], docs[text_col].alias("t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sg.text_slices(batches, "t"):
            _, _, sizes, sets = _shingles(batch.column("t"), settings.width)
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes.astype(np.int64)), pa.array(sets.view(np.int64), mask=sizes == 0)],
                [*names, "n_shingles", "set_id"])

    schema = source.select(*names).schema.add("n_shingles", "long").add("set_id", "long")
    out = source.mapInArrow(run, schema)
    return out.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_shingles", "set_id")


def _shared_shingles(texts: DataFrame, ranges: int, width: int) -> DataFrame:
    """Per piece of the texts and range of hashes: the shingles that other documents have
    too, whose they are, and how many different documents have them. A document that is in
    several pieces counts once and goes on with the first."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in sg.text_slices(batches, "t"):
            values, rows, sizes, sets = _shingles(batch.column("t"), width)
            _, first = np.unique(sets, return_index=True)  # equal sets of this slice count once
            chosen = np.zeros(len(sets), bool)
            chosen[first] = True
            keep = chosen[rows]
            values, rows = values[keep], rows[keep]
            part = ((values >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            cuts = np.searchsorted(part, np.arange(ranges + 1, dtype=np.uint64))
            out: list[tuple] = []
            for p in np.flatnonzero(np.diff(cuts)):
                own = slice(cuts[p], cuts[p + 1])
                used, local = np.unique(rows[own], return_inverse=True)
                out.append((int(p), piece, values[own].tobytes(), local.astype(np.uint16).tobytes(),
                            sets[used].tobytes(), sizes[used].astype(np.int32).tobytes()))
            piece += 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int32(), pa.int64(), *[pa.binary()] * 4])],
                    ["part", "piece", "hashes", "owners", "sets", "sizes"])

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        pieces = table.column("piece").to_numpy()
        hashes, sets, sizes = [], [], []
        for h, o, s, n in zip(*[table.column(c).to_pylist() for c in ("hashes", "owners", "sets", "sizes")]):
            at = np.frombuffer(o, np.uint16)
            hashes.append(np.frombuffer(h, np.uint64))
            sets.append(np.frombuffer(s, np.uint64)[at])
            sizes.append(np.frombuffer(n, np.int32)[at])
        source = np.repeat(np.arange(len(hashes), dtype=np.int32), [len(h) for h in hashes])
        h, s, n = np.concatenate(hashes), np.concatenate(sets), np.concatenate(sizes)
        del hashes, sets, sizes
        keep = sg.repeated(h)
        h, s, n, source = h[keep], s[keep], n[keep], source[keep]
        order = np.lexsort((s, h))  # stable: the first piece of a document comes first
        h, s, n, source = h[order], s[order], n[order], source[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (s[1:] != s[:-1])
        h, s, n, source = h[new], s[new], n[new], source[new]
        begin = np.flatnonzero(np.append(True, h[1:] != h[:-1])) if len(h) else np.zeros(0, np.int64)
        runs = np.diff(np.append(begin, len(h)))
        counts = np.repeat(runs, runs).astype(np.int32)
        h, s, n, source, counts = (x[counts > 1] for x in (h, s, n, source, counts))
        order = np.argsort(source, kind="stable")
        h, s, n, counts = h[order], s[order], n[order], counts[order]
        cuts = np.searchsorted(source[order], np.arange(len(pieces) + 1))
        full = np.flatnonzero(np.diff(cuts))
        return pa.table({"piece": pa.array(pieces[full])} | {
            name: pa.array([x[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())
            for name, x in (("hashes", h), ("sets", s), ("sizes", n), ("counts", counts))})

    rows = texts.mapInArrow(emit, "part int, piece long, hashes binary, owners binary, sets binary, sizes binary")
    return rows.groupBy("part").applyInArrow(count, "piece long, hashes binary, sets binary, sizes binary, counts binary")


def _prefixes(shared: DataFrame, settings: JaccardSettings) -> DataFrame:
    """One row per document that can still have a partner: its shared shingles
    from rare to common, the prefix, the matches it asks for and how typical it is."""
    t = settings.similarity

    def documents(table: pa.Table) -> pa.Table:
        h, s, n, c = (np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
                      for name, kind in (("hashes", np.uint64), ("sets", np.uint64), ("sizes", np.int32), ("counts", np.int32)))
        order = np.lexsort((h, c, s))
        h, s, n, c = h[order], s[order], n[order], c[order]
        cuts = np.append(np.flatnonzero(np.append(True, s[1:] != s[:-1])), len(s))
        out = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            size, shared_ones = int(n[a]), b - a
            if 100 * shared_ones < t * size:
                continue
            spare = shared_ones - -(-t * size // 100)  # shared shingles that may be missing elsewhere
            cost = np.cumsum(c[a:b] - 1, dtype=np.float64)
            best = min(range(1, settings.longest_match + 1), key=lambda m: (
                cost[spare + m - 1] * (1 + settings.verify_cost / m), m) if spare + m <= shared_ones else (math.inf, m))
            typical = float((c[a:b].sum() + size - shared_ones) / size)
            out.append((int(s[a:a + 1].view(np.int64)[0]), size, h[a:b].tobytes(), h[a:a + spare + best].view(np.int64), best, typical))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.float64()]
        return pa.table([pa.array(x, k) for x, k in zip(zip(*out) if out else [[]] * 6, kinds)],
                        ["set_id", "size", "hashes", "prefix", "matches", "typical"])

    return shared.groupBy("piece").applyInArrow(
        documents, "set_id long, size long, hashes binary, prefix array<long>, matches int, typical double")


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _tile_links(table: pa.Table, similarity: int) -> list[tuple[int, int]]:
    """Links among the documents of one tile, enough to connect all that are
    linked. The cell's own document links what is similar to it. Each other
    document is compared with all documents that share enough prefix shingles."""
    table = table.combine_chunks()
    ids = table.column("set_id").to_numpy()
    size = table.column("size").to_numpy()
    asked = table.column("matches").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("hashes").to_pylist()]
    lengths = np.array([len(x) for x in sets])
    ends = np.cumsum(lengths)
    flat = np.concatenate(sets)

    def similar(one: int, among: np.ndarray) -> np.ndarray:
        """Which of ``among`` reach the similarity with document ``one``."""
        held, _ = sg.gather_ranges(flat, np.append(0, ends), among)
        cuts = np.cumsum(lengths[among])
        hit = np.append(0, np.cumsum(np.isin(held, sets[one], assume_unique=False)))
        both = hit[cuts] - hit[cuts - lengths[among]]
        return among[100 * both >= similarity * (size[among] + size[one] - both)]

    head = int(np.flatnonzero(ids == table.column("cell")[0].as_py())[0])
    everyone = np.arange(len(ids))
    near = similar(head, everyone[everyone != head]) if len(ids) > 1 else everyone[:0]
    links = [(head, int(i)) for i in near]
    rest = np.setdiff1d(everyone, np.append(near, head))
    if len(rest):
        parent = list(everyone)
        for i in near:
            parent[i] = head
        prefix = [x.as_py() for x in table.column("prefix")]
        counts = np.array([len(x) for x in prefix])
        tokens, owner = np.concatenate([np.array(x, np.int64) for x in prefix]), np.repeat(everyone, counts)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        for i in rest.tolist():
            own = np.array(prefix[i], np.int64)
            low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
            spans = high - low
            at = np.arange(spans.sum()) + np.repeat(low - np.cumsum(spans) + spans, spans)
            shared = np.bincount(owner[at], minlength=len(ids))
            fits = (shared >= np.minimum(asked, asked[i])) & (100 * np.minimum(size, size[i]) >= similarity * np.maximum(size, size[i]))
            fits[i] = False
            among = np.flatnonzero(fits)
            for j in similar(i, among).tolist() if len(among) else ():
                a, b = _root(parent, i), _root(parent, j)
                if a != b:
                    parent[a] = b
                    links.append((i, j))
    return [(int(ids[a]), int(ids[b])) for a, b in links]


def similar_sets(docs: DataFrame, text_col: str = "text", settings: JaccardSettings = JaccardSettings()) -> DataFrame:
    """(item, component) for every shingle set that is similar to another one;
    items are the ``set_id`` of ``shingle_sets``."""
    texts = docs.select(docs[text_col].alias("t")).where("t is not null")
    chars = texts.agg(F.sum(F.length("t"))).first()[0] or 0
    ranges = max(1, math.ceil(chars / settings.range_chars))
    able = checkpoint(_prefixes(_shared_shingles(texts, ranges, settings.width), settings))
    held = able.select("set_id", "typical", F.explode("prefix").alias("token"))
    heads = (held.groupBy("token").agg(F.max(F.struct("typical", "set_id")).alias("head"), F.count("*").alias("n"))
             .where("n > 1").select("token", F.col("head.set_id").alias("cell")))
    members = checkpoint(held.join(heads, "token").select("cell", "set_id").distinct()
                         .join(able.select("set_id", F.octet_length("hashes").alias("bytes")), "set_id"))
    cells = members.groupBy("cell").agg(F.greatest(
        F.ceil(F.count("*") / (settings.tile_documents / 2)), F.ceil(F.sum("bytes") / (4 * settings.tile_shingles))).cast("int").alias("cuts"), F.count("*").alias("n"))
    slot = F.pmod(F.xxhash64("set_id"), F.col("cuts")).cast("int")
    every = F.sequence(F.lit(0), F.col("cuts") - 1)
    own = F.transform(every, lambda j: F.struct(F.least(slot, j).alias("i"), F.greatest(slot, j).alias("j")))
    whole = F.flatten(F.transform(every, lambda i: F.transform(F.sequence(i, F.col("cuts") - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    tiles = (members.join(cells.where("n > 1"), "cell")
             .select("cell", "set_id", F.explode(F.when(F.col("cell") == F.col("set_id"), whole).otherwise(own)).alias("tile")))

    def compare(table: pa.Table) -> pa.Table:
        found = _tile_links(table, settings.similarity)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    links = tiles.join(able.drop("typical"), "set_id").groupBy("cell", "tile").applyInArrow(compare, "a long, b long")
    return connected_components(links)


def _grouped(docs: DataFrame, id_col: str, text_col: str, settings: JaccardSettings) -> DataFrame:
    """(id, text_key, n_shingles, component_id) per row of ``docs``."""
    rows = checkpoint(shingle_sets(
        docs.select(docs[id_col].alias("id"), F.xxhash64(text_col).alias("text_key"), docs[text_col].alias("text")), "text", settings))
    groups = similar_sets(docs, text_col, settings)
    named = (rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("least"))
             .join(groups.withColumnRenamed("item", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component", "component_id")
    return rows.join(named, "set_id", "left").withColumn(
        "component_id", F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          settings: JaccardSettings = JaccardSettings()) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``,
    the smallest id reachable over links (its own if it has none).

    Null, empty and blank texts have no shingles and link with nothing. Rows
    with equal texts, repeated rows too, are always in one component. A
    component whose ids are all null has a null ``component_id``."""
    found = _grouped(docs, id_col, text_col, settings)
    return found.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         settings: JaccardSettings = JaccardSettings()) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id
    (a null id only where no row of the group has one), and every row without words."""
    found = _grouped(docs, id_col, text_col, settings).where("component is not null")
    kept = (found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("k"))
            .select(F.col("k.id").alias("kept_id"), F.col("k.text_key").alias("kept_key")))
    names = [f"c{i}" for i in range(len(docs.columns))]  # no name of docs clashes with these
    own, text = docs.toDF(*names), names[docs.columns.index(text_col)]
    worded = F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    same = F.col(names[docs.columns.index(id_col)]).eqNullSafe(F.col("kept_id")) & (F.xxhash64(text) == F.col("kept_key"))
    one = own.where(worded).join(kept, same).dropDuplicates(["kept_id", "kept_key"])
    return one.select(*names).unionAll(own.where(~worded)).toDF(*docs.columns)


def near_duplicate_documents(spark, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
