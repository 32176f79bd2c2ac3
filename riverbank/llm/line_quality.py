"""Quality rules for whole documents, and lines that many documents of a host repeat.

Boilerplate (licences, menus, footers) shows up as one line in many unrelated
documents of a host. Each document's lines are hashed after normalising, counted
per host, and frequent ones are taken out. A document of which too little
remains is rejected, as is one that fails the word rules.

Copies of a document also share its lines. So a line is counted by groups of near
copies, not by documents, and a page copied a thousand times does not condemn itself.
Near copies are found by min-hashes of the whole document. Only documents with a line
that is frequent before grouping are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm import segments as sg
from riverbank.llm.frames import map_texts
from riverbank.llm.links import connected_components
from riverbank.session import checkpoint


@dataclass(frozen=True)
class QualityRules:
    """``least_words`` and ``repeat_percent`` are the word rules. A line is
    boilerplate from ``line_documents`` distinct documents of a host on, where near copies
    count once. ``removed_percent``: a document is rejected when
    boilerplate makes up more than this share of its words."""

    least_words: int = 50
    repeat_percent: int = 50
    line_documents: int = 20
    removed_percent: int = 50


MOST_SENT = 1_000_000  # keys of boilerplate lines that every task may get, 8 bytes each; if there are more, texts are joined with them
_NORMAL = sg.LOWER.copy()
_NORMAL[48:58] = 48
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, boilerplate_words long"
_LINES = "copy long, bands array<long>, sketch binary, lines array<long>"

# Documents meet if one band of BAND min-hashes is equal, and are near copies if ALIKE of all BANDS * BAND are.
BANDS, BAND, ALIKE = 12, 5, 48
_ORDERS = sg.mix(np.arange(1, BANDS * BAND + 1, dtype=np.uint64)) | np.uint64(1)


def _full_lines(data: np.ndarray, offsets: np.ndarray, words: sg.Segments, hosts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, end, number of words and key of each line that has words. Lines have equal
    keys if they are of one host and equal after normalising."""
    begins = np.zeros(len(data), bool)
    begins[1:] = data[:-1] == 10
    lines = sg.split_at(data, offsets, begins)
    from_word, to_word = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    full = np.flatnonzero(to_word > from_word)
    from_word, to_word, rows = from_word[full], to_word[full], lines.rows[full]
    normal = sg.hash_ranges(_NORMAL[data], words.starts[from_word], words.ends[to_word - 1])
    keys = sg.mix(normal + sg.mix(hosts.to_numpy().view(np.uint64))[rows]).view(np.int64)
    return rows, lines.starts[full], lines.ends[full], to_word - from_word, keys


def _judge_texts(texts: pa.Array, hosts: pa.Array, boilerplate: np.ndarray) -> list[pa.Array]:
    """The counts of each text and the text without its boilerplate lines, whose keys are given in order."""
    data, offsets = sg.text_bytes(texts)
    n = len(offsets) - 1
    words = sg.words(data, offsets)
    at = words.row_offsets
    row_key = sg.mix(np.arange(1, n + 1, dtype=np.uint64))
    windows, first = sg.window_hashes(words.hashes(), at, 3)
    twice = first[sg.repeated(windows ^ row_key[words.rows[first]])]
    repeats = np.zeros(len(words), bool)
    for k in range(3):
        repeats[twice + k] = True

    rows, starts, ends, sizes, keys = _full_lines(data, offsets, words, hosts)
    raw = sg.hash_ranges(data, starts, ends - (data[ends - 1] == 10)) ^ row_key[rows]
    order = np.argsort(raw, kind="stable")
    again = np.zeros(len(raw), bool)
    again[order[1:]] = raw[order[1:]] == raw[order[:-1]]
    gone = np.zeros(len(keys), bool)
    if len(boilerplate):
        gone = boilerplate[np.minimum(np.searchsorted(boilerplate, keys), len(boilerplate) - 1)] == keys
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[gone]] += 1
    edges[ends[gone]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
    left = np.append(0, np.cumsum(sg.sum_by_row(stays, offsets)))
    cleaned = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[stays])])
    inside = ~sg.SPACE[data] & ((data & 0xC0) != 0x80)
    return [pa.array(np.diff(at)), pa.array(sg.sum_by_row(inside, offsets)), pa.array(sg.sum_by_row(_SYMBOL[data], offsets)),
            pa.array(np.bincount(rows[again], minlength=n)), pa.array(sg.sum_by_row(repeats, at)),
            pa.array(np.bincount(rows[gone], sizes[gone], n).astype(np.int64)),
            pc.if_else(texts.is_valid(), cleaned.cast(pa.string()), pa.scalar(None, pa.string()))]


def _min_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text, the least hash of its runs of five words under each order. Runs at the end are shorter."""
    sizes = np.diff(at)
    left = np.repeat(at[1:], sizes) - np.arange(len(hashes))
    padded, runs = np.append(hashes, np.zeros(4, np.uint64)), np.zeros(len(hashes), np.uint64)
    for k in range(5):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k:k + len(hashes)], np.uint64(0))
    runs, out, full = sg.mix(runs), np.zeros((len(sizes), len(_ORDERS)), np.uint64), np.flatnonzero(sizes)
    if len(full):
        for k, order in enumerate(_ORDERS):
            out[full, k] = np.minimum.reduceat(runs * order, at[full])
    return sg.mix(out)


def _line_lists(texts: pa.Array, hosts: pa.Array) -> list[pa.Array]:
    data, offsets = sg.text_bytes(texts)
    n = len(offsets) - 1
    words = sg.words(data, offsets)
    rows, _, _, _, keys = _full_lines(data, offsets, words, hosts)
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pa.array(keys))
    least = _min_hashes(sg.hash_ranges(_NORMAL[data], words.starts, words.ends), words.row_offsets)
    bands = np.zeros((n, BANDS), np.uint64)
    for k in range(BAND):
        bands = sg.mix(bands + least[:, k::BAND])
    bands = sg.mix(bands + np.arange(BANDS, dtype=np.uint64))
    whole = np.zeros(n, np.uint64)
    for k in range(BANDS):
        whole = sg.mix(whole + bands[:, k])
    return [pa.array(whole.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel().view(np.int64))),
            pa.array([row.tobytes() for row in least.astype(np.uint8)], pa.binary()), listed]


def _near_copies(sketches: DataFrame) -> DataFrame:
    """(item, component) of each ``copy`` that is like another one. Those that share a band are
    compared with one of them, so a large group does not become a list of its pairs."""
    held = sketches.select("copy", "sketch", F.explode("bands").alias("band"))
    heads = (held.groupBy("band").agg(F.min(F.struct("copy", "sketch")).alias("head"), F.count("*").alias("n"))
             .where("n > 1").select("band", F.col("head.copy").alias("b"), F.col("head.sketch").alias("other")))
    met = held.join(heads, "band").where("copy <> b").select(F.col("copy").alias("a"), "b", "sketch", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, len(_ORDERS)) for c in ("sketch", "other"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(axis=1) >= ALIKE))

    return connected_components(met.mapInArrow(compare, "a long, b long"))


def _boilerplate(texts: DataFrame, rules: QualityRules) -> tuple[DataFrame, DataFrame]:
    """The keys of all boilerplate lines (line), and the keys of the lines of each text (_key, lines).
    ``texts`` has text, _host and _key."""
    found = checkpoint(map_texts(texts, "text", _LINES, _line_lists, beside=["_host"]).drop("_host"))
    held = found.select("copy", F.explode("lines").alias("line")).distinct()
    often = held.groupBy("line").count().where(F.col("count") >= rules.line_documents).select("line")
    held = checkpoint(held.join(often, "line", "left_semi"))
    sketches = found.select("copy", "bands", "sketch").join(held.select("copy").distinct(), "copy", "left_semi").dropDuplicates(["copy"])
    groups = _near_copies(checkpoint(sketches)).withColumnRenamed("item", "copy")
    frequent = (held.join(groups, "copy", "left").select("line", F.coalesce("component", "copy").alias("document")).distinct()
                .groupBy("line").count().where(F.col("count") >= rules.line_documents).select("line"))
    return checkpoint(frequent), found.select("_key", "lines")


_VERDICT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "boilerplate_words", "base_failed", "kept")


def _judged(docs: DataFrame, text_col: str, host_col: str, rules: QualityRules) -> tuple[DataFrame, list[str]]:
    """The verdict, ``cleaned`` (the text without boilerplate lines) and the columns of ``docs`` but the text, under
    numbered names, so that no name of ``docs`` clashes with a result; also those names in the order of ``docs``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    text, host = names[docs.columns.index(text_col)], names[docs.columns.index(host_col)]
    marked = docs.toDF(*names).withColumn("_host", F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit(""))))
    marked = marked.withColumn("_key", F.xxhash64(text, "_host"))
    boilerplate, lines = _boilerplate(marked.select(F.col(text).alias("text"), "_host", "_key"), rules)
    failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.repeat_percent * F.col("n_words"))
    depleted = 100 * F.col("boilerplate_words") > rules.removed_percent * F.col("n_words")
    added = _COUNTS + ", cleaned string"
    if boilerplate.count() <= MOST_SENT:
        keys = np.sort(boilerplate.toArrow().column("line").to_numpy())
        judged = map_texts(marked, text, added, lambda texts, hosts: _judge_texts(texts, hosts, keys), beside=["_host"])
    else:  # each text gets the keys of its own boilerplate lines
        own = lines.select("_key", F.explode("lines").alias("line")).join(boilerplate, "line", "left_semi").groupBy("_key").agg(F.collect_set("line").alias("_lines"))
        judged = map_texts(marked.join(own, "_key", "left"), text, added, lambda texts, hosts, listed: _judge_texts(
            texts, hosts, np.unique(listed.flatten().to_numpy())), beside=["_host", "_lines"])
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted), ["cleaned" if n == text else n for n in names]


def document_quality(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                     rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` without its text, plus ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``boilerplate_words``, ``base_failed`` and ``kept``.

    Words are runs without ASCII white space. Null, empty and blank texts have no words
    and fail. Rows without a host are counted together. Repeated rows each get
    the same verdict. Columns of ``docs`` keep their values even if they share a result's name."""
    judged, own = _judged(docs, text_col, host_col, rules)
    return judged.select(*[n for n in own if n != "cleaned"], *_VERDICT).toDF(*[c for c in docs.columns if c != text_col], *_VERDICT)


def clean_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with boilerplate lines taken out of its texts, plus the columns of
    ``document_quality``, which describe the texts as they were."""
    judged, own = _judged(docs, text_col, host_col, rules)
    return judged.select(*own, *_VERDICT).toDF(*docs.columns, *_VERDICT)


def drop_poor_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                        rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that ``document_quality`` keeps, without their boilerplate lines."""
    judged, own = _judged(docs, text_col, host_col, rules)
    return judged.where("kept").select(*own).toDF(*docs.columns)


def documents_by_quality(spark, base_dir: str) -> DataFrame:
    """The word and line rules over every document, and its text without boilerplate lines."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "source")
    return clean_documents(docs).drop("source")
