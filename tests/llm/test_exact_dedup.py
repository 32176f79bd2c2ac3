"""Identical texts against a plain grouping in Python, on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from riverbank.llm.exact_dedup import PER_BUCKET, PerfectHash, drop_identical, identical_texts

ROWS = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, " "), (5, " "), (None, "a"), (None, "lone"), (6, "é"), (7, "é"), (8, "x " * 400_000), (9, "x " * 400_000)]


def _docs(spark, rows):
    """Rows of (id, text) beside columns named like results."""
    return spark.createDataFrame([(i, t, "own", True) for i, t in rows], "doc_id long, text string, row string, kept boolean")


def test_every_digest_has_a_slot_of_its_own():
    for n in (0, 1, 2, 5000):
        digests = np.random.default_rng(n).integers(0, 2**63, (n, 4)).astype(np.uint64)
        assert sorted(PerfectHash.of(digests).slots(digests).tolist()) == list(range(n))


def test_groups_equal_plain_grouping_whatever_is_known(spark):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(i)
    expected = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest())
                      for t, ids in groups.items() for i in ids)
    for known in (F.lit(True), F.lit(False), F.col("doc_id") % 2 == 0, F.col("doc_id") < 5):
        found = identical_texts(_docs(spark, ROWS), known).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)  # one row of each text, also where ids repeat or are null


def test_one_text_with_most_rows_is_split(spark):
    n = 3 * PER_BUCKET
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "the same").otherwise(F.col("id").cast("string")).alias("text"))
    found = identical_texts(docs, F.col("doc_id") < 100)
    assert found.count() == n and found.where("kept").count() == 1 + -(-n // 10)
    assert found.where("group_size > 1").select("keep_id", "group_size").distinct().collect() == [(n - 1, n - -(-n // 10))]


def test_kept_rows_come_with_their_own_columns(spark):
    docs = _docs(spark, ROWS)
    kept = drop_identical(docs, F.col("doc_id") < 5)
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["2", "4", "5", "None", "6", "7", "9"])
    assert {(r.row, r.kept) for r in kept.collect()} == {("own", True)}
    assert identical_texts(_docs(spark, []), F.lit(True)).count() == 0 and drop_identical(_docs(spark, []), F.lit(True)).count() == 0
