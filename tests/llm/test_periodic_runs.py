"""Repeats inside texts against a plain search over all periods, on made-up words."""

from __future__ import annotations

import random

import numpy as np

from riverbank.llm.periodic_runs import SquareCatcher, find_runs, run_report


def _plain_runs(words, least):
    """Every maximal stretch with a period of at most half its length, smallest period only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end - at + period >= least:
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _texts():
    rng = random.Random(5)
    for _ in range(1500):
        n, letters = rng.randint(0, 70), rng.choice(["a", "ab", "abc", "abcdefgh"])
        words = rng.choices(letters, k=n)
        if n and rng.random() < 0.5:  # let it loop from some word on
            at, period = rng.randrange(n), rng.randint(1, n)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        yield words


def test_runs_equal_plain_search_however_words_arrive():
    rng = random.Random(6)
    for words in _texts():
        catcher, codes, at = SquareCatcher(), np.array([ord(w) for w in words], np.uint64), 0
        while at < len(codes):
            step = rng.randint(1, 30)
            catcher.append(codes[at:at + step])
            at += step
        start, length, period = catcher.runs(2)
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == _plain_runs(words, 2)


def test_texts_of_a_table_keep_their_runs_apart(spark):
    texts = [*map(" ".join, _texts()), None, "", " \n ", "  le  été \n" * 20, "one"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(1)
    for row in find_runs(docs).toDF("doc_id", "own", "runs", "collapsed").collect():
        words = (texts[row.doc_id] or "").split()
        expected = _plain_runs(words, 12)
        assert [(r.start, r.period, r.length) for r in row.runs] == expected and row.own == "own"
        dropped = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_longest_run_and_odd_texts_have_none(spark):
    looping = "x y " * 10 + "z " + "p q r s " * 500_000
    docs = spark.createDataFrame([(1, looping), (2, None), (2, None), (None, "a b")], "doc_id long, text string")
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(docs).collect()}
    assert found == {(1, 2, 21, 2_000_000, 4, 500_000_000), (2, 0, None, None, None, None), (None, 0, None, None, None, None)}
    assert run_report(docs.limit(0)).count() == 0
