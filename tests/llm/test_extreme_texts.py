"""Very long texts against the original libraries, and tables whose columns are named like results.

All texts and numbers here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from riverbank.llm import jaccard_join, line_quality, personal_data, piece_bpe, word_ids
from riverbank.llm import segments as sg


def _folder() -> str:
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def _texts():
    rng = random.Random(1)
    return ["a" + " " * 1_000_001 + "b c", "\n" * 30_000 + "x", "q\t" + "\t" * 9_000, "".join(rng.choices("abcdefghij漢", k=60_000)),
            "a" * 20_001, "x" + " " * 4097 + "\n" + " " * 5000, "short one"]


def test_long_texts_have_the_libraries_ids():
    import sentencepiece
    import tokenizers

    folder = _folder()
    pieces, codec = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), piece_bpe.codec(piece_bpe.read_file(f"{folder}/piece_bpe_32k.model"))
    words, encoder = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), word_ids.byte_bpe_encoder(f"{folder}/byte_bpe_50k.tiktoken")
    for text in _texts():
        assert np.array_equal(encoder.ids(*sg.text_bytes(pa.array([text])))[0], words.encode(text, add_special_tokens=False).ids)
        text = text[:200_000]
        assert np.array_equal(codec.encode(pa.array([text, "and more"]))[0], pieces.encode(text) + pieces.encode("and more"))


def test_gaps_equal_comparing_all_spans():
    rng = random.Random(2)
    for _ in range(300):
        spans = [(a, a + rng.randint(1, 6)) for a in rng.choices(range(60), k=12)]
        taken, gaps = spans[:4], personal_data.Gaps(spans[:4])
        for start, end in spans[4:]:
            free = not any(a < end and start < b for a, b in taken)
            taken += [(start, end)] if free else []
            assert gaps.take(start, end) == free


def test_columns_named_like_results_keep_their_values(spark):
    names = ["doc_id", "text", "source", "kept", "n_words", "cleaned", "kept_id", "_host", "component_id", "key"]
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(i, text if i < 3 else text.replace("w", f"v{i}x"), "s", *["own"] * 7) for i in range(6)], names)
    for found, n in ((line_quality.drop_poor_documents(docs), 6), (jaccard_join.drop_near_duplicates(docs), 4)):
        assert found.columns == names
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == n and all(r[3:] == ("own",) * 7 for r in rows)
    found = line_quality.clean_documents(docs)
    assert found.columns[:10] == names and all(tuple(r)[3:10] == ("own",) * 7 and tuple(r)[10] == 80 for r in found.collect())
