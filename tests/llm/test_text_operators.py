"""The text operators on small made-up rows, against plain Python versions of the same rules.

All texts, addresses, numbers and secrets here are invented for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riverbank.llm import (frames, jaccard_join, language_id, line_quality, links, personal_data, piece_bpe,
                           quality_classifier, recurrent_lm, slack_packing, token_matrix, vector_dedup, word_ids)
from riverbank.session import checkpoint

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "lorem ipsum dolor " * 30_000


def _tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _words(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def _docs(spark, rows):
    """Rows of (id, text) with two more columns, one of them named like a result."""
    return spark.createDataFrame([(i, t, "s", 1.5) for i, t in rows], "doc_id long, text string, source string, score double")


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "two words"), (5, "Été 漢字 😀 x"), (6, LONG)]


def test_odd_rows_pass_every_text_operator(spark):
    """Null, empty, blank, very long and repeated rows, null ids and no rows at all."""
    ranks, model = _tokenizer("byte_bpe_50k.tiktoken"), piece_bpe.read_file(_tokenizer("piece_bpe_32k.model"))
    labels = spark.createDataFrame([(2, 0), (4, 1)], "doc_id long, quality int")
    for rows in (ODD, []):
        docs = _docs(spark, rows)
        narrow = docs.select("doc_id", "text")
        classifier = quality_classifier.train_quality_model(docs, labels)
        languages = language_id.train_language_model(docs.withColumn("lang", F.lit("en")))
        assert line_quality.document_quality(docs).count() == len(rows)
        assert quality_classifier.score_quality(narrow, classifier).count() == len(rows)
        assert language_id.identify_language(narrow, languages).count() == len(rows)
        assert personal_data.find_personal_data(docs).count() == len(rows)
        assert piece_bpe.encoding_digests(docs, model).count() == len(rows)
        assert recurrent_lm.score_texts(docs, frames.held_out("doc_id", 10, 0)).count() == len(rows)
        assert jaccard_join.near_duplicate_groups(docs).count() == len(rows)
        assert slack_packing.pack_documents(docs, ranks).select("length").where("length > 0").count() >= len(rows)
        assert (token_matrix.token_matrix(docs, ranks).count() > 0) == bool(rows)
        kept = jaccard_join.drop_near_duplicates(docs)
        assert kept.columns == docs.columns and kept.count() == max(0, len(rows) - 1)
        masked = personal_data.mask_personal_data(docs)
        assert masked.columns == docs.columns and masked.count() == len(rows)
        assert quality_classifier.drop_low_scores(docs, classifier).columns == docs.columns
        assert line_quality.drop_poor_documents(docs).columns == docs.columns


def test_repeated_lines_condemn_boilerplate_but_not_copies(spark):
    notice = _words(77, 60)
    rows = [(i, _words(i, 20) + "\n" + notice + "\n" + _words(i + 5000, 10)) for i in range(30)]
    page = "\n".join(_words(900 + k, 30) for k in range(5))
    rows += [(100 + i, page + f"\nvisitor {_words(i, 1)}") for i in range(40)]
    found = {r["doc_id"]: r for r in line_quality.document_quality(_docs(spark, rows)).collect()}
    assert not any(found[i]["kept"] for i in range(30)) and not any(found[i]["base_failed"] for i in range(30))
    assert all(found[100 + i]["kept"] for i in range(40))


def test_boilerplate_lines_leave_the_kept_texts(spark, monkeypatch):
    own = {i: (_words(i, 40), _words(i + 5000, 40)) for i in range(30)}
    rows = [(i, f"{a}\nAll rights reserved {2000 + i}\n\n{b}\n") for i, (a, b) in own.items()]
    for most in (line_quality.MOST_SENT, 0):  # the second time, texts are joined with their lines
        monkeypatch.setattr(line_quality, "MOST_SENT", most)
        kept = {r["doc_id"]: r["text"] for r in line_quality.drop_poor_documents(_docs(spark, rows)).collect()}
        assert kept == {i: f"{a}\n\n{b}\n" for i, (a, b) in own.items()}


def test_boilerplate_of_several_lines_is_found(spark):
    menu = "\n".join(_words(700 + k, 20) for k in range(4))
    rows = [(i, menu + "\n" + _words(i, 30)) for i in range(30)]
    found = line_quality.document_quality(_docs(spark, rows)).collect()
    assert all(r["boilerplate_words"] == 80 and not r["kept"] for r in found)


def test_a_large_group_of_copies_does_not_hide_boilerplate(spark):
    notice = _words(77, 60)
    rows = [(i, _words(i, 20) + "\n" + notice + "\n" + _words(i + 5000, 10)) for i in range(30)]
    page = _words(901, 100) + "\n" + notice + "\n" + _words(902, 100)
    rows += [(100 + i, page + f"\nvisitor {_words(i, 1)}") for i in range(300)]
    found = {r["doc_id"]: r for r in line_quality.document_quality(_docs(spark, rows)).collect()}
    assert not any(found[i]["kept"] for i in range(30))
    assert all(found[100 + i]["kept"] and found[100 + i]["boilerplate_words"] == 60 for i in range(300))


def test_word_rules_match_their_definition(spark):
    rows = [(i, "\n".join(random.Random(i * 9 + k % 3).choice(["ab cd", "x# | <y>", "é é é é", "", " "]) for k in range(12))) for i in range(40)]
    for r in line_quality.document_quality(_docs(spark, rows)).collect():
        text = dict(rows)[r["doc_id"]]
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) and r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_personal_data_spans():
    text = "é mail a.b@x.co.uk, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256, call +1 (212) 555-0100 now"
    kinds = [(k, text[a:b]) for a, b, k in personal_data.certain_spans(text)]
    assert kinds == [("email", "a.b@x.co.uk"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"), ("phone", "+1 (212) 555-0100")]
    assert personal_data.personal_spans("IBAN DE89 3704 0044 0532 0130 00.")[0][2] == "iban"
    assert not personal_data.personal_spans("IBAN DE88 3704 0044 0532 0130 00.")
    assert personal_data.personal_spans("ssn 123-45-6789") and not personal_data.personal_spans("order 123-45-6789")
    assert personal_data.mask("to a@b.c now") == "to <email> now"
    assert personal_data.mask("token: " + "a1B2" * 64) == "token: <secret>"  # made up for the test
    assert personal_data.certain_spans("@a.b@c.d") == [(1, 8, "email")]
    assert personal_data.certain_spans("1" * 200_000 + "a" * 200_000) == []


def test_piece_encoding_equals_the_library():
    import sentencepiece

    model = open(_tokenizer("piece_bpe_32k.model"), "rb").read()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), piece_bpe.codec(model)
    rng = random.Random(1)
    texts = [None, "", " ", "  a", "▁a▁", "\n\n x\t", "</s> <0x41>"] + ["".join(rng.choices("ab the in\n▁é漢😀<>s/. ", k=30)) for _ in range(500)]
    ids, at = own.encode(pa.array(texts), end=True)
    decoded = own.decode(ids, at)
    for i, text in enumerate(texts):
        expected = library.encode(text or "") + [library.eos_id()]
        assert ids[at[i]:at[i + 1]].tolist() == expected and decoded[i].decode() == library.decode(expected)


def test_byte_ids_equal_the_library():
    import tokenizers

    library = tokenizers.Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    own, rng = word_ids.byte_bpe_encoder(_tokenizer("byte_bpe_50k.tiktoken")), random.Random(2)
    texts = ["a<|endoftext|> b", "don't  we'll"] + ["".join(rng.choices("ab the 's't12 \n\t 　é漢😀<>.,  ", k=30)) for _ in range(800)]
    ids, at = own.ids(*word_ids.sg.text_bytes(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_lossless_and_full(spark):
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    rows = [(i, _words(i, 3 + 37 * i % 900)) for i in range(150)]
    packed = slack_packing.pack_documents(_docs(spark, rows), ranks, settings=slack_packing.PackingSettings(512, 0)).toPandas()
    encoder = word_ids.byte_bpe_encoder(ranks)
    for doc, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.append(encoder.ids(*word_ids.sg.text_bytes(pa.array([dict(rows)[doc]])))[0], 0).astype("<u4")
        assert pieces.length.sum() == len(ids) and (len(pieces) == 1 or len(ids) > 512)
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    for _, row in packed.sort_values("offset").groupby("sequence_id"):
        assert row.offset.tolist() == [0, *np.cumsum(row.length)[:-1]] and row.length.sum() <= 512
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 512) + 1


def test_token_matrix_round_trip(spark):
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    rows = [(i, _words(i, 400 * i % 1500)) for i in range(40)]
    settings = token_matrix.MatrixSettings(length=256, block_tokens=5000)
    parts: dict[int, list] = {}
    for r in token_matrix.token_matrix(_docs(spark, rows).repartition(3), ranks, settings=settings).collect():
        ids, positions = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["positions"], "<u2")
        assert len(ids) == len(positions) == 256
        for a, b, doc, start in zip(r["segment_ends"], r["segment_ends"][1:], r["segment_docs"], r["segment_starts"]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(doc, []).append((start, ids[a:b].tolist()))
    encoder = word_ids.byte_bpe_encoder(ranks)
    for doc, text in rows:
        expected = encoder.ids(*word_ids.sg.text_bytes(pa.array([text])))[0].tolist() + [50256]
        assert [i for _, piece in sorted(parts[doc]) for i in piece] == expected


def test_near_duplicates_match_all_pairs(spark):
    rng, rows = random.Random(3), []
    for i in range(120):
        words = _words(i % 25, 60).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(60)] = "changed"
        rows.append((i, " ".join(words).upper() if i % 2 else " ".join(words)))
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, t in rows for w in (t.lower().split(),)}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if group[i] < group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    group[j], changed = group[i], True
    for settings in (jaccard_join.JaccardSettings(), jaccard_join.JaccardSettings(range_chars=2000, tile_documents=6)):
        found = jaccard_join.near_duplicate_groups(_docs(spark, rows), settings=settings).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == group


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    v = centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 16)) * 0.22
    v[10:20] = v[5]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16), (504, [1.0])]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(150)
    for _ in range(150):
        label = np.array([label[linked[i]].min() for i in range(150)])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for tile in (6000, 20):
        found = {r["vec_id"]: r for r in vector_dedup.similar_vectors(vectors, tile_vectors=tile).collect()}
        assert [found[i]["n_links"] for i in range(150)] == (linked.sum(axis=1) - 1).tolist()
        assert [found[i]["component_id"] for i in range(150)] == label.tolist()
        assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(500, 505))


def test_comparing_more_tiles_writes_no_more(spark, monkeypatch):
    """What is stored for the comparison doesn't grow with the number of tile pairs."""
    stored = []

    def measured(df):
        out = checkpoint(df)
        if "vectors" in out.columns:
            stored.append(out.agg(F.sum(F.length("vectors"))).first()[0])
        return out

    monkeypatch.setattr(vector_dedup, "checkpoint", measured)
    rows = spark.range(600).select(F.col("id").alias("vec_id"), F.array(*[F.rand(k) - 0.5 for k in range(8)]).cast("array<float>").alias("embedding"))
    plans = [vector_dedup.similar_vectors(rows, tile_vectors=tile).agg(F.sum("n_links")).first()[0] for tile in (600, 30)]
    assert stored == [600 * 8 * 4] * 2 and plans[0] == plans[1] > 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(30)] + [(7, 7)]
    found = dict(links.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100} | {200 + i: 100 for i in range(30)}


def test_language_model_learns_from_every_text(spark, monkeypatch):
    seen = []
    for name in ("_frequent_words", "_learn_together"):
        real = getattr(recurrent_lm, name)
        monkeypatch.setattr(recurrent_lm, name, lambda texts, *rest, real=real: seen.append(texts.count()) or real(texts, *rest))
    docs = _docs(spark, [(i, _words(i, 12)) for i in range(120)])
    recurrent_lm.train_recurrent_model(docs, settings=recurrent_lm.ModelSettings(first_lessons=20, frequent=50, epochs=1, batch=4))
    assert seen == [120, 120]


def test_classifiers_hold_out_accuracy(spark):
    """Made-up languages with their own letters, and poor texts that shout one word."""
    letters = {"aa": "abcdefg", "bb": "efghijkl", "cc": "klmnopq", "dd": "pqrstua", "ee": "uvwxyzb"}
    rows = [(i, _words(i, 30, letters[lang]), lang) for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = frames.held_out("doc_id", 4, 2)
    model = language_id.train_language_model(docs.where(~held))
    found = language_id.identify_language(docs.where(held), model).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    none = language_id.identify_language(spark.createDataFrame([(1, None), (2, "12 !")], "doc_id long, text string"), model)
    assert {r["lang_pred"] for r in none.collect()} == {"und"}

    rows = [(i, _words(i, 40) if i % 4 else f"{_words(i, 1).upper()}!! " * 40, int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train_quality_model(docs.select("doc_id", "text"), docs.where(~held).select("doc_id", "quality"))
    found = quality_classifier.score_quality(docs.where(held), model).toPandas()
    assert (found.quality == found.predicted).mean() > 0.95 and found.score.between(0, 1).all()


def test_copies_of_a_text_teach_a_language_once(spark):
    letters = {"aa": "abcdefg", "bb": "efghijkl"}
    rows = [(_words(i, 30, letters[lang]), lang) for i, lang in enumerate(list(letters) * 20)]
    once, often = (language_id.train_language_model(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 500))
    assert np.allclose(once.weights, often.weights, atol=0.01)


def test_language_model_beats_word_counts_and_carries_state(spark):
    topics = [_words(k, 60, "abc" if k else "xyz").split() for k in range(2)]
    rows = [(i, " ".join(random.Random(i).choices(topics[i % 2], k=80))) for i in range(200)]
    settings = recurrent_lm.ModelSettings(frequent=200, epochs=8, batch=8)
    found = recurrent_lm.score_texts(_docs(spark, rows), frames.held_out("doc_id", 10, 0), settings=settings).toPandas()
    held = found[found.held_out]
    assert len(held) and held.score.sum() > held.base_score.sum()
    counts: dict[str, int] = {}
    for doc, text in rows:
        if zlib.crc32(str(doc).encode()) % 10:
            for w in [*text.split(), "\n"]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in found.itertuples():
        words = [*dict(rows)[r.doc_id].split(), "\n"]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.train_tokens) == (len(words), total) and abs(base - r.base_score) < 1e-6 * abs(base)
    model = recurrent_lm.RecurrentModel(settings, np.arange(1, 50, dtype=np.uint64), np.arange(1, 50))
    tokens = np.random.default_rng(1).integers(0, 50, 100).astype(np.uint16)
    whole = model.log_probability(tokens, np.array([0, 100]))[0]
    model.settings = recurrent_lm.ModelSettings(frequent=200, window=7)
    assert abs(model.log_probability(tokens, np.array([0, 100]))[0] - whole) < 1e-3
