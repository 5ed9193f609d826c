"""SentencePiece ids, whitening and vector codes against the library and brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulsekit.llm import vector_codes, whitening, word_pieces
from pulsekit.llm.common import whole_vectors


@pytest.fixture(scope="module")
def model():
    return word_pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_and_texts_equal_the_library(spark, model):
    rng, library = random.Random(1), SentencePieceProcessor(model_proto=model)
    parts = [" ", "  ", "   ", "▁", "a", "the", "ing", "word", "x" * 50, "é", "漢字", "１", "　", "🎉", "\n", "\t", "\r", "\x00",
             "</s>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    texts += [None, "", "", " " * 100_000 + "a" + " " * 30_001, "word " * 100_000]
    docs = spark.createDataFrame([(i // 2, t, 1, "x", 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, block int, word string, in_block int")
    encoded = word_pieces.encode(docs, model, table_words=20)
    got = sorted((r.doc_id, list(r.ids), r.text) for r in word_pieces.decode(encoded, model).collect())
    ids = [library.encode(t or "") + [library.eos_id()] for t in texts]
    assert got == sorted((i // 2, x, library.decode(x)) for i, x in enumerate(ids))
    assert word_pieces.encode(docs.limit(0), model).count() == 0


def test_long_texts_are_cut_between_words():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices([" ", "▁", "a", "bc", "\n"], k=rng.randrange(30)))
        parts = list(word_pieces.stretches(text, size=3))
        assert [w for part in parts for w in part] == word_pieces.marked_words(text)
    assert len(list(word_pieces.stretches("one two three four", size=3))) == 4


def test_each_distinct_word_is_segmented_once(spark, model, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    plain = word_pieces.word_ids
    monkeypatch.setattr(word_pieces, "word_ids", lambda pieces, words: seen.add(len(words)) or plain(pieces, words))
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("one two one three").alias("text"))
    assert word_pieces.encode(docs.coalesce(1), model).count() == 500
    assert seen.value == 3


@pytest.mark.parametrize("values", [[3, 2, 1], [1, 1, 1, 1], [1, 1, 1, 2], [2, 0, 0], [1e8, 5, 5, 5, 1e-3, 1e8, 7], range(1, 41), [0, 0]])
def test_components_are_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    for basis in (np.eye(len(values)), turn):
        covariance = basis * np.array(values, float) @ basis.T
        found, vectors = whitening.components((covariance + covariance.T) / 2, 16)
        want = sorted((v for v in values if v > 0), reverse=True)[:16]
        scale = max(values)
        assert np.allclose(found, want, rtol=0, atol=1e-14 * scale * len(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
        assert np.allclose(covariance @ vectors, vectors * found, rtol=0, atol=1e-14 * scale * len(values))


def vectors(spark, n, size, seed=0):
    """Rows with some repeated vectors and ids, and some that cannot be used."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.standard_normal(size).tolist(), i % 3 if i % 4 else None) for i in range(n)]
    rows += [(i, rows[0][1], 1) for i in range(n, n + 20)] + [rows[5]]
    bad = [(900, None, 1), (901, [float("nan")] * size, 1), (902, [None] + [0.0] * (size - 1), 1), (903, [float("inf")] * size, None)]
    return spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int"), rows


def test_whitened_vectors_have_unit_covariance(spark):
    table, rows = vectors(spark, 300, 20)
    grid = whole_vectors(table, 64, 1_000_000)
    model = whitening.fit(grid.select("x").distinct(), 16)
    x = np.array([np.floor(64 * np.float32(r[1]).astype(float)) for r in rows]) + 1e6
    fitted = np.unique(x, axis=0)
    assert model.n == len(fitted) == 300
    got = {(r.vec_id, i): r for i, r in enumerate(whitening.whiten(grid, model).collect())}
    by_id = {vec_id: r for (vec_id, _), r in got.items()}
    assert len(got) == len(rows)
    white = np.array([by_id[r[0]].whitened for r in rows[:300]])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(16)).max() < 1e-12
    assert whitening.identity_error(grid.select("x").distinct(), model) < 1e-12
    away = ((300 * x - fitted.sum(0)) ** 2).sum(1)
    assert all(int(by_id[r[0]].deviation) == int(d) for r, d in zip(rows, away))


def test_nearest_entry_like_comparing_all():
    rng = np.random.default_rng(1)
    for size in (1, 2, 16):
        points, book = rng.integers(-3, 4, (2000, 3)), rng.integers(-3, 4, (size, 3))  # many ties and equal entries
        best, away = vector_codes.nearest(points, book)
        distances = ((points[:, None] - book) ** 2).sum(2)
        assert (best == distances.argmin(1)).all() and (away == distances.min(1)).all()


@pytest.mark.parametrize("n", [300, 10])
def test_codebooks_and_codes_like_plain_rounds(spark, n):
    table, rows = vectors(spark, n, 12)
    grid = whole_vectors(table, 16)
    books = vector_codes.fit(grid, parts=4, entries=16, rounds=3)
    x = sorted((r[0], np.floor(16 * np.float32(r[1]).astype(float)).astype(int).tolist()) for r in rows)
    parts = np.array([v for _, v in x]).reshape(len(x), 4, 3).swapaxes(0, 1)
    want = parts[:, :16].copy()
    nearest = lambda part, book: ((part[:, None] - book) ** 2).sum(2)
    for _ in range(3):
        for part, book in zip(parts, want):
            code = nearest(part, book).argmin(1)
            for k in set(code):
                book[k] = part[code == k].sum(0) // (code == k).sum()
    assert (books == want).all()
    distances = np.array([nearest(part, book) for part, book in zip(parts, want)])
    coded = vector_codes.encode(grid, books)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    got = sorted((r.vec_id, list(r.code), r.error) for r in coded.collect())
    assert got == sorted((v, c, e) for (v, _), c, e in zip(x, distances.argmin(2).T.tolist(), distances.min(2).sum(0).tolist()))


def test_no_usable_vectors(spark):
    grid = whole_vectors(vectors(spark, 10, 4)[0].filter("vec_id >= 900"), 64)
    model = whitening.fit(grid)
    assert whitening.whiten(grid, model).count() == 0 == whitening.identity_error(grid, model)
    assert vector_codes.encode(grid, vector_codes.fit(grid)).count() == 0
    same = whole_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"), 64)
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(same, whitening.fit(same)).collect()] == [([], 0)] * 2
