"""Every corpus operator over nulls, empty and long texts, repeated rows, clashing columns and no rows."""

import os

import pytest
from pyspark.sql import functions as F

from pulsekit.llm import (html_text, language_id, line_dedup, lm_scoring, mixing, neighbours, packing, quality_rules, simhash,
                          toxicity)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size int, score string, copies int, bits string, line string")
ROWS = [(i, text, lang, source, None, 1, "x", 2, "b", "l") for i, text, lang, source in [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "one", "en", None),
    (5, "a line of words\n" * 30, "en", "b"), (5, "a line of words\n" * 30, "en", "b"), (6, "été à la plage", "fr", "b"),
    (7, "word " * 200_000, "en", "a"), (8, "x" * 300_000, "en", "c"), (9, "$ ***", None, "c")]]


@pytest.fixture(scope="module", params=["rows", "none"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (6, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")


def run(name, spark, docs):
    encoder = lambda: packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return {
        "mix plan": lambda: mixing.mix_plan(docs),
        "toxicity": lambda: toxicity.score(docs, toxicity.train(docs, labels(spark))),
        "likeness": lambda: lm_scoring.cross_entropy_difference(docs, labels(spark)),
        "line dedup": lambda: line_dedup.remove_repeated_runs(docs),
        "quality": lambda: quality_rules.judge(docs, labels(spark)),
        "languages": lambda: language_id.identify(docs, language_id.train(docs)),
        "near duplicates": lambda: simhash.near_duplicates(docs),
        "pages": lambda: html_text.extract(
            (pages := docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))),
            html_text.train(pages)),
        "packing": lambda: packing.pack(docs, encoder()).select("doc_id", "start").filter("start = 0"),
    }[name]()


@pytest.mark.parametrize("name", ["mix plan", "toxicity", "likeness", "line dedup", "quality", "languages",
                                  "near duplicates", "pages", "packing"])
def test_one_result_for_each_row(spark, docs, name):
    ids = sorted(r[0] for r in run(name, spark, docs).select(
        "page_id" if name == "pages" else "doc_id").collect())
    assert ids == sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_mix_and_near_duplicate_filter_keep_the_columns(spark, docs):
    assert mixing.mix(docs).columns == docs.columns
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and (not ids or 1 in ids and 2 not in ids and ids.count(5) == 1)


def test_search_without_usable_vectors(spark):
    rows = [(0, None), (50, [0.0, 0.0]), (100, [float("nan"), 1.0]), (150, [None, 1.0])]
    for data in (rows, []):
        vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
        assert neighbours.search(vectors, "vec_id % 50 = 0").count() == 0
