"""Corpus jobs over the tables of a data folder; each takes ``(spark, data_dir)`` and returns its whole result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import (html_text, language_id, line_dedup, lm_scoring, mixing, neighbours, packing, quality_rules, simhash,
                          toxicity, vector_codes, whitening, word_pieces)
from pulsekit.llm.common import Scratch, read, whole_vectors

#: Training weights of the sources in order, repeating.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes from each document, with sources at their target weights, and where they stand in it.

    The texts are mixed in training order, and the words counted there.
    """
    # A row is known by its place in the stored table, as ids may repeat.
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "source", "text", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("nth"))
    docs = docs.select("doc_id", "source", "text", F.struct("file", "nth").alias("row"))
    plan = Scratch(spark).save(mixing.mix_plan(docs, mixing.ramped(SOURCE_WEIGHTS), keep=("row",)), "mix-plan")
    mixed = mixing.places(mixing.mix(docs.select("row", "doc_id", "text"), plan=plan, key="row"), "row")
    return plan.drop("taken").join(mixed, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", "copies", F.coalesce("taken", F.lit(0)).alias("taken"), "times",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in packed training sequences, with a checksum of its token ids."""
    encoder = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack(read(spark, data_dir, "documents"), encoder)
    return pieces.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                         F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_bits=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, data_dir, "documents")
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "offending")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    return quality_rules.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, data_dir, "documents")
    return language_id.identify(docs, language_id.train(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document resembles the documents of good quality than the corpus as a whole."""
    good = read(spark, data_dir, "labels").filter("quality = 1")
    return lm_scoring.cross_entropy_difference(read(spark, data_dir, "documents"), good)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.search(read(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, data_dir, "pages")
    return html_text.extract(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 or more words that stand in an earlier one."""
    return line_dedup.remove_repeated_runs(read(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and a checksum of the text they decode to."""
    model = word_pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = word_pieces.decode(word_pieces.encode(read(spark, data_dir, "documents"), model), model)
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 largest components of the distinct ones, a row for each component."""
    rows = whole_vectors(read(spark, data_dir, "embeddings"), 64, 1_000_000)
    distinct = Scratch(spark).save(rows.select("x").distinct(), "distinct-vectors")
    model = whitening.fit(distinct, 16)
    error = whitening.identity_error(distinct, model)
    explained = F.array(*[F.lit(float(v / model.variance)) for v in model.values]).cast("array<double>")
    return (whitening.whiten(rows, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").cast("long"), "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-part code for every vector, with its error and that of all vectors of the same label."""
    scratch = Scratch(spark)
    rows = scratch.save(whole_vectors(read(spark, data_dir, "embeddings"), 4096).select("vec_id", "label", "x"), "whole-vectors")
    books = vector_codes.fit(rows, parts=8, entries=16, rounds=6)
    coded = scratch.save(vector_codes.encode(rows, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    checksum = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
