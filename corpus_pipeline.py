"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
:func:`run` writes as Parquet in the shared folder and rereads for the next
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm import line_dedup, mixing, packing, quality_rules, simhash
from pulsekit.llm.common import Scratch, read
from pulsekit.llm.jobs import SOURCE_WEIGHTS


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    return quality_rules.keep(docs, read(spark, data_dir, "labels"))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages of 50 or more words that stand in an earlier document; no document goes."""
    columns = docs.columns
    cleaned = line_dedup.remove_repeated_runs(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights, in training order."""
    return mixing.mix(docs, mixing.ramped(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into training sequences that keep its order.

    The mix was written in order, so the number of a row's file is its phase.
    """
    phase = F.coalesce(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    spread = F.xxhash64("doc_id", F.monotonically_increasing_id())
    encoder = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack(docs, encoder, phase=phase, spread=spread)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeats),
    ("SimHash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = Scratch(spark).save(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
