"""SentencePiece encoding that segments each distinct word once.

A piece of the vocabulary never runs past a white-space mark that follows other
characters, so a text may be cut before every such mark and its words segmented
alone.  Words repeat much, so each task keeps a table of the distinct words it has
met with their ids.  A text's new words are segmented and join the table, and then all
its words are replaced by their ids, in order.  No text leaves its task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulsekit.llm.common import arrow_schema

#: The vocabulary's sign for a space.
MARK = "▁"
#: A space, and what belongs to it: a word with further spaces before it, or the spaces at the end of a text.
MARKED_WORD = re.compile(" ( *[^ ]+| *)")
#: Where a text may be cut: before a space after another character.
WORD_END = re.compile(f"(?<=[^ {MARK}])[ {MARK}]")


def load_model(path: str) -> bytes:
    """The vocabulary of a model file, if words can be segmented alone under it."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = SentencePieceProcessor(model_proto=model)
    if any(MARK in pieces.id_to_piece(k).lstrip(MARK) for k in range(pieces.vocab_size())):
        raise ValueError(f"{path} has pieces that run from one word into the next")
    if pieces.normalize(" a  b ") != f"{MARK}{MARK}a{MARK}{MARK}b{MARK}":
        raise ValueError(f"{path} does not keep white space as it is")
    return model


def marked_words(text: str | None) -> list[str]:
    """Words of a text in order, each without the one space before it (the model puts one before the first)."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    plain = "  " not in text and text[0] != " " != text[-1]
    return text.split(" ") if plain else MARKED_WORD.findall(" " + text)


def stretches(text: str | None, size: int = 1_000_000) -> Iterator[list[str]]:
    """The words of :func:`marked_words`, those of about ``size`` characters at a time."""
    cut = WORD_END.search(text, size) if text and len(text) > size else None
    yield marked_words(text[:cut.start()] if cut else text)
    while cut:
        start, cut = cut.start(), WORD_END.search(text, cut.start() + size)
        yield MARKED_WORD.findall(text[start:cut.start() if cut else None].replace(MARK, " "))


def word_ids(pieces: SentencePieceProcessor, words: list[str]) -> list[bytes]:
    """32-bit ids of words of :func:`marked_words`; the model puts the space back, but not before nothing."""
    alone = [pieces.piece_to_id(MARK)]
    return [array("i", ids or alone).tobytes() for ids in pieces.encode(words, num_threads=1)]


def encode(docs: DataFrame, model: bytes, table_words: int = 500_000) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: those of its whole text, then the end id.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. The ids equal those of the
    ``sentencepiece`` library on the whole text. A null text is an empty one and gives the end id alone;
    repeated rows are encoded as often as they occur; no rows give none. A task's table
    starts anew once it has passed ``table_words`` words, and long texts are taken in stretches, which bounds its memory.
    """
    shared, schema = docs.sparkSession.sparkContext.broadcast(model), "doc_id long, ids array<int>"
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, table = SentencePieceProcessor(model_proto=shared.value), {}
        end = array("i", [pieces.eos_id()]).tobytes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                parts = []
                for words in stretches(text.as_py()):
                    new = list(set(words).difference(table))
                    table.update(zip(new, word_ids(pieces, new)))
                    parts.append(b"".join(map(table.__getitem__, words)))
                    if len(table) > table_words:
                        table.clear()
                rows.append(b"".join((*parts, end)))
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(rows))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)], schema=types)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for; null ids are no ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = encoded.drop("text").withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = [pieces.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch["ids"]]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.drop("text").mapInArrow(run, schema)
