"""Mixture-controlled packing of tokenised documents into fixed-length sequences.

Documents are dealt by hash into bins of some megabytes.  Inside a bin every
source has a queue.  Each window of tokens gives a source credit for its share of
the window; the source with the most credit is served its next document, whole,
until the window is full.  Unused and overdrawn credit carries over to the next
window, and from bin to bin.  The stream is cut into sequences wherever they are
full, so only the end of a bin is short, and that is cut into lengths that are
powers of two.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulsekit.llm.common import arrow_schema

#: How the byte-level vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of that pattern. It looks ahead from the end of a run, which fails on very long ones.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Special token of the vocabulary. Its id follows the ranks, and text that holds the string gets it.
END_OF_TEXT = "<|endoftext|>"
PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens binary"


def load_encoder(path: str) -> tiktoken.Encoding:
    """Byte-level encoder of a rank file, whose lines hold a token's bytes in base64 and its id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def token_ids(encoder: tiktoken.Encoding, text: str, longest: int = 100_000) -> np.ndarray:
    """Ids of a text. Runs of over ``longest`` white-space characters are cut out where the pattern cuts, and encoded alone."""
    ids, start = [], 0
    for run in re.finditer(f"[{WHITE}]{{{longest + 1},}}", text) if len(text) > longest else ():
        # The last character goes with what follows, unless the run ends the text or a special token follows.
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        alone = tiktoken.Encoding("white space", pat_str=r"\s+", mergeable_ranks=encoder._mergeable_ranks, special_tokens={})
        ids += [encoder.encode_to_numpy(text[start:run.start()], allowed_special="all"), alone.encode_to_numpy(text[run.start():end])]
        start = end
    return np.concatenate((*ids, encoder.encode_to_numpy(text[start:], allowed_special="all")))


def serve(sizes: list[int], sources: list, credit: dict, window: int) -> list[int]:
    """Packing order of a bin's documents, by deficit round-robin over source queues."""
    queues: dict = {}
    for k, source in enumerate(sources):
        queues.setdefault(source, deque()).append(k)
    total = sum(sizes)
    share = {s: sum(sizes[k] for k in queue) / total for s, queue in queues.items()}
    owed = {s: credit.get(s, 0.0) for s in queues}
    order, room = [], 0
    while queues:
        while room <= 0:
            room += window
            owed = {s: tokens + share[s] * window for s, tokens in owed.items()}
        source = max(queues, key=owed.get)
        k = queues[source].popleft()
        order.append(k)
        owed[source] -= sizes[k]
        room -= sizes[k]
        if not queues[source]:
            del queues[source]
    return order


def sequence_lengths(total: int, length: int) -> list[int]:
    """Full sequences, then the rest in powers of two, so that none needs padding."""
    rest = total % length
    return [length] * (total // length) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_bin(ids: list[np.ndarray], doc_ids: np.ndarray, first_sequence: int, length: int) -> list:
    """Columns of ``PIECES`` for documents laid end to end in the given order."""
    sizes = np.array([len(x) for x in ids], np.int64)
    ends, stream = np.cumsum(sizes), np.concatenate(ids).astype("<u4")
    sequences = np.cumsum(sequence_lengths(len(stream), length))
    cuts = np.union1d(ends, sequences)
    at = np.concatenate(([0], cuts[:-1]))
    doc, sequence = np.searchsorted(ends, at, "right"), np.searchsorted(sequences, at, "right")
    begins = np.concatenate(([0], sequences))[sequence]
    offsets = np.concatenate(([0], cuts * 4)).astype(np.int64)
    tokens = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(stream)])
    return [doc_ids[doc], at - (ends - sizes)[doc], sizes[doc], first_sequence + sequence, at - begins, tokens]


def pack(docs: DataFrame, encoder: tiktoken.Encoding, length: int = 2048, window: int = 1 << 16,
         bin_bytes: int = 8 << 20, end_id: int = 1, phase: Column | None = None, spread: Column | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, one row per piece.

    A document's ids are those of its text and then ``end_id``. A piece is a
    run of them in one sequence: ``doc_id``, ``start`` (ids before the piece),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``tokens``
    (little-endian 32-bit ids). Each id lies in exactly one piece. Windows of
    ``window`` tokens follow the source mix as closely as whole documents allow.

    ``phase`` (a non-negative integer per row) keeps a training order: sequences
    of a lower phase have lower ids. Inside a phase, ``spread`` deals documents
    to bins and orders them; by default it is a hash of the id.

    A null text is an empty one; strings that name the encoder's special tokens
    get their ids; documents without a source share a queue. Repeated rows are packed as
    often as they occur; no rows give no pieces. ``length`` is a power of two.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text",
        (F.lit(0) if phase is None else phase).alias("phase"), (F.xxhash64("doc_id") if spread is None else spread).alias("spread"))
    phases = docs.groupBy("phase").agg(F.sum(size).alias("bytes"))
    largest, total = phases.agg(F.max("bytes"), F.sum("bytes")).first()
    bins = F.lit((largest or 0) // bin_bytes + 1)
    docs = docs.withColumn("bin", F.col("phase") * bins + F.pmod("spread", bins)).drop("phase")

    # What a source's share of all earlier bins exceeds its bytes there; one row per bin and source.
    cells = docs.groupBy("bin", "source").agg(F.sum(size).alias("own"))
    bins = cells.groupBy("bin").agg(F.sum("own").alias("all"))
    bins = bins.select("bin", "all", F.sum("all").over(W.orderBy("bin")).alias("upto"))
    by_source = W.partitionBy("source")
    credit = cells.join(bins, "bin").select(
        F.col("bin").alias("to_bin"), F.col("source").alias("queue"), "all",
        (F.sum("own").over(by_source) / F.lit(total or 1) * (F.col("upto") - F.col("all"))
         - (F.sum("own").over(by_source.orderBy("bin")) - F.col("own"))).alias("credit"))

    shared, schema = spark.sparkContext.broadcast(encoder), arrow_schema(PIECES)

    def pack_group(texts: pa.Table, credits: pa.Table) -> pa.Table:
        texts = texts.sort_by([("spread", "ascending"), ("doc_id", "ascending")])
        ids = [np.append(token_ids(shared.value, text or ""), np.uint32(end_id))
               for text in texts["text"].to_pylist()]
        sizes = [len(x) for x in ids]
        per_byte = sum(sizes) / credits["all"][0].as_py()
        owed = {s: c * per_byte for s, c in zip(credits["queue"].to_pylist(), credits["credit"].to_pylist())}
        order = serve(sizes, texts["source"].to_pylist(), owed, window)
        columns = pack_bin([ids[k] for k in order], texts["doc_id"].to_numpy()[order],
                           texts["bin"][0].as_py() << 24, length)
        return pa.table([pa.array(c).cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.groupBy("bin").cogroup(credit.groupBy("to_bin")).applyInArrow(pack_group, PIECES)
