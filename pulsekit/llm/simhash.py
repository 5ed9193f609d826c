"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits in three segments.  If two fingerprints differ in at
most two bits, then in one of the segment pairs (1, 2), (2, 3), (3, 1) the
first segments are equal and the second ones differ in at most one bit.  The
second segment is looked up by the codewords of the binary Golay code
near it: the code is perfect, so exactly one codeword lies within three bits of
any 23-bit word, and a word one bit away has that codeword within four bits.
Every fingerprint is therefore filed under all codewords within four bits and
searched for under its nearest one; no pair is missed.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulsekit.llm.common import Scratch, map_batches, utf8
from pulsekit.llm.components import connected_components

#: First bit and width of each fingerprint segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
#: Up to this many fingerprints under one key are compared in pairs. Larger
#: groups use the 65 fingerprints within one bit of each, which costs the same.
PAIRWISE = 64
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, as an unsigned integer.

    A-Z are lower-cased. Fewer words than ``shingle`` count as one shingle;
    a null text or one without a word has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    starts, ends = starts[: max(1, len(words) - shingle + 1)].tolist(), ends[min(shingle, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), BLOCK):
        parts = map(joined.__getitem__, map(slice, starts[k:k + BLOCK], ends[k:k + BLOCK]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the fingerprint as a signed long, one row per input row."""
    def make(batch):
        values = np.array([fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64)
        return batch["doc_id"], values.view(np.int64)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, bits long")


def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each bit by the generator, and error patterns of up to four bits by remainder.

    The patterns of remainder r are ``patterns[first[r]:first[r + 1]]``, lightest first.
    """
    remainder = []
    for bit in range(23):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GOLAY << (high - 11)
        remainder.append(value)
    by_remainder: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            r = 0
            for bit in bits:
                r ^= remainder[bit]
            by_remainder[r].append(sum(1 << bit for bit in bits))
    sizes = [len(p) for p in by_remainder]
    return np.array(remainder), np.concatenate(([0], np.cumsum(sizes))), np.array(sum(by_remainder, []))


def fuzzy_keys(bits: np.ndarray, tables: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints: the row of each, the key, and whether it is the one to search under."""
    remainder, first, patterns = tables
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    out = []
    for k in range(3):
        equal, near = parts[k], parts[(k + 1) % 3]
        rest = np.zeros(len(bits), np.int64)
        for bit, value in enumerate(remainder):
            rest ^= np.where(near >> bit & 1, value, 0)
        sizes = first[rest + 1] - first[rest]
        row = np.repeat(np.arange(len(bits)), sizes)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codeword = (near[row] ^ patterns[first[rest][row] + nth]) >> 11
        out.append((row, k << 34 | equal[row] << 12 | codeword, nth == 0))
    return tuple(np.concatenate(x) for x in zip(*out))


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``bits`` within ``max_bits`` (0 to 2).

    Every connected group of the full similarity graph stays connected, but
    large groups get fewer links than they have pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")

    tables = golay_tables()

    def make(batch):
        values = batch["bits"].to_numpy(zero_copy_only=False)
        row, key, search = fuzzy_keys(values.view(np.uint64), tables)
        return key, values[row], search

    keys = map_batches(distinct, make, "key long, bits long, search boolean")
    sized = keys.withColumn("members", F.count("*").over(W.partitionBy("key"))).filter("members > 1")
    sized = Scratch(distinct.sparkSession).save(sized, "fingerprint-keys")
    small = sized.filter(F.col("members") <= PAIRWISE)
    pairs = (small.filter("search").select("key", F.col("bits").alias("a"))
             .join(small.select("key", F.col("bits").alias("b")), "key")
             .filter(f"a <> b and bit_count(a ^ b) <= {max_bits}").select("a", "b"))
    # Fingerprints within two bits of each other have a common point within one
    # bit of both, and at most 65 fingerprints lie within one bit of a point.
    one_bit = F.array(F.lit(0).cast("long"), *[F.lit((1 << k) - (1 << 64 if k == 63 else 0)).cast("long") for k in range(64)])
    points = (sized.filter(F.col("members") > PAIRWISE).select("bits").distinct()
              .select("bits", F.explode(one_bit).alias("flip"))
              .groupBy(F.col("bits").bitwiseXOR(F.col("flip")).alias("point")).agg(F.collect_list("bits").alias("near"))
              .filter(F.size("near") > 1))
    if max_bits == 2:
        hub = F.array_min("near")
    else:
        points, hub = points.filter(F.array_contains("near", F.col("point")) & F.lit(max_bits == 1)), F.col("point")
    return pairs.unionByName(points.select(hub.alias("a"), F.explode("near").alias("b")).filter("a <> b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked within ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` reachable.
    Null and empty texts share fingerprint 0. Repeated rows give repeated
    results; other columns are ignored; no rows give no rows.
    """
    prints = Scratch(docs.sparkSession).save(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(distinct.select("bits"), max_bits))
    rooted = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    rooted = Scratch(docs.sparkSession).save(rooted, "fingerprint-groups")
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group, one row for each id."""
    groups = near_duplicates(docs, shingle, max_bits).filter("doc_id = component_id")
    kept = Scratch(docs.sparkSession).save(groups.groupBy("doc_id").agg(F.count("*").alias("copies")), "kept-documents")
    # The ids grow with the corpus, so they are never broadcast.
    once = docs.join(kept.filter("copies = 1").hint("merge"), "doc_id", "left_semi")
    repeated = docs.join(kept.filter("copies > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated)
