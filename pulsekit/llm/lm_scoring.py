"""Cross-entropy difference of documents under a target and a background language model.

Both models are bigram models of the same form over one shared vocabulary,
and the background counts are scaled to the size of the target text, so
the two smooth unseen words alike.  A document whose words cost less under the
target model than under the background model resembles the target text.  Its own
words are left out of both models first, so a document of the target text is judged as any other.

The models grow with the corpus, so no machine holds one.  Documents are dealt
into blocks of some megabytes, and words and pairs by hash into as many shards.
A block sends each shard its own counts of the keys there; the shard
sums them over all blocks and answers every block with the sums of just its keys.  There
are fewer shards than blocks, so that what a block sends each one stays large.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import arrow_schema, utf8

#: Words over which the chance of a word that a model has never seen is spread.
WORDS = 1 << 18
#: Counts of a block's keys in a shard, as packed arrays in the order of the keys.
OWN = "block long, shard long, keys binary, target binary, background binary"
SUMS = "block long, shard long, target binary, background binary"
#: Blocks for each shard.
BLOCKS_PER_SHARD = 2
SCORES = "doc_id long, n_words long, target_loss double, background_loss double"


class Block(NamedTuple):
    """Words of some texts. The first two keys stand for all words together and for all texts with words."""
    keys: np.ndarray  # distinct and ascending: the shard in the upper half, a hash in the lower
    words: np.ndarray  # place of each word among the keys
    pairs: np.ndarray  # place of each word with the word before it
    sizes: np.ndarray  # words of each text


def read_block(texts: list[bytes | None], shards: int) -> Block:
    """Lower-case A-Z and number the words; nothing stands before the first word of a text."""
    split = [(text or b"").lower().split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    numbers: dict[bytes, int] = {}
    order = np.fromiter((numbers.setdefault(w, len(numbers)) for words in split for w in words), np.int64, sizes.sum())
    words = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))[order]
    before = np.concatenate((np.zeros(1, np.uint64), words))[:len(words)]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    hashes = np.concatenate((words, before * np.uint64(0x9E3779B97F4A7C15) + words * np.uint64(0xC2B2AE3D27D4EB4F)))
    half = np.uint64(32)
    keys = (hashes >> half) % np.uint64(shards) << half | np.maximum(hashes & np.uint64(0xFFFFFFFF), np.uint64(2))
    keys, place = np.unique(np.concatenate((np.arange(2, dtype=np.uint64), keys)), return_inverse=True)
    return Block(keys, place[2:len(words) + 2], place[len(words) + 2:], sizes)


def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Four-byte values as one binary per stretch, given where each stretch ends."""
    offsets = np.append(0, ends * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def is_target(docs: pa.Table, targets: pa.Table) -> np.ndarray:
    return pc.is_in(docs["doc_id"], value_set=targets["target_id"].combine_chunks().drop_null()).to_numpy()


def count_block(docs: pa.Table, targets: pa.Table, shards: int) -> list:
    """``OWN`` counts of a block, in its target documents and in all of them."""
    block = read_block(utf8(docs["text"].combine_chunks()), shards)
    counts = []
    for texts in (is_target(docs, targets), np.ones(len(block.sizes), bool)):
        marks = np.repeat(texts, block.sizes)
        own = np.bincount(np.concatenate((block.words[marks], block.pairs[marks])), minlength=len(block.keys))
        own[:2] = marks.sum(), np.count_nonzero(block.sizes[texts])
        counts.append(own.astype(np.uint32))
    shard = (block.keys >> np.uint64(32)).astype(np.int64)
    ends = np.append(np.flatnonzero(np.diff(shard)) + 1, len(shard))
    return [np.full(len(ends), docs["block"][0].as_py()), shard[ends - 1],
            *(packed(x, ends) for x in (block.keys.astype(np.uint32), *counts))]


def sum_shard(own: pa.Table) -> list:
    """``SUMS`` of a shard: every block's keys with their counts over all blocks."""
    ends = np.cumsum(pc.binary_length(own["keys"]).to_numpy()) // 4
    keys, place = np.unique(unpacked(own["keys"], np.uint32), return_inverse=True)
    sums = [np.bincount(place, unpacked(own[name], np.uint32), len(keys)) for name in ("target", "background")]
    return [own["block"], own["shard"], *(packed(x[place].astype(np.float32), ends) for x in sums)]


def losses(single: np.ndarray, pair: np.ndarray, context: np.ndarray, total: np.ndarray, trust: float = 2.0) -> np.ndarray:
    """Negative log-probability of each word given the one before, from the counts of the word, the pair and the word before.

    Pair counts are backed by ``trust`` words spread as single words are, and
    those by one word spread evenly over the vocabulary. Before a first word stands the start of a text.
    """
    alone = (single + 1 / WORDS) / (total + 1)
    return -np.log((pair + trust * alone) / (np.maximum(context, pair) + trust))


def in_own_text(places: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How often each word's key occurs in its own text."""
    _, place, counts = np.unique(texts * (places.max(initial=0) + 1) + places, return_inverse=True, return_counts=True)
    return counts[place]


def score_block(docs: pa.Table, sums: pa.Table, shards: int) -> list:
    """``SCORES`` of a block's documents, given the corpus counts of its keys and the ids of its target documents."""
    block = read_block(utf8(docs["text"].combine_chunks()), shards)
    chosen = is_target(docs, sums)
    sums = sums.filter(pc.is_valid(sums["shard"])).sort_by("shard")
    full = block.sizes > 0
    starts = (np.cumsum(block.sizes) - block.sizes)[full]
    texts = np.repeat(np.arange(len(full)), block.sizes)

    def with_start(counts: np.ndarray, of_texts) -> np.ndarray:
        """The count of what stands before each word."""
        before = np.append(0.0, counts)[:len(counts)]
        before[starts] = of_texts
        return before

    singles, pairs = in_own_text(block.words, texts), in_own_text(block.pairs, texts)
    own = singles, pairs, with_start(singles, 1), block.sizes[texts]
    means, size = [], None
    for name, left_out in (("target", chosen[texts]), ("background", 1)):
        model = unpacked(sums[name], np.float32)
        counts = model[block.words], model[block.pairs], with_start(model[block.words], model[1]), float(model[0])
        counts = [np.maximum(count - left_out * mine, 0) for count, mine in zip(counts, own)]
        if size is None:
            size = counts[3]
        else:  # matched to the size of the target text
            counts = [count * (size / np.maximum(counts[3], 1)) for count in counts]
        mean = np.zeros(len(full))
        if len(starts):
            mean[full] = np.add.reduceat(losses(*counts), starts) / block.sizes[full]
        means.append(pa.array(mean, mask=~full))
        del counts
    return [docs["doc_id"], block.sizes, *means]


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """Score of every document, with those in ``target_ids`` (``doc_id``) as target text and all as background, both without it.

    Returns one row per input row: ``doc_id``, ``n_words``, the mean loss per
    word under both models, and ``score``, their difference. A lower score means
    closer to the target. Null texts and texts without a word get null losses
    and score. Without target text all scores are 0. Repeated rows count as
    often as they occur and get equal scores; other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    shards = blocks // BLOCKS_PER_SHARD + 1

    own_schema, sums_schema, scores_schema = map(arrow_schema, (OWN, SUMS, SCORES))

    def count(texts: pa.Table, chosen: pa.Table) -> pa.Table:
        return pa.table(count_block(texts, chosen, shards), own_schema) if texts.num_rows else own_schema.empty_table()

    def add(own: pa.Table) -> pa.Table:
        return pa.table(sum_shard(own), sums_schema)

    def judge(texts: pa.Table, sums: pa.Table) -> pa.Table:
        return pa.table(score_block(texts, sums, shards), scores_schema) if texts.num_rows else scores_schema.empty_table()

    block = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(blocks)).alias("block")
    dealt = docs.select(block, F.col("doc_id").cast("long"), "text").groupBy("block")
    targets = target_ids.select(block, F.col("doc_id").cast("long").alias("target_id")).distinct()
    sums = dealt.cogroup(targets.groupBy("block")).applyInArrow(count, OWN).groupBy("shard").applyInArrow(add, SUMS)
    known = sums.unionByName(targets, allowMissingColumns=True)
    scored = dealt.cogroup(known.groupBy("block")).applyInArrow(judge, SCORES)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
