"""Toxicity scores by multiple-instance learning.

Only whole documents are labelled, but a document is toxic because of some of its
sentences.  A logistic model scores each sentence from its words; a document's
score is the noisy-or of its sentences, one minus the product of their
complements.  The gradient of the document labels runs through the noisy-or, so
the model learns which sentences are to blame and can point at them afterwards.
"""

from __future__ import annotations

from itertools import chain, repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import map_batches, utf8

#: Features are hashed to so many weights; the model has this size whatever the corpus.
BUCKETS = 1 << 18
#: A word's features are the word and its first bytes, which related words share.
STEM = 6
#: Lower-cases A-Z, ends sentences at . ! ? and line feeds, and blanks other ASCII signs.
SIGNS = bytes(10 if chr(b) in ".!?\n" else b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def sentences(text: bytes | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Features of each word (word x 2), the first word of each sentence that has words, and all sentences."""
    parts = (text or b"").translate(SIGNS).split(b"\n")
    words = [p.split() for p in parts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = list(chain.from_iterable(words))
    whole = np.fromiter(map(crc32, flat), np.int64, len(flat))
    stems = np.fromiter(map(crc32, [w[:STEM] for w in flat], repeat(1)), np.int64, len(flat))
    return np.stack((whole, stems), 1) & (BUCKETS - 1), (np.cumsum(sizes) - sizes)[sizes > 0], parts


def sentence_scores(model: Model, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Probability that each sentence is toxic."""
    if not len(starts):
        return np.zeros(0)
    return sigmoid(np.add.reduceat(model.weights[ids].sum(1), starts) + model.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def noisy_or(scores: np.ndarray) -> float:
    return float(1 - np.exp(np.log1p(-np.minimum(scores.astype(float), 1 - 1e-12)).sum()))


def fit(texts: list[bytes | None], labels: np.ndarray, least_docs: int = 5, sparsity: float = 1e-4,
        steps: int = 150, rate: float = 0.15) -> Model:
    """Sentence weights that maximise the likelihood of document labels (1: toxic), by full-batch Adam.

    Features found in fewer than ``least_docs`` documents get no weight, and
    ``sparsity`` pulls the other weights to zero. Without both labels the model scores
    every document near its only label, or near 0 if there is none.
    """
    bags = [sentences(t)[:2] for t in texts]
    rows = [k for k, bag in enumerate(bags) if len(bag[1])]
    if not rows or len(set(labels[rows])) < 2:
        return Model(np.zeros(BUCKETS), 20.0 if rows and labels[rows][0] else -20.0)
    ids = np.concatenate([bags[k][0] for k in rows])
    words = np.array([len(bags[k][0]) for k in rows])
    starts = np.concatenate([bags[k][1] + at for k, at in zip(rows, np.cumsum(words) - words)])
    counts = np.array([len(bags[k][1]) for k in rows])
    firsts, toxic = np.cumsum(counts) - counts, np.repeat(labels[rows] == 1, counts)

    spread = np.bincount(np.concatenate([np.unique(bags[k][0]) for k in rows]), minlength=BUCKETS)
    kept = np.flatnonzero(spread >= least_docs)
    number = np.full(BUCKETS, -1)
    number[kept] = np.arange(len(kept))
    feature = number[ids].ravel()
    sentence = np.repeat(np.arange(len(starts)), ids.shape[1] * np.diff(np.append(starts, len(ids))))[feature >= 0]
    feature = feature[feature >= 0]

    w = np.append(np.zeros(len(kept)), -4.0)  # the last weight is the bias
    shrink = np.append(np.full(len(kept), sparsity), 0.0)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        score = sigmoid(np.bincount(sentence, w[feature], len(starts)) + w[-1])
        clean = np.repeat(np.exp(np.add.reduceat(np.log1p(-np.minimum(score, 1 - 1e-9)), firsts)), counts)
        # The derivative of the log-likelihood by each sentence's logit.
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0) * score
        slope = np.append(np.bincount(feature, pull[sentence], len(kept)), pull.sum()) / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        pace = rate / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        w += pace * first / (1 - 0.9 ** step)
        w = np.sign(w) * np.maximum(np.abs(w) - pace * shrink, 0)
    weights = np.zeros(BUCKETS)
    weights[kept] = w[:-1]
    return Model(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000) -> Model:
    """Fit on at most ``most_labelled`` labelled documents, those with the lowest hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows do not count).
    """
    chosen = (labels.filter("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    table = rows.toArrow().sort_by("doc_id")
    return fit(utf8(table["text"].combine_chunks()), table["toxic"].to_numpy())


def score(docs: DataFrame, model: Model, sentence_threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending``: the sentences that score at least the threshold.

    An offending sentence has its number in the text, its words and its score.
    Null and empty texts score 0. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make(batch):
        model, scores, found = Model(*shared.value), [], []
        for text in utf8(batch["text"]):
            ids, starts, parts = sentences(text)
            each = sentence_scores(model, ids, starts)
            scores.append(noisy_or(each))
            hits = np.flatnonzero(each >= sentence_threshold)
            if len(hits):
                at = np.cumsum([0] + [len(p) + 1 for p in parts])
                full = [k for k, p in enumerate(parts) if p.strip()]
                found.append([{"sentence": full[h], "text": text[at[full[h]]:at[full[h] + 1]].decode().strip(),
                               "score": float(each[h])} for h in hits])
            else:
                found.append([])
        return batch["doc_id"], scores, found

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, score double, offending array<struct<sentence int, text string, score double>>")
