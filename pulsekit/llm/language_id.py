"""Languages of multilingual documents by mixture inference.

Every word has a likelihood under each language, from character trigrams
counted over all labelled documents.  A document mixes languages in unknown
proportions; expectation-maximisation estimates them from its words.  Starting
from all languages, the one with the smallest proportion is dropped as long as
that raises the penalised likelihood (half the logarithm of the number of words for
each language), which selects the set of languages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import map_batches

#: Trigrams of UTF-8 bytes are hashed to so many cells.
CELLS = 1 << 16
#: ASCII characters other than letters separate words.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    log_odds: np.ndarray  # cell x language


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the trigrams of a lower-cased text, and the first trigram of each word."""
    words = (text or "").lower().encode().translate(LETTERS).split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Two spaces between words keep trigrams from crossing them.
    data = np.frombuffer(b"  " + b"  ".join(words) + b"  ", np.uint8).astype(np.uint32)
    cells = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(16)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return cells.astype(np.int64), np.cumsum(sizes) - sizes


def train(docs: DataFrame) -> Model:
    """Count the trigrams of every document whose ``lang`` is known.

    Each task sums its documents first, so at most ``CELLS`` counts per
    language reach the driver, however large the corpus.
    """
    def count(batch):
        counts: dict[str, np.ndarray] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            if lang not in counts:
                counts[lang] = np.zeros(CELLS, np.int64)
            counts[lang] += np.bincount(trigrams(text)[0], minlength=CELLS)
        full = {lang: np.flatnonzero(c) for lang, c in counts.items()}
        return ([lang for lang, cells in full.items() for _ in range(len(cells))],
                np.concatenate(list(full.values())), np.concatenate([counts[lang][cells] for lang, cells in full.items()]))

    known = docs.filter("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    cells = map_batches(known, count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    rows = cells.toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((CELLS, len(languages)), 0.5)
    np.add.at(counts, (rows["cell"].to_numpy(int), np.searchsorted(languages, rows["lang"])), rows["n"].to_numpy(float))
    share = counts / counts.sum(0)
    return Model(languages, np.log(share / share.mean(1, keepdims=True)).astype(np.float32))


def proportions(likelihood: np.ndarray, steps: int = 30) -> np.ndarray:
    """Language proportions of a document from the likelihoods (word x language) of its words."""
    def fit(columns: np.ndarray) -> tuple[np.ndarray, float]:
        part = np.full(columns.shape[1], 1 / columns.shape[1])
        for _ in range(steps if len(part) > 1 else 1):
            joint = columns * part
            new = (joint / joint.sum(1, keepdims=True)).mean(0)
            done = np.abs(new - part).max() < 1e-3
            part = new
            if done:
                break
        return part, float(np.log(columns @ part).sum()) - 0.5 * len(part) * np.log(len(columns) + 1)

    chosen = np.arange(likelihood.shape[1])
    part, worth = fit(likelihood)
    while len(chosen) > 1:
        fewer = np.delete(np.arange(len(chosen)), np.argmin(part))
        new, now = fit(likelihood[:, chosen[fewer]])
        if now < worth:
            break
        chosen, part, worth = chosen[fewer], new, now
    out = np.zeros(likelihood.shape[1])
    out[chosen] = part
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the largest proportion), ``score`` (that proportion) and ``languages`` (all found).

    Texts that are null or have no letter are ``und`` with score 0, as is
    everything if the model knows no language. Ties go to the first language in
    alphabetical order. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make(batch):
        languages, log_odds = shared.value
        names, scores, mixes = [], [], []
        for text in batch["text"].to_pylist():
            cells, starts = trigrams(text)
            if not languages or not any(map(str.isalpha, text or "")):
                part = np.zeros(max(1, len(languages)))
            elif not len(starts):
                part = np.full(len(languages), 1 / len(languages))
            else:
                words = np.add.reduceat(log_odds[cells], starts)
                likelihood = np.exp(np.maximum(words - words.max(1, keepdims=True), -30).astype(float))
                part = proportions(likelihood)
            best = int(np.argmax(part))
            names.append(languages[best] if part[best] else UNKNOWN)
            scores.append(min(1.0, float(part[best])))
            mixes.append([{"lang": languages[k], "part": float(part[k])} for k in np.argsort(-part, kind="stable") if part[k]])
        return batch["doc_id"], names, scores, mixes

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, lang_pred string, score double, languages array<struct<lang string, part double>>")
