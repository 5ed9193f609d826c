"""Learned decision lists that accept or reject documents by their text statistics.

Sequential covering learns one rule at a time.  A rule is a conjunction of
thresholds on statistics, such as ``symbol_ratio > 0.12 and mean_word < 7``.  It
is grown on one part of the labelled rows until it covers hardly any good
document, then shortened while that helps on the other part; the rows it covers
are set aside and the next rule is learned.  The ordered list becomes one Spark
conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import Scratch, map_batches, utf8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
WINDOW = 8

#: Ratios that rules may test, as SQL over the counts.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_ratio": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeat_ratio": "n_repeat_words / greatest(n_words, 1)",
    "upper_ratio": "n_upper / greatest(word_chars, 1)",
    "mark_ratio": "n_marks / greatest(n_words, 1)",
    "distinct_ratio": "n_distinct / greatest(n_words, 1)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> F.Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; all 0 for null.

    ``n_repeat_words`` counts the words that lie in an eight-word window found
    at least twice in the text. ``n_dup_lines`` counts lines with a word that
    equal an earlier line.
    """
    text = text or b""
    words = text.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS)
    joined = b"".join(words)
    chars = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    return (n, len(joined) - int(chars[128:192].sum()), int(chars[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            repeated_words(ids), int(chars[65:91].sum()), int(chars[list(MARKS)].sum()), len(numbers))


def repeated_words(ids: np.ndarray) -> int:
    """Positions inside an eight-word window that occurs twice or more, given word numbers."""
    n = len(ids)
    if n <= WINDOW:
        return 0
    names = ids
    for step in (1, 2, 4):  # names of windows of 2, 4 and 8 words
        pairs = names[:-step] * np.int64(n + 1) + names[step:]
        _, names, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(names):
            return 0
    starts = np.flatnonzero(counts[names] > 1)
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + WINDOW, -1)
    return int((np.cumsum(marks) > 0).sum())


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of each whole text, one row per input row."""
    def make(batch):
        counts = np.array([text_counts(t) for t in utf8(batch["text"])], np.int64)
        return [batch["doc_id"], *counts.T]

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))


def with_features(counts: DataFrame) -> DataFrame:
    """Rows with the ``FEATURES`` in a struct ``features``."""
    return counts.withColumn("features", F.struct(*[F.expr(sql).alias(name) for name, sql in FEATURES.items()]))


def learn_rules(values: dict[str, np.ndarray], reject: np.ndarray, most_rules: int = 12, most_conditions: int = 4,
                precision: float = 0.9, least: int = 8, seed: int = 0) -> list[Rule]:
    """Rules for the rows marked in ``reject``, best first; empty if no rule is precise enough.

    A rule must reject at least ``least`` documents, with ``precision`` on both
    the growing and the pruning part.
    """
    grow = np.random.default_rng(seed).random(len(reject)) < 2 / 3
    left, rules = np.ones(len(reject), bool), []
    while len(rules) < most_rules:
        rule = _prune(_grow(values, reject, left & grow, most_conditions), values, reject, left & ~grow)
        covered = _covered(rule, values) & left
        parts = [covered & grow, covered & ~grow]
        if not rule or (covered & reject).sum() < least or any(p.any() and reject[p].mean() < precision for p in parts):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _covered(rule: Rule, values: dict) -> np.ndarray:
    covered = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        covered &= condition.covers(values)
    return covered


def _grow(values: dict, reject: np.ndarray, rows: np.ndarray, most: int) -> Rule:
    """Add the condition with the largest information gain until no good document is covered."""
    rule: Rule = ()
    while len(rule) < most and rows.any() and not reject[rows].all():
        bad, total = reject[rows].sum(), rows.sum()
        if not bad:
            break
        base, best = np.log2(bad / total), (0.0, None)
        for name, column in values.items():
            order = np.argsort(column[rows], kind="stable")
            value, label = column[rows][order], reject[rows][order]
            ends = np.flatnonzero(value[1:] > value[:-1]) + 1
            if not len(ends):
                continue
            below = np.cumsum(label)[ends - 1]
            for above, hits, size in ((False, below, ends), (True, bad - below, total - ends)):
                gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - base)
                k = int(np.argmax(gain))
                if gain[k] > best[0] + 1e-9:
                    middle = float(value[ends[k] - 1] + value[ends[k]]) / 2
                    best = gain[k], Condition(name, above, middle)
        if best[1] is None:
            break
        rule += (best[1],)
        rows = rows & best[1].covers(values)
    return rule


def _prune(rule: Rule, values: dict, reject: np.ndarray, rows: np.ndarray) -> Rule:
    """Drop final conditions while (bad - good) / covered on the held-back rows does not fall."""
    def worth(r: Rule) -> float:
        covered = _covered(r, values) & rows
        return (2 * reject[covered].sum() - covered.sum()) / covered.sum() if covered.any() else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def verdict(rules: list[Rule]) -> F.Column:
    """Number of the first rule that rejects a row of ``features``, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        hit = F.lit(True)
        for condition in rule:
            hit = hit & condition._replace(feature=f"features.{condition.feature}").column()
        out = F.when(hit, k).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, most_labelled: int = 100_000) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0: reject). Rules are learned from
    at most ``most_labelled`` labelled documents, those with the lowest hash of
    their id. A document fails the base check (``base_failed``) with under 20
    words or over 30 % repeated words; others are ``kept`` unless a rule
    rejects them, whose number is in ``rule``. Without usable labels there are
    no rules. Returns one row per input row.
    """
    counts = with_features(Scratch(docs.sparkSession).save(with_counts(docs), "text-counts"))
    known = labels.filter("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    base_failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    rows = (counts.filter(~base_failed).join(known.limit(most_labelled), "doc_id")
            .select("quality", "features.*").toPandas())
    rules = learn_rules({name: rows[name].to_numpy(float) for name in FEATURES}, rows["quality"].to_numpy() == 0)
    judged = counts.withColumns({"base_failed": base_failed, "rule": verdict(rules)})
    return judged.select("doc_id", *COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"),
                         F.when(~F.col("base_failed"), F.col("rule")).alias("rule"))


def keep(docs: DataFrame, labels: DataFrame, most_labelled: int = 100_000) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps; of rows that share an id, all if one is kept."""
    kept = judge(docs, labels, most_labelled).filter("kept").select("doc_id")
    kept = Scratch(docs.sparkSession).save(kept, "good-documents")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi")  # the ids grow with the corpus, so they are never broadcast
