"""Compression of vectors into short codes.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in the codebook of its position.  Entries keep a list of the others by
distance.  The search walks the list of the best entry found, jumps to the list
of a better one, and stops where the list is more than twice as far from
its owner as the part is: nothing beyond can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.common import integer_rows, total


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each point, the lower of equally near ones, and the squared distance.

    All points search at once; each has its own place in the lists.
    """
    between = ((book[:, None] - book) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    best, place = np.zeros(len(points), int), np.zeros(len(points), int)
    away = ((points - book[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(book)), bool)
    visited[:, 0] = True
    going = np.arange(len(points))
    while len(going):
        entry = lists[best[going], place[going]]
        reachable = between[best[going], entry] <= 4 * away[going]  # squared, so twice as far is four times
        going, entry = going[reachable], entry[reachable]
        place[going] += 1
        new = ~visited[going, entry]
        at, entry = going[new], entry[new]
        visited[at, entry] = True
        distance = ((points[at] - book[entry]) ** 2).sum(1)
        better = (distance < away[at]) | (distance == away[at]) & (entry < best[at])
        at = at[better]
        best[at], away[at], place[at] = entry[better], distance[better], 0
        going = going[place[going] < len(book)]
    return best, away


def parts_of(x: np.ndarray, parts: int) -> np.ndarray:
    """Equal consecutive parts of each row, by position."""
    return x.reshape(len(x), parts, -1).swapaxes(0, 1)


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """A codebook of integer entries for each part position.

    ``vectors`` has ``vec_id`` and the integer vector ``x``, whose length is a multiple of ``parts``.
    The first entries are the vectors with the smallest ids. Every round assigns all
    vectors and moves each entry to the rounded-down mean of its parts; an unused one stays.
    Fewer vectors than ``entries`` give as many entries; none give an empty codebook.
    """
    first = [r.x for r in vectors.orderBy("vec_id", "x").select("x").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = parts_of(np.array(first, np.int64), parts)

    def sums(x: np.ndarray) -> np.ndarray:
        out = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for own, points, book in zip(out, parts_of(x, parts), books):
            np.add.at(own, nearest(points, book)[0], np.insert(points, 0, 1, axis=1))
        return out

    for _ in range(rounds):
        moved = total(vectors, sums).reshape(*books.shape[:2], -1)
        count = moved[:, :, :1]
        books = np.where(count > 0, moved[:, :, 1:] // np.maximum(count, 1), books).astype(np.int64)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of ``vectors`` with ``code``, the entry numbers of the parts of ``x``, and ``error`` in place of ``x``.

    ``error`` is the squared distance between the vector and the entries that stand for it.
    """
    kept = vectors.drop("code", "error")
    result = kept.drop("x").withColumns({"code": F.array().cast("array<int>"), "error": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest(points, book) for points, book in zip(parts_of(integer_rows(batch["x"]), len(books)), books)]
                codes = pa.array(list(np.array([best for best, _ in found], np.int32).T), pa.list_(pa.int32()))
                errors = pa.array(np.sum([away for _, away in found], axis=0))
                rest = batch.drop_columns("x")
                yield pa.RecordBatch.from_arrays([*rest.columns, codes, errors], [*rest.schema.names, "code", "error"])

    return kept.mapInArrow(run, result)
