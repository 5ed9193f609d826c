"""Whitening of vectors on the principal components of their distribution.

The covariance is a small matrix that tasks sum up exactly.  Its components are
found by spectral divide and conquer: the polar factor of the shifted covariance
tells the directions of larger variance from those of smaller, which splits the
space in two, and each half is split in turn.  The components then go to all
tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsekit.llm.common import arrow_schema, integer_rows, total

EPS = np.finfo(float).eps


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors, and the sign of each eigenvalue.

    QR-based dynamically weighted Halley iteration; ``low`` bounds the smallest singular value from below.
    """
    x, one = a / np.linalg.norm(a, 1), np.eye(len(a))
    try:
        low = min(max(1 / np.linalg.norm(np.linalg.inv(x), 1), EPS), 1.0)
    except np.linalg.LinAlgError:
        low = EPS
    for _ in range(20):
        root = np.sqrt(1 + np.cbrt(4 * (1 - low ** 2) / low ** 4))
        p = root + np.sqrt(max(8 - 4 * (root ** 2 - 1) + 8 * (2 - low ** 2) / (low ** 2 * root), 0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack((np.sqrt(r) * x, one)))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * basis[:len(a)] @ basis[len(a):].T
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        low = min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1.0)
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def halves(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first directions span the larger eigenvalues of ``a``, and their number.

    The mean eigenvalue lies between the extremes. Where an eigenvalue is too close to it, shifts nearby are tried.
    """
    n, rng = len(a), np.random.default_rng(0)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / n
    tried = []
    for step in (0, 0.5, -0.5, 0.25, -0.25, 0.75, -0.75, 0.1, -0.1):
        upper = (polar(a - (mean + step * spread) * np.eye(n)) + np.eye(n)) / 2
        k = min(max(round(np.trace(upper)), 1), n - 1)
        start = np.linalg.qr(upper @ rng.standard_normal((n, k)))[0]
        basis = np.linalg.qr(upper @ start, mode="complete")[0]
        left = np.linalg.norm(basis[:, k:].T @ a @ basis[:, :k])
        tried.append((left, len(tried), basis, k))
        if left <= 10 * n * EPS * np.linalg.norm(a):
            break
    return min(tried)[2:]


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Directions without variance (beyond rounding) are left out. The largest entry of a vector is positive.
    """
    least = len(covariance) * EPS * np.linalg.norm(covariance)
    todo, values, vectors = [np.eye(len(covariance))], [], []
    while todo and len(values) < most:  # the last subspace holds the largest eigenvalues still to find
        space = todo.pop()
        part = space.T @ covariance @ space
        part = (part + part.T) / 2
        if np.linalg.norm(part - np.diag(np.diag(part))) <= len(part) * EPS * np.linalg.norm(part):
            values += [*np.diag(part)]
            vectors += [*space.T]
        else:
            basis, k = halves(part)
            todo += [space @ basis[:, k:], space @ basis[:, :k]]
    order = [k for k in np.argsort(-np.array(values), kind="stable")[:most] if values[k] > least]
    found = np.array([vectors[k] * np.sign(vectors[k][np.argmax(np.abs(vectors[k]))]) for k in order])
    return np.array([values[k] for k in order]), found.reshape(len(order), len(covariance)).T


@dataclass(frozen=True)
class Whitening:
    """What the vectors' distribution gives: ``n`` of them with mean ``floor + rest / n``, and their components."""

    n: int
    floor: np.ndarray
    rest: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Integer vectors on the components, each with variance 1."""
        return ((x - self.floor) - self.rest / max(self.n, 1)) @ (self.vectors / np.sqrt(self.values))


def products(x: np.ndarray) -> np.ndarray:
    """Sums of products of columns, exact: in doubles where every sum fits."""
    exact = len(x) * int(np.abs(x).max(initial=0)) ** 2 < 2 ** 53
    return (x.astype(float).T @ x.astype(float)).astype(np.int64) if exact else x.T @ x


def fit(vectors: DataFrame, most: int = 16) -> Whitening:
    """Mean and the ``most`` largest components of the integer vectors ``x``, all of one length.

    Only sums leave the tasks, and they are exact, so reruns agree. Repeated rows count each time.
    Vectors without variance, or none at all, have no components.
    """
    sums = total(vectors, lambda x: np.append(x.sum(0), len(x)))
    if not len(sums):
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    n, floor, rest = sums[-1], (sums[:-1] // sums[-1]).astype(np.int64), sums[:-1] % sums[-1]
    square = total(vectors, lambda x: products(x - floor)).reshape(len(floor), -1)
    covariance = ((n * square - np.outer(rest, rest)) / n ** 2).astype(float)
    return Whitening(n, floor, rest.astype(np.int64), np.trace(covariance), *components(covariance, most))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity; 0 without components."""
    def moments(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return np.vstack((y.sum(0), y.T @ y))

    if not len(model.values):
        return 0.0
    sums = total(vectors, moments, "double").reshape(-1, len(model.values)) / model.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(len(model.values))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` for every row of ``vec_id`` and the integer vector ``x``.

    ``whitened`` has an entry for each component. ``deviation`` is the exact squared distance from
    the mean times the squared number of fitted vectors.
    """
    schema = "vec_id long, deviation decimal(38, 0), whitened array<double>"
    types = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = int((model.rest.astype(object) ** 2).sum())
        for batch in batches:
            if batch.num_rows:
                x = integer_rows(batch["x"])
                e = x - model.floor
                sizes, crossed = (e * e).sum(1).tolist(), (e @ model.rest).tolist()
                away = [model.n ** 2 * a - 2 * model.n * b + own for a, b in zip(sizes, crossed)]
                columns = [batch["vec_id"], away, list(model.project(x))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)

    return vectors.select("vec_id", "x").mapInArrow(run, schema)
