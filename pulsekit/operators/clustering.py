"""k-means clustering of customers on scaled frequency and value.

MLlib seeds each fit (k-means||), and Lloyd rounds move the centres until they
stand still.  The first rounds run on the means of small cells, which bring the
centres close to their place.  From there they move so little that few rows can
change their cluster, so one pass over the rows serves many rounds: see :func:`_settle`.
Labels are then assigned with plain column expressions, numbered by centre
order so that they are stable across fits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors need not have this package: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most cells, and most distinct points near a border, that the driver takes for one fit.
MOST_POINTS = 20_000


def _squared_distance(cols: tuple[str, ...], centre) -> F.Column:
    terms = [(F.col(c) - F.lit(float(x))) * (F.col(c) - F.lit(float(x))) for c, x in zip(cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, ties to the lower index, and the squared distances to all centres."""
    squared = np.stack([((points - c) ** 2).sum(1) for c in centres], 1)
    return squared.argmin(1), squared


def _sums(points: np.ndarray, weights: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the summed weight and weighted coordinates."""
    return np.stack([np.bincount(cluster, x, k) for x in (weights, *(points * weights[:, None]).T)], 1)


def _pass(points: DataFrame, starts: list[np.ndarray], share: float) -> list[tuple[np.ndarray, np.ndarray, float, float]]:
    """One pass over the weighted ``points`` for all ``starts``, which are the centres of one fit each.

    Returns for each fit the :func:`_sums` of the points that stay in their cluster while no centre moves by half of
    ``margin`` or more, the other points (at most ``share`` of all) with their weight in the last column, ``margin`` and
    the cost of the centres.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(c), c.shape[1] + 1)) for c in starts]
        near, margin, cost = [[] for _ in starts], [np.inf] * len(starts), [0.0] * len(starts)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([x.to_numpy(zero_copy_only=False) for x in batch.columns], 1)
            for i, centres in enumerate(starts):
                cluster, squared = _nearest(rows[:, :-1], centres)
                cost[i] += float(squared.min(1) @ rows[:, -1])
                most, order = 0, np.arange(len(rows))
                if len(centres) > 1:
                    first, second = np.sqrt(np.partition(squared, 1, axis=1)[:, :2]).T
                    most, order = int(share * len(rows)), np.argsort(second - first, kind="stable")
                    margin[i] = min(margin[i], float((second - first)[order[most]]))
                near[i].append(rows[order[:most]])
                rest = order[most:]
                sums[i] += _sums(rows[rest, :-1], rows[rest, -1], cluster[rest], len(centres))
        flat = [np.concatenate([x.ravel() for x in found]) if found else np.zeros(0) for found in near]
        yield pa.RecordBatch.from_pydict({"fit": list(range(len(starts))), "sums": [x.ravel() for x in sums],
                                          "near": flat, "margin": margin, "cost": cost})

    found = points.mapInArrow(run, "fit long, sums array<double>, near array<double>, margin double, cost double").collect()
    out = []
    for i, centres in enumerate(starts):
        mine = [r for r in found if r.fit == i]
        width = centres.shape[1] + 1
        out.append((sum(np.array(r.sums).reshape(-1, width) for r in mine),
                    np.concatenate([np.array(r.near, dtype=float).reshape(-1, width) for r in mine]),
                    min(r.margin for r in mine), sum(r.cost for r in mine)))
    return out


def _settle(centres: np.ndarray, sums: np.ndarray, near: np.ndarray, margin: float, rounds: int) -> tuple[np.ndarray, int, bool]:
    """Lloyd rounds from the result of a :func:`_pass` at ``centres``, as many as it is exact for and at most ``rounds``.

    Only the points ``near`` a border can change their cluster until a centre has moved by half of ``margin``.
    Returns the new centres, the rounds left, and whether the centres stand still.
    """
    now = centres
    while rounds > 0:
        total = sums + _sums(near[:, :-1], near[:, -1], _nearest(near[:, :-1], now)[0], len(now))
        # A centre without points stays where it is.
        held = total[:, :1] > 0
        moved = np.where(held, total[:, 1:] / np.where(held, total[:, :1], 1.0), now)
        rounds -= 1
        if np.array_equal(moved, now):
            return now, rounds, True
        now = moved
        # Slightly less than half, for rounded distances.
        if np.sqrt(((now - centres) ** 2).sum(1)).max() >= 0.4999 * margin:
            break
    return now, rounds, False


def _cells(points: DataFrame, cols: tuple[str, ...], ranges: list[tuple[float, float]]) -> np.ndarray:
    """The mean and weight of the points in each cell of a grid over ``ranges``; none where columns are too many for a fine one."""
    steps = int(MOST_POINTS ** (1 / len(cols))) - 1
    if steps < 20:
        return np.zeros((0, len(cols) + 1))
    cell = [F.floor((F.col(c) - low) * (steps / (high - low) if high > low else 0.0)).alias(f"_cell_{c}")
            for c, (low, high) in zip(cols, ranges)]
    weight = F.sum("_weight")
    means = [F.sum(F.col(c) * F.col("_weight")) / weight for c in cols]
    rows = points.groupBy(*cell).agg(*means, weight).orderBy(*[f"_cell_{c}" for c in cols]).collect()
    return np.array(rows, dtype=float)[:, len(cols):]


def fit_centres(df: DataFrame, cols: tuple[str, ...], k: int = 5, seed: int = 42,
                max_iter: int = 1000, n_init: int = 6) -> list[tuple[float, ...]]:
    """Centres of the best of ``n_init`` k-means fits (seeds ``seed``, ``seed + 1``, ...).

    Equal rows become one point weighted by their number, so the fits run on
    the distinct points, of which there are few however many customers exist.
    The points are sorted, so a fit does not depend on how the input was split.
    Fits run side by side until no centre moves or for ``max_iter`` rounds. Fewer
    than ``k`` distinct points give fewer centres, and none for empty input.
    """
    weighted = df.groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("_weight")).sort(*cols)
    points = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(weighted).persist()
    try:
        numbers = points.select(*[F.col(c).cast("double").alias(c) for c in cols], "_weight")
        n, *bounds = numbers.agg(F.count(F.lit(1)), *[f(c) for c in cols for f in (F.min, F.max)]).first()
        if not n:
            return []
        cells = _cells(numbers, cols, list(zip(bounds[::2], bounds[1::2])))
        fits, left = [], {}
        for i in range(n_init):
            seeds = KMeans(k=k, seed=seed + i, maxIter=0, weightCol="_weight", featuresCol="_features",
                           predictionCol="_cluster").fit(points).clusterCenters()
            centres, rounds, _ = _settle(np.array(seeds), np.zeros((len(seeds), len(cols) + 1)), cells, np.inf, max_iter)
            fits.append(centres)
            left[i] = rounds
        while left := {i: rounds for i, rounds in left.items() if rounds}:
            found = _pass(numbers, [fits[i] for i in left], min(0.25, MOST_POINTS / n))
            for i, (sums, near, margin, _) in zip(list(left), found):
                fits[i], rounds, still = _settle(fits[i], sums, near, margin, left[i])
                left[i] = 0 if still else rounds
        ends = _pass(numbers, fits, 0.0)
        best = min(range(n_init), key=lambda i: ends[i][3])
        centres = [tuple(float(x) for x in c) for c, total in zip(fits[best], ends[best][0]) if total[0] > 0]
        # Twelve digits, so that sums rounded differently do not decide between equal coordinates.
        return sorted(set(centres), key=lambda c: [float(f"{x:.12g}") for x in reversed(c)])
    finally:
        points.unpersist()


def assign_clusters(df: DataFrame, cols: tuple[str, ...], centres: list[tuple[float, ...]],
                    label: str = "cluster_id") -> DataFrame:
    """Adds ``label``: index of the nearest centre, ties to the lower index."""
    if not centres:
        return df.withColumn(label, F.lit(None).cast("int"))
    dists = [_squared_distance(cols, c) for c in centres]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    out = df.withColumn("_nearest", nearest)
    chain = None
    for i, d in enumerate(dists):
        cond = d == F.col("_nearest")
        chain = F.when(cond, F.lit(i)) if chain is None else chain.when(cond, F.lit(i))
    return out.withColumn(label, chain.cast("int")).drop("_nearest")


def kmeans_clusters(df: DataFrame, cols: tuple[str, ...] = ("frequency_scaled", "value_scaled"),
                    k: int = 5, seed: int = 42, max_iter: int = 1000, n_init: int = 6,
                    label: str = "cluster_id") -> DataFrame:
    """Fits k-means on ``cols`` and adds ``label`` to every row.

    Clusters are numbered from 0 by ascending centre coordinates, compared
    from the last column of ``cols`` to the first (by value, then frequency
    with the defaults).
    """
    centres = fit_centres(df, cols, k=k, seed=seed, max_iter=max_iter, n_init=n_init)
    return assign_clusters(df, cols, centres, label)
