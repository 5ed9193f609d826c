"""Rank statistics equal counting all pairs, all values and sorting."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import distributions


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: many ties, a constant, a column of nulls, and one rising with the group."""
    rng = random.Random(5)
    made = []
    for i in range(300):
        group = rng.choice(["a", "b", "b", None])
        made.append((group, rng.choice([None, 0.0, -0.0, 1.0, 2.5]), 7, None, rng.gauss(group == "a", 1)))
    return made


NAMES = ["ties", "same", "none", "rising"]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "kind string, ties double, same int, none double, rising double").repartition(5)


def values(rows, at, group):
    return [r[at] for r in rows if r[0] == group and r[at] is not None]


def test_separation_equals_all_pairs(rows, table):
    got = {r.feature: r for r in distributions.separation(table, NAMES, F.col("kind") == "a").collect()}
    assert sorted(got) == sorted(NAMES)
    for at, name in enumerate(NAMES, 1):
        yes, no = values(rows, at, "a"), values(rows, at, "b")
        if not yes:
            assert got[name][1:] == (None, None, None)
            continue
        pairs = sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))
        assert got[name][1:] == pytest.approx((statistics.mean(yes), statistics.mean(no), pairs))
    assert got["same"].separation == 0.5


def test_drift_equals_the_greatest_gap(rows, table):
    scored = {"b": F.col("kind") == "b", "nobody": F.lit(False)}
    got = {(r.scored_group, r.feature): r for r in distributions.drift(table, NAMES, F.col("kind") == "a", scored).collect()}
    assert len(got) == 2 * len(NAMES)
    for at, name in enumerate(NAMES, 1):
        a, b = values(rows, at, "a"), values(rows, at, "b")
        share = lambda found, v: sum(x <= v for x in found) / len(found)
        gap = max((abs(share(a, v) - share(b, v)) for v in a + b), default=None)
        sizes = [sum(r[0] == g for r in rows) for g in "ab"]
        want = (1 - len(a) / sizes[0], 1 - len(b) / sizes[1], gap)
        assert got["b", name][2:] == pytest.approx(want)
        assert got["nobody", name].drift is None and got["nobody", name].nulls_scored is None


def test_medians(rows, table):
    got = distributions.medians(table, NAMES)
    want = {name: statistics.median([r[at] for r in rows if r[at] is not None]) for at, name in enumerate(NAMES, 1) if name != "none"}
    assert got == pytest.approx(want)
    assert distributions.medians(table.limit(0), NAMES) == {}
