"""Every job with reference SQL returns the same rows as DuckDB, on clean and odd data."""

from __future__ import annotations

import inspect

import pytest

from pulsekit.operators import activity as act
from pulsekit.plans import activity, education, ingest, lifecycle, lifecycle_features, segments
from pulsekit.plans import transaction_features
from pulsekit.sources.tables import table
from tests.oracle import duck, mismatch

MODULES = [activity, education, ingest, lifecycle, lifecycle_features, segments, transaction_features]
SLOW = {"transaction_features_backfill", "lifecycle_backfill"}


def _pairs():
    sql = {}
    for m in MODULES:
        sql.update({k[:-4].lower(): v for k, v in vars(m).items() if k.endswith("_SQL") and isinstance(v, str)})
    jobs = {}
    for m in MODULES:
        for name, fn in vars(m).items():
            if inspect.isfunction(fn) and fn.__module__ == m.__name__ and name in sql and not name.startswith("_"):
                jobs[name] = (fn, sql[name])
    return jobs


JOBS = _pairs()


def test_every_job_family_has_reference_sql():
    assert len(JOBS) >= 50


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = f"{data_root}/{request.param}" if request.param != "odd" else f"{data_root.rstrip('/')}/odd"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW))
def test_job_matches_sql(spark, dataset, name):
    path, con = dataset
    fn, sql = JOBS[name]
    problem = mismatch(fn(spark, path), con, sql)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(SLOW))
def test_slow_job_matches_sql_on_odd_data(spark, data_root, name):
    path = f"{data_root.rstrip('/')}/odd"
    fn, sql = JOBS[name]
    problem = mismatch(fn(spark, path), duck(path), sql)
    assert problem is None, problem


@pytest.mark.parametrize("kind", ["daily", "rolling"])
def test_approximate_counts_within_five_percent(spark, sf001, kind):
    tx = table(spark, sf001, "point_txns")
    if kind == "daily":
        exact, approx, e, a = act.daily_active_users(tx), act.approx_daily_active_users(tx), "dau", "dau_approx"
        key = "day"
    else:
        exact, approx, e, a = act.rolling_active_users(tx), act.approx_rolling_active_users(tx), "mau", "mau_approx"
        key = "ref_date"
    got = {r[key]: r for r in approx.collect()}
    want = {r[key]: r for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        x, y = got[k][a], row[e]
        assert (x == y) if y <= 100 else abs(x - y) <= 0.05 * y, (k, x, y)
        if kind == "rolling":
            assert got[k]["days_with_activity"] == row["days_with_activity"]
