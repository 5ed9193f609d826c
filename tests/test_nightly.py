"""The nightly run leaves what separate jobs over the rows that had arrived would give."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulsekit.functions.time import before
from pulsekit.operators import txn_features as tf
from pulsekit.operators.ingest import split_clean
from pulsekit.operators.lifecycle import lifecycle_history
from pulsekit.operators.lifecycle_features import lifecycle_features
from pulsekit.plans.common import load
from pulsekit.plans.nightly import TABLES, refresh_engagement, stored_rows
from tests.conftest import make_table, make_tx

START, NIGHTS = dt.date(2025, 9, 1), [dt.date(2025, 10, 1), dt.date(2025, 10, 2)]


def same(a, b) -> bool:
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def files(path) -> dict:
    """Every data file of the stored tables, with its age."""
    found = [os.path.join(d, f) for t in TABLES for d, _, names in os.walk(f"{path}/{t}") for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found if "_ledger" not in f}


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    path, data = str(tmp_path_factory.mktemp("nightly")), f"{data_root}/sf0.001"
    refresh_engagement(spark, data, path, NIGHTS[0], START)
    first = files(path)
    refresh_engagement(spark, data, path, NIGHTS[1], START)
    return path, data, first


def test_tables_equal_separate_jobs(spark, stored):
    path, data, _ = stored
    arrived = [load(spark, data, "point_txns").where(before("ingested_at", night)) for night in NIGHTS]
    table = {name: spark.read.parquet(f"{path}/{name}") for name in TABLES}
    assert same(split_clean(arrived[1])[0], table["clean_point_txns"])
    assert spark.read.parquet(f"{path}/quarantine").count() == split_clean(arrived[1])[1].count() > 0
    history = lifecycle_history(arrived[1], START, NIGHTS[1])
    assert same(history, table["lifecycle_history"])  # late rows have corrected earlier dates
    lines, products = load(spark, data, "txn_products"), load(spark, data, "products")
    for night, rows in zip(NIGHTS, arrived):
        on = F.col("ref_date") == F.lit(night - dt.timedelta(days=1))
        assert same(tf.features_from_days(tf.customer_day_table(rows, lines, products, night), [night]), table["transaction_features"].where(on))
        got = {r.customer_id: r for r in table["lifecycle_features"].where(on).collect()}
        want = lifecycle_features(lifecycle_history(rows, START, night), night).collect()
        assert len(got) == len(want)
        for r in want:
            assert [got[r.customer_id][c] for c in r.asDict()] == pytest.approx(list(r), nan_ok=True)


def test_second_night_rewrites_only_what_new_rows_change(spark, stored):
    path, data, first = stored
    new = load(spark, data, "point_txns").where(before("ingested_at", NIGHTS[1]) & ~before("ingested_at", NIGHTS[0]))
    earliest = new.where("customer_id is not null").agg(F.min(F.to_date("created_at"))).first()[0]
    now = files(path)
    for file, age in first.items():
        if "lifecycle_history" in file:
            day = dt.date.fromisoformat(file.split("ref_date=")[1][:10])
            assert (now.get(file) == age) == (day < earliest)
        else:
            assert now[file] == age


def test_repeated_run_changes_nothing(spark, stored):
    path, data, _ = stored
    kept = ("clean_point_txns", "lifecycle_history")
    old, counts = files(path), stored_rows(spark, path).toPandas()
    refresh_engagement(spark, data, path, NIGHTS[1], START)
    assert {f: a for f, a in files(path).items() if f.split(path)[1].split("/")[1] in kept} == {
        f: a for f, a in old.items() if f.split(path)[1].split("/")[1] in kept}
    keys = ["table_name", "ref_date"]
    assert stored_rows(spark, path).toPandas().sort_values(keys).values.tolist() == counts.sort_values(keys).values.tolist()


def test_stopped_run_is_finished_by_the_next(spark, stored, tmp_path, monkeypatch):
    from pulsekit.plans import nightly
    path, data, _ = stored

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(nightly, "refresh_late_rows", stop)
        with pytest.raises(RuntimeError):
            refresh_engagement(spark, data, str(tmp_path), NIGHTS[0], START)
    refresh_engagement(spark, data, str(tmp_path), NIGHTS[1], START)
    for name in ("clean_point_txns", "lifecycle_history"):
        assert same(spark.read.parquet(f"{path}/{name}").drop("batch_id"), spark.read.parquet(f"{tmp_path}/{name}").drop("batch_id"))


def test_customer_days_of_clean_rows_need_no_removal_of_repeats(spark):
    tx = make_tx(spark, [(1, "a", "2025-09-02 10:00:00", 5), (2, "a", "2025-09-02 11:00:00", -3),
                         (3, "b", "2025-09-03 10:00:00", 7), (4, "b", "2025-10-01 00:00:00", 9)])
    lines = make_table(spark, "txn_products", [])
    products = make_table(spark, "products", [])
    whole, clean = (tf.customer_day_table(tx, lines, products, "2025-10-01", count_once=once) for once in (True, False))
    assert clean.exceptAll(whole).count() == 0 and clean.count() == whole.count() == 2
