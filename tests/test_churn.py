"""Churn risk: features equal the single-date tables, outcomes stay out of training, and scores beat the base rate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pulsekit.functions.rules import STATE_SHARES, ZUMBI
from pulsekit.operators import churn
from pulsekit.operators import txn_features as tf
from pulsekit.operators.lifecycle import lifecycle_history, spans_from_days
from pulsekit.plans import churn as jobs
from pulsekit.plans.churn import churn_risk_scores
from pulsekit.plans.common import AS_OF, lifecycle_features_at, load
from tests.conftest import make_table, make_tx


@pytest.fixture(scope="module")
def scored(spark, sf001, tmp_path_factory):
    # Once a session has used an observation, tasks cannot take anything along that holds on to the session.
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    path = str(tmp_path_factory.mktemp("churn") / "v1")
    return path, churn_risk_scores(spark, sf001, path).toPandas()


def close(got, want) -> bool:
    texts = ["ref_date", "customer_id", "state", "state_d28"]
    numbers = [c for c in want.columns if c not in texts]
    return (got[texts].fillna("").equals(want[texts].fillna(""))
            and ((got[numbers].astype(float).fillna(-1) - want[numbers].astype(float).fillna(-1)).abs() < 1e-9).all(axis=None))


def test_scores_beat_the_churned_share(spark, scored):
    path, rows = scored
    share = rows.churned.mean()
    assert rows.customer_id.is_unique and rows.risk.between(0, 1).all()
    assert ((rows.risk - rows.churned) ** 2).mean() <= 0.85 * share * (1 - share)
    quality = spark.read.parquet(f"{path}/quality").first()
    assert quality.squared_error < quality.base_squared_error


def test_stored_model_scores_without_a_refit(spark, scored):
    path, rows = scored
    today = spark.read.parquet(f"{path}/features").where(F.col("ref_date") == F.lit(AS_OF - dt.timedelta(days=1)))
    again = churn.score(PipelineModel.load(f"{path}/model"), today).toPandas()
    assert again.set_index("customer_id").risk.to_dict() == pytest.approx(rows.set_index("customer_id").risk.to_dict())


def test_features_and_labels_equal_the_history(spark, sf001, scored):
    stored = spark.read.parquet(f"{scored[0]}/features")
    history = lifecycle_history(load(spark, sf001, "point_txns"), AS_OF + dt.timedelta(days=1), AS_OF + dt.timedelta(days=28))
    gone = {r.customer_id for r in history.where(F.col("state") == ZUMBI).select("customer_id").distinct().collect()}
    assert all(r.churned == (r.customer_id in gone) for r in scored[1].itertuples())
    for cutoff in (AS_OF, dt.date(2024, 6, 1)):
        want = lifecycle_features_at(spark, sf001, cutoff).where(F.coalesce(F.col("state") != ZUMBI, F.lit(True))).toPandas()
        got = stored.where(F.col("ref_date") == F.lit(cutoff - dt.timedelta(days=1))).select(*want.columns).toPandas()
        assert len(want) and close(*(t.sort_values("customer_id").reset_index(drop=True) for t in (got, want)))


def test_reasons_equal_scoring_with_one_typical_value(spark, scored):
    path, rows = scored
    model = PipelineModel.load(f"{path}/model")
    today = spark.read.parquet(f"{path}/features").where(F.col("ref_date") == F.lit(AS_OF - dt.timedelta(days=1)))
    got = churn.reasons(model, today).toPandas()
    assert len(got) == 3 * len(rows) and not got.duplicated(["customer_id", "feature"]).any()
    names = churn.numeric_features(today)
    assert len(names) == 65
    usual, own = today.toPandas()[names].astype(float).median(), today.toPandas().set_index("customer_id")[names].astype(float)
    risk = rows.set_index("customer_id").risk
    effects = {}
    for name in {*got.feature, "age_days", "balance_d7"}:
        without = churn.score(model, today.withColumn(name, F.lit(usual[name]))).toPandas().set_index("customer_id").risk
        effects[name] = risk - without
    for r in got.itertuples():
        assert r.risk == pytest.approx(risk[r.customer_id]) and r.effect == pytest.approx(effects[r.feature][r.customer_id], abs=1e-12)
        assert r.typical_value == usual[r.feature]
        assert r.value == pytest.approx(own.loc[r.customer_id, r.feature], nan_ok=True)
    for customer, group in got.sort_values("rank").groupby("customer_id"):
        assert group["rank"].tolist() == [1, 2, 3] and group.effect.is_monotonic_decreasing
        assert max(effects[name][customer] for name in effects) <= group.effect.iloc[0] + 1e-12


def test_labelled_history_and_reports(spark, sf001, scored, monkeypatch):
    table = jobs.labelled_feature_history(spark, sf001)
    monkeypatch.setattr(jobs, "labelled_feature_history", lambda *_: table)
    frame = table.toPandas()
    assert len(churn.numeric_features(table)) == 96 and not frame.duplicated(["ref_date", "customer_id"]).any()
    today = frame[frame.ref_date == AS_OF - dt.timedelta(days=1)].set_index("customer_id").churned.dropna()
    assert today.to_dict() == scored[1].set_index("customer_id").churned.to_dict()
    assert frame[frame.state == ZUMBI].churned.isna().all() and frame[frame.ref_date > dt.date(2025, 11, 1)].churned.isna().all()
    drivers = jobs.churn_driver_report(spark, sf001).toPandas().set_index("feature")
    assert len(drivers) == 96 and drivers.separation.dropna().between(0, 1).all()
    known = frame.dropna(subset=["churned"])
    for name in ("age_days", "active_days_d28", "days_since_activity"):
        means = known.groupby("churned")[name].mean()
        assert drivers.loc[name, ["mean_churned", "mean_stayed"]].tolist() == pytest.approx([means[True], means[False]])
    assert drivers.separation["active_days_d28"] < 0.4
    moved = jobs.feature_drift_report(spark, sf001).toPandas()
    assert len(moved) == 3 * 96 and moved.drift.dropna().between(0, 1).all()


def test_series_counts_the_whole_past_at_uneven_cutoffs_without_sorting(spark):
    seen = {"a": range(0, 120, 3), "b": [0, 1, 40, 41, 100], "c": [70], "d": [20, 48, 49, 77, 110]}
    first = dt.date(2025, 1, 10)
    rows = [(10 * n + i, c, f"{first + dt.timedelta(days=day)} 12:00:00", 5) for n, c in enumerate(seen, 10) for i, day in enumerate(seen[c], 900 * n)]
    tx, cutoffs = make_tx(spark, rows), [dt.date(2025, 2, 1), dt.date(2025, 2, 5), dt.date(2025, 3, 1), dt.date(2025, 5, 20)]
    days = tf.customer_day_table(tx, make_table(spark, "txn_products", []), make_table(spark, "products", []), "2025-07-01")
    series = churn.lifecycle_features_series(spans_from_days(days, "2025-01-01", "2025-07-01"), tf.active_days_series(days, cutoffs), cutoffs)
    assert "SortAggregate" not in series._jdf.queryExecution().executedPlan().toString()
    got = {(r.ref_date, r.customer_id): r for r in series.collect()}
    history = lifecycle_history(tx, "2025-01-01", "2025-07-01").collect()
    state = {(r.ref_date, r.customer_id): r for r in history}
    assert set(got) == {k for k in state if k[0] + dt.timedelta(days=1) in cutoffs}
    for (day, customer), r in got.items():
        past = [h.state for h in history if h.customer_id == customer and h.ref_date <= day]
        after = [state[day + dt.timedelta(days=i), customer].state for i in range(1, 29)]
        before = state.get((day - dt.timedelta(days=28), customer))
        assert (r.state, r.frequency, r.churned) == (state[day, customer].state, state[day, customer].frequency, ZUMBI in after)
        assert r.state_d28 == (before and before.state)
        for name, label in STATE_SHARES:
            assert r[f"share_{name}"] == pytest.approx(past.count(label) / len(past))
