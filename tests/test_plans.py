"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import pytest

from pulsekit.operators import activity as act
from pulsekit.operators import lifecycle as lc
from pulsekit.operators import txn_features as tf
from pulsekit.sources.tables import table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return (table(spark, sf001, "point_txns"), table(spark, sf001, "txn_products"),
            table(spark, sf001, "products"))


def test_rolling_actives_and_history_avoid_nested_loops(inputs):
    tx = inputs[0]
    for df in (act.rolling_active_users(tx), lc.lifecycle_history(tx, "2024-03-01", "2025-12-01")):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_feature_table_has_no_expand_and_broadcasts_catalogue(inputs):
    plan = _plan(tf.transaction_features(*inputs, "2025-10-01"))
    assert "Expand" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan


def test_cutoff_and_columns_reach_the_scan(inputs):
    plan = _plan(tf.customer_age(inputs[0], "2025-10-01"))
    assert "LessThan(created_at,2025-10-01T00:00)" in plan
    assert "origin" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dedup_partitioning_is_reused_by_the_product_join(spark, inputs):
    # With size-based broadcasting off, as for tables far above the threshold,
    # the lines are shuffled on txn_id to meet the de-duplicated transactions,
    # which are already partitioned on it: two exchanges on txn_id, no third.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(tf.product_shares(*inputs, "2025-10-01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("hashpartitioning(txn_id") == 2
    assert "SortMergeJoin" in plan
