"""The feature store built from one customer-day table equals its parts built separately."""

from __future__ import annotations

from pulsekit.operators import education as ed
from pulsekit.operators import feature_store as fs
from pulsekit.operators import txn_features as tf
from pulsekit.plans import feature_store
from pulsekit.plans.common import AS_OF, lifecycle_features_at, load


def test_store_equals_separately_built_parts(spark, sf001):
    store = feature_store.customer_feature_store(spark, sf001)
    tx = load(spark, sf001, "point_txns")
    transactions = tf.transaction_features(tx, load(spark, sf001, "txn_products"), load(spark, sf001, "products"), AS_OF)
    education = ed.education_features(
        load(spark, sf001, "episode_completions"), load(spark, sf001, "course_episodes"),
        load(spark, sf001, "course_catalog"), load(spark, sf001, "user_rewards"),
        load(spark, sf001, "user_skill_entries"), load(spark, sf001, "user_accounts"), AS_OF)
    parts = fs.customer_feature_store(transactions, lifecycle_features_at(spark, sf001, AS_OF), education)
    assert store.columns == parts.columns
    assert store.exceptAll(parts).count() == 0 and parts.exceptAll(store).count() == 0
    assert store.select("customer_id").distinct().count() == store.count()
