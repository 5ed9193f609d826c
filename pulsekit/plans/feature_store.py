"""The combined customer feature store job for the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import education as ed
from pulsekit.operators import feature_store as fs
from pulsekit.operators import lifecycle as lc
from pulsekit.operators import lifecycle_features as lf
from pulsekit.operators import txn_features as tf
from pulsekit.plans.common import AS_OF, HISTORY_START, load, store_features
from pulsekit.session import fresh_path, shared_dir


def customer_feature_store(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Transaction, lifecycle and education features per customer, written by date (at ``path`` if given).

    The transactions are scanned and de-duplicated once into the
    customer-day table, whose lineage is cut with a reliable checkpoint in
    the shared folder; the transaction features, both lifecycle snapshots and
    the state spans all read that table.
    """
    shared_dir(spark)
    days = tf.customer_day_table(load(spark, data_dir, "point_txns"), load(spark, data_dir, "txn_products"),
                                 load(spark, data_dir, "products"), AS_OF).checkpoint()
    transactions = tf.features_from_days(days, [AS_OF])
    today = lc.snapshot_from_days(days, AS_OF)
    lagged = lf.lagged_state(lc.snapshot_from_days(days, AS_OF - dt.timedelta(days=28)), AS_OF)
    shares = lc.span_state_shares(lc.spans_from_days(days, HISTORY_START, AS_OF), AS_OF)
    lifecycle = lf.assemble_features(AS_OF, today, lagged, shares)
    education = ed.education_features(
        load(spark, data_dir, "episode_completions"), load(spark, data_dir, "course_episodes"),
        load(spark, data_dir, "course_catalog"), load(spark, data_dir, "user_rewards"),
        load(spark, data_dir, "user_skill_entries"), load(spark, data_dir, "user_accounts"), AS_OF)
    store = fs.customer_feature_store(transactions, lifecycle, education)
    return store_features(store, AS_OF, path or fresh_path(spark, "customer_feature_store"))
