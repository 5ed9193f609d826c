"""Lifecycle feature jobs over the daily history, for the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulsekit.functions.rules import STATE_SHARES
from pulsekit.operators import lifecycle_features as lf
from pulsekit.operators.lifecycle import span_state_shares
from pulsekit.plans.common import AS_OF, history_on, lifecycle_features_at, spans_for, store_features
from pulsekit.plans.lifecycle import HISTORY_SQL
from pulsekit.session import fresh_path


def _today(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_on(spark, data_dir, [AS_OF - dt.timedelta(days=1)])


def current_lifecycle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored state and 28-day frequency on the day before the cutoff."""
    return lf.current_state(_today(spark, data_dir), AS_OF)


def lagged_lifecycle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored state 29 days before the cutoff."""
    return lf.lagged_state(history_on(spark, data_dir, [AS_OF - dt.timedelta(days=29)]), AS_OF)


def lifecycle_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the share of past snapshots in each state (from state spans)."""
    return span_state_shares(spans_for(spark, data_dir, AS_OF), AS_OF)


def population_state_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all past snapshot rows in each state (from state spans)."""
    return span_state_shares(spans_for(spark, data_dir, AS_OF), AS_OF, by=None)


def peer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 28-day frequency per current state."""
    return lf.peer_frequency(_today(spark, data_dir), AS_OF)


def peer_frequency_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own 28-day frequency over the mean of the same state.

    The snapshot is read twice (rows and peer means), so it is checkpointed.
    """
    today = history_on(spark, data_dir, [AS_OF - dt.timedelta(days=1)], reuse=True)
    return lf.peer_frequency_ratio(today, AS_OF)


def lifecycle_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The lifecycle feature row per customer, written by date (at ``path`` if given) and read back."""
    features = lifecycle_features_at(spark, data_dir, AS_OF)
    return store_features(features, AS_OF, path or fresh_path(spark, "lifecycle_features"))


_SHARES_SQL = ", ".join(
    f"AVG(CASE WHEN state = '{label}' THEN 1.0 ELSE 0.0 END) AS share_{name}" for name, label in STATE_SHARES)

CURRENT_LIFECYCLE_STATE_SQL = f"""
SELECT customer_id, frequency, state FROM ({HISTORY_SQL}) WHERE ref_date = DATE '2025-09-30'
"""

LAGGED_LIFECYCLE_STATE_SQL = f"""
SELECT customer_id, state AS state_d28 FROM ({HISTORY_SQL}) WHERE ref_date = DATE '2025-09-02'
"""

LIFECYCLE_STATE_SHARES_SQL = f"""
SELECT customer_id, {_SHARES_SQL} FROM ({HISTORY_SQL}) WHERE ref_date < DATE '2025-10-01' GROUP BY 1
"""

POPULATION_STATE_SHARES_SQL = f"""
SELECT {_SHARES_SQL} FROM ({HISTORY_SQL}) WHERE ref_date < DATE '2025-10-01'
"""

PEER_FREQUENCY_SQL = f"""
SELECT state, AVG(frequency) AS peer_frequency FROM ({HISTORY_SQL})
WHERE ref_date = DATE '2025-09-30' GROUP BY 1
"""

PEER_FREQUENCY_RATIO_SQL = f"""
WITH now AS (SELECT * FROM ({HISTORY_SQL}) WHERE ref_date = DATE '2025-09-30'),
peers AS (SELECT state, AVG(frequency) AS peer_frequency FROM now WHERE state IS NOT NULL GROUP BY 1)
SELECT n.customer_id, p.peer_frequency, n.frequency / p.peer_frequency AS peer_ratio
FROM now n LEFT JOIN peers p ON p.state = n.state
"""

LIFECYCLE_FEATURE_TABLE_SQL = f"""
WITH h AS ({HISTORY_SQL}),
now AS (SELECT * FROM h WHERE ref_date = DATE '2025-09-30'),
lag AS (SELECT customer_id, state AS state_d28 FROM h WHERE ref_date = DATE '2025-09-02'),
shares AS (SELECT customer_id, {_SHARES_SQL} FROM h WHERE ref_date < DATE '2025-10-01' GROUP BY 1),
peers AS (SELECT state, AVG(frequency) AS peer_frequency FROM now WHERE state IS NOT NULL GROUP BY 1)
SELECT DATE '2025-09-30' AS ref_date, n.customer_id, n.frequency, n.state, l.state_d28,
       {", ".join(f"s.share_{name}" for name, _ in STATE_SHARES)},
       p.peer_frequency, n.frequency / p.peer_frequency AS peer_ratio
FROM now n LEFT JOIN lag l USING (customer_id) LEFT JOIN shares s USING (customer_id)
LEFT JOIN peers p ON p.state = n.state
"""
