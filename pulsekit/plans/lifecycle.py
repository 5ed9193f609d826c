"""Lifecycle jobs: recency, states, snapshots, the stored history and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.time import month_starts
from pulsekit.operators import lifecycle as lc
from pulsekit.plans.activity import VALID_SQL
from pulsekit.plans.backfill import backfill_lifecycle
from pulsekit.plans.common import (
    AS_OF, HISTORY_START, HISTORY_STOP, history_on, load, spans_for)
from pulsekit.plans.segments import _SEGMENT_CASE_SQL
from pulsekit.session import fresh_path
from pulsekit.sources.partitioned import write_partitions


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each customer's first and last active day to the cutoff."""
    return lc.customer_recency(load(spark, data_dir, "point_txns"), AS_OF)


def previous_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each customer's second-latest active day to the cutoff."""
    return lc.previous_activation(load(spark, data_dir, "point_txns"), AS_OF)


def lifecycle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle state of every customer seen before the cutoff."""
    return lc.lifecycle_state(load(spark, data_dir, "point_txns"), AS_OF)


def lifecycle_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The snapshot for the cutoff, written into a history table and read back.

    With ``path`` that table is used, and only the snapshot's own ``ref_date`` is replaced in it.
    """
    path = path or fresh_path(spark, "lifecycle_history")
    write_partitions(lc.lifecycle_snapshot(load(spark, data_dir, "point_txns"), AS_OF), path)
    return (spark.read.parquet(path).where(F.col("ref_date") == F.lit(AS_OF - dt.timedelta(days=1)))
            .select(*lc.SNAPSHOT_COLUMNS))


def lifecycle_backfill(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Builds the daily history for all cutoffs, at ``path`` if given, and returns the stored table."""
    path = path or fresh_path(spark, "lifecycle_history")
    backfill_lifecycle(spark, load(spark, data_dir, "point_txns"), HISTORY_START, HISTORY_STOP, path)
    return spark.read.parquet(path).select(*lc.SNAPSHOT_COLUMNS)


def lifecycle_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per non-churned state on the latest history date.

    The latest stored date is the last cutoff's, so only that snapshot is built.
    """
    latest = HISTORY_STOP - dt.timedelta(days=1)
    return lc.state_report(history_on(spark, data_dir, [latest]), latest=latest)


def lifecycle_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per state on every history date, counted from state spans."""
    return lc.span_state_counts(spans_for(spark, data_dir))


def segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per frequency/value segment on every history date, counted from segment spans."""
    spans = lc.segment_spans(load(spark, data_dir, "point_txns"), HISTORY_START, HISTORY_STOP)
    return lc.span_counts(spans, "segment")


def lifecycle_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from the state 28 days earlier to the current state."""
    days = [AS_OF - dt.timedelta(days=1), AS_OF - dt.timedelta(days=29)]
    return lc.state_transitions(history_on(spark, data_dir, days), AS_OF)


def monthly_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from one month-end snapshot to the next.

    Month ends are the ref dates of the first-of-month cutoffs in the history
    range; segments come from segment spans, expanded at those dates only.
    """
    cutoffs = month_starts(HISTORY_START, HISTORY_STOP)
    spans = lc.segment_spans(load(spark, data_dir, "point_txns"), cutoffs[0], cutoffs[-1])
    return lc.segment_transitions(spans, [c - dt.timedelta(days=1) for c in cutoffs])


def lifecycle_state_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's runs of consecutive history dates in one lifecycle state."""
    return lc.state_runs(spans_for(spark, data_dir))


def snapshot_sql(cutoffs_sql: str) -> str:
    """DuckDB SQL recomputing the snapshot separately for each cutoff ``D``.

    ``cutoffs_sql`` selects one column ``d`` of cutoff dates.
    """
    return f"""
WITH {VALID_SQL},
cd AS (
  SELECT customer_id, CAST(created_at AS DATE) AS day,
         COALESCE(SUM(CASE WHEN points > 0 THEN points END), 0) AS earned
  FROM valid GROUP BY 1, 2),
cuts AS ({cutoffs_sql}),
seen AS (
  SELECT c.d, cd.customer_id, cd.day, cd.earned,
         ROW_NUMBER() OVER (PARTITION BY c.d, cd.customer_id ORDER BY cd.day DESC) AS rn
  FROM cuts c JOIN cd ON cd.day < c.d),
per AS (
  SELECT d, customer_id,
         CAST(date_diff('day', MIN(day), d) AS INTEGER) AS days_since_first,
         CAST(date_diff('day', MAX(day), d) AS INTEGER) AS days_since_last,
         CAST(date_diff('day', MAX(CASE WHEN rn = 2 THEN day END), d) AS INTEGER) AS days_since_previous,
         COUNT(CASE WHEN day >= d - INTERVAL 28 DAY THEN 1 END) AS f,
         CAST(SUM(CASE WHEN day >= d - INTERVAL 28 DAY THEN earned END) AS BIGINT) AS v
  FROM seen GROUP BY 1, 2),
lab AS (
  SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS ref_date, customer_id, days_since_first, days_since_last,
         days_since_previous,
         CASE WHEN days_since_first <= 7 THEN '01-CURIOSO'
              WHEN days_since_last <= 7 AND days_since_previous - days_since_last <= 14 THEN '02-FIEL'
              WHEN days_since_last BETWEEN 8 AND 14 THEN '03-TURISTA'
              WHEN days_since_last BETWEEN 15 AND 28 THEN '04-DESENCANTADA'
              WHEN days_since_last > 28 THEN '05-ZUMBI'
              WHEN days_since_last <= 7 AND days_since_previous - days_since_last BETWEEN 15 AND 27
                THEN '02-RECONQUISTADA'
              WHEN days_since_last <= 7 AND days_since_previous - days_since_last > 28 THEN '02-REBORN'
         END AS state,
         CASE WHEN f > 0 THEN f END AS frequency,
         CASE WHEN f > 0 THEN v END AS value
  FROM per)
SELECT ref_date, customer_id, days_since_first, days_since_last, days_since_previous, state,
       frequency, value,
       CASE WHEN frequency IS NULL THEN NULL ELSE {_SEGMENT_CASE_SQL} END AS segment
FROM lab"""


LIFECYCLE_SNAPSHOT_SQL = snapshot_sql("SELECT DATE '2025-10-01' AS d")

HISTORY_SQL = snapshot_sql(
    "SELECT CAST(g AS DATE) AS d FROM generate_series(TIMESTAMP '2024-03-01', "
    "TIMESTAMP '2025-12-01', INTERVAL 1 DAY) t(g)")

LIFECYCLE_BACKFILL_SQL = HISTORY_SQL

CUSTOMER_RECENCY_SQL = f"""
SELECT customer_id, days_since_first, days_since_last FROM ({LIFECYCLE_SNAPSHOT_SQL})
"""

PREVIOUS_ACTIVATION_SQL = f"""
SELECT customer_id, days_since_previous FROM ({LIFECYCLE_SNAPSHOT_SQL})
WHERE days_since_previous IS NOT NULL
"""

LIFECYCLE_STATE_SQL = f"""
SELECT customer_id, days_since_first, days_since_last, days_since_previous, state
FROM ({LIFECYCLE_SNAPSHOT_SQL})
"""

LIFECYCLE_STATE_REPORT_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT ref_date, state, COUNT(*) AS customers FROM h
WHERE ref_date = (SELECT MAX(ref_date) FROM h) AND state <> '05-ZUMBI'
GROUP BY 1, 2 ORDER BY 1, 2
"""

LIFECYCLE_STATE_TREND_SQL = f"""
SELECT ref_date, state, COUNT(*) AS customers FROM ({HISTORY_SQL}) GROUP BY 1, 2
"""

SEGMENT_TREND_SQL = f"""
SELECT ref_date, segment, COUNT(*) AS customers FROM ({HISTORY_SQL}) GROUP BY 1, 2
"""

LIFECYCLE_TRANSITIONS_SQL = f"""
WITH h AS ({HISTORY_SQL})
SELECT p.state AS state_d28, n.state, COUNT(*) AS customers
FROM h n LEFT JOIN h p ON p.customer_id = n.customer_id AND p.ref_date = DATE '2025-09-02'
WHERE n.ref_date = DATE '2025-09-30'
GROUP BY 1, 2
"""

SEGMENT_STATE_CROSSTAB_SQL = f"""
SELECT state, segment, COUNT(*) AS customers FROM ({LIFECYCLE_SNAPSHOT_SQL}) GROUP BY 1, 2
"""

_MONTH_CUTOFFS_SQL = ("SELECT CAST(g AS DATE) AS d FROM generate_series(TIMESTAMP '2024-03-01', "
                      "TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) t(g)")

MONTHLY_SEGMENT_TRANSITIONS_SQL = f"""
WITH h AS ({snapshot_sql(_MONTH_CUTOFFS_SQL)}),
months AS (SELECT CAST(d - INTERVAL 1 DAY AS DATE) AS ref_date FROM ({_MONTH_CUTOFFS_SQL})),
steps AS (SELECT ref_date, LAG(ref_date) OVER (ORDER BY ref_date) AS prev_date FROM months)
SELECT n.ref_date, p.segment AS previous_segment, n.segment, COUNT(*) AS customers
FROM h n JOIN steps s ON s.ref_date = n.ref_date
LEFT JOIN h p ON p.customer_id = n.customer_id AND p.ref_date = s.prev_date
WHERE s.prev_date IS NOT NULL
GROUP BY 1, 2, 3
"""

LIFECYCLE_STATE_RUNS_SQL = f"""
WITH h AS ({HISTORY_SQL}),
g AS (SELECT customer_id, state, ref_date,
             ref_date - CAST(ROW_NUMBER() OVER (PARTITION BY customer_id, state ORDER BY ref_date) AS INTEGER)
               AS grp
      FROM h)
SELECT customer_id, state, MIN(ref_date) AS run_start, MAX(ref_date) AS run_end, COUNT(*) AS days
FROM g GROUP BY customer_id, state, grp
"""
