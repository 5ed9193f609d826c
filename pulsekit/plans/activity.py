"""Jobs over valid transactions: cutoff slices, customer-days and active users.

Each job takes ``(spark, data_dir)``, reads the input tables stored as
``<data_dir>/<table>.parquet`` and returns a lazy ``DataFrame``.  The SQL
constants state the same results in DuckDB's dialect, written directly
(range joins, per-date recomputation) so they check the Spark plans rather
than mirror them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import activity as act
from pulsekit.operators import transactions as txo
from pulsekit.plans.common import AS_OF, load

VALID_SQL = """
valid AS (
  SELECT DISTINCT txn_id, customer_id, created_at, points
  FROM point_txns WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
)"""


def transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transactions before the cutoff with their UTC day and hour."""
    return txo.transactions_as_of(load(spark, data_dir, "point_txns"), AS_OF)


TRANSACTIONS_AS_OF_SQL = f"""
WITH {VALID_SQL}
SELECT txn_id, customer_id, created_at, points, CAST(created_at AS DATE) AS day,
       CAST(hour(created_at) AS INTEGER) AS hour
FROM valid WHERE created_at < TIMESTAMP '2025-10-01 00:00:00'
"""


def customer_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, point sums and first/last time per customer and active day."""
    return txo.customer_day_summary(load(spark, data_dir, "point_txns"), AS_OF)


CUSTOMER_DAY_SUMMARY_SQL = f"""
WITH {VALID_SQL}
SELECT customer_id, CAST(created_at AS DATE) AS day,
       COUNT(*) AS txns,
       CAST(COALESCE(SUM(points), 0) AS BIGINT) AS net_points,
       CAST(COALESCE(SUM(CASE WHEN points > 0 THEN points END), 0) AS BIGINT) AS earned,
       CAST(COALESCE(SUM(CASE WHEN points < 0 THEN points END), 0) AS BIGINT) AS spent,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM valid WHERE created_at < TIMESTAMP '2025-10-01 00:00:00'
GROUP BY 1, 2
"""


CUSTOMER_DAY_SUMMARY_ALL_DAYS_SQL = CUSTOMER_DAY_SUMMARY_SQL.replace(
    "FROM valid WHERE created_at < TIMESTAMP '2025-10-01 00:00:00'", "FROM valid")


def customer_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days with a transaction per customer before the cutoff."""
    return txo.active_days(load(spark, data_dir, "point_txns"), AS_OF)


CUSTOMER_ACTIVE_DAYS_SQL = f"""
WITH {VALID_SQL}
SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS day
FROM valid WHERE created_at < TIMESTAMP '2025-10-01 00:00:00'
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct active customers per day over the whole history."""
    return act.daily_active_users(load(spark, data_dir, "point_txns"))


DAILY_ACTIVE_USERS_SQL = f"""
WITH {VALID_SQL}
SELECT CAST(created_at AS DATE) AS day, COUNT(DISTINCT customer_id) AS dau
FROM valid GROUP BY 1 ORDER BY 1
"""

_CUSTOMER_DAYS_SQL = f"""
WITH {VALID_SQL},
cd AS (SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS day FROM valid),
days AS (SELECT DISTINCT day FROM cd)"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers in the 28 days ending on each active day."""
    return act.rolling_active_users(load(spark, data_dir, "point_txns"))


ROLLING_ACTIVE_USERS_SQL = f"""
{_CUSTOMER_DAYS_SQL}
SELECT d.day AS ref_date, COUNT(DISTINCT cd.customer_id) AS mau,
       COUNT(DISTINCT cd.day) AS days_with_activity
FROM days d JOIN cd ON cd.day BETWEEN d.day - INTERVAL 27 DAY AND d.day
GROUP BY 1 ORDER BY 1
"""


def daily_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily over 28-day active customers for each active day."""
    return act.daily_stickiness(load(spark, data_dir, "point_txns"))


DAILY_STICKINESS_SQL = f"""
{_CUSTOMER_DAYS_SQL}
SELECT d.day AS ref_date,
       COUNT(DISTINCT CASE WHEN cd.day = d.day THEN cd.customer_id END) AS dau,
       COUNT(DISTINCT cd.customer_id) AS mau,
       CAST(COUNT(DISTINCT CASE WHEN cd.day = d.day THEN cd.customer_id END) AS DOUBLE)
         / COUNT(DISTINCT cd.customer_id) AS stickiness
FROM days d JOIN cd ON cd.day BETWEEN d.day - INTERVAL 27 DAY AND d.day
GROUP BY 1 ORDER BY 1
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct active customers per day."""
    return act.approx_daily_active_users(load(spark, data_dir, "point_txns"))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct customers in the 28 days ending on each active day."""
    return act.approx_rolling_active_users(load(spark, data_dir, "point_txns"))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-activity weekly cohort that is active in each later week."""
    return act.weekly_cohort_retention(load(spark, data_dir, "point_txns"))


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {VALID_SQL},
wk AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM valid),
firsts AS (SELECT customer_id, MIN(week) AS cohort_week FROM wk GROUP BY 1),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, w.week) // 7 AS INTEGER) AS week_offset,
       s.cohort_size, COUNT(*) AS active_customers, CAST(COUNT(*) AS DOUBLE) / s.cohort_size AS retention
FROM wk w JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort_week = f.cohort_week
GROUP BY 1, 2, 3
"""
