"""Transaction feature jobs for the cutoff, and the monthly feature series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.time import WINDOWS, month_starts, window_start
from pulsekit.operators import txn_features as tf
from pulsekit.plans.activity import VALID_SQL
from pulsekit.plans.backfill import backfill_transaction_features
from pulsekit.plans.common import AS_OF, HISTORY_START, HISTORY_STOP, load, store_features
from pulsekit.session import fresh_path


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "point_txns")


def customer_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days from the first transaction to the start of the reference day."""
    return tf.customer_age(_tx(spark, data_dir), AS_OF)


def active_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active days per customer, lifetime and last 7/14/28/56 days."""
    return tf.active_day_counts(_tx(spark, data_dir), AS_OF)


def transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions per customer, lifetime and last 7/14/28/56 days."""
    return tf.transaction_counts(_tx(spark, data_dir), AS_OF)


def points_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net points per customer, lifetime and last 7/14/28/56 days."""
    return tf.points_balance(_tx(spark, data_dir), AS_OF)


def points_earned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive points per customer, lifetime and last 7/14/28/56 days."""
    return tf.points_earned(_tx(spark, data_dir), AS_OF)


def points_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative points per customer (kept negative), lifetime and last 7/14/28/56 days."""
    return tf.points_spent(_tx(spark, data_dir), AS_OF)


def daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime transactions per customer in morning, afternoon and night (UTC-3 clock)."""
    return tf.daypart_counts(_tx(spark, data_dir), AS_OF)


def daypart_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lifetime transactions per day part."""
    return tf.daypart_shares(_tx(spark, data_dir), AS_OF)


def transactions_per_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean transactions per active day, per window."""
    return tf.transactions_per_day(_tx(spark, data_dir), AS_OF)


def activation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions in the last 28 days over 28."""
    return tf.activation_ratio(_tx(spark, data_dir), AS_OF)


def daily_engagement_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first to last transaction of each customer-day."""
    return tf.daily_span(_tx(spark, data_dir), AS_OF)


def engaged_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of daily spans in hours per window."""
    return tf.engaged_hours(_tx(spark, data_dir), AS_OF)


def activation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active day with the previous one and the gap in days."""
    return tf.activation_gaps(_tx(spark, data_dir), AS_OF)


def mean_activation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap between active days, lifetime and for gaps ending in the last 28 days."""
    return tf.mean_activation_gap(_tx(spark, data_dir), AS_OF)


def product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each customer's product rows matching each product rule."""
    return tf.product_shares(_tx(spark, data_dir), load(spark, data_dir, "txn_products"),
                             load(spark, data_dir, "products"), AS_OF)


def _features(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    return tf.transaction_features(_tx(spark, data_dir), load(spark, data_dir, "txn_products"),
                                   load(spark, data_dir, "products"), as_of)


def transaction_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The wide feature row per customer for the cutoff, written (at ``path`` if given) and read back."""
    features = _features(spark, data_dir, AS_OF)
    return store_features(features, AS_OF, path or fresh_path(spark, "transaction_features"))


def transaction_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows for the first day of each month in the history range."""
    path = fresh_path(spark, "transaction_features")
    cutoffs = month_starts(HISTORY_START, HISTORY_STOP)
    backfill_transaction_features(spark, _tx(spark, data_dir), load(spark, data_dir, "txn_products"),
                                  load(spark, data_dir, "products"), cutoffs, path)
    cols = _features(spark, data_dir, AS_OF).columns
    return spark.read.parquet(path).select(*cols)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the feature table, built from the window list.

def _features_sql(cutoff: dt.date) -> str:
    d = cutoff.isoformat()
    anchor = (cutoff - dt.timedelta(days=1)).isoformat()

    def in_w(w: str) -> str:
        n = WINDOWS[w]
        return "TRUE" if n is None else f"day >= DATE '{window_start(cutoff, n).isoformat()}'"

    per_w = []
    for kind, expr in (("active_days", "1"), ("txns", "txns"), ("balance", "net"),
                       ("earned", "earned"), ("spent", "spent")):
        for w in WINDOWS:
            if kind == "active_days":
                per_w.append(f"COUNT(CASE WHEN {in_w(w)} THEN 1 END) AS active_days_{w}")
            else:
                per_w.append(f"CAST(COALESCE(SUM(CASE WHEN {in_w(w)} THEN {expr} END), 0) AS BIGINT) AS {kind}_{w}")
    spans = [f"COALESCE(SUM(CASE WHEN {in_w(w)} THEN span END), 0) / 3600000000.0 AS hours_{w}"
             for w in WINDOWS]
    per_day = [f"COALESCE(CAST(txns_{w} AS DOUBLE) / NULLIF(active_days_{w}, 0), 0.0) AS txns_per_day_{w}"
               for w in WINDOWS]
    rules = ", ".join(
        f"CAST(COUNT(CASE WHEN {r.field} = '{r.value}' THEN 1 END) AS DOUBLE) / COUNT(*) AS share_{r.name}"
        for r in tf.DEFAULT_RULES)
    head = ", ".join(["age_days"] + [f"{k}_{w}" for k in ("active_days", "txns", "balance", "earned", "spent")
                                     for w in WINDOWS])
    return f"""
WITH {VALID_SQL},
t AS (SELECT *, CAST(created_at AS DATE) AS day, hour(created_at) AS h FROM valid
      WHERE created_at < TIMESTAMP '{d} 00:00:00'),
cd AS (SELECT customer_id, day, COUNT(*) AS txns, SUM(points) AS net,
              SUM(CASE WHEN points > 0 THEN points END) AS earned,
              SUM(CASE WHEN points < 0 THEN points END) AS spent,
              MIN(created_at) AS first_at, epoch_us(MAX(created_at)) - epoch_us(MIN(created_at)) AS span
       FROM t GROUP BY 1, 2),
gaps AS (SELECT customer_id, day,
                date_diff('day', LAG(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM cd),
g AS (SELECT customer_id, AVG(gap) AS mean_gap_life,
             AVG(CASE WHEN {in_w('d28')} THEN gap END) AS mean_gap_d28 FROM gaps GROUP BY 1),
parts AS (SELECT customer_id,
                 COUNT(CASE WHEN h BETWEEN 10 AND 14 THEN 1 END) AS txns_morning,
                 COUNT(CASE WHEN h BETWEEN 15 AND 21 THEN 1 END) AS txns_afternoon,
                 COUNT(CASE WHEN h >= 22 OR h <= 9 THEN 1 END) AS txns_night,
                 COUNT(*) AS n FROM t GROUP BY 1),
a AS (SELECT customer_id,
             (epoch_us(TIMESTAMP '{anchor} 00:00:00') - epoch_us(MIN(first_at))) / 86400000000.0 AS age_days,
             {", ".join(per_w)}, {", ".join(spans)}
      FROM cd GROUP BY 1),
j AS (SELECT t.customer_id, p.name, p.category FROM t
      LEFT JOIN txn_products l ON l.txn_id = t.txn_id
      LEFT JOIN products p ON p.product_id = l.product_id),
ps AS (SELECT customer_id, {rules} FROM j GROUP BY 1)
SELECT DATE '{anchor}' AS ref_date, a.customer_id, {head},
       txns_morning, txns_afternoon, txns_night,
       CAST(txns_morning AS DOUBLE) / n AS share_morning,
       CAST(txns_afternoon AS DOUBLE) / n AS share_afternoon,
       CAST(txns_night AS DOUBLE) / n AS share_night,
       {", ".join(per_day)},
       txns_d28 / 28.0 AS activation_ratio,
       {", ".join(f"hours_{w}" for w in WINDOWS)},
       mean_gap_life, mean_gap_d28,
       {", ".join(f"share_{r.name}" for r in tf.DEFAULT_RULES)}
FROM a JOIN parts USING (customer_id) JOIN g USING (customer_id) JOIN ps USING (customer_id)
"""


TRANSACTION_FEATURE_TABLE_SQL = _features_sql(AS_OF)

TRANSACTION_FEATURES_BACKFILL_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_features_sql(c)})" for c in month_starts(HISTORY_START, HISTORY_STOP))


def _pick_sql(cols: list[str]) -> str:
    return f"SELECT customer_id, {', '.join(cols)} FROM ({TRANSACTION_FEATURE_TABLE_SQL})"


def _per_window(kind: str) -> list[str]:
    return [f"{kind}_{w}" for w in WINDOWS]


CUSTOMER_AGE_DAYS_SQL = _pick_sql(["age_days"])
ACTIVE_DAY_COUNTS_SQL = _pick_sql(_per_window("active_days"))
TRANSACTION_COUNTS_SQL = _pick_sql(_per_window("txns"))
POINTS_BALANCE_SQL = _pick_sql(_per_window("balance"))
POINTS_EARNED_SQL = _pick_sql(_per_window("earned"))
POINTS_SPENT_SQL = _pick_sql(_per_window("spent"))
DAYPART_COUNTS_SQL = _pick_sql(["txns_morning", "txns_afternoon", "txns_night"])
DAYPART_SHARES_SQL = _pick_sql(["share_morning", "share_afternoon", "share_night"])
TRANSACTIONS_PER_ACTIVE_DAY_SQL = _pick_sql(_per_window("txns_per_day"))
ACTIVATION_RATIO_SQL = _pick_sql(["activation_ratio"])
ENGAGED_HOURS_SQL = _pick_sql(_per_window("hours"))
MEAN_ACTIVATION_GAP_SQL = _pick_sql(["mean_gap_life", "mean_gap_d28"])
PRODUCT_SHARES_SQL = _pick_sql([f"share_{r.name}" for r in tf.DEFAULT_RULES])

DAILY_ENGAGEMENT_SPAN_SQL = f"""
WITH {VALID_SQL}
SELECT customer_id, CAST(created_at AS DATE) AS day,
       (epoch_us(MAX(created_at)) - epoch_us(MIN(created_at))) / 3600000000.0 AS hours
FROM valid WHERE created_at < TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1, 2
"""

ACTIVATION_GAPS_SQL = f"""
WITH {VALID_SQL},
cd AS (SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS day FROM valid
       WHERE created_at < TIMESTAMP '2025-10-01 00:00:00')
SELECT customer_id, day, LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS previous_day,
       CAST(date_diff('day', LAG(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS INTEGER) AS gap_days
FROM cd
"""
