"""Landing jobs: the clean transaction table and the export quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators import ingest
from pulsekit.plans.common import load
from pulsekit.session import fresh_path


def ingest_point_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the raw export into a clean table and reads it back.

    Beside it lie the quarantined rows and a report with the number of collapsed repeats.
    """
    path = fresh_path(spark, "point_txns_landed")
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/point_txns.parquet")
    ingest.ingest_point_txns(spark, raw, f"{path}/clean", f"{path}/quarantine", f"{path}/report")
    return ingest.landed_rows(spark, f"{path}/clean")


def point_txns_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine defect counts over the transaction and product-line exports."""
    return ingest.quality_report(load(spark, data_dir, "point_txns"), load(spark, data_dir, "txn_products"),
                                 load(spark, data_dir, "products"))


INGEST_POINT_TXNS_SQL = """
SELECT DISTINCT txn_id, customer_id, created_at, points, origin, ingested_at FROM point_txns
WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
"""

POINT_TXNS_QUALITY_REPORT_SQL = """
SELECT 'total_rows' AS "check", COUNT(*) AS rows FROM point_txns
UNION ALL SELECT 'null_customer_id', COUNT(*) FROM point_txns WHERE customer_id IS NULL
UNION ALL SELECT 'null_created_at', COUNT(*) FROM point_txns WHERE created_at IS NULL
UNION ALL SELECT 'null_points', COUNT(*) FROM point_txns WHERE points IS NULL
UNION ALL SELECT 'repeated_rows', COUNT(*) - COUNT(DISTINCT txn_id) FROM point_txns
UNION ALL SELECT 'late_rows', COUNT(*) FROM point_txns WHERE ingested_at > created_at + INTERVAL 24 HOUR
UNION ALL SELECT 'lines_without_txn', COUNT(*) FROM txn_products l
  WHERE NOT EXISTS (SELECT 1 FROM point_txns t WHERE t.txn_id = l.txn_id)
UNION ALL SELECT 'lines_unknown_product', COUNT(*) FROM txn_products l
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL SELECT 'txns_without_lines', COUNT(DISTINCT txn_id) FROM point_txns t
  WHERE NOT EXISTS (SELECT 1 FROM txn_products l WHERE l.txn_id = t.txn_id)
"""
