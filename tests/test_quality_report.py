"""Export quality report on hand-built rows."""

from __future__ import annotations

import pytest

from pulsekit.operators.ingest import quality_report
from pulsekit.sources.tables import SchemaMismatch
from tests.conftest import make_table, ts


def test_counts_each_defect(spark):
    t0 = ts("2025-09-01 10:00:00")
    rows = [
        (1, "a", t0, 5, "store", ts("2025-09-02 10:00:00")),         # exactly 24 hours: not late
        (2, "a", t0, None, "store", ts("2025-09-02 10:00:01")),      # late, null points
        (2, "a", t0, None, "store", ts("2025-09-02 10:00:01")),      # a repeat of txn 2
        (3, None, t0, 1, " Store", ts("2025-09-01 11:00:00")),       # no customer
        (4, "b", None, 1, None, ts("2025-12-01 00:00:00")),          # no time: never late
    ]
    tx = make_table(spark, "point_txns", rows)
    lines = make_table(spark, "txn_products", [(10, 1, 100, 1), (11, 1, 999, 1), (12, 77, 100, 2)])
    products = make_table(spark, "products", [(100, "Chat Ping", None, "chat")])
    got = {r["check"]: r["rows"] for r in quality_report(tx, lines, products).collect()}
    assert got == {"total_rows": 5, "null_customer_id": 1, "null_created_at": 1, "null_points": 2,
                   "repeated_rows": 1, "late_rows": 2, "lines_without_txn": 1,
                   "lines_unknown_product": 1, "txns_without_lines": 3}


def test_fails_on_mistyped_column(spark):
    bad = spark.createDataFrame([(1, "a")], "txn_id string, customer_id string")
    lines = make_table(spark, "txn_products", [])
    products = make_table(spark, "products", [])
    with pytest.raises(SchemaMismatch):
        quality_report(bad, lines, products)
