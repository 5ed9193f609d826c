"""Landing raw point transactions: clean table, quarantine, merge, quality report.

The clean table is partitioned by day and batch.  Copies of a transaction share
``created_at``, so a batch is compared only with the stored rows of its own days.  A batch
that is landed again ignores its own earlier output and replaces it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.schemas import POINT_TXNS, PRODUCTS, TXN_PRODUCTS
from pulsekit.sources.partitioned import read_optional, read_watermark, store_watermark
from pulsekit.sources.tables import check_schema

TXN_COLUMNS = tuple(f.name for f in POINT_TXNS.fields)


def quarantine_reason() -> F.Column:
    """Why a row cannot be placed, or NULL for a usable row."""
    no_customer = F.col("customer_id").isNull()
    no_time = F.col("created_at").isNull()
    return (F.when(no_customer & no_time, F.lit("missing customer_id and created_at"))
            .when(no_customer, F.lit("missing customer_id"))
            .when(no_time, F.lit("missing created_at")))


def split_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of a raw export.

    ``clean`` keeps one row per ``txn_id`` among usable rows, values unchanged
    (copies of a ``txn_id`` are identical).  ``quarantine`` keeps each distinct
    unusable row once, with its ``reason``.
    """
    raw = check_schema(raw, POINT_TXNS, "point_txns")
    tagged = raw.withColumn("reason", quarantine_reason())
    clean = (tagged.where(F.col("reason").isNull()).select(*TXN_COLUMNS)
             .repartition("txn_id").distinct())
    quarantine = (tagged.where(F.col("reason").isNotNull())
                  .repartition("txn_id").distinct())
    return clean, quarantine


#: Target rows per file of a day in the clean table.
ROWS_PER_FILE = 2_000_000


def _write_batch(rows: DataFrame, batch_id: int, path: str, *by: str, mode: str = "dynamic") -> None:
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy(*by, "batch_id").parquet(path))


def land_batch(batch: DataFrame, batch_id: int, path: str, replace: bool = False) -> list[dt.date]:
    """Add the batch's valid rows that are not in the table at ``path`` yet; return the batch's days.

    With ``replace`` the batch becomes the whole table.
    """
    rows = batch.where(quarantine_reason().isNull()).select(*TXN_COLUMNS, F.to_date("created_at").alias("day"))
    sizes = {r["day"]: r["count"] for r in rows.groupBy("day").count().collect()}
    days = sorted(sizes)
    # One shuffle serves both the repeats, which share day and id, and the files, several for a busy day.
    files = -(-max(sizes.values(), default=1) // ROWS_PER_FILE)
    tasks = max(2 * sum(sizes.values()) // ROWS_PER_FILE, int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_file = (tasks, "day", "file")
    rows = (rows.withColumn("file", F.pmod(F.xxhash64("txn_id"), F.lit(files))).repartition(*by_file)
            .dropDuplicates(["day", "file", "txn_id"]))
    stored = None if replace else read_optional(batch.sparkSession, path)
    if stored is not None:
        known = stored.where(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
        rows = rows.join(known.select("day", "txn_id"), ["day", "txn_id"], "left_anti").repartition(*by_file)
    _write_batch(rows.drop("file"), batch_id, path, "day", mode="static" if replace else "dynamic")
    return days


def quarantine_batch(batch: DataFrame, batch_id: int, path: str, replace: bool = False) -> None:
    """Add the batch's unusable rows with their ``reason``, each distinct row once over all batches."""
    bad = split_clean(batch)[1]
    stored = None if replace else read_optional(batch.sparkSession, path)
    if stored is not None:
        bad = bad.join(stored.where(F.col("batch_id") != batch_id).select("txn_id"), "txn_id", "left_anti")
    _write_batch(bad, batch_id, path, mode="static" if replace else "dynamic")


def landed_rows(spark: SparkSession, path: str, days: list[dt.date] | None = None) -> DataFrame:
    """The transactions landed at ``path``, of the given days only if there are any given."""
    stored = read_optional(spark, path)
    if stored is None:
        return spark.createDataFrame([], POINT_TXNS)
    if days is not None:
        stored = stored.where(F.col("day").isin(days))
    return stored.select(*TXN_COLUMNS)


def _landed(spark: SparkSession, path: str, batch_id: int) -> int:
    """Rows that a batch added to the table at ``path``."""
    stored = read_optional(spark, path)
    return 0 if stored is None else stored.where(F.col("batch_id") == batch_id).count()


@dataclass(frozen=True)
class IngestReport:
    """Row counts of one ingest run."""

    input_rows: int
    clean_rows: int
    quarantined_rows: int
    collapsed_repeats: int


def ingest_point_txns(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str,
                      report_path: str | None = None) -> IngestReport:
    """Write the clean and quarantine tables, replacing previous versions; read them with :func:`landed_rows`.

    Rerunning on the same input writes the same tables.  Returns how many
    redelivered repeats were collapsed, and adds that report to the table at ``report_path`` if given.
    """
    raw = check_schema(raw, POINT_TXNS, "point_txns")
    land_batch(raw, 0, clean_path, replace=True)
    quarantine_batch(raw, 0, quarantine_path, replace=True)
    counts = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(quarantine_reason().isNull()).alias("usable")).first()
    clean_rows = _landed(spark, clean_path, 0)
    report = IngestReport(counts["n"], clean_rows, _landed(spark, quarantine_path, 0), counts["usable"] - clean_rows)
    if report_path:
        spark.createDataFrame([asdict(report)]).coalesce(1).write.mode("append").parquet(report_path)
    return report


@dataclass(frozen=True)
class MergeReport:
    """What one merge run did."""

    previous_watermark: object
    new_watermark: object
    inserted: int
    quarantined: int


def merge_new_point_txns(spark: SparkSession, raw: DataFrame, clean_path: str,
                         quarantine_path: str, watermark_path: str) -> MergeReport:
    """Merge rows ingested at or after the stored watermark into the clean table.

    A ``txn_id`` not yet present is inserted; one already present is left as
    it is.  Unusable rows go to the quarantine table, once per distinct row.
    The new watermark (the latest ``ingested_at`` seen) is stored only after
    both have been written.  A run that stopped before is replaced by the next, and a repeated run inserts nothing.
    """
    previous = read_watermark(spark, watermark_path)
    batch = check_schema(raw, POINT_TXNS, "point_txns")
    if previous is not None:
        batch = batch.where(F.col("ingested_at") >= F.lit(previous).cast("timestamp_ntz"))
    top = batch.agg(F.max("ingested_at").alias("w")).first()["w"]
    if top is None:
        return MergeReport(previous, previous, 0, 0)
    # Runs from the same watermark are the same batch.
    batch_id = 1 if previous is None else (previous - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    land_batch(batch, batch_id, clean_path)
    quarantine_batch(batch, batch_id, quarantine_path)
    store_watermark(spark, watermark_path, top)
    return MergeReport(previous, top, _landed(spark, clean_path, batch_id), _landed(spark, quarantine_path, batch_id))


def quality_report(tx: DataFrame, lines: DataFrame, products: DataFrame,
                   late_after_hours: int = 24) -> DataFrame:
    """``check, rows``: nine defect counts over the raw exports.

    Each export is scanned once.  Transactions are summarised per ``txn_id``
    and product lines per ``txn_id`` (with unknown products counted); a full outer join of the two,
    co-partitioned on ``txn_id``, gives every count in one final aggregate.
    Fails when a required column is missing or mistyped.
    """
    tx = check_schema(tx, POINT_TXNS, "point_txns")
    lines = check_schema(lines, TXN_PRODUCTS, "txn_products")
    products = check_schema(products, PRODUCTS, "products")
    late = F.col("ingested_at") > F.col("created_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    per_txn = tx.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("no_customer"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("no_time"),
        F.count(F.when(F.col("points").isNull(), 1)).alias("no_points"),
        F.count(F.when(late, 1)).alias("late"))
    catalogue = products.select("product_id").distinct().withColumn("known", F.lit(True))
    per_line = (lines.select("txn_id", "product_id").join(catalogue, "product_id", "left")
                .groupBy("txn_id").agg(F.count(F.lit(1)).alias("lines"),
                                       F.count(F.when(F.col("known").isNull(), 1)).alias("unknown")))
    both = per_txn.join(per_line, "txn_id", "full")
    has_txn = F.col("n").isNotNull()
    totals = both.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum("no_customer"), F.lit(0)).alias("null_customer_id"),
        F.coalesce(F.sum("no_time"), F.lit(0)).alias("null_created_at"),
        F.coalesce(F.sum("no_points"), F.lit(0)).alias("null_points"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum("late"), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum(F.when(~has_txn, F.col("lines"))), F.lit(0)).alias("lines_without_txn"),
        F.coalesce(F.sum("unknown"), F.lit(0)).alias("lines_unknown_product"),
        F.count(F.when(has_txn & F.col("lines").isNull(), 1)).alias("txns_without_lines"))
    checks = ["total_rows", "null_customer_id", "null_created_at", "null_points", "repeated_rows",
              "late_rows", "lines_without_txn", "lines_unknown_product", "txns_without_lines"]
    stack = ", ".join(f"'{c}', CAST({c} AS BIGINT)" for c in checks)
    return totals.select(F.expr(f"stack({len(checks)}, {stack}) AS (check, rows)"))
