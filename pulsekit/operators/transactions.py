"""Valid transactions, cutoffs and the shared customer-day aggregate.

Almost every metric of the package derives from one aggregate at the grain of
(customer, UTC day).  Its size is bounded by customers x calendar days, not by
transaction volume, so a customer that holds a large share of all rows still
collapses to at most one row per day, and windows partitioned by customer over
this grain see bounded groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.time import before, elapsed_micros, midnight, window_start


def usable(tx: DataFrame) -> DataFrame:
    """Rows with a customer and a creation time; the rest cannot be placed."""
    return tx.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())


#: Hours from UTC of the fixed clock that tells day parts.
UTC_OFFSET = -3

CORE_COLUMNS = ("txn_id", "customer_id", "created_at", "points")


def valid_transactions(tx: DataFrame, as_of: dt.date | str | None = None,
                       columns: tuple[str, ...] = CORE_COLUMNS) -> DataFrame:
    """Usable rows, optionally cut at ``created_at < as_of``, one per ``txn_id``.

    Repeats of a ``txn_id`` are identical copies, so a distinct over ``columns``
    (which must include ``txn_id``) keeps exactly one row per transaction and
    reads only those columns.  The cutoff is applied first so that it reaches
    the scan.  Rows are hash-partitioned on ``txn_id``, which spreads evenly
    whatever the customer skew, the distinct then runs as a local hash
    aggregate, and a later join on ``txn_id`` reuses the partitioning.
    """
    rows = usable(tx)
    if as_of is not None:
        rows = rows.where(before("created_at", as_of))
    return rows.select(*columns).repartition("txn_id").distinct()


def transactions_as_of(tx: DataFrame, as_of: dt.date | str, days: int | None = None) -> DataFrame:
    """Valid transactions strictly before ``as_of`` with their UTC ``day`` and ``hour``.

    With ``days`` the rows are also limited to the ``days`` days before the cutoff.
    """
    rows = valid_transactions(tx, as_of)
    if days is not None:
        rows = rows.where(F.col("created_at") >= midnight(window_start(as_of, days)))
    return rows.select(
        "txn_id", "customer_id", "created_at", "points",
        F.to_date("created_at").alias("day"),
        F.hour("created_at").alias("hour"),
    )


def active_days(tx: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Distinct (customer_id, day) with any transaction, whatever its points.

    Copies of a transaction share customer and day, so no ``txn_id``
    de-duplication is needed: the distinct pairs are the same.
    """
    rows = usable(tx)
    if as_of is not None:
        rows = rows.where(before("created_at", as_of))
    return rows.select("customer_id", F.to_date("created_at").alias("day")).distinct()


def _daypart_counts(hour: F.Column, utc_offset: int) -> list:
    # Local hour on a fixed-offset clock: morning 7-11, afternoon 12-18, night the rest.
    local = F.pmod(hour + F.lit(utc_offset), F.lit(24))
    return [
        F.count(F.when(local.between(7, 11), 1)).alias("txns_morning"),
        F.count(F.when(local.between(12, 18), 1)).alias("txns_afternoon"),
        F.count(F.when(~local.between(7, 18), 1)).alias("txns_night"),
    ]


def customer_days(tx: DataFrame, as_of: dt.date | str | None = None,
                  utc_offset: int = UTC_OFFSET, count_once: bool = True) -> DataFrame:
    """One row per (customer_id, day) with a valid transaction before ``as_of``.

    Columns: ``txns`` (distinct transactions), ``net_points``, ``earned``
    (positive points), ``spent`` (negative points, 0 or below), ``first_at``,
    ``last_at``, ``span_micros`` (``last_at - first_at``) and the day-part
    counts of :func:`pulsekit.operators.txn_features.daypart_counts`.  NULL
    points add nothing and an empty sum is 0.

    With ``count_once`` off, repeats of a ``txn_id`` are not removed first, which saves a
    shuffle of all transactions; use it when only days and times are read.
    """
    return summarise_days(valid_transactions(tx, as_of) if count_once else repeated_transactions(tx, as_of), utc_offset)


def repeated_transactions(tx: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """:func:`valid_transactions` with the repeats of a ``txn_id`` left in, which needs no shuffle."""
    rows = usable(tx)
    return (rows if as_of is None else rows.where(before("created_at", as_of))).select(*CORE_COLUMNS)


def summarise_days(rows: DataFrame, utc_offset: int = UTC_OFFSET, more: tuple[F.Column, ...] = ()) -> DataFrame:
    """The columns of :func:`customer_days` from rows of one transaction each, followed by the aggregates in ``more``."""
    points = F.col("points")
    summary = (
        rows.groupBy("customer_id", F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.coalesce(F.sum(points), F.lit(0)).alias("net_points"),
            F.coalesce(F.sum(F.when(points > 0, points)), F.lit(0)).alias("earned"),
            F.coalesce(F.sum(F.when(points < 0, points)), F.lit(0)).alias("spent"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            *_daypart_counts(F.hour("created_at"), utc_offset),
            *more,
        )
    )
    return summary.withColumn("span_micros", elapsed_micros("last_at", "first_at"))


def customer_day_summary(tx: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The public projection of :func:`customer_days`."""
    return customer_days(tx, as_of).select(
        "customer_id", "day", "txns", "net_points", "earned", "spent", "first_at", "last_at")
