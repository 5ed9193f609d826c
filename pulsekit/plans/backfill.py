"""Writing the daily lifecycle history and the transaction feature series.

Both tables are partitioned by ``ref_date``.  A run replaces exactly the
dates it computes, records them in the table's ledger once committed, and can
resume from the first date not recorded.  A late-data refresh rewrites only
the dates that rows ingested after the stored watermark can change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.time import as_date, date_range, date_spine
from pulsekit.operators.education import education_features_series
from pulsekit.operators.lifecycle import lifecycle_history
from pulsekit.operators.transactions import usable
from pulsekit.operators.txn_features import DEFAULT_RULES, transaction_features_series
from pulsekit.schemas import HISTORY
from pulsekit.sources.partitioned import (
    clear_partitions, committed_dates, read_watermark, record_dates, store_watermark,
    write_partitions, write_snapshots)


def _chunks(dates: list[dt.date], size: int | None) -> list[list[dt.date]]:
    if not size:
        return [dates] if dates else []
    return [dates[i:i + size] for i in range(0, len(dates), size)]


def _contiguous_runs(dates: list[dt.date]) -> list[list[dt.date]]:
    runs: list[list[dt.date]] = []
    for d in sorted(dates):
        if runs and (d - runs[-1][-1]).days == 1:
            runs[-1].append(d)
        else:
            runs.append([d])
    return runs


#: Target rows per file of a history date.
ROWS_PER_FILE = 2_000_000


def files_per_date(tx: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Files (and write tasks) per history date: one date holds every customer.

    Sized from a sketch of the distinct customers, one cheap aggregate.
    """
    customers = usable(tx).agg(F.approx_count_distinct("customer_id").alias("n")).first()["n"] or 0
    return max(1, -(-customers // rows_per_file))


def backfill_lifecycle(spark: SparkSession, tx: DataFrame, start, stop, path: str,
                       resume: bool = False, chunk_days: int | None = None,
                       count_once: bool = True) -> list[dt.date]:
    """Write the lifecycle snapshots for cutoffs ``start..stop`` to ``path``.

    Each cutoff ``D`` is stored under ``ref_date = D - 1``.  Only the dates in
    range are replaced, so rerunning any sub-range leaves the table equal to
    one full run.  A date in range that now has no rows is cleared.  With
    ``resume`` the dates already recorded in the ledger are skipped.  Each
    chunk of ``chunk_days`` cutoffs (all of them by default) is one Spark job
    computing its snapshots together.  ``count_once`` may be off if no ``txn_id``
    repeats in ``tx``, as in the clean table.  Returns the ref dates written.
    """
    cutoffs = date_range(start, stop)
    if resume:
        done = committed_dates(spark, path)
        cutoffs = [d for d in cutoffs if d - dt.timedelta(days=1) not in done]
    written: list[dt.date] = []
    if not cutoffs:
        return written
    # Until they are written again, the dates do not count as complete, so a
    # stopped rebuild resumes where it stopped.
    record_dates(spark, path, [d - dt.timedelta(days=1) for d in cutoffs], complete=False)
    # One pass: customers (to size write tasks) and the first active day
    # (a ref date before it has no rows and must not keep older ones).
    stats = (usable(tx).where(F.col("created_at") < F.lit(cutoffs[-1]).cast("timestamp_ntz"))
             .agg(F.approx_count_distinct("customer_id").alias("n"),
                  F.min(F.to_date("created_at")).alias("first")).first())
    for run in _contiguous_runs(cutoffs):
        for chunk in _chunks(run, chunk_days):
            write_partitions(lifecycle_history(tx, chunk[0], chunk[-1], customers=stats["n"] or 0,
                                               count_once=count_once), path)
            ref_dates = [d - dt.timedelta(days=1) for d in chunk]
            first = stats["first"]
            clear_partitions(spark, path, HISTORY, [d for d in ref_dates if first is None or d < first])
            record_dates(spark, path, ref_dates)
            written += ref_dates
    return written


def refresh_late_rows(spark: SparkSession, tx: DataFrame, path: str, watermark_path: str,
                      stop, start=None, count_once: bool = True) -> DataFrame:
    """Rewrite the history dates that rows ingested since the watermark can change.

    A valid row created on day ``X`` changes every snapshot dated ``X`` or
    later, so the affected ref dates run from the earliest such day to
    ``stop - 1``; earlier dates are not touched, nor any before the cutoff
    ``start`` at which the history begins. With ``start``, dates from there on that have never been completed
    are written too, so the history grows with ``stop``. The new watermark, just after the latest
    ``ingested_at`` seen, is stored after the rewrite commits, so a run with
    nothing new rewrites nothing. ``count_once`` is that of :func:`backfill_lifecycle`. Returns ``ref_date, rows`` for the rewritten dates.
    """
    mark = read_watermark(spark, watermark_path)
    new = F.lit(True) if mark is None else F.col("ingested_at") >= F.lit(mark).cast("timestamp_ntz")
    valid = F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()
    found = tx.where(new).agg(F.min(F.when(valid, F.to_date("created_at"))).alias("first_day"),
                              F.max("ingested_at").alias("top")).first()
    first, last = found["first_day"], as_date(stop) - dt.timedelta(days=1)
    if start is not None:
        done = committed_dates(spark, path)
        missing = date_spine(spark, start, stop).where(~F.col("ref_date").isin(*done)) if done else date_spine(spark, start, stop)
        dates = [d for d in (first, missing.agg(F.min("ref_date")).first()[0]) if d is not None]
        first = max(min(dates), as_date(start) - dt.timedelta(days=1)) if dates else None
    affected = first is not None and first <= last
    if affected:
        backfill_lifecycle(spark, tx, first + dt.timedelta(days=1), stop, path, count_once=count_once)
    if found["top"] is not None:
        store_watermark(spark, watermark_path, found["top"] + dt.timedelta(microseconds=1))
    if not affected:
        return spark.createDataFrame([], "ref_date date, rows bigint")
    return (spark.read.parquet(path).where(F.col("ref_date").between(first, last))
            .groupBy("ref_date").agg(F.count(F.lit(1)).alias("rows")).orderBy("ref_date"))


def _open_dates(spark: SparkSession, cutoffs: list[dt.date], path: str, resume: bool) -> tuple[list[dt.date], list[dt.date]]:
    """Cutoffs still to write and their ref dates, which do not count as complete until they are recorded again."""
    done = committed_dates(spark, path) if resume else set()
    pending = [c for c in sorted({as_date(c) for c in cutoffs}) if c - dt.timedelta(days=1) not in done]
    refs = [c - dt.timedelta(days=1) for c in pending]
    record_dates(spark, path, refs, complete=False)
    return pending, refs


def backfill_transaction_features(spark: SparkSession, tx: DataFrame, lines: DataFrame,
                                  products: DataFrame, cutoffs: list[dt.date], path: str,
                                  resume: bool = False, rules=DEFAULT_RULES) -> list[dt.date]:
    """Write the transaction feature table for each cutoff, partitioned by ref date.

    All pending cutoffs are computed in one job; with ``resume`` the cutoffs
    already recorded in the ledger are skipped, and a rerun of some cutoffs
    replaces only their dates.  Returns the ref dates written.
    """
    pending, refs = _open_dates(spark, cutoffs, path, resume)
    if not pending:
        return []
    features = transaction_features_series(tx, lines, products, pending, rules)
    write_partitions(features, path, files_per_partition=files_per_date(tx))
    # A customer has a row from the first transaction on, so only dates before any transaction are empty.
    first = usable(tx).agg(F.min(F.to_date("created_at"))).first()[0]
    clear_partitions(spark, path, features.schema, [d for d in refs if first is None or d < first])
    record_dates(spark, path, refs)
    return refs


def backfill_education_features(spark: SparkSession, tables: dict[str, DataFrame], cutoffs: list[dt.date], path: str,
                                resume: bool = False) -> list[dt.date]:
    """Write the education feature table for each cutoff, as :func:`backfill_transaction_features` does.

    ``tables`` are the arguments of :func:`pulsekit.operators.education.education_features` by name.
    """
    pending, refs = _open_dates(spark, cutoffs, path, resume)
    if not pending:
        return []
    features = education_features_series(**tables, cutoffs=pending)
    write_snapshots(spark, features, path, features.schema, refs, files_per_partition=1)
    record_dates(spark, path, refs)
    return refs
