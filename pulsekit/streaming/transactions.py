"""Structured Streaming over the point-transaction feed.

The feed is a table of Parquet files that keeps growing.  Every micro-batch lands its
valid rows in a table partitioned by day and batch, and then only the days
it touched are computed again from that table.  So a row counts however late it
arrives, no state grows with the feed, and repeats are looked for only among
rows of the same day (copies share ``created_at``).

A batch replayed after a failure ignores its own earlier output and replaces it:
stopping and restarting neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulsekit.operators.activity import daily_active_users
from pulsekit.operators.ingest import land_batch, landed_rows, quarantine_batch
from pulsekit.operators.lifecycle import SNAPSHOT_COLUMNS
from pulsekit.operators.transactions import customer_day_summary
from pulsekit.plans.backfill import backfill_lifecycle
from pulsekit.schemas import POINT_TXNS
from pulsekit.sources.partitioned import ledger_dates, write_partitions


def point_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream with the declared schema (never inferred)."""
    reader = spark.readStream.schema(POINT_TXNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stream(stream: DataFrame, clean_path: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Continuously land the feed: one row per ``txn_id`` over the whole stream.

    Unusable rows go to the quarantine folder with a reason, each distinct row
    once.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, clean_path)
        quarantine_batch(batch, batch_id, quarantine_path)

    return _run(stream, sink, checkpoint, available_now)


def _day_table_stream(stream: DataFrame, path: str, checkpoint: str, summary: Callable[[DataFrame], DataFrame],
                      available_now: bool) -> StreamingQuery:
    """Keep a table by day: land each batch, then replace the days it touched."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        days = land_batch(batch, batch_id, f"{path}/landed")
        if days:
            rows = landed_rows(batch.sparkSession, f"{path}/landed", days)
            write_partitions(summary(rows), f"{path}/days", "day", files_per_partition=1)

    return _run(stream, sink, checkpoint, available_now)


def daily_active_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain distinct active customers per day under ``path`` as rows arrive, late ones included."""
    return _day_table_stream(stream, path, checkpoint, daily_active_users, available_now)


def daily_active_counts(spark: SparkSession, path: str) -> DataFrame:
    """``day, dau``: the counts that :func:`daily_active_stream` maintains."""
    return spark.read.parquet(f"{path}/days").select("day", "dau").orderBy("day")


def customer_day_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain per (customer, day) counts and point sums under ``path`` as rows arrive, late ones included."""
    return _day_table_stream(stream, path, checkpoint, customer_day_summary, available_now)


def latest_customer_days(spark: SparkSession, path: str) -> DataFrame:
    """The summary that :func:`customer_day_stream` maintains."""
    return spark.read.parquet(f"{path}/days").select(
        "customer_id", "day", "txns", "net_points", "earned", "spent", "first_at", "last_at")


def lifecycle_snapshot_stream(stream: DataFrame, clean_path: str, history_path: str,
                              checkpoint: str, first_cutoff: dt.date | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the daily lifecycle history as the feed passes each midnight.

    A batch adds the snapshots of the midnights it passes, and rewrites the
    stored ones that its late rows change, so the history always equals one
    computed from all rows landed. A batch that does neither reads no landed rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, dt.timedelta(days=1)
        days = land_batch(batch, batch_id, clean_path)
        if not days:
            return
        known = ledger_dates(spark, history_path)  # whether each date is complete
        last = max([days[-1], *(d + day for d in known)])  # the newest midnight passed
        unfinished = [d + day for d, complete in known.items() if not complete]
        start = min([days[0] + day, *unfinished, *([max(known) + 2 * day] if known else [])])
        start = max(start, first_cutoff or start)
        if start <= last:
            backfill_lifecycle(spark, landed_rows(spark, clean_path), start, last, history_path, count_once=False)

    return _run(stream, sink, checkpoint, available_now)


def stored_snapshots(spark: SparkSession, history_path: str) -> DataFrame:
    return spark.read.parquet(history_path).select(*SNAPSHOT_COLUMNS)
