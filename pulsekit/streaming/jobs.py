"""Streaming jobs: run a stream over the transaction feed to its end, then read its output.

In production the same queries run with a processing-time trigger over a
landing folder; here ``availableNow`` consumes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators.ingest import TXN_COLUMNS
from pulsekit.session import fresh_path
from pulsekit.streaming import transactions as st


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # The final star makes the name a pattern, which a stream reads whether it is a file or a folder.
    return st.point_stream(spark, f"{data_dir.rstrip('/')}/point_txns.parquet*")


def streaming_point_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the feed as a stream into the clean table and returns the table."""
    clean = fresh_path(spark, "stream_clean")
    st.ingest_stream(_feed(spark, data_dir), clean, fresh_path(spark, "stream_quarantine"),
                     fresh_path(spark, "stream_checkpoint")).awaitTermination()
    return spark.read.parquet(clean).select(*TXN_COLUMNS)


def streaming_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active customers maintained from the feed, late rows included."""
    changes = fresh_path(spark, "stream_daily_active")
    st.daily_active_stream(_feed(spark, data_dir), changes,
                           fresh_path(spark, "stream_checkpoint")).awaitTermination()
    return st.daily_active_counts(spark, changes)


def streaming_customer_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-day counts and point sums maintained from the feed."""
    changes = fresh_path(spark, "stream_customer_days")
    st.customer_day_stream(_feed(spark, data_dir), changes,
                           fresh_path(spark, "stream_checkpoint")).awaitTermination()
    return st.latest_customer_days(spark, changes)


def streaming_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lifecycle snapshots appended as the feed passes each midnight."""
    history = fresh_path(spark, "stream_history")
    st.lifecycle_snapshot_stream(_feed(spark, data_dir), fresh_path(spark, "stream_landed"), history,
                                 fresh_path(spark, "stream_checkpoint")).awaitTermination()
    return st.stored_snapshots(spark, history)
