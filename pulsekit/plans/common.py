"""Default parameters of the reports and loading of their inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import lifecycle_features as lf
from pulsekit.operators.lifecycle import (
    lifecycle_history, lifecycle_snapshot, snapshot_from_days, span_state_shares, spans_from_days,
    state_spans)
from pulsekit.operators.transactions import customer_days
from pulsekit.session import shared_dir
from pulsekit.sources.partitioned import write_partitions
from pulsekit.sources.tables import table

#: Cutoff of the point-in-time reports (exclusive): results describe 2025-09-30.
AS_OF = dt.date(2025, 10, 1)
#: Cutoff range of the daily lifecycle history, both ends included.
HISTORY_START = dt.date(2024, 3, 1)
HISTORY_STOP = dt.date(2025, 12, 1)
#: Ingestion watermark separating the first load from the late arrivals.
INGEST_WATERMARK = dt.datetime(2025, 11, 1)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table(spark, data_dir, name)


def store_features(features: DataFrame, as_of: dt.date, path: str) -> DataFrame:
    """Replace the cutoff's ``ref_date`` in the feature table at ``path`` and return its stored rows."""
    write_partitions(features, path)
    stored = features.sparkSession.read.parquet(path)
    return stored.where(F.col("ref_date") == F.lit(as_of - dt.timedelta(days=1))).select(*features.columns)


def history_on(spark: SparkSession, data_dir: str, ref_dates: list[dt.date],
               reuse: bool = False) -> DataFrame:
    """The history rows of the given dates only, without building the rest.

    Each snapshot is computed for its own cutoff (``ref_date + 1``) from one
    customer-day table; dates whose cutoff lies outside the history range
    have no rows, as in the stored history.  With several dates, or with
    ``reuse`` for a caller that reads the result twice, the work is cut with
    a reliable checkpoint in the shared folder so the transactions are
    scanned once.
    """
    tx = load(spark, data_dir, "point_txns")
    cutoffs = [r + dt.timedelta(days=1) for r in sorted(set(ref_dates))
               if HISTORY_START <= r + dt.timedelta(days=1) <= HISTORY_STOP]
    if not cutoffs:
        return lifecycle_history(tx, HISTORY_STOP, HISTORY_START)
    if len(cutoffs) == 1 and not reuse:
        return lifecycle_snapshot(tx, cutoffs[0])
    shared_dir(spark)
    days = customer_days(tx, cutoffs[-1]).select("customer_id", "day", "earned").checkpoint()
    out = snapshot_from_days(days, cutoffs[0])
    for c in cutoffs[1:]:
        out = out.unionByName(snapshot_from_days(days, c))
    return out.checkpoint() if reuse else out


def spans_for(spark: SparkSession, data_dir: str, stop: dt.date = HISTORY_STOP) -> DataFrame:
    """State spans of the history from ``HISTORY_START`` up to cutoff ``stop``."""
    return state_spans(load(spark, data_dir, "point_txns"), HISTORY_START, min(stop, HISTORY_STOP))


def lifecycle_features_at(spark: SparkSession, data_dir: str, as_of: dt.date) -> DataFrame:
    """The lifecycle feature rows for ``as_of`` without building the dense history.

    The transactions are reduced once to customer-days (lineage cut with a
    reliable checkpoint in the shared folder); the current and lagged
    snapshots and the state spans for the shares all read that table.  The
    result equals reading those slices of the stored history.
    """
    shared_dir(spark)
    days = customer_days(load(spark, data_dir, "point_txns"), as_of).select(
        "customer_id", "day", "earned").checkpoint()
    today = snapshot_from_days(days, as_of)
    lagged = lf.lagged_state(snapshot_from_days(days, as_of - dt.timedelta(days=28)), as_of)
    shares = span_state_shares(spans_from_days(days, HISTORY_START, as_of), as_of)
    return lf.assemble_features(as_of, today, lagged, shares)
