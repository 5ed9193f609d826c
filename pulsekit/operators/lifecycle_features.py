"""Lifecycle features read from the stored snapshot history.

All inputs are exact-date lookups or aggregates over the history table, which
is partitioned by ``ref_date`` so that date filters prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.rules import STATE_SHARES
from pulsekit.functions.time import as_date


def _on(history: DataFrame, day: dt.date) -> DataFrame:
    return history.where(F.col("ref_date") == F.lit(day))


def current_state(history: DataFrame, as_of) -> DataFrame:
    """``customer_id, frequency, state`` dated exactly ``as_of - 1``; empty if absent."""
    return _on(history, as_date(as_of) - dt.timedelta(days=1)).select("customer_id", "frequency", "state")


def lagged_state(history: DataFrame, as_of, days: int = 28) -> DataFrame:
    """``customer_id, state_d28``: the state dated exactly ``as_of - 1 - days``."""
    day = as_date(as_of) - dt.timedelta(days=days + 1)
    return _on(history, day).select("customer_id", F.col("state").alias("state_d28"))


def _share_aggs() -> list[F.Column]:
    # A NULL state counts in the denominator only.
    return [F.avg(F.when(F.col("state") == F.lit(label), 1.0).otherwise(0.0)).alias(f"share_{name}")
            for name, label in STATE_SHARES]


def state_shares(history: DataFrame, as_of, by: str | None = "customer_id") -> DataFrame:
    """Share of snapshot rows before ``as_of`` in each state, per ``by`` or overall."""
    past = history.where(F.col("ref_date") < F.lit(as_date(as_of)))
    if by is None:
        return past.agg(*_share_aggs())
    return past.groupBy(by).agg(*_share_aggs())


def peer_frequency(history: DataFrame, as_of) -> DataFrame:
    """``state, peer_frequency``: mean non-null frequency per current state."""
    return (current_state(history, as_of).groupBy("state")
            .agg(F.avg("frequency").alias("peer_frequency")))


def peer_frequency_ratio(history: DataFrame, as_of) -> DataFrame:
    """``customer_id, peer_frequency, peer_ratio``: own frequency over the state mean.

    A NULL state joins no peer group (equi-join), so it gets NULLs.  The peer
    table has one row per state label, a handful of rows, and is broadcast.
    """
    now = current_state(history, as_of)
    # One row per state label (a handful), so the broadcast is bounded.
    peers = peer_frequency(history, as_of).where(F.col("state").isNotNull())
    joined = now.join(F.broadcast(peers), "state", "left")
    return joined.select(
        "customer_id", "peer_frequency",
        F.try_divide(F.col("frequency").cast("double"), F.col("peer_frequency")).alias("peer_ratio"))


def assemble_features(as_of, today: DataFrame, lagged: DataFrame, shares: DataFrame) -> DataFrame:
    """The 14 lifecycle feature columns for the customers of ``today``.

    ``today`` holds the snapshot rows dated ``as_of - 1``, ``lagged`` the
    columns of :func:`lagged_state` and ``shares`` those of
    :func:`state_shares`.  Each input may come from the stored history or be
    computed directly; all are keyed by ``customer_id``.
    """
    as_of = as_date(as_of)
    now = today.select("customer_id", "frequency", "state")
    # One row per state label (a handful), so the broadcast is bounded.
    peers = peer_frequency(today, as_of).where(F.col("state").isNotNull())
    return (now.join(lagged, "customer_id", "left")
            .join(shares, "customer_id", "left")
            .join(F.broadcast(peers), "state", "left")
            .select(F.lit(as_of - dt.timedelta(days=1)).alias("ref_date"),
                    "customer_id", "frequency", "state", "state_d28",
                    *[f"share_{name}" for name, _ in STATE_SHARES],
                    "peer_frequency",
                    F.try_divide(F.col("frequency").cast("double"), F.col("peer_frequency")).alias("peer_ratio")))


def lifecycle_features(history: DataFrame, as_of) -> DataFrame:
    """One row per customer in the snapshot dated ``as_of - 1``: 14 columns.

    Reads three slices of the history: the current date, the date 28 days
    earlier (both one partition of a stored history) and all dates before
    ``as_of`` for the shares.
    """
    as_of = as_date(as_of)
    today = history.where(F.col("ref_date") == F.lit(as_of - dt.timedelta(days=1)))
    return assemble_features(as_of, today, lagged_state(history, as_of), state_shares(history, as_of))
