"""Shared fixtures: one local Spark session and builders for small input tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pulsekit.schemas import TABLES
from pulsekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def make_table(spark, name: str, rows: list[tuple]):
    """A DataFrame with the declared schema of input table ``name``."""
    return spark.createDataFrame(rows, TABLES[name])


def make_tx(spark, rows: list[tuple]):
    """Point transactions from ``(txn_id, customer_id, created_at, points)`` tuples.

    ``created_at`` is ISO text; the other columns get fixed values.
    """
    full = [(t, c, ts(a) if a else None, p, "store", ts(a) + dt.timedelta(hours=1) if a else ts("2026-01-01"))
            for t, c, a, p in rows]
    return make_table(spark, "point_txns", full)
