"""Cutoffs, windows and elapsed time as column expressions.

Conventions used throughout the package:

* ``as_of`` (``D``) is an **exclusive** cutoff date: a result for ``D`` uses
  rows with ``created_at < D 00:00`` and is stamped ``ref_date = D - 1``.
* Window ``N`` is the ``N`` calendar days ``[D - N, D - 1]``; ``life`` is every
  day before ``D``.
* Timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time, so days and
  hours do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Look-back windows of the feature tables, in days; ``None`` is the lifetime.
WINDOWS: dict[str, int | None] = {"life": None, "d7": 7, "d14": 14, "d28": 28, "d56": 56}

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def midnight(day: dt.date | str) -> Column:
    """00:00 of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def before(ts: Column | str, as_of: dt.date | str) -> Column:
    """``ts < as_of 00:00``; on a raw column it reaches the Parquet scan."""
    return F.col(ts) < midnight(as_of) if isinstance(ts, str) else ts < midnight(as_of)


def window_start(as_of: dt.date | str, days: int) -> dt.date:
    """First day of the ``days``-day window that ends the day before ``as_of``."""
    return as_date(as_of) - dt.timedelta(days=days)


def in_window(day: Column | str, as_of: dt.date | str, days: int | None) -> Column:
    """Whether ``day`` (already ``< as_of``) lies in the window of ``days`` days."""
    day = F.col(day) if isinstance(day, str) else day
    if days is None:
        return F.lit(True)
    return day >= F.lit(window_start(as_of, days))


def elapsed_micros(end: Column | str, start: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``.

    Subtracting two ``TIMESTAMP_NTZ`` values gives an exact day-time interval,
    independent of the session time zone; it is turned into a number through a
    decimal of seconds.
    """
    end = F.col(end) if isinstance(end, str) else end
    start = F.col(start) if isinstance(start, str) else start
    return ((end - start).cast("decimal(20,6)") * F.lit(1_000_000)).cast("long")


def date_range(start: dt.date | str, stop: dt.date | str) -> list[dt.date]:
    """Every date from ``start`` to ``stop``, both included; empty if reversed."""
    start, stop = as_date(start), as_date(stop)
    return [start + dt.timedelta(days=i) for i in range((stop - start).days + 1)]


def month_starts(start: dt.date | str, stop: dt.date | str) -> list[dt.date]:
    """First day of every month from ``start``'s month up to ``stop``, inclusive."""
    start, stop = as_date(start), as_date(stop)
    day = start.replace(day=1)
    if day < start:
        day = (day + dt.timedelta(days=32)).replace(day=1)
    out = []
    while day <= stop:
        out.append(day)
        day = (day + dt.timedelta(days=32)).replace(day=1)
    return out


def date_spine(spark, start: dt.date | str, stop: dt.date | str):
    """``as_of, ref_date``: one row per cutoff from ``start`` to ``stop`` inclusive.

    ``ref_date`` is the day each cutoff describes (``as_of - 1``).  Empty when
    ``start`` is after ``stop``.
    """
    start, stop = as_date(start), as_date(stop)
    n = max(0, (stop - start).days + 1)
    return (spark.range(n)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("as_of"))
            .select("as_of", F.date_sub("as_of", 1).alias("ref_date")))
