"""Frequency/value segmentation: rules, scaling and k-means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.rules import SegmentThresholds, segment_expr
from pulsekit.functions.time import midnight, window_start
from pulsekit.operators.transactions import customer_days


def frequency_value(tx: DataFrame, as_of: dt.date | str, days: int = 28) -> DataFrame:
    """``customer_id, frequency, value`` over the ``days`` days before ``as_of``.

    ``frequency`` counts active days and ``value`` sums positive points.  A
    customer who only spent has value 0; one without window activity has no
    row.  The window bound reaches the scan, so only those days are read.
    """
    window_rows = tx.where(F.col("created_at") >= midnight(window_start(as_of, days)))
    return (customer_days(window_rows, as_of)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("frequency"), F.sum("earned").alias("value")))


def rule_segments(fv: DataFrame, thresholds: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """Adds ``segment``, the first rule of the frequency/value grid that holds."""
    return fv.withColumn("segment", segment_expr(F.col("frequency"), F.col("value"), thresholds))


def drop_outliers(fv: DataFrame, max_value: int = 4000) -> DataFrame:
    """Keeps rows with ``value < max_value``, strictly; used before clustering."""
    return fv.where(F.col("value") < max_value)


def minmax_scale(df: DataFrame, cols: tuple[str, ...] = ("frequency", "value")) -> DataFrame:
    """Adds ``{col}_scaled = (x - min) / (max - min)``; 0.0 when ``max = min``.

    Like any scaler, fitting needs the column extremes first: one global
    aggregate (partial per task, a handful of numbers to the driver), then a
    per-row expression that stays inside generated code.
    """
    stats = df.agg(*[F.min(c).alias(f"min_{c}") for c in cols],
                   *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    out = df
    for c in cols:
        lo, hi = stats[f"min_{c}"], stats[f"max_{c}"]
        if lo is None or hi == lo:
            scaled = F.lit(0.0)
        else:
            scaled = (F.col(c) - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
        out = out.withColumn(f"{c}_scaled", scaled.cast("double"))
    return out


def group_sizes(df: DataFrame, label: str, count_col: str = "customers",
                key: str = "customer_id") -> DataFrame:
    """``{label}, {count_col}``: non-null ``key`` values per label value."""
    return df.groupBy(label).agg(F.count(key).alias(count_col))


def cluster_sizes(df: DataFrame, label: str = "cluster_id") -> DataFrame:
    """``{label}, customers``: customers per fitted cluster (or any label column)."""
    return group_sizes(df, label)


def crosstab_counts(df: DataFrame, left: str, right: str,
                    count_col: str = "customers") -> DataFrame:
    """Rows per (left, right) pair that occurs; NULL forms its own group."""
    return df.groupBy(left, right).agg(F.count(F.lit(1)).alias(count_col))

