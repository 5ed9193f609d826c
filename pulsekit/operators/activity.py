"""Daily and rolling active users.

The rolling count avoids a range join.  For a customer, the active day ``d``
*covers* the dates ``[d, min(d + N - 1, next active day - 1)]``: exactly the
dates whose ``N``-day window has ``d`` as the customer's latest active day.
One customer's covers never overlap, so counting cover rows per date gives the
exact number of distinct customers, and the expansion is bounded by ``N`` rows
per customer-day.  Counting is partial-aggregated before the shuffle, which is
keyed by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators.transactions import active_days, usable

#: log2 of the number of HLL buckets: relative standard error about 0.8%.
HLL_LG_K = 14


def daily_active_users(tx: DataFrame) -> DataFrame:
    """``day, dau``: exact distinct customers per UTC day, in date order."""
    return (active_days(tx).groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
            .orderBy("day"))


def _covered_dates(days: DataFrame, key: str, window_days: int) -> DataFrame:
    """Expand each (key, day) into the dates it covers for that key, keeping ``day``."""
    nxt = F.lead("day").over(Window.partitionBy(key).orderBy("day"))
    last = F.least(F.date_add("day", window_days - 1), F.date_sub(nxt, 1))
    return (days.withColumn("cover_end", last)
            .select(key, "day", F.explode(F.sequence("day", "cover_end")).alias("ref_date")))


def _rolling(tx: DataFrame, window_days: int) -> DataFrame:
    """``ref_date, dau, mau, days_with_activity`` for every active date, from one scan.

    One aggregate over the cover rows gives, per date, ``mau`` (all cover
    rows) and ``dau`` (cover rows that start on that date).  The active dates
    in each window are then a range-window sum over that per-date table,
    whose size is bounded by the number of calendar days, not by the data.
    """
    per_date = (_covered_dates(active_days(tx), "customer_id", window_days)
                .groupBy("ref_date")
                .agg(F.count(F.lit(1)).alias("mau"),
                     F.count(F.when(F.col("ref_date") == F.col("day"), 1)).alias("dau")))
    day_no = F.datediff("ref_date", F.lit("1970-01-01").cast("date"))
    window = Window.orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    return (per_date.withColumn("days_with_activity",
                                F.sum(F.when(F.col("dau") > 0, 1).otherwise(0)).over(window).cast("long"))
            .where(F.col("dau") > 0)
            .select("ref_date", "dau", "mau", "days_with_activity"))


def rolling_active_users(tx: DataFrame, window_days: int = 28) -> DataFrame:
    """``ref_date, mau, days_with_activity`` for every date with activity.

    ``mau`` counts distinct customers active on ``[d - window_days + 1, d]``;
    ``days_with_activity`` counts the active dates in that range.
    """
    return _rolling(tx, window_days).select("ref_date", "mau", "days_with_activity").orderBy("ref_date")


def daily_stickiness(tx: DataFrame, window_days: int = 28) -> DataFrame:
    """``ref_date, dau, mau, stickiness = dau / mau`` for every date with activity."""
    return (_rolling(tx, window_days)
            .select("ref_date", "dau", "mau",
                    (F.col("dau") / F.col("mau")).cast("double").alias("stickiness"))
            .orderBy("ref_date"))


def daily_sketches(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``day, sketch``: a mergeable HLL sketch of the customers active each day.

    Sketches are built map-side, so only one small binary per day and task
    crosses the shuffle, however skewed the customers are.
    """
    return (usable(tx).groupBy(F.to_date("created_at").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch")))


def approx_daily_active_users(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``day, dau_approx``: estimated distinct customers per day, in date order."""
    return (daily_sketches(tx, lg_k)
            .select("day", F.hll_sketch_estimate("sketch").alias("dau_approx"))
            .orderBy("day"))


def approx_rolling_active_users(tx: DataFrame, window_days: int = 28,
                                lg_k: int = HLL_LG_K) -> DataFrame:
    """``ref_date, mau_approx, days_with_activity`` from merged daily sketches.

    Each day's sketch is sent to the ``window_days`` dates whose window holds
    it and merged there; the data moved is ``window_days`` sketches per day,
    independent of the number of customers.  A date keeps its row only if it
    had activity itself.
    """
    return (daily_sketches(tx, lg_k)
            .select(F.explode(F.sequence("day", F.date_add("day", window_days - 1))).alias("ref_date"),
                    "day", "sketch")
            .groupBy("ref_date")
            .agg(F.hll_union_agg("sketch", True).alias("sketch"),
                 F.count(F.lit(1)).alias("days_with_activity"),
                 F.max(F.col("ref_date") == F.col("day")).alias("_active"))
            .where("_active")
            .select("ref_date", F.hll_sketch_estimate("sketch").alias("mau_approx"), "days_with_activity")
            .orderBy("ref_date"))


def weekly_cohort_retention(tx: DataFrame) -> DataFrame:
    """``cohort_week, week_offset, cohort_size, active_customers, retention``.

    Customers are grouped by the (Monday-starting) week of their first valid
    transaction; for each later week the share of the cohort active in it.
    Work is on distinct (customer, week) pairs; the first week is a window per
    customer over at most one row per week, and cohort sizes come from the
    offset-0 counts through a window per cohort over its offsets, so no join
    is needed.
    """
    weeks = (active_days(tx).select("customer_id", F.date_trunc("week", "day").cast("date").alias("week"))
             .distinct())
    first = F.min("week").over(Window.partitionBy("customer_id"))
    offsets = (weeks.withColumn("cohort_week", first)
               .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
               .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_week"))
    return (offsets.withColumn("cohort_size", size)
            .select("cohort_week", "week_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention")))
