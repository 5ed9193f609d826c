"""Lifecycle: recency, state, daily snapshots and the snapshot history.

A snapshot for cutoff ``D`` holds one row per customer seen before ``D`` (the
churned never leave), stamped ``ref_date = D - 1``.  The history for a range
of cutoffs is computed in one job rather than one job per date:

1. What a snapshot says of a customer's activity changes only on an active
   day, which enters the 28-day window, and 28 days later, when it leaves.
   Running sums over these change points (at most two per customer and
   calendar day, however active a customer is) give spans of dates on which
   the latest active days, frequency and value are constant.
2. The spans are expanded to one row per date last, and recency, state and
   segment are column rules on those rows. For a table by date, spans are
   first moved to the task that writes their dates.

No window or shuffle sees the dense rows, and no other step shuffles by
anything but the customer, after the customer-day aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.rules import (
    STATE_SHARES, ZUMBI, LifecycleThresholds, SegmentThresholds, lifecycle_state_expr, segment_expr)
from pulsekit.functions.time import as_date, window_start
from pulsekit.operators.transactions import active_days, customer_days
from pulsekit.schemas import HISTORY

SNAPSHOT_COLUMNS = ["ref_date", "customer_id", "days_since_first", "days_since_last",
                    "days_since_previous", "state", "frequency", "value", "segment"]

#: History rows that one task writes, few enough to be sorted by date in memory.
ROWS_PER_TASK = 2_000_000


def _days_to(as_of: dt.date, day_col: str) -> F.Column:
    """Whole calendar days from ``day_col`` to the cutoff date."""
    return F.datediff(F.lit(as_of), F.col(day_col)).cast("int")


def customer_recency(tx: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``customer_id, days_since_first, days_since_last``: whole days to ``as_of``."""
    as_of = as_date(as_of)
    return (active_days(tx, as_of).groupBy("customer_id")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .select("customer_id",
                    _days_to(as_of, "first_day").alias("days_since_first"),
                    _days_to(as_of, "last_day").alias("days_since_last")))


def _with_previous_day(days: DataFrame) -> DataFrame:
    """Adds ``previous_day``: the customer's active day before ``day``."""
    w = Window.partitionBy("customer_id").orderBy("day")
    return days.withColumn("previous_day", F.lag("day").over(w))


def previous_activation(tx: DataFrame, as_of: dt.date | str) -> DataFrame:
    """``customer_id, days_since_previous`` from the second-latest active day.

    Customers with a single active day have no row.
    """
    as_of = as_date(as_of)
    latest = (_with_previous_day(active_days(tx, as_of)).groupBy("customer_id")
              .agg(F.max_by("previous_day", "day").alias("previous_day")))
    return (latest.where(F.col("previous_day").isNotNull())
            .select("customer_id", _days_to(as_of, "previous_day").alias("days_since_previous")))


def _recency_frame(days: DataFrame, as_of: dt.date, window_days: int) -> DataFrame:
    """Per customer: first, last and previous active day plus window sums.

    ``days`` has one row per customer-day with an ``earned`` column.
    """
    start = F.lit(window_start(as_of, window_days))
    in_win = F.col("day") >= start
    return (_with_previous_day(days).groupBy("customer_id")
            .agg(F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"),
                 F.max_by("previous_day", "day").alias("previous_day"),
                 F.count(F.when(in_win, 1)).alias("_frequency"),
                 F.sum(F.when(in_win, F.col("earned"))).alias("_value")))


def _classify(df: DataFrame, thresholds: LifecycleThresholds) -> DataFrame:
    return df.withColumn("state", lifecycle_state_expr(
        F.col("days_since_first"), F.col("days_since_last"), F.col("days_since_previous"),
        thresholds))


def lifecycle_state(tx: DataFrame, as_of: dt.date | str,
                    thresholds: LifecycleThresholds = LifecycleThresholds()) -> DataFrame:
    """``customer_id, days_since_first, days_since_last, days_since_previous, state``."""
    as_of = as_date(as_of)
    days = active_days(tx, as_of).withColumn("earned", F.lit(0))
    frame = _recency_frame(days, as_of, 28).select(
        "customer_id",
        _days_to(as_of, "first_day").alias("days_since_first"),
        _days_to(as_of, "last_day").alias("days_since_last"),
        _days_to(as_of, "previous_day").alias("days_since_previous"))
    return _classify(frame, thresholds)


def lifecycle_snapshot(tx: DataFrame, as_of: dt.date | str, window_days: int = 28,
                       lifecycle: LifecycleThresholds = LifecycleThresholds(),
                       segments: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """The snapshot for one cutoff: a row for every customer seen before ``as_of``.

    ``frequency``, ``value`` and ``segment`` come from the ``window_days``-day
    window and are NULL exactly for customers without window activity.
    """
    as_of = as_date(as_of)
    days = customer_days(tx, as_of).select("customer_id", "day", "earned")
    return snapshot_from_days(days, as_of, window_days, lifecycle, segments)


def snapshot_from_days(days: DataFrame, as_of, window_days: int = 28,
                       lifecycle: LifecycleThresholds = LifecycleThresholds(),
                       segments: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """:func:`lifecycle_snapshot` from customer-day rows (``customer_id, day, earned``).

    Days on or after ``as_of`` are ignored, so one customer-day table built
    up to the latest cutoff serves every earlier one.
    """
    as_of = as_date(as_of)
    days = days.where(F.col("day") < F.lit(as_of)).select("customer_id", "day", "earned")
    f = _recency_frame(days, as_of, window_days)
    active = F.col("_frequency") > 0
    frame = f.select(
        F.lit(as_of - dt.timedelta(days=1)).alias("ref_date"),
        "customer_id",
        _days_to(as_of, "first_day").alias("days_since_first"),
        _days_to(as_of, "last_day").alias("days_since_last"),
        _days_to(as_of, "previous_day").alias("days_since_previous"),
        F.when(active, F.col("_frequency")).alias("frequency"),
        F.when(active, F.col("_value")).alias("value"))
    frame = _classify(frame, lifecycle)
    frame = frame.withColumn("segment", segment_expr(F.col("frequency"), F.col("value"), segments))
    return frame.select(*SNAPSHOT_COLUMNS)


def lifecycle_history(tx: DataFrame, start: dt.date | str, stop: dt.date | str,
                      window_days: int = 28,
                      lifecycle: LifecycleThresholds = LifecycleThresholds(),
                      segments: SegmentThresholds = SegmentThresholds(), customers: int | None = None,
                      count_once: bool = True) -> DataFrame:
    """Snapshots for every cutoff ``D`` in ``[start, stop]``, in one job.

    Equal to the union of :func:`lifecycle_snapshot` over those cutoffs. With ``customers``, their
    approximate number, the rows are laid out for a table by date, see :func:`spans_by_date`.
    ``count_once`` may be off if no ``txn_id`` repeats, which saves a shuffle of all transactions.
    """
    start, stop = as_date(start), as_date(stop)
    if stop < start:
        return tx.sparkSession.createDataFrame([], HISTORY)
    days = customer_days(tx, stop, count_once=count_once).select("customer_id", "day", "earned")
    spans = activity_spans(days, start, stop, window_days)
    if customers is not None:
        spans = spans_by_date(spans, start - dt.timedelta(days=1), stop - dt.timedelta(days=1), customers)
    dense = spans.withColumn("segment", segment_expr(F.col("frequency"), F.col("value"), segments)).select(
        "*", F.explode(F.sequence("span_start", "span_end")).alias("ref_date"))

    def since(c: str) -> F.Column:
        return (F.datediff("ref_date", c) + 1).cast("int")

    frame = dense.select("ref_date", "customer_id", since("first_day").alias("days_since_first"),
                         since("last_day").alias("days_since_last"), since("previous_day").alias("days_since_previous"),
                         "frequency", "value", "segment")
    return _classify(frame, lifecycle).select(*SNAPSHOT_COLUMNS)


def activity_spans(days: DataFrame, start, stop, window_days: int = 28) -> DataFrame:
    """Spans of ref dates on which a customer's recent activity stays the same.

    ``days`` has one row per ``customer_id`` and ``day`` with ``earned``; days from ``stop`` on are ignored.
    Columns: ``customer_id, first_day, last_day, previous_day``, the ``frequency`` and ``value`` of the
    window (NULL when it is empty), ``span_start`` and ``span_end``. The spans of a customer
    cover the ref dates of the cutoffs ``start..stop`` from its first active day on, without gaps.
    """
    start, stop = as_date(start), as_date(stop)
    lo, hi = start - dt.timedelta(days=1), stop - dt.timedelta(days=1)
    seen = _with_previous_day(days.where(F.col("day") < F.lit(stop)))
    enters = F.struct(F.col("day").alias("at"), "day", "previous_day", F.lit(1).alias("n"), "earned")
    leaves = F.struct(F.date_add("day", window_days).alias("at"), F.lit(None).cast("date").alias("day"),
                      F.lit(None).cast("date").alias("previous_day"), F.lit(-1).alias("n"), (-F.col("earned")).alias("earned"))
    changes = (seen.select("customer_id", F.explode(F.array(enters, leaves)).alias("x")).select("customer_id", "x.*")
               .groupBy("customer_id", "at").agg(F.max("day").alias("day"), F.max("previous_day").alias("previous_day"),
                                                 F.sum("n").alias("n"), F.sum("earned").alias("earned")))
    ordered = Window.partitionBy("customer_id").orderBy("at")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    active = F.sum("n").over(upto) > 0
    levels = changes.select(
        "customer_id", F.min("day").over(upto).alias("first_day"), F.max("day").over(upto).alias("last_day"),
        F.max("previous_day").over(upto).alias("previous_day"),
        F.when(active, F.sum("n").over(upto)).alias("frequency"), F.when(active, F.sum("earned").over(upto)).alias("value"),
        F.greatest("at", F.lit(lo)).alias("span_start"),
        F.least(F.date_sub(F.lead("at").over(ordered), 1), F.lit(hi)).alias("span_end"))
    return levels.where("span_start <= span_end")


def spans_by_date(spans: DataFrame, first: dt.date, last: dt.date, customers: int) -> DataFrame:
    """The spans cut and moved so that a task holds a few consecutive dates of ``first..last``, for all or part of the customers.

    Expanded to one row per date, a task has about :data:`ROWS_PER_TASK` rows. Writing them by date gives few
    files per date, and only spans are shuffled, not the many more rows they stand for.
    """
    dates = min(64, max(8, ROWS_PER_TASK // max(customers, 1)))
    parts = -(-customers * dates // ROWS_PER_TASK) or 1
    blocks = (last - first).days // dates + 1

    def block(day: str) -> F.Column:
        return F.floor(F.datediff(day, F.lit(first)) / dates).cast("int")

    begin = F.date_add(F.lit(first), F.col("_block") * dates)
    task = F.col("_block") * parts + F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")
    return (spans.withColumn("_block", F.explode(F.sequence(block("span_start"), block("span_end"))))
            .withColumns({"span_start": F.greatest("span_start", begin), "span_end": F.least("span_end", F.date_add(begin, dates - 1))})
            .repartitionById(blocks * parts, task).drop("_block"))


def state_spans(tx: DataFrame, start, stop,
                lifecycle: LifecycleThresholds = LifecycleThresholds()) -> DataFrame:
    """``customer_id, state, span_start, span_end``: runs of one state in the history.

    Covers the ref dates of cutoffs ``start..stop`` like
    :func:`lifecycle_history`, without one row per customer and date.  Within
    the dates an active day owns (up to the next active day), the gap to the
    previous active day is fixed and days-since-last grows by one per day, so
    the state can change only where days-since-last passes a recency bound or
    days-since-first passes the new-customer bound.  Cutting each owned
    interval at those points gives at most five spans per customer-day, and
    the state of a span is the rule applied at its first date.
    """
    return spans_from_days(active_days(tx, stop), start, stop, lifecycle)


def spans_from_days(days: DataFrame, start, stop,
                    lifecycle: LifecycleThresholds = LifecycleThresholds()) -> DataFrame:
    """:func:`state_spans` from customer-day rows (``customer_id, day``); later days are ignored."""
    start, stop = as_date(start), as_date(stop)
    lo, hi = start - dt.timedelta(days=1), stop - dt.timedelta(days=1)
    ordered = Window.partitionBy("customer_id").orderBy("day")
    days = (days.where(F.col("day") < F.lit(stop)).select(
        "customer_id", "day",
        F.first("day").over(ordered).alias("first_day"),
        F.lag("day").over(ordered).alias("previous_day"),
        F.lead("day").over(ordered).alias("next_day")))
    own_from = F.greatest(F.col("day"), F.lit(lo))
    own_to = F.least(F.date_sub("next_day", 1), F.lit(hi))
    t = lifecycle
    cuts = F.array(F.date_add("day", t.active_max_days), F.date_add("day", t.drifting_max_days),
                   F.date_add("day", t.at_risk_max_days), F.date_add("first_day", t.new_max_days))
    starts = F.array_sort(F.array_union(
        F.array(own_from), F.filter(cuts, lambda c: (c > own_from) & (c <= own_to))))
    spans = (days.where(own_from <= own_to)
             .select("customer_id", "day", "first_day", "previous_day", own_to.alias("own_to"),
                     F.posexplode(starts).alias("i", "span_start"), starts.alias("_starts"))
             .withColumn("span_end", F.coalesce(
                 F.date_sub(F.try_element_at("_starts", F.col("i") + 2), 1), F.col("own_to"))))

    def since(c: str) -> F.Column:
        return (F.datediff("span_start", c) + 1).cast("int")

    state = lifecycle_state_expr(since("first_day"), since("day"), since("previous_day"), lifecycle)
    return spans.select("customer_id", state.alias("state"), "span_start", "span_end")


def overlay(**tables: DataFrame) -> DataFrame:
    """Spans on which every one of the given span tables stays the same, with the row of each as a struct.

    The spans of a customer must follow each other without gaps in every table. The result starts where all
    tables have begun and ends where the first one ends; a struct has the name its table was given.
    """
    marks = None
    for name, spans in tables.items():
        row = F.struct(*[c for c in spans.columns if c not in ("customer_id", "span_start")])
        own = spans.select("customer_id", F.col("span_start").alias("at"), row.alias(name))
        marks = own if marks is None else marks.unionByName(own, allowMissingColumns=True)
    marks = marks.groupBy("customer_id", "at").agg(*[F.first(name, ignorenulls=True).alias(name) for name in tables])
    ordered = Window.partitionBy("customer_id").orderBy("at")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return (marks.select("customer_id", F.col("at").alias("span_start"), F.lead("at").over(ordered).alias("next_at"),
                         *[F.last(name, ignorenulls=True).over(upto).alias(name) for name in tables])
            .withColumn("span_end", F.least(F.date_sub("next_at", 1), *[F.col(name).span_end for name in tables]))
            .where(" and ".join(f"{name} is not null" for name in tables) + " and span_start <= span_end").drop("next_at"))


def state_runs(spans: DataFrame) -> DataFrame:
    """``customer_id, state, run_start, run_end, days``: maximal runs of one state.

    Adjacent spans with the same state (NULL included) are merged: a new run
    starts at a customer's first span and wherever the state differs from the
    span before.  The window per customer sees at most a few spans per active
    day.
    """
    w = Window.partitionBy("customer_id").orderBy("span_start")
    previous = F.lag("state").over(w)
    first = F.row_number().over(w) == 1
    starts = spans.withColumn("_new", (first | ~F.col("state").eqNullSafe(previous)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # The state is constant within a run, so it joins the grouping key.
    return (runs.groupBy("customer_id", "_run", "state")
            .agg(F.min("span_start").alias("run_start"), F.max("span_end").alias("run_end"))
            .select("customer_id", "state", "run_start", "run_end",
                    (F.datediff("run_end", "run_start") + 1).cast("long").alias("days")))


def segment_spans(tx: DataFrame, start, stop, window_days: int = 28,
                  segments: SegmentThresholds = SegmentThresholds()) -> DataFrame:
    """``customer_id, segment, span_start, span_end``: runs of one segment in the history.

    The segment is that of each span of :func:`activity_spans` (NULL when the
    window is empty): at most two spans per customer-day, instead of one row
    per customer and date.
    """
    days = customer_days(tx, stop).select("customer_id", "day", "earned")
    return activity_spans(days, start, stop, window_days).select(
        "customer_id", segment_expr(F.col("frequency"), F.col("value"), segments).alias("segment"), "span_start", "span_end")


def segment_transitions(spans: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``ref_date, previous_segment, segment, customers`` between consecutive ``dates``.

    For each listed date after the first, the customers present on it with
    their segment there and on the previous listed date (NULL when they were
    not yet seen).  Spans are expanded only at the listed dates, and the
    previous value is a lag over a customer's listed dates.
    """
    dates = sorted(set(dates))
    listed = F.array(*[F.lit(d) for d in dates])
    points = (spans.select("customer_id", "segment", F.explode(F.filter(
                  listed, lambda d: (d >= F.col("span_start")) & (d <= F.col("span_end")))).alias("ref_date")))
    # A customer has a span on every date from its first active day on, so the
    # previous listed row, when there is one, is the previous listed date.
    w = Window.partitionBy("customer_id").orderBy("ref_date")
    moved = points.select("ref_date", "segment", F.lag("segment").over(w).alias("previous_segment"))
    return (moved.where(F.col("ref_date") > F.lit(dates[0]))
            .groupBy("ref_date", "previous_segment", "segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def span_counts(spans: DataFrame, label: str = "state") -> DataFrame:
    """``ref_date, {label}, customers`` from spans, for every date with rows.

    Each span adds one at its start and removes one after its end; a running
    sum per label over the change dates gives the count, which holds until the
    next change.  Work is proportional to spans plus the output, and the
    window per label sees one row per change date.
    """
    deltas = (spans.select(label, F.explode(F.array(
                  F.struct(F.col("span_start").alias("at"), F.lit(1).alias("d")),
                  F.struct(F.date_add("span_end", 1).alias("at"), F.lit(-1).alias("d")))).alias("x"))
              .groupBy(label, F.col("x.at").alias("at")).agg(F.sum("x.d").alias("d")))
    by_label = Window.partitionBy(label).orderBy("at")
    levels = deltas.select(
        label, "at",
        F.sum("d").over(by_label.rowsBetween(Window.unboundedPreceding, 0)).alias("customers"),
        F.lead("at").over(by_label).alias("next_at"))
    return (levels.where(F.col("customers") > 0)
            .select(F.explode(F.sequence("at", F.date_sub("next_at", 1))).alias("ref_date"),
                    label, F.col("customers").cast("long").alias("customers")))


def span_state_counts(spans: DataFrame) -> DataFrame:
    """``ref_date, state, customers`` from :func:`state_spans`."""
    return span_counts(spans, "state")


def span_state_shares(spans: DataFrame, as_of, by: str | None = "customer_id") -> DataFrame:
    """Share of history rows before ``as_of`` in each state, from spans.

    A span contributes its number of dates before ``as_of``; NULL states count
    in the denominator only.
    """
    end = F.least(F.col("span_end"), F.lit(as_date(as_of) - dt.timedelta(days=1)))
    length = F.greatest(F.datediff(end, "span_start") + 1, F.lit(0))
    sized = spans.select("customer_id", "state", length.alias("n")).where("n > 0")
    aggs = [(F.sum(F.when(F.col("state") == F.lit(label), F.col("n")).otherwise(0)) / F.sum("n"))
            .cast("double").alias(f"share_{name}") for name, label in STATE_SHARES]
    return sized.agg(*aggs) if by is None else sized.groupBy(by).agg(*aggs)


def state_report(history: DataFrame, exclude: tuple[str, ...] = (ZUMBI,), latest: dt.date | None = None) -> DataFrame:
    """``ref_date, state, customers`` on the latest stored date, or on ``latest`` if the caller knows it.

    The latest date is taken before any filter (one global aggregate, a
    single value); churned and NULL states are then left out.  Filtering on
    that date as a literal lets a stored history prune to one partition.
    Ordered by date and state.
    """
    latest = latest or history.agg(F.max("ref_date").alias("d")).first()["d"]
    if latest is None:
        return history.where(F.lit(False)).groupBy("ref_date", "state").agg(
            F.count(F.lit(1)).alias("customers"))
    rows = history.where(F.col("ref_date") == F.lit(latest))
    return (rows.where(F.col("state").isNotNull() & ~F.col("state").isin(*exclude))
            .groupBy("ref_date", "state").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("ref_date", "state"))


def daily_counts(history: DataFrame, label: str) -> DataFrame:
    """``ref_date, {label}, customers``: history rows per date and label value."""
    return history.groupBy("ref_date", label).agg(F.count(F.lit(1)).alias("customers"))


def state_transitions(history: DataFrame, as_of: dt.date | str, days: int = 28) -> DataFrame:
    """``state_d28, state, customers``: moves from ``days`` days earlier to now.

    Customers of the snapshot dated ``as_of - 1``, with their state on
    ``as_of - 1 - days`` (NULL if they had no row then).
    """
    as_of = as_date(as_of)
    now = history.where(F.col("ref_date") == F.lit(as_of - dt.timedelta(days=1)))
    then = history.where(F.col("ref_date") == F.lit(as_of - dt.timedelta(days=days + 1)))
    joined = (now.select("customer_id", "state")
              .join(then.select("customer_id", F.col("state").alias("state_d28")),
                    "customer_id", "left"))
    return joined.groupBy("state_d28", "state").agg(F.count(F.lit(1)).alias("customers"))
