"""Point-in-time transaction features per customer.

Every windowed count and sum is a conditional aggregate over the customer-day
rows, so the whole feature row comes from one ``groupBy('customer_id')`` with
partial aggregation and no ``Expand``.  Mean gaps between active days need no
window function either: consecutive gaps telescope, so their sum is the
distance between the first and last day involved.

Product shares are a separate branch because the join to product lines
multiplies rows; it joins on ``txn_id`` right after the de-duplication, which
is already partitioned on ``txn_id``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, WINDOWS, as_date, before, elapsed_micros, in_window)
from pulsekit.operators.transactions import (
    UTC_OFFSET, active_days, customer_days, repeated_transactions, summarise_days, valid_transactions)


@dataclass(frozen=True)
class ProductRule:
    """A product share column: rows whose ``field`` equals ``value`` exactly."""

    name: str
    field: str  # "name" or "category"
    value: str


# Product rules of the transaction feature table: column suffix, catalogue
# field and the exact value it must equal (case and spaces matter).
DEFAULT_RULES: tuple[ProductRule, ...] = (
    ProductRule("chat_ping", "name", "Chat Ping"),
    ProductRule("roll_call", "name", "Roll Call"),
    ProductRule("roll_call_streak", "name", "Roll Call Streak"),
    ProductRule("dice_roll", "name", "Dice Roll"),
    ProductRule("loot_crate", "name", "Loot Crate"),
    ProductRule("fan_badge_spark", "name", "Fan Badge: Spark"),
    ProductRule("points_swap", "name", "Points Swap"),
    ProductRule("refund_points_swap", "name", "Refund: Points Swap"),
    ProductRule("cat_game", "category", "game"),
    ProductRule("cat_churn_poll", "category", "churn_poll"),
)

DAYPARTS = ("morning", "afternoon", "night")


def _sum0(cond: F.Column, value: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def _cutoff(as_of) -> F.Column:
    """The cutoff as a date column: a literal, or a column of cutoffs."""
    return as_of if isinstance(as_of, F.Column) else F.lit(as_date(as_of))


def _since(as_of, days: int | None) -> F.Column:
    """Whether ``day`` lies in the ``days``-day window before the cutoff."""
    if days is None:
        return F.lit(True)
    if isinstance(as_of, F.Column):
        return F.col("day") >= F.date_sub(as_of, days)
    return in_window("day", as_of, days)


def feature_aggregates(as_of, windows: dict[str, int | None] = WINDOWS) -> list[F.Column]:
    """The aggregate expressions over customer-day rows, one per feature input.

    ``as_of`` is a cutoff date or a column holding each row's cutoff.
    """
    win = {w: _since(as_of, n) for w, n in windows.items()}
    in_d28 = _since(as_of, 28)
    aggs = [F.min("first_at").alias("_first_at"),
            F.min("day").alias("_first_day"),
            F.max("day").alias("_last_day")]
    for w, cond in win.items():
        aggs += [
            F.count(F.when(cond, 1)).alias(f"active_days_{w}"),
            _sum0(cond, F.col("txns")).alias(f"txns_{w}"),
            _sum0(cond, F.col("net_points")).alias(f"balance_{w}"),
            _sum0(cond, F.col("earned")).alias(f"earned_{w}"),
            _sum0(cond, F.col("spent")).alias(f"spent_{w}"),
            _sum0(cond, F.col("span_micros")).alias(f"_span_{w}"),
        ]
    aggs += [F.sum(f"txns_{p}").alias(f"txns_{p}") for p in DAYPARTS]
    aggs += [
        F.max(F.when(~in_d28, F.col("day"))).alias("_before_d28"),
        F.min(F.when(in_d28, F.col("day"))).alias("_first_d28"),
        F.max(F.when(in_d28, F.col("day"))).alias("_last_d28"),
    ]
    return aggs


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def feature_columns(as_of, windows: dict[str, int | None] = WINDOWS) -> list[F.Column]:
    """Final feature columns computed from :func:`feature_aggregates`."""
    anchor = F.date_sub(_cutoff(as_of), 1).cast("timestamp_ntz")
    cols = [(elapsed_micros(anchor, F.col("_first_at")) / F.lit(float(MICROS_PER_DAY))).alias("age_days")]
    for kind in ("active_days", "txns", "balance", "earned", "spent"):
        cols += [F.col(f"{kind}_{w}") for w in windows]
    cols += [F.col(f"txns_{p}") for p in DAYPARTS]
    cols += [_ratio(F.col(f"txns_{p}"), F.col("txns_life")).alias(f"share_{p}") for p in DAYPARTS]
    cols += [F.coalesce(_ratio(F.col(f"txns_{w}"), F.col(f"active_days_{w}")), F.lit(0.0))
             .alias(f"txns_per_day_{w}") for w in windows]
    cols.append((F.col("txns_d28").cast("double") / F.lit(28.0)).alias("activation_ratio"))
    cols += [(F.col(f"_span_{w}").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias(f"hours_{w}")
             for w in windows]
    # Gaps telescope: the gaps of days d1 < ... < dn sum to dn - d1.
    cols.append(_ratio(F.datediff("_last_day", "_first_day"), F.col("active_days_life") - 1)
                .alias("mean_gap_life"))
    has_before = F.col("_before_d28").isNotNull()
    span_d28 = F.datediff("_last_d28", F.coalesce(F.col("_before_d28"), F.col("_first_d28")))
    gaps_d28 = F.col("active_days_d28") - F.when(has_before, 0).otherwise(1)
    cols.append(_ratio(span_d28, gaps_d28).alias("mean_gap_d28"))
    return cols


#: Features that read only active days and first and last times, which repeated rows cannot change.
TIME_FEATURES = ("age_days", "active_days_", "hours_", "mean_gap_")


def _features_frame(tx: DataFrame, as_of: dt.date | str, count_once: bool = True,
                    windows: dict[str, int | None] = WINDOWS, utc_offset: int = UTC_OFFSET) -> DataFrame:
    return (customer_days(tx, as_of, utc_offset, count_once).groupBy("customer_id")
            .agg(*feature_aggregates(as_of, windows))
            .select("customer_id", *feature_columns(as_of, windows)))


def _pick(tx: DataFrame, as_of, names: list[str], windows: dict[str, int | None] | None = None,
          utc_offset: int = UTC_OFFSET) -> DataFrame:
    """The named features; columns that none of them needs are pruned from the plan."""
    changed = {w for w, n in (windows or {}).items() if WINDOWS.get(w, n) != n}
    if changed:
        raise ValueError(f"windows {sorted(changed)} have a standard name but another length")
    count_once = not all(name.startswith(TIME_FEATURES) for name in names)
    return _features_frame(tx, as_of, count_once, WINDOWS | (windows or {}), utc_offset).select("customer_id", *names)


def customer_age(tx: DataFrame, as_of) -> DataFrame:
    """``customer_id, age_days``: fractional days from the first transaction to 00:00 of ``as_of - 1``."""
    return _pick(tx, as_of, ["age_days"])


def _windowed(kind: str, doc: str):
    def op(tx: DataFrame, as_of, windows: dict[str, int | None] = WINDOWS) -> DataFrame:
        return _pick(tx, as_of, [f"{kind}_{w}" for w in windows], windows)
    op.__doc__ = f"""{doc}

    ``windows`` maps a column suffix to a number of days before the cutoff, or to None for the lifetime.
    """
    return op


active_day_counts = _windowed("active_days", "Distinct active days per customer in every window; 0 if none.")
transaction_counts = _windowed("txns", "Distinct transactions per customer in every window; 0 if none.")
points_balance = _windowed("balance", "Net points per customer in every window; 0 if none.")
points_earned = _windowed("earned", "Positive points per customer in every window; 0 if none.")
points_spent = _windowed("spent", "Negative points per customer in every window, kept negative; 0 if none.")
transactions_per_day = _windowed("txns_per_day", "Transactions per active day in every window; 0.0 for an empty window.")
engaged_hours = _windowed("hours", "Sum of daily first-to-last spans in hours in every window; 0.0 if none.")


def daypart_counts(tx: DataFrame, as_of, utc_offset: int = UTC_OFFSET) -> DataFrame:
    """Lifetime transactions in morning, afternoon and night on a clock ``utc_offset`` hours from UTC."""
    return _pick(tx, as_of, [f"txns_{p}" for p in DAYPARTS], utc_offset=utc_offset)


def daypart_shares(tx: DataFrame, as_of, utc_offset: int = UTC_OFFSET) -> DataFrame:
    """Share of lifetime transactions in each day part; the three sum to 1."""
    return _pick(tx, as_of, [f"share_{p}" for p in DAYPARTS], utc_offset=utc_offset)


def activation_ratio(tx: DataFrame, as_of, basis: str = "transactions") -> DataFrame:
    """``txns_d28 / 28``: counts transactions, not days, so it may exceed 1.

    With ``basis="active_days"`` it is the share of the 28 days with activity.
    """
    if basis == "transactions":
        return _pick(tx, as_of, ["activation_ratio"])
    if basis == "active_days":
        return _pick(tx, as_of, ["active_days_d28"]).select(
            "customer_id", (F.col("active_days_d28") / F.lit(28.0)).alias("activation_ratio"))
    raise ValueError(f"unknown basis {basis!r}")


def mean_activation_gap(tx: DataFrame, as_of) -> DataFrame:
    """Mean whole-day gap between consecutive active days, lifetime and ending in window 28."""
    return _pick(tx, as_of, ["mean_gap_life", "mean_gap_d28"])


def daily_span(tx: DataFrame, as_of) -> DataFrame:
    """``customer_id, day, hours``: first to last transaction of each customer-day."""
    return customer_days(tx, as_of, count_once=False).select(
        "customer_id", "day",
        (F.col("span_micros").cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("hours"))


def activation_gaps(tx: DataFrame, as_of) -> DataFrame:
    """``customer_id, day, previous_day, gap_days`` for every active day."""
    w = Window.partitionBy("customer_id").orderBy("day")
    return (active_days(tx, as_of)
            .withColumn("previous_day", F.lag("day").over(w))
            .withColumn("gap_days", F.datediff("day", "previous_day").cast("int")))


def product_shares(tx: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                   rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> DataFrame:
    """``customer_id, share_<rule>...``: lifetime share of joined product rows per rule.

    A transaction without lines counts as one joined row without a product, an
    unknown product as a row without name or category, and quantity is
    ignored.
    """
    txns = valid_transactions(tx, as_of)
    catalogue = products.select("product_id", "name", "category")
    joined = (txns.join(lines.select("txn_id", "product_id"), "txn_id", "left")
              .join(catalogue, "product_id", "left"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col(r.field) == F.lit(r.value), 1)).alias(f"_n_{r.name}") for r in rules]
    return (joined.groupBy("customer_id").agg(*aggs)
            .select("customer_id", *[_ratio(F.col(f"_n_{r.name}"), F.col("_rows")).alias(f"share_{r.name}")
                                     for r in rules]))


def transaction_features(tx: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                         rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> DataFrame:
    """The wide feature row per customer seen before ``as_of``, stamped ``ref_date``."""
    as_of = as_date(as_of)
    base = _features_frame(tx, as_of)
    shares = product_shares(tx, lines, products, as_of, rules)
    return (base.join(shares, "customer_id", "left")
            .select(F.lit(as_of - dt.timedelta(days=1)).alias("ref_date"), "*"))


def _products_by_transaction(lines: DataFrame, products: DataFrame, rules: tuple[ProductRule, ...]) -> DataFrame:
    """Joined product rows and rule matches per ``txn_id`` with lines."""
    catalogue = products.select("product_id", "name", "category")
    joined = lines.select("txn_id", "product_id").repartition("txn_id").join(catalogue, "product_id", "left")
    return joined.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(r.field) == F.lit(r.value), 1)).alias(f"_n_{r.name}") for r in rules])


_WINDOWED = [w for w, n in WINDOWS.items() if n is not None]
_SUMS = {"txns": "txns", "balance": "net_points", "earned": "earned", "spent": "spent",
         "_span": "span_micros"}


def transaction_features_series(tx: DataFrame, lines: DataFrame, products: DataFrame,
                                cutoffs: list, rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> DataFrame:
    """:func:`transaction_features` for many cutoffs in one job.

    The input is scanned and de-duplicated once, up to the last cutoff, and
    reduced to customer-days with their product matches, partitioned by
    customer.  Each customer-day is then sent to a few cutoffs only: its
    *bucket* (the first cutoff after it), the cutoffs less than the longest
    window after it, and, for the customer's first day, every later cutoff so
    that each customer has one row per cutoff.  One aggregate per (customer,
    cutoff) gives the windowed sums and the per-bucket lifetime sums, and a
    running window over the customer's cutoffs turns the latter into lifetime
    totals.  Neither step shuffles again, and the copies per customer-day stay
    few however many cutoffs there are.  Equal to the union of the
    single-cutoff tables.
    """
    cutoffs = sorted({as_date(c) for c in cutoffs})
    return features_from_days(customer_day_table(tx, lines, products, cutoffs[-1], rules), cutoffs, rules)


def customer_day_table(tx: DataFrame, lines: DataFrame, products: DataFrame, as_of,
                       rules: tuple[ProductRule, ...] = DEFAULT_RULES, count_once: bool = True) -> DataFrame:
    """Customer-days before ``as_of`` with their sums and product-rule matches.

    The grain every transaction and lifecycle feature derives from; a job
    that needs several of them can build it once and cut its lineage.
    ``count_once`` may be off if no ``txn_id`` repeats, as in the clean table.
    """
    rows = valid_transactions(tx, as_of) if count_once else repeated_transactions(tx, as_of)
    # Lines are counted per transaction first, so the join repeats none and one aggregate gives sums and matches.
    found = rows.join(_products_by_transaction(lines, products, rules), "txn_id", "left")
    return summarise_days(found, more=(
        F.sum(F.coalesce("_rows", F.lit(1))).alias("_rows"),  # a transaction without lines is one row without a product
        *[F.sum(F.coalesce(f"_n_{r.name}", F.lit(0))).alias(f"_n_{r.name}") for r in rules]))


def active_days_series(table: DataFrame, cutoffs: list, window_days: int = 28) -> DataFrame:
    """``ref_date, customer_id, frequency``: active days in the window before each cutoff, for customers with any.

    ``table`` has one row per ``customer_id`` and ``day``. Much less work than :func:`features_from_days`, whose
    ``active_days_d28`` it equals.
    """
    day = F.col("day")
    near = F.filter(F.array(*[F.lit(as_date(c)) for c in cutoffs]), lambda c: (c > day) & (c <= F.date_add(day, window_days)))
    return (table.select("customer_id", F.explode(near).alias("cutoff")).groupBy("customer_id", "cutoff")
            .agg(F.count(F.lit(1)).alias("frequency")).select(F.date_sub("cutoff", 1).alias("ref_date"), "customer_id", "frequency"))


def features_from_days(table: DataFrame, cutoffs: list,
                       rules: tuple[ProductRule, ...] = DEFAULT_RULES) -> DataFrame:
    """The feature rows for ``cutoffs`` from a :func:`customer_day_table`."""
    cutoffs = sorted({as_date(c) for c in cutoffs})
    longest = max(WINDOWS[w] for w in _WINDOWED)
    all_cutoffs = F.array(*[F.lit(c) for c in cutoffs])
    day = F.col("day")
    merged = (table.where(day < F.lit(cutoffs[-1]))
              .withColumn("prev_day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))))
    counts = ["_rows"] + [f"_n_{r.name}" for r in rules]

    later = F.filter(all_cutoffs, lambda c: c > day)
    bucket = F.array_min(later)
    near = F.filter(later, lambda c: c <= F.date_add(day, longest))
    targets = F.when(F.col("prev_day").isNull(), later).otherwise(
        F.array_distinct(F.concat(near, F.array(bucket))))
    cutoff = F.col("cutoff")
    own = cutoff == F.col("bucket")
    in_d28 = day >= F.date_sub(cutoff, 28)

    def in_bucket(col: str, fn=F.sum) -> F.Column:
        return fn(F.when(own, F.col(col)))

    per_key = (merged.withColumn("bucket", bucket)
               .withColumn("cutoff", F.explode(targets))
               .groupBy("customer_id", "cutoff")
               .agg(in_bucket("first_at", F.min).alias("b_first_at"),
                    in_bucket("day", F.min).alias("b_first_day"),
                    in_bucket("day", F.max).alias("b_last_day"),
                    F.count(F.when(own, 1)).alias("b_active_days"),
                    *[in_bucket(src).alias(f"b{name}") for name, src in _SUMS.items()],
                    *[in_bucket(f"txns_{p}").alias(f"b_txns_{p}") for p in DAYPARTS],
                    *[in_bucket(c).alias(f"b{c}") for c in counts],
                    *[agg for w in _WINDOWED for agg in (
                        F.count(F.when(_since(cutoff, WINDOWS[w]), 1)).alias(f"active_days_{w}"),
                        *[_sum0(_since(cutoff, WINDOWS[w]), F.col(src)).alias(f"{name}_{w}")
                          for name, src in _SUMS.items()])],
                    F.min(F.when(in_d28, day)).alias("_first_d28"),
                    F.max(F.when(in_d28, day)).alias("_last_d28"),
                    F.min_by(F.col("prev_day"), F.when(in_d28, day)).alias("_before_d28")))
    upto = Window.partitionBy("customer_id").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)

    def total(col: str) -> F.Column:
        return F.coalesce(F.sum(col).over(upto), F.lit(0))

    rows = per_key.select(
        "*",
        F.min("b_first_at").over(upto).alias("_first_at"),
        F.min("b_first_day").over(upto).alias("_first_day"),
        F.max("b_last_day").over(upto).alias("_last_day"),
        total("b_active_days").alias("active_days_life"),
        *[total(f"b{name}").alias(f"{name}_life") for name in _SUMS],
        *[total(f"b_txns_{p}").alias(f"txns_{p}") for p in DAYPARTS],
        *[total(f"b{c}").alias(c) for c in counts])
    return rows.select(
        F.date_sub(cutoff, 1).alias("ref_date"), "customer_id", *feature_columns(cutoff),
        *[_ratio(F.col(f"_n_{r.name}"), F.col("_rows")).alias(f"share_{r.name}") for r in rules])
