"""Transaction features on a worked example, plus active users and product shares."""

from __future__ import annotations

import datetime as dt

import pytest

from pulsekit.operators import activity as act
from pulsekit.operators import txn_features as tf
from tests.conftest import make_table, make_tx

D = dt.date(2025, 10, 1)

WORKED = [
    (1, "a", "2025-08-01 09:00:00", 100),
    (2, "a", "2025-09-03 10:00:00", 50),
    (3, "a", "2025-09-30 15:00:00", -30),
    (4, "a", "2025-09-30 22:30:00", 10),
    (5, "a", "2025-10-01 00:00:00", 999),
    (4, "a", "2025-09-30 22:30:00", 10),       # a redelivered copy of txn 4
    (6, "b", "2025-09-30 12:00:00", None),
    (7, None, "2025-09-30 12:00:00", 1),       # no customer: not usable
]


@pytest.fixture(scope="module")
def features(spark):
    lines = make_table(spark, "txn_products", [(1, 1, 10, 1), (2, 1, 11, 2), (3, 2, 99, 1)])
    products = make_table(spark, "products", [(10, "Chat Ping", None, "chat"), (11, "Dice Roll ", None, "game")])
    rows = tf.transaction_features(make_tx(spark, WORKED), lines, products, D).collect()
    return {r["customer_id"]: r for r in rows}


def test_row_set_and_stamp(features):
    assert set(features) == {"a", "b"}
    assert features["a"]["ref_date"] == dt.date(2025, 9, 30)


def test_windowed_values(features):
    a = features["a"]
    expect = {
        "active_days": (3, 1, 1, 2, 2),
        "txns": (4, 2, 2, 3, 3),
        "balance": (130, -20, -20, 30, 30),
        "earned": (160, 10, 10, 60, 60),
        "spent": (-30, -30, -30, -30, -30),
    }
    for kind, values in expect.items():
        assert tuple(a[f"{kind}_{w}"] for w in ("life", "d7", "d14", "d28", "d56")) == values, kind
    assert a["txns_per_day_life"] == pytest.approx(4 / 3)
    assert (a["txns_per_day_d7"], a["txns_per_day_d28"]) == (2.0, 1.5)
    assert all(a[f"hours_{w}"] == pytest.approx(7.5) for w in ("life", "d7", "d14", "d28", "d56"))


def test_clocks_dayparts_and_gaps(features):
    a, b = features["a"], features["b"]
    assert a["age_days"] == pytest.approx(59.625)
    assert a["activation_ratio"] == pytest.approx(3 / 28)
    assert (a["txns_morning"], a["txns_afternoon"], a["txns_night"]) == (1, 1, 2)
    assert a["share_morning"] + a["share_afternoon"] + a["share_night"] == pytest.approx(1.0)
    assert (a["mean_gap_life"], a["mean_gap_d28"]) == (30.0, 30.0)
    assert b["age_days"] == pytest.approx(-0.5)
    assert b["hours_life"] == 0.0 and b["balance_life"] == 0
    assert b["mean_gap_life"] is None and b["mean_gap_d28"] is None


def test_product_shares_count_joined_rows(features):
    a = features["a"]
    # txn 1 has two lines, txn 2 an unknown product, txns 3 and 4 none: 5 joined rows.
    assert a["share_chat_ping"] == pytest.approx(1 / 5)
    assert a["share_dice_roll"] == 0.0       # the catalogue name has a trailing space
    assert a["share_cat_game"] == pytest.approx(1 / 5)


def test_share_with_missing_lines(spark):
    lines = make_table(spark, "txn_products", [(1, 1, 10, 1), (2, 1, 11, 1)])
    products = make_table(spark, "products", [(10, "Chat Ping", None, "x"), (11, "Other", None, "y")])
    tx = make_tx(spark, [(1, "a", "2025-09-01 10:00:00", 1), (2, "a", "2025-09-02 10:00:00", 1)])
    row = tf.product_shares(tx, lines, products, D).collect()[0]
    assert row["share_chat_ping"] == pytest.approx(1 / 3)


def test_gap_mean_ending_in_window(spark):
    tx = make_tx(spark, [(1, "a", "2025-07-01 10:00:00", 1), (2, "a", "2025-09-10 10:00:00", 1),
                         (3, "a", "2025-09-20 10:00:00", 1)])
    row = tf.mean_activation_gap(tx, D).collect()[0]
    assert row["mean_gap_life"] == pytest.approx((71 + 10) / 2)
    assert row["mean_gap_d28"] == pytest.approx((71 + 10) / 2)
    gaps = sorted((r["day"], r["gap_days"]) for r in tf.activation_gaps(tx, D).collect())
    assert [g for _, g in gaps] == [None, 71, 10]


def test_rolling_active_users_example(spark):
    tx = make_tx(spark, [(1, "a", "2024-01-01 10:00:00", 1), (2, "b", "2024-01-28 10:00:00", 1),
                         (3, "b", "2024-01-29 10:00:00", 1), (4, "b", "2024-01-29 11:00:00", 1)])
    rows = [tuple(r)[1:] for r in act.rolling_active_users(tx).collect()]
    assert rows == [(1, 1), (2, 2), (1, 2)]
    sticky = [r["stickiness"] for r in act.daily_stickiness(tx).collect()]
    assert sticky == [1.0, 0.5, 1.0]


def test_series_equals_single_cutoff_tables(spark):
    rows = [(i, f"c{i % 5}", f"2025-{6 + i % 4:02d}-{1 + (i * 7) % 28:02d} {(i * 5) % 24:02d}:00:00",
             (i * 13) % 90 - 30) for i in range(1, 90)]
    tx = make_tx(spark, rows)
    lines = make_table(spark, "txn_products", [(i, i, 10 + i % 3, 1) for i in range(1, 90, 2)])
    products = make_table(spark, "products", [(10, "Chat Ping", None, "game"), (11, "Roll Call", None, "x")])
    cutoffs = [dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 8, 15), dt.date(2025, 10, 1)]
    series = tf.transaction_features_series(tx, lines, products, cutoffs)
    for c in cutoffs:
        one = tf.transaction_features(tx, lines, products, c)
        part = series.where(series.ref_date == c - dt.timedelta(days=1)).select(one.columns)
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0, c


def test_activation_ratio_on_active_days(spark):
    tx = make_tx(spark, WORKED)
    got = {r["customer_id"]: r["activation_ratio"] for r in tf.activation_ratio(tx, D, basis="active_days").collect()}
    assert got["a"] == pytest.approx(2 / 28) and got["b"] == pytest.approx(1 / 28)


def test_other_windows_and_clocks(spark):
    tx = make_tx(spark, WORKED)
    counts = tf.transaction_counts(tx, D, {"d1": 1, "d90": 90})
    assert counts.columns == ["customer_id", "txns_d1", "txns_d90"]
    assert {tuple(r) for r in counts.collect()} == {("a", 2, 4), ("b", 1, 1)}
    assert {tuple(r) for r in tf.active_day_counts(tx, D, {"d90": 90}).collect()} == {("a", 3), ("b", 1)}
    # Hours 9, 10, 15 and 22 in UTC; 14, 15, 20 and 3 five hours ahead.
    parts = {r.customer_id: tuple(r)[1:] for r in tf.daypart_counts(tx, D, utc_offset=5).collect()}
    assert parts == {"a": (0, 2, 2), "b": (0, 1, 0)}
    with pytest.raises(ValueError):
        tf.points_balance(tx, D, {"d28": 30})
