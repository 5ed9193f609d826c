"""Lifecycle states, segments and the daily history on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pulsekit.functions.rules import SegmentThresholds
from pulsekit.operators import lifecycle as lc
from pulsekit.operators import segments as seg
from tests.conftest import make_tx

D = dt.date(2025, 10, 1)

# (active days before D, expected state, expected frequency)
CASES = [
    ([7], "01-CURIOSO", 1),
    ([8], "03-TURISTA", 1),
    ([14], "03-TURISTA", 1),
    ([15], "04-DESENCANTADA", 1),
    ([28], "04-DESENCANTADA", 1),
    ([29], "05-ZUMBI", None),
    ([7, 8], "02-FIEL", 2),
    ([1, 15], "02-FIEL", 2),
    ([1, 16], "02-RECONQUISTADA", 2),
    ([1, 28], "02-RECONQUISTADA", 2),
    ([1, 29], None, 1),
    ([1, 30], "02-REBORN", 1),
    ([1, 2, 60], "02-FIEL", 2),
]


def _rows():
    rows, n = [], 0
    for i, (days, _, _) in enumerate(CASES):
        for d in days:
            n += 1
            day = D - dt.timedelta(days=d)
            rows.append((n, f"c{i:02d}", f"{day.isoformat()} 12:00:00", 10))
    # A transaction exactly at midnight of D belongs to no snapshot for D.
    rows.append((999, "late", "2025-10-01 00:00:00", 5))
    return rows


def test_states_and_frequency(spark):
    snap = {r["customer_id"]: r for r in lc.lifecycle_snapshot(make_tx(spark, _rows()), D).collect()}
    assert "late" not in snap
    for i, (_, state, freq) in enumerate(CASES):
        row = snap[f"c{i:02d}"]
        assert row["state"] == state, (i, row)
        assert row["frequency"] == freq, (i, row)
        assert (row["segment"] is None) == (freq is None)
        assert row["ref_date"] == D - dt.timedelta(days=1)


def test_state_matches_snapshot_and_recency(spark):
    tx = make_tx(spark, _rows())
    state = lc.lifecycle_state(tx, D)
    snap = lc.lifecycle_snapshot(tx, D).select(state.columns)
    assert state.exceptAll(snap).count() == 0 and snap.exceptAll(state).count() == 0
    rec = {r["customer_id"]: r for r in lc.customer_recency(tx, D).collect()}
    assert rec["c00"]["days_since_first"] == 7 and rec["c12"]["days_since_first"] == 60
    prev = {r["customer_id"]: r["days_since_previous"] for r in lc.previous_activation(tx, D).collect()}
    assert "c00" not in prev and prev["c12"] == 2


def test_segment_grid(spark):
    pairs = [(10, 1500, "12-HYPER"), (11, 1500, "22-EFICIENTE"), (1, 750, "11-INDECISO"),
             (10, 1499, "11-INDECISO"), (11, 750, "21-ESFORÇADO"), (11, 1499, "21-ESFORÇADO"),
             (1, 0, "00-LURKER"), (4, 749, "00-LURKER"), (5, 749, "01-PREGUIÇOSO"),
             (10, 0, "01-PREGUIÇOSO"), (11, 749, "20-POTENCIAL")]
    df = spark.createDataFrame([(f"c{i}", f, v) for i, (f, v, _) in enumerate(pairs)],
                               "customer_id string, frequency bigint, value bigint")
    got = {r["customer_id"]: r["segment"] for r in seg.rule_segments(df, SegmentThresholds()).collect()}
    assert got == {f"c{i}": s for i, (_, _, s) in enumerate(pairs)}


def test_history_equals_daily_snapshots(spark):
    tx = make_tx(spark, _rows())
    hist = lc.lifecycle_history(tx, "2025-08-01", "2025-10-03")
    for cutoff in ["2025-08-01", "2025-08-30", "2025-09-02", "2025-09-29", "2025-10-01", "2025-10-03"]:
        day = dt.date.fromisoformat(cutoff)
        one = lc.lifecycle_snapshot(tx, day)
        part = hist.where(F.col("ref_date") == F.lit(day - dt.timedelta(days=1)))
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0, cutoff


def test_history_ignores_rows_after_cutoff(spark):
    base = _rows()
    more = base + [(5000, "c00", "2025-10-02 08:00:00", 100), (5001, "new", "2025-10-05 08:00:00", 1)]
    a = lc.lifecycle_snapshot(make_tx(spark, base), D)
    b = lc.lifecycle_snapshot(make_tx(spark, more), D)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_report_uses_latest_date_before_filtering(spark):
    hist = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "a", "02-FIEL"), (dt.date(2025, 1, 2), "a", "05-ZUMBI"),
         (dt.date(2025, 1, 2), "b", None), (dt.date(2025, 1, 2), "c", "03-TURISTA")],
        "ref_date date, customer_id string, state string")
    rows = [tuple(r) for r in lc.state_report(hist).collect()]
    assert rows == [(dt.date(2025, 1, 2), "03-TURISTA", 1)]


def test_transitions_count_missing_lagged_state_as_null(spark):
    hist = spark.createDataFrame(
        [(dt.date(2025, 9, 30), "a", "02-FIEL"), (dt.date(2025, 9, 30), "b", "01-CURIOSO"),
         (dt.date(2025, 9, 2), "a", "03-TURISTA")],
        "ref_date date, customer_id string, state string")
    got = {(r["state_d28"], r["state"]): r["customers"] for r in lc.state_transitions(hist, D).collect()}
    assert got == {("03-TURISTA", "02-FIEL"): 1, (None, "01-CURIOSO"): 1}


def test_state_runs_merge_equal_neighbours_including_null(spark):
    d = dt.date
    spans = spark.createDataFrame(
        [("a", "01-CURIOSO", d(2025, 1, 1), d(2025, 1, 7)), ("a", "03-TURISTA", d(2025, 1, 8), d(2025, 1, 9)),
         ("a", "03-TURISTA", d(2025, 1, 10), d(2025, 1, 14)), ("a", None, d(2025, 1, 15), d(2025, 1, 15)),
         ("a", None, d(2025, 1, 16), d(2025, 1, 20)), ("b", "02-FIEL", d(2025, 1, 3), d(2025, 1, 3))],
        "customer_id string, state string, span_start date, span_end date")
    got = sorted((tuple(r) for r in lc.state_runs(spans).collect()), key=lambda r: (r[0], r[2]))
    assert got == [("a", "01-CURIOSO", d(2025, 1, 1), d(2025, 1, 7), 7),
                   ("a", "03-TURISTA", d(2025, 1, 8), d(2025, 1, 14), 7),
                   ("a", None, d(2025, 1, 15), d(2025, 1, 20), 6),
                   ("b", "02-FIEL", d(2025, 1, 3), d(2025, 1, 3), 1)]
