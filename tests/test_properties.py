"""Random small transaction logs checked against a direct Python model."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsekit.operators import activity as act
from pulsekit.operators import lifecycle as lc
from pulsekit.operators import txn_features as tf
from tests.conftest import make_tx

BASE = dt.datetime(2025, 6, 1)


def _state(dsf, dsl, dsp):
    gap = None if dsp is None else dsp - dsl
    if dsf <= 7:
        return "01-CURIOSO"
    if dsl <= 7 and gap is not None and gap <= 14:
        return "02-FIEL"
    if 8 <= dsl <= 14:
        return "03-TURISTA"
    if 15 <= dsl <= 28:
        return "04-DESENCANTADA"
    if dsl > 28:
        return "05-ZUMBI"
    if dsl <= 7 and gap is not None and 15 <= gap <= 27:
        return "02-RECONQUISTADA"
    if dsl <= 7 and gap is not None and gap > 28:
        return "02-REBORN"
    return None


def _segment(f, v):
    if f is None:
        return None
    if v >= 1500:
        return "12-HYPER" if f <= 10 else "22-EFICIENTE"
    if v >= 750:
        return "11-INDECISO" if f <= 10 else "21-ESFORÇADO"
    if f < 5:
        return "00-LURKER"
    return "01-PREGUIÇOSO" if f <= 10 else "20-POTENCIAL"


def _valid(rows):
    seen = {}
    for t, c, a, p in rows:
        if c is not None and a is not None:
            seen[t] = (c, dt.datetime.fromisoformat(a), p)
    return seen


def model_snapshot(rows, cutoff):
    txns = {t: v for t, v in _valid(rows).items() if v[1].date() < cutoff}
    out = {}
    for c in {v[0] for v in txns.values()}:
        mine = [v for v in txns.values() if v[0] == c]
        days = sorted({v[1].date() for v in mine})
        dsf, dsl = (cutoff - days[0]).days, (cutoff - days[-1]).days
        dsp = (cutoff - days[-2]).days if len(days) > 1 else None
        start = cutoff - dt.timedelta(days=28)
        f = sum(1 for d in days if d >= start)
        v = sum(p for _, a, p in mine if a.date() >= start and p is not None and p > 0)
        f, v = (f, v) if f else (None, None)
        out[c] = (cutoff - dt.timedelta(days=1), c, dsf, dsl, dsp, _state(dsf, dsl, dsp), f, v, _segment(f, v))
    return out


def model_rolling(rows):
    days = {}
    for c, a, _ in _valid(rows).values():
        days.setdefault(a.date(), set()).add(c)
    out = []
    for d in sorted(days):
        inside = [x for x in days if d - dt.timedelta(days=27) <= x <= d]
        out.append((d, len(set().union(*[days[x] for x in inside])), len(inside)))
    return out


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


row = st.tuples(
    st.integers(1, 40),
    st.one_of(st.none(), st.sampled_from(["a", "b", "c", " a"])),
    st.one_of(st.none(), st.integers(0, 120 * 24 - 1).map(
        lambda h: (BASE + dt.timedelta(hours=h, minutes=h % 60)).isoformat(sep=" "))),
    st.one_of(st.none(), st.integers(-2000, 2000)),
)


def _consistent(rows):
    # Copies of a txn_id are identical: keep the first version of each id.
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    return [first[r[0]] for r in rows]


logs = st.lists(row, min_size=1, max_size=30).map(_consistent)
cutoffs = st.integers(0, 125).map(lambda d: (BASE + dt.timedelta(days=d)).date())


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs, cutoff=cutoffs)
def test_snapshot_and_history_match_model(spark, rows, cutoff):
    tx = make_tx(spark, rows)
    want = model_snapshot(rows, cutoff)
    got = {r["customer_id"]: tuple(r) for r in lc.lifecycle_snapshot(tx, cutoff).collect()}
    assert got == want
    hist = lc.lifecycle_history(tx, cutoff - dt.timedelta(days=2), cutoff)
    day = {r["customer_id"]: tuple(r) for r in hist.where(hist.ref_date == cutoff - dt.timedelta(days=1)).collect()}
    assert day == want


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs)
def test_rolling_actives_match_model(spark, rows):
    tx = make_tx(spark, rows)
    got = [tuple(r) for r in act.rolling_active_users(tx).collect()]
    assert got == model_rolling(rows)
    dau = {r["day"]: r["dau"] for r in act.daily_active_users(tx).collect()}
    assert all(m >= dau[d] for d, m, _ in got)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs, cutoff=cutoffs)
def test_feature_laws(spark, rows, cutoff):
    tx = make_tx(spark, rows)
    lines = tx.sparkSession.createDataFrame([], "line_id bigint, txn_id bigint, product_id bigint, quantity bigint")
    products = tx.sparkSession.createDataFrame([], "product_id bigint, name string, description string, category string")
    for r in tf.transaction_features(tx, lines, products, cutoff).collect():
        for w in ("life", "d7", "d14", "d28", "d56"):
            assert r[f"balance_{w}"] == r[f"earned_{w}"] + r[f"spent_{w}"]
            assert r[f"txns_{w}"] >= r[f"active_days_{w}"]
        seq = [r[f"active_days_{w}"] for w in ("d7", "d14", "d28", "d56", "life")]
        assert seq == sorted(seq)
        assert abs(r["share_morning"] + r["share_afternoon"] + r["share_night"] - 1.0) < 1e-9
        assert r["txns_morning"] + r["txns_afternoon"] + r["txns_night"] == r["txns_life"]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs, cutoff=cutoffs)
def test_state_spans_equal_dense_history(spark, rows, cutoff):
    from pulsekit.operators import lifecycle_features as lf
    tx = make_tx(spark, rows)
    start, stop = dt.date(2025, 6, 3), dt.date(2025, 9, 20)
    hist = lc.lifecycle_history(tx, start, stop)
    spans = lc.state_spans(tx, start, stop)
    dense = _ordered(lc.daily_counts(hist, "state").collect())
    counted = _ordered(lc.span_state_counts(spans).select("ref_date", "state", "customers").collect())
    assert dense == counted
    a = {r[0]: tuple(r[1:]) for r in lf.state_shares(hist, cutoff).collect()}
    b = {r[0]: tuple(r[1:]) for r in lc.span_state_shares(spans, cutoff).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert all(abs(x - y) < 1e-12 for x, y in zip(a[k], b[k]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs)
def test_segment_spans_equal_dense_history(spark, rows):
    tx = make_tx(spark, rows)
    start, stop = dt.date(2025, 6, 3), dt.date(2025, 9, 20)
    dense = _ordered(lc.daily_counts(lc.lifecycle_history(tx, start, stop), "segment").collect())
    spans = lc.segment_spans(tx, start, stop)
    counted = _ordered(lc.span_counts(spans, "segment").select("ref_date", "segment", "customers").collect())
    assert dense == counted


def model_cohorts(rows):
    weeks = {}
    for c, a, _ in _valid(rows).values():
        d = a.date()
        weeks.setdefault(c, set()).add(d - dt.timedelta(days=d.weekday()))
    cohort = {c: min(w) for c, w in weeks.items()}
    sizes = {}
    for c, w in cohort.items():
        sizes[w] = sizes.get(w, 0) + 1
    active = {}
    for c, ws in weeks.items():
        for w in ws:
            key = (cohort[c], (w - cohort[c]).days // 7)
            active[key] = active.get(key, 0) + 1
    return sorted((k[0], k[1], sizes[k[0]], n, n / sizes[k[0]]) for k, n in active.items())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs)
def test_cohort_retention_matches_model(spark, rows):
    got = sorted(tuple(r) for r in act.weekly_cohort_retention(make_tx(spark, rows)).collect())
    assert got == model_cohorts(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=logs)
def test_segment_transitions_equal_dense_history(spark, rows):
    tx = make_tx(spark, rows)
    cutoffs = [dt.date(2025, 7, 1), dt.date(2025, 8, 1), dt.date(2025, 9, 1), dt.date(2025, 10, 1)]
    dates = [c - dt.timedelta(days=1) for c in cutoffs]
    hist = {(r["customer_id"], r["ref_date"]): r["segment"]
            for r in lc.lifecycle_history(tx, cutoffs[0], cutoffs[-1]).collect() if r["ref_date"] in dates}
    want = {}
    for (c, d), s in hist.items():
        if d == dates[0]:
            continue
        prev = dates[dates.index(d) - 1]
        key = (d, hist.get((c, prev)), s)
        want[key] = want.get(key, 0) + 1
    spans = lc.segment_spans(tx, cutoffs[0], cutoffs[-1])
    got = {(r["ref_date"], r["previous_segment"], r["segment"]): r["customers"]
           for r in lc.segment_transitions(spans, dates).collect()}
    assert got == want
