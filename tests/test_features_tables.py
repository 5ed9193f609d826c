"""Lifecycle and education features on hand-built rows, and the delimited source."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from pulsekit.operators import education as ed
from pulsekit.operators import lifecycle_features as lf
from pulsekit.schemas import COURSE_CATALOG
from pulsekit.sources.delimited import load_delimited
from tests.conftest import make_table, ts

D = dt.date(2025, 10, 1)
NOW = dt.date(2025, 9, 30)


def _history(spark, rows):
    return spark.createDataFrame(rows, "ref_date date, customer_id string, state string, frequency bigint")


def test_state_shares_count_null_in_denominator(spark):
    rows = [(dt.date(2025, 9, d), "a", s, 1) for d, s in
            [(1, "02-FIEL"), (2, "02-FIEL"), (3, "03-TURISTA"), (4, None)]]
    rows.append((D, "a", "05-ZUMBI", None))           # on or after D: not counted
    got = lf.state_shares(_history(spark, rows), D).collect()[0]
    assert got["share_fiel"] == 0.5 and got["share_turista"] == 0.25
    assert got["share_zumbi"] == 0.0 and got["share_curioso"] == 0.0
    overall = lf.state_shares(_history(spark, rows), D, by=None).collect()
    assert len(overall) == 1 and overall[0]["share_fiel"] == 0.5


def test_peer_ratio(spark):
    rows = [(NOW, "a", "02-FIEL", 2), (NOW, "b", "02-FIEL", 6), (NOW, "c", None, 4),
            (NOW, "d", "05-ZUMBI", None)]
    got = {r["customer_id"]: (r["peer_frequency"], r["peer_ratio"])
           for r in lf.peer_frequency_ratio(_history(spark, rows), D).collect()}
    assert got == {"a": (4.0, 0.5), "b": (4.0, 1.5), "c": (None, None), "d": (None, None)}
    peers = {r["state"]: r["peer_frequency"] for r in lf.peer_frequency(_history(spark, rows), D).collect()}
    assert peers == {"02-FIEL": 4.0, None: 4.0, "05-ZUMBI": None}


def test_lifecycle_feature_row(spark):
    rows = [(NOW, "a", "02-FIEL", 2), (dt.date(2025, 9, 2), "a", "03-TURISTA", 1), (NOW, "b", "01-CURIOSO", 1)]
    got = {r["customer_id"]: r for r in lf.lifecycle_features(_history(spark, rows), D).collect()}
    assert got["a"]["state_d28"] == "03-TURISTA" and got["b"]["state_d28"] is None
    assert got["a"]["ref_date"] == NOW and len(got["a"]) == 14


@pytest.fixture(scope="module")
def course_tables(spark):
    episodes = make_table(spark, "course_episodes", [
        (c, n, f"t{n}", "v") for c in ("x", "y", "z") for n in (1, 2)] + [("e", 1, None, "v")])
    done = [("u1", "x", "x-ep01", "2025-09-01 10:00:00"),
            ("u1", "y", "y-ep01", "2025-09-01 10:00:00"), ("u1", "y", "y-ep02", "2025-09-02 10:00:00"),
            ("u1", "z", "z-ep01", "2025-09-01 10:00:00"), ("u1", "z", "z-ep02", "2025-09-02 10:00:00"),
            ("u1", "z", "z-ep02", "2025-09-30 12:00:00"),
            ("u1", "z", "z-ep02", "2025-10-01 00:00:00"),      # at the cutoff: not counted
            ("u2", "e", None, "2025-09-01 10:00:00"),
            ("u3", "x", "x-ep01", "2025-09-01 10:00:00")]
    completions = make_table(spark, "episode_completions", [(u, c, e, ts(t)) for u, c, e, t in done])
    catalog = make_table(spark, "course_catalog", [("x", "X", "d", 2024), ("y", "Y", "d", None),
                                                    ("w", "W", "d", 2025)])
    rewards = make_table(spark, "user_rewards", [("u4", "x", ts("2025-09-20 10:00:00"))])
    skills = make_table(spark, "user_skill_entries", [("u1", 1, "expert", ts("2025-09-01 00:00:00"))])
    accounts = make_table(spark, "user_accounts", [("u1", "c1", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00")),
                                                    ("u2", None, ts("2024-01-01 00:00:00"), None),
                                                    ("u4", "c4", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))])
    return episodes, completions, catalog, rewards, skills, accounts


def test_progress_and_status(spark, course_tables):
    episodes, completions = course_tables[:2]
    progress = ed.course_progress(completions, episodes, D)
    got = {(r["user_id"], r["course"]): r["progress"] for r in progress.collect()}
    assert got[("u1", "x")] == 0.5 and got[("u1", "y")] == 1.0 and got[("u1", "z")] == 1.5
    assert got[("u2", "e")] is None                      # a course without titled episodes
    status = {r["user_id"]: (r["courses_complete"], r["courses_incomplete"])
              for r in ed.course_status_counts(progress).collect()}
    assert status["u1"] == (1, 1) and status["u2"] == (0, 0)


def test_pivot_fills_zero(spark, course_tables):
    episodes, completions = course_tables[:2]
    pivot = ed.course_progress_pivot(ed.course_progress(completions, episodes, D), ["x", "y", "w"])
    got = {r["user_id"]: tuple(r)[1:] for r in pivot.collect()}
    assert got["u1"] == (0.5, 1.0, 0.0) and got["u2"] == (0.0, 0.0, 0.0)
    assert pivot.columns == ["user_id", "progress_x", "progress_y", "progress_w"]


def test_recency_and_education_features(spark, course_tables):
    episodes, completions, catalog, rewards, skills, accounts = course_tables
    days = {r["user_id"]: r["days_since_activity"] for r in ed.days_since_activity(rewards, skills, completions, D).collect()}
    assert days["u1"] == 0.5 and days["u4"] == pytest.approx(10.5833333, rel=1e-6)
    latest = ed.latest_activity(rewards, skills, completions, D).where("user_id = 'u1'").collect()
    assert sorted(r["source"] for r in latest) == ["completions", "skills"]
    feats = ed.education_features(completions, episodes, catalog, rewards, skills, accounts, D).collect()
    assert [r["customer_id"] for r in feats] == ["c1"]   # u4 has only rewards, u2 and u3 are not linked
    assert feats[0]["days_since_activity"] == 0.5


def test_delimited_record_with_separator_blank_line_and_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/catalog.csv", "w", encoding="utf-8") as out:
        out.write('course;title;description;year\n'
                  'a;Título ✓;"one; two\n\nsaid ""hi""";2024\n'
                  'b; spaced ;"";\n')
    rows = load_delimited(spark, folder, COURSE_CATALOG).orderBy("course").collect()
    assert len(rows) == 2
    assert rows[0]["description"] == 'one; two\n\nsaid "hi"' and rows[0]["title"] == "Título ✓"
    assert rows[1]["title"] == " spaced " and rows[1]["description"] == "" and rows[1]["year"] is None


def test_distinct_episodes_caps_rewatches(spark, course_tables):
    episodes, completions = course_tables[:2]
    got = {(r["user_id"], r["course"]): r["progress"]
           for r in ed.course_progress(completions, episodes, D, distinct_episodes=True).collect()}
    assert got[("u1", "z")] == 1.0
