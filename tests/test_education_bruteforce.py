"""Course pivot and education feature table against a direct pandas computation."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from pulsekit.plans import education

CUTOFF = pd.Timestamp("2025-10-01")


def _read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _expected(folder: str) -> tuple[dict, dict, list[str]]:
    comp = _read(folder, "episode_completions")
    comp = comp[comp["created_at"] < CUTOFF]
    done = comp.groupby(["user_id", "course"], dropna=False)["episode"].count()
    total = _read(folder, "course_episodes").groupby("course")["title"].count()
    courses = list(_read(folder, "course_catalog")["course"])
    progress = {}
    for (user, course), n in done.items():
        t = total.get(course)
        progress[(user, course)] = None if t is None or t == 0 else n / t
    pivot = {}
    for (user, course), p in progress.items():
        row = pivot.setdefault(user, {c: 0.0 for c in courses})
        if course in row:
            row[course] = 0.0 if p is None else p
    stamps = pd.concat([
        _read(folder, "user_rewards").rename(columns={"rewarded_at": "ts"})[["user_id", "ts"]],
        _read(folder, "user_skill_entries").rename(columns={"created_at": "ts"})[["user_id", "ts"]],
        _read(folder, "episode_completions").rename(columns={"created_at": "ts"})[["user_id", "ts"]],
    ])
    latest = stamps[stamps["ts"] < CUTOFF].groupby("user_id")["ts"].max()
    status = {}
    for (user, _), p in progress.items():
        c, i = status.get(user, (0, 0))
        status[user] = (c + (p == 1.0 if p is not None else 0), i + (p is not None and 0 < p < 1))
    accounts = _read(folder, "user_accounts").dropna(subset=["customer_id"])
    features = {}
    for user, customer in zip(accounts["user_id"], accounts["customer_id"]):
        if user in pivot:
            days = (CUTOFF - latest[user]) / pd.Timedelta(days=1)
            features.setdefault(customer, []).append(
                (*status[user], *[pivot[user][c] for c in courses], days))
    return pivot, features, courses


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root.rstrip('/')}/{request.param}"


def _close(a, b) -> bool:
    return all((x == y) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12))
               for x, y in zip(a, b))


def test_progress_pivot(spark, folder):
    pivot, _, courses = _expected(folder)
    got = education.course_progress_pivot(spark, folder)
    assert got.columns == ["user_id"] + ["progress_" + c.replace("-", "_") for c in courses]
    rows = {r["user_id"]: tuple(r)[1:] for r in got.collect()}
    assert rows.keys() == pivot.keys()
    for user, values in rows.items():
        assert _close(values, [pivot[user][c] for c in courses]), user


def test_education_feature_table(spark, folder):
    _, features, courses = _expected(folder)
    got = education.education_feature_table(spark, folder)
    assert len(got.columns) == 4 + len(courses) + 1
    rows = {}
    for r in got.collect():
        rows.setdefault(r["customer_id"], []).append(tuple(r)[2:])
    assert rows.keys() == features.keys()
    for customer, values in rows.items():
        want = sorted(features[customer])
        assert len(values) == len(want)
        for a, b in zip(sorted(values), want):
            assert _close(a, b), customer
