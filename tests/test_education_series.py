"""Education features of many cutoffs equal the single-date tables, and reruns replace only their dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulsekit.operators import education as ed
from pulsekit.plans import education
from pulsekit.plans.backfill import backfill_education_features

DATES = [dt.date(2024, 3, 1), dt.date(2024, 11, 5), dt.date(2025, 10, 1), dt.date(2025, 12, 1)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_series_equals_single_dates(spark, data_root, folder):
    tables = education.education_tables(spark, f"{data_root}/{folder}")
    series = ed.education_features_series(**tables, cutoffs=DATES).cache()
    for day in DATES:
        got = series.where(F.col("ref_date") == F.lit(day - dt.timedelta(days=1)))
        want = ed.education_features(**tables, as_of=day)
        assert got.columns == want.columns
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def test_rerun_replaces_only_its_dates(spark, sf001, tmp_path):
    path, tables = str(tmp_path / "education"), education.education_tables(spark, sf001)
    backfill_education_features(spark, tables, DATES, path)
    assert backfill_education_features(spark, tables, DATES, path, resume=True) == []
    rows = {r.ref_date: r.n for r in spark.read.parquet(path).groupBy("ref_date").agg(F.count("*").alias("n")).collect()}
    nobody = tables | {"accounts": tables["accounts"].where("false")}
    backfill_education_features(spark, nobody, [DATES[2]], path)
    left = {r.ref_date: r.n for r in spark.read.parquet(path).groupBy("ref_date").agg(F.count("*").alias("n")).collect()}
    assert left == {day: n for day, n in rows.items() if day != dt.date(2025, 9, 30)}
