"""Frequency/value, outlier filter, scaling and k-means invariants."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pulsekit.operators import clustering
from pulsekit.operators import segments as seg
from tests.conftest import make_tx

D = dt.date(2025, 10, 1)


def test_frequency_value_window(spark):
    tx = make_tx(spark, [(1, "a", "2025-09-02 23:59:59", 500), (2, "a", "2025-09-03 00:00:00", 40),
                         (3, "a", "2025-09-03 10:00:00", -10), (4, "b", "2025-09-30 10:00:00", -5),
                         (5, "c", "2025-08-01 10:00:00", 5)])
    got = {r["customer_id"]: (r["frequency"], r["value"]) for r in seg.frequency_value(tx, D).collect()}
    assert got == {"a": (1, 40), "b": (1, 0)}


def test_outlier_bound_is_strict(spark):
    df = spark.createDataFrame([("a", 1, 3999), ("b", 1, 4000)], "customer_id string, frequency bigint, value bigint")
    assert [r["customer_id"] for r in seg.drop_outliers(df).collect()] == ["a"]


def test_minmax_scale_constant_column(spark):
    df = spark.createDataFrame([("a", 3, 10), ("b", 3, 30), ("c", 3, 20)],
                               "customer_id string, frequency bigint, value bigint")
    got = {r["customer_id"]: (r["frequency_scaled"], r["value_scaled"]) for r in seg.minmax_scale(df).collect()}
    assert got == {"a": (0.0, 0.0), "b": (0.0, 1.0), "c": (0.0, 0.5)}


def _blobs(spark):
    rows, n = [], 0
    for cx, cy in [(0.1, 0.1), (0.9, 0.1), (0.5, 0.5), (0.1, 0.9), (0.9, 0.9)]:
        for dx in (-0.02, 0.0, 0.02):
            for dy in (-0.02, 0.01):
                n += 1
                rows.append((f"c{n:03d}", cx + dx, cy + dy))
    return spark.createDataFrame(rows, "customer_id string, frequency_scaled double, value_scaled double")


def test_kmeans_recovers_blobs_and_numbers_by_centre(spark):
    df = _blobs(spark)
    out = clustering.kmeans_clusters(df).collect()
    assert len(out) == df.count()
    by_cluster = {}
    for r in out:
        by_cluster.setdefault(r["cluster_id"], []).append(r)
    assert sorted(len(v) for v in by_cluster.values()) == [6] * 5
    centres = {k: (sum(r["frequency_scaled"] for r in v) / 6, sum(r["value_scaled"] for r in v) / 6)
               for k, v in by_cluster.items()}
    order = sorted(centres, key=lambda k: (centres[k][1], centres[k][0]))
    assert order == [0, 1, 2, 3, 4]
    for r in out:
        d = {k: (r["frequency_scaled"] - c[0]) ** 2 + (r["value_scaled"] - c[1]) ** 2 for k, c in centres.items()}
        assert min(d, key=lambda k: (d[k], k)) == r["cluster_id"]


def test_kmeans_with_few_distinct_points(spark):
    df = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 0.0), ("c", 1.0, 1.0)],
                               "customer_id string, frequency_scaled double, value_scaled double")
    got = {r["customer_id"]: r["cluster_id"] for r in clustering.kmeans_clusters(df).collect()}
    assert got == {"a": 0, "b": 0, "c": 1}


def test_kmeans_empty_input(spark):
    df = spark.createDataFrame([], "customer_id string, frequency_scaled double, value_scaled double")
    assert clustering.kmeans_clusters(df).count() == 0


def test_kmeans_cost_close_to_best_of_ten(spark, sf001):
    from pulsekit.plans import segments as plan
    scaled = plan.minmax_scaled_frequency_value(spark, sf001)
    cols = ("frequency_scaled", "value_scaled")
    labelled = clustering.kmeans_clusters(scaled)
    means = labelled.groupBy("cluster_id").agg(*[F.avg(c).alias(f"m_{c}") for c in cols])
    cost = (labelled.join(means, "cluster_id")
            .select(sum((F.col(c) - F.col(f"m_{c}")) ** 2 for c in cols).alias("d"))
            .agg(F.sum("d")).first()[0])
    best = None
    for seed in range(10):
        centres = clustering.fit_centres(scaled, cols, seed=100 + seed, n_init=1)
        c = (clustering.assign_clusters(scaled, cols, centres)
             .select(F.least(*[sum((F.col(k) - F.lit(x)) ** 2 for k, x in zip(cols, ctr))
                               for ctr in centres]).alias("d")).agg(F.sum("d")).first()[0])
        best = c if best is None else min(best, c)
    assert cost <= best * 1.10 + 1e-12


def test_kmeans_needs_few_jobs_for_many_points(spark):
    # Two smooth hills: late rounds move the centres by very little, and there are many of them.
    rng = np.random.default_rng(1)
    points = np.abs(np.concatenate([rng.normal(0.3, 0.2, (9000, 2)), rng.exponential(0.2, (9000, 2))]))
    df = spark.createDataFrame(pd.DataFrame(points, columns=["frequency_scaled", "value_scaled"]))
    spark.sparkContext.setJobGroup("kmeans", "fit")
    try:
        centres = clustering.fit_centres(df, ("frequency_scaled", "value_scaled"), n_init=2)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("kmeans"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    nearest = ((points[:, None] - np.array(centres)) ** 2).sum(2).argmin(1)
    means = [points[nearest == i].mean(0) for i in range(5)]
    assert np.allclose(means, centres, atol=1e-12)
    assert jobs < 70


def test_kmeans_stops_after_the_given_rounds(spark):
    df = spark.createDataFrame([(float(i * i), 0.0) for i in range(60)], "x double, y double")
    once, settled = (clustering.fit_centres(df, ("x", "y"), max_iter=n, n_init=1) for n in (1, 1000))
    assert len(once) == len(settled) == 5 and once != settled


def test_clusters_of_separate_groups_have_the_groups_sizes(spark):
    from pulsekit.operators.clustering import kmeans_clusters
    from pulsekit.operators.segments import cluster_sizes, crosstab_counts
    spots = [(0.0, 0.0, 40), (1.0, 0.1, 10), (0.1, 0.5, 25), (0.9, 0.6, 5), (0.5, 1.0, 7)]  # frequency, value, customers
    rows = [(f"c{i}-{n}", f, v, f"s{i % 2}") for i, (f, v, size) in enumerate(spots) for n in range(size)]
    clustered = kmeans_clusters(spark.createDataFrame(
        rows, "customer_id string, frequency_scaled double, value_scaled double, segment string"))
    assert {r.cluster_id: r.customers for r in cluster_sizes(clustered).collect()} == {0: 40, 1: 10, 2: 25, 3: 5, 4: 7}
    table = {(r.cluster_id, r.segment): r.customers for r in crosstab_counts(clustered, "cluster_id", "segment").collect()}
    assert table == {(0, "s0"): 40, (1, "s1"): 10, (2, "s0"): 25, (3, "s1"): 5, (4, "s0"): 7}


def test_named_table_keeps_one_copy_per_date(spark, sf001, tmp_path):
    from pulsekit.plans.education import education_feature_table
    path = str(tmp_path / "features")
    first = education_feature_table(spark, sf001, path).count()
    other = spark.read.parquet(path).drop("ref_date").limit(3)
    other.write.parquet(f"{path}/ref_date=2020-01-01")
    assert education_feature_table(spark, sf001, path).count() == first
    assert spark.read.parquet(path).count() == first + 3
