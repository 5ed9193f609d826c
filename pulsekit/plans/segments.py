"""Jobs for frequency/value segmentation over the 28 days before the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import clustering, segments as seg
from pulsekit.operators.lifecycle import lifecycle_snapshot
from pulsekit.plans.activity import VALID_SQL
from pulsekit.plans.common import AS_OF, load
from pulsekit.session import shared_dir


def _fv(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.frequency_value(load(spark, data_dir, "point_txns"), AS_OF)


def frequency_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days and positive points per customer in the last 28 days."""
    return _fv(spark, data_dir)


FREQUENCY_VALUE_SQL = f"""
WITH {VALID_SQL}
SELECT customer_id, COUNT(DISTINCT CAST(created_at AS DATE)) AS frequency,
       CAST(COALESCE(SUM(CASE WHEN points > 0 THEN points END), 0) AS BIGINT) AS value
FROM valid
WHERE created_at >= TIMESTAMP '2025-09-03 00:00:00' AND created_at < TIMESTAMP '2025-10-01 00:00:00'
GROUP BY 1
"""

_SEGMENT_CASE_SQL = """
CASE WHEN value >= 1500 AND frequency <= 10 THEN '12-HYPER'
     WHEN value >= 1500 AND frequency > 10 THEN '22-EFICIENTE'
     WHEN value >= 750 AND frequency <= 10 THEN '11-INDECISO'
     WHEN value >= 750 AND frequency > 10 THEN '21-ESFORÇADO'
     WHEN frequency < 5 THEN '00-LURKER'
     WHEN frequency <= 10 THEN '01-PREGUIÇOSO'
     ELSE '20-POTENCIAL' END"""


def frequency_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based segment of every customer active in the last 28 days."""
    return seg.rule_segments(_fv(spark, data_dir))


FREQUENCY_VALUE_SEGMENTS_SQL = f"""
WITH fv AS ({FREQUENCY_VALUE_SQL})
SELECT customer_id, frequency, value, {_SEGMENT_CASE_SQL} AS segment FROM fv
"""


def segment_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency/value rows without the extreme earners (value 4000 or more)."""
    return seg.drop_outliers(_fv(spark, data_dir))


SEGMENT_OUTLIER_FILTER_SQL = f"""
SELECT * FROM ({FREQUENCY_VALUE_SQL}) WHERE value < 4000
"""


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    # Scaling and clustering read the rows several times, so they are computed once.
    return seg.minmax_scale(seg.drop_outliers(_fv(spark, data_dir)).checkpoint())


def minmax_scaled_frequency_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and value rescaled to [0, 1] over the rows kept for clustering."""
    return _scaled(spark, data_dir)


MINMAX_SCALED_FREQUENCY_VALUE_SQL = f"""
WITH kept AS ({SEGMENT_OUTLIER_FILTER_SQL}),
s AS (SELECT MIN(frequency) AS f0, MAX(frequency) AS f1, MIN(value) AS v0, MAX(value) AS v1 FROM kept)
SELECT customer_id, frequency, value,
       CASE WHEN f1 = f0 THEN 0.0 ELSE CAST(frequency - f0 AS DOUBLE) / (f1 - f0) END AS frequency_scaled,
       CASE WHEN v1 = v0 THEN 0.0 ELSE CAST(value - v0 AS DOUBLE) / (v1 - v0) END AS value_scaled
FROM kept, s
"""


def kmeans_frequency_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means clusters on scaled frequency and value, numbered by centre."""
    return (clustering.kmeans_clusters(_scaled(spark, data_dir))
            .select("customer_id", "frequency", "value", "cluster_id"))


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per fitted k-means cluster."""
    return seg.cluster_sizes(kmeans_frequency_value(spark, data_dir))


def rule_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per rule-based segment."""
    return seg.group_sizes(frequency_value_segments(spark, data_dir), "segment")


RULE_SEGMENT_SIZES_SQL = f"""
SELECT segment, COUNT(*) AS customers FROM ({FREQUENCY_VALUE_SEGMENTS_SQL}) GROUP BY 1
"""


def cluster_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fitted clusters line up with the rule segments.

    The clustered rows carry the unscaled frequency and value, so their rule
    segment is computed in place instead of joining the segment table.
    """
    clusters = seg.rule_segments(kmeans_frequency_value(spark, data_dir))
    return seg.crosstab_counts(clusters, "cluster_id", "segment")


def segment_state_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by lifecycle state and segment in the snapshot for the cutoff."""
    snap = lifecycle_snapshot(load(spark, data_dir, "point_txns"), AS_OF)
    return seg.crosstab_counts(snap, "state", "segment").select(
        "state", "segment", F.col("customers"))
