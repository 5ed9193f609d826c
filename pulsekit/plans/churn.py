"""Churn jobs: learn from monthly cutoffs, score the customers of the report cutoff, and report what sets churners apart."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.rules import ZUMBI
from pulsekit.functions.time import month_starts
from pulsekit.operators import churn, distributions
from pulsekit.operators import txn_features as tf
from pulsekit.operators.education import education_features_series
from pulsekit.operators.feature_store import customer_feature_store
from pulsekit.operators.lifecycle import spans_from_days
from pulsekit.plans.common import AS_OF, HISTORY_START, HISTORY_STOP, load
from pulsekit.plans.education import education_tables
from pulsekit.session import fresh_path, shared_dir
from pulsekit.sources.partitioned import write_partitions

#: Ref dates of the report cutoff and of the last of the history: those that a model learned before it is applied to.
SCORED_DATES = [c - dt.timedelta(days=1) for c in month_starts(AS_OF, HISTORY_STOP)]


def _customer_days(spark: SparkSession, data_dir: str, stop: dt.date) -> DataFrame:
    shared_dir(spark)
    return tf.customer_day_table(load(spark, data_dir, "point_txns"), load(spark, data_dir, "txn_products"),
                                 load(spark, data_dir, "products"), stop).checkpoint()


def churn_model(spark: SparkSession, data_dir: str, path: str) -> tuple[PipelineModel, DataFrame]:
    """Learn churn from the cutoffs before the report's; returns the stored model and the customers of the report cutoff.

    Stores ``features``, ``model`` (load it with ``PipelineModel.load`` to score
    without a refit) and ``quality`` (held-out error next to the base
    rate's, of ``trial_model``) in a new folder ``path``, the version of the model.
    """
    past = [c for c in month_starts(HISTORY_START, AS_OF) if c < AS_OF]
    after = AS_OF + dt.timedelta(days=churn.HORIZON)
    days = _customer_days(spark, data_dir, after)
    cutoffs = past + [AS_OF]
    lifecycle = churn.lifecycle_features_series(
        spans_from_days(days, HISTORY_START, after), tf.active_days_series(days, cutoffs), cutoffs)
    churn.labelled_features(tf.features_from_days(days, cutoffs), lifecycle).write.parquet(f"{path}/features")
    rows = spark.read.parquet(f"{path}/features")
    known = rows.where(F.col("ref_date") <= F.lit(AS_OF - dt.timedelta(days=churn.HORIZON + 1)))
    churn.held_out_quality(known, past[-1] - dt.timedelta(days=1), f"{path}/trial_model").write.parquet(f"{path}/quality")
    return churn.fit(known, f"{path}/model"), rows.where(F.col("ref_date") == F.lit(AS_OF - dt.timedelta(days=1)))


def churn_risk_scores(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Probability that each customer not churned at the cutoff is churned within 28 days, by :func:`churn_model`."""
    model, today = churn_model(spark, data_dir, path or fresh_path(spark, "churn_model"))
    return churn.score(model, today).select("customer_id", "churned", "risk")


def churn_risk_reasons(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The three features that most raise each scored customer's churn risk."""
    return churn.reasons(*churn_model(spark, data_dir, path or fresh_path(spark, "churn_model")))


def labelled_feature_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All features of every customer at every monthly cutoff, with whether the customer churned in the 28 days after it.

    ``churned`` is null where the customer had churned before, or where the history ends too early to tell. Education
    features are null without a linked course user. Written by date (at ``path`` if given) and read back.
    """
    path = path or fresh_path(spark, "labelled_features")
    cutoffs = month_starts(HISTORY_START, HISTORY_STOP)
    days = _customer_days(spark, data_dir, HISTORY_STOP)
    transactions = tf.features_from_days(days, cutoffs)
    lifecycle = churn.lifecycle_features_series(
        spans_from_days(days, HISTORY_START, HISTORY_STOP), tf.active_days_series(days, cutoffs), cutoffs)
    education = education_features_series(**education_tables(spark, data_dir), cutoffs=cutoffs)
    churned = churn.known_outcomes(F.col("churned"), F.date_add("ref_date", 1), HISTORY_STOP - dt.timedelta(days=1))
    store = customer_feature_store(transactions, lifecycle, education).drop("linked_users").withColumn("churned", churned)
    write_partitions(store, path, files_per_partition=1)
    return spark.read.parquet(path).select(*store.columns)


def churn_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature tells the customers about to churn from those who stay, over all monthly cutoffs."""
    rows = labelled_feature_history(spark, data_dir).where("churned is not null")
    return distributions.separation(rows, churn.numeric_features(rows), F.col("churned")).select(
        "feature", F.col("mean_positive").alias("mean_churned"), F.col("mean_negative").alias("mean_stayed"), "separation")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of customers not yet churned have moved since the months a churn model learned from."""
    rows = labelled_feature_history(spark, data_dir).where(F.col("state").isNull() | (F.col("state") != ZUMBI))
    day = F.col("ref_date")
    scored = {d.isoformat(): day == F.lit(d) for d in SCORED_DATES}
    return distributions.drift(rows, churn.numeric_features(rows), day < F.lit(SCORED_DATES[0]), scored).select(
        F.col("scored_group").cast("date").alias("ref_date"), "feature", "nulls_trained", "nulls_scored", "drift")
