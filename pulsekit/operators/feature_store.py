"""The model-ready customer feature store: one row per customer and date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def education_per_customer(education: DataFrame) -> DataFrame:
    """Folds the per-user education rows into one row per date and linked customer.

    Counts add up over the customer's users, progress takes the furthest
    user, and recency the most recent one.
    """
    progress = [c for c in education.columns if c.startswith("progress_")]
    return (education.groupBy("ref_date", "customer_id")
            .agg(F.count(F.lit(1)).alias("linked_users"),
                 F.sum("courses_complete").alias("courses_complete"),
                 F.sum("courses_incomplete").alias("courses_incomplete"),
                 *[F.max(c).alias(c) for c in progress],
                 F.min("days_since_activity").alias("days_since_activity")))


def customer_feature_store(transactions: DataFrame, lifecycle: DataFrame,
                           education: DataFrame) -> DataFrame:
    """Transaction features left-joined to lifecycle and education features.

    The transaction table defines the population (every customer with a
    valid transaction before the cutoff); the other two add columns, NULL
    where a customer has no lifecycle row or no linked learning activity.
    All three may hold several dates and have one row per date and customer,
    so the joins are one-to-one.
    """
    keys = ["ref_date", "customer_id"]
    tables = [transactions, lifecycle, education_per_customer(education)]
    return (tables[0].join(tables[1], keys, "left").join(tables[2], keys, "left")
            .select(*keys, *[c for t in tables for c in t.columns if c not in keys]))
