"""Nightly run: the stored tables of one destination, brought up to a cutoff in order.

Each stage reads what the stages before it stored.  Only new rows are landed, only the
history dates that they can change are written again, and the features of the cutoff
replace those of an earlier run for it.  A run that stops anywhere is finished by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.time import as_date, before
from pulsekit.operators import lifecycle_features as lf
from pulsekit.operators import txn_features as tf
from pulsekit.operators.education import education_features
from pulsekit.operators.ingest import landed_rows, merge_new_point_txns
from pulsekit.operators.lifecycle import span_state_shares, spans_from_days
from pulsekit.plans.backfill import refresh_late_rows
from pulsekit.plans.common import HISTORY_START, load
from pulsekit.plans.education import education_tables
from pulsekit.session import shared_dir
from pulsekit.sources.partitioned import write_snapshots

#: The stored tables and the column that dates their rows.
TABLES = {"clean_point_txns": "day", "lifecycle_history": "ref_date", "transaction_features": "ref_date",
          "lifecycle_features": "ref_date", "education_features": "ref_date"}


def refresh_engagement(spark: SparkSession, data_dir: str, destination: str, as_of, start=HISTORY_START) -> None:
    """Bring the :data:`TABLES` under ``destination`` up to the cutoff ``as_of``, from exports that arrived before it.

    The history begins at the cutoff ``start``. Unusable transactions go to ``quarantine``, and
    ``watermarks`` tells where the next run goes on. A repeated run changes nothing.
    """
    as_of = as_date(as_of)
    ref_date = as_of - dt.timedelta(days=1)
    at = {name: f"{destination.rstrip('/')}/{name}" for name in (*TABLES, "quarantine", "watermarks")}
    arrived = load(spark, data_dir, "point_txns").where(before("ingested_at", as_of))
    merge_new_point_txns(spark, arrived, at["clean_point_txns"], at["quarantine"], f"{at['watermarks']}/clean")

    clean = landed_rows(spark, at["clean_point_txns"]).where(before("ingested_at", as_of))
    refresh_late_rows(spark, clean, at["lifecycle_history"], f"{at['watermarks']}/history", as_of, start, False)

    shared_dir(spark)
    days = tf.customer_day_table(clean, load(spark, data_dir, "txn_products"), load(spark, data_dir, "products"), as_of,
                                 count_once=False).checkpoint()
    history = spark.read.parquet(at["lifecycle_history"])
    shares = span_state_shares(spans_from_days(days, start, as_of), as_of)
    features = {
        "transaction_features": tf.features_from_days(days, [as_of]),
        "lifecycle_features": lf.assemble_features(as_of, history.where(F.col("ref_date") == F.lit(ref_date)),
                                                   lf.lagged_state(history, as_of), shares),
        "education_features": education_features(**education_tables(spark, data_dir), as_of=as_of)}
    for name, rows in features.items():
        write_snapshots(spark, rows, at[name], rows.schema, [ref_date])


def stored_rows(spark: SparkSession, destination: str) -> DataFrame:
    """``table_name, ref_date, rows, customers`` for every date of every stored table."""
    counts = None
    for name, day in TABLES.items():
        own = (spark.read.parquet(f"{destination.rstrip('/')}/{name}").groupBy(F.col(day).alias("ref_date"), "customer_id").count()
               .groupBy("ref_date").agg(F.sum("count").alias("rows"), F.count("customer_id").alias("customers"))
               .select(F.lit(name).alias("table_name"), "ref_date", "rows", "customers"))
        counts = own if counts is None else counts.unionByName(own)
    return counts
