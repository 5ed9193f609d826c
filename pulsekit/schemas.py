"""Declared schemas of the input tables.

Loaders check every declared column for presence and exact type and fail the
load otherwise; nothing is inferred.  Nullability is not enforced here: the
operators decide which rows are usable.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("points", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

TXN_PRODUCTS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
])

COURSE_CATALOG = T.StructType([
    T.StructField("course", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

COURSE_EPISODES = T.StructType([
    T.StructField("course", T.StringType()),
    T.StructField("episode_no", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("video_id", T.StringType()),
])

EPISODE_COMPLETIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("course", T.StringType()),
    T.StructField("episode", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

USER_REWARDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("reward_id", T.StringType()),
    T.StructField("rewarded_at", T.TimestampNTZType()),
])

USER_SKILL_ENTRIES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("skill_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

USER_ACCOUNTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("linked_at", T.TimestampNTZType()),
])

SKILL_CATALOG = T.StructType([
    T.StructField("skill_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

#: Input tables by name.
TABLES: dict[str, T.StructType] = {
    "point_txns": POINT_TXNS,
    "txn_products": TXN_PRODUCTS,
    "products": PRODUCTS,
    "course_catalog": COURSE_CATALOG,
    "course_episodes": COURSE_EPISODES,
    "episode_completions": EPISODE_COMPLETIONS,
    "user_rewards": USER_REWARDS,
    "user_skill_entries": USER_SKILL_ENTRIES,
    "user_accounts": USER_ACCOUNTS,
    "skill_catalog": SKILL_CATALOG,
}

#: Columns of one lifecycle snapshot row, the grain of the stored history.
HISTORY = T.StructType([
    T.StructField("ref_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("days_since_first", T.IntegerType()),
    T.StructField("days_since_last", T.IntegerType()),
    T.StructField("days_since_previous", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("value", T.LongType()),
    T.StructField("segment", T.StringType()),
])
