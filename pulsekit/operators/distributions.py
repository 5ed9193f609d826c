"""Distributions of many numeric columns: rank statistics from counts per distinct value.

Rows are first reduced to one per column and distinct value.  How many rows lie
below a value is then a running sum over the sorted values, which may be as many as the rows.
So they are dealt out in ranges, each range is summed up alone, and what lies
below it as a whole is added: no task sees all values of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import shared_dir


def ranked_values(rows: DataFrame, features: list[str], groups: dict[str, Column]) -> DataFrame:
    """``feature, value`` and for each group ``g`` of rows ``g``, those with the value, and ``below_g``, those with a smaller one.

    ``groups`` are conditions; a row may belong to several or none. Nulls have no value.
    """
    shared_dir(rows.sparkSession)
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    flags = rows.select(values.alias("values"), *[F.coalesce(c, F.lit(False)).alias(g) for g, c in groups.items()])
    counts = (flags.select(*groups, F.explode("values").alias("x")).where("x.value is not null")
              .groupBy(F.col("x.feature").alias("feature"), F.col("x.value").alias("value"))
              .agg(*[F.count_if(F.col(g)).alias(g) for g in groups]))
    dealt = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each range and column in it, so the broadcast is bounded.
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part", "feature").agg(*[F.sum(g).alias(g) for g in groups]).select(
        "part", "feature", *[F.coalesce(F.sum(g).over(earlier), F.lit(0)).alias(f"before_{g}") for g in groups])
    smaller = Window.partitionBy("part", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(F.broadcast(parts), ["part", "feature"]).select("feature", "value", *groups, *[
        (F.col(f"before_{g}") + F.coalesce(F.sum(g).over(smaller), F.lit(0))).alias(f"below_{g}") for g in groups])


def _every(features: list[str], found: DataFrame) -> DataFrame:
    """A row for each feature, also for those without any value."""
    names = found.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left")


def separation(rows: DataFrame, features: list[str], positive: Column) -> DataFrame:
    """How far each feature sets rows apart for which ``positive`` is true from those for which it is false.

    ``feature, mean_positive, mean_negative`` and ``separation``: the share of pairs of a positive and a negative row in
    which the positive one has the greater value, equal values counting half. Nulls are left out for that feature
    only; a mean without rows and a share without pairs are null.
    """
    yes, no, total = F.col("positive").cast("double"), F.col("negative").cast("double"), F.sum
    pairs = F.nullif(total(yes) * total(no), F.lit(0.0))
    found = ranked_values(rows, features, {"positive": positive, "negative": ~positive}).groupBy("feature").agg(
        (total(F.col("value") * yes) / F.nullif(total(yes), F.lit(0.0))).alias("mean_positive"),
        (total(F.col("value") * no) / F.nullif(total(no), F.lit(0.0))).alias("mean_negative"),
        (total(yes * (F.col("below_negative") + no / 2)) / pairs).alias("separation"))
    return _every(features, found)


def drift(rows: DataFrame, features: list[str], trained: Column, scored: dict[str, Column]) -> DataFrame:
    """How far each feature's distribution in the ``scored`` groups is from that in the ``trained`` rows.

    ``scored_group, feature, nulls_trained, nulls_scored`` (shares of null rows) and ``drift``: the greatest difference between the
    shares of rows with at most some value; null if either side has none.
    """
    groups = {"trained": trained} | {f"scored_{i}": c for i, c in enumerate(scored.values())}
    sizes = rows.agg(*[F.count_if(c).alias(g) for g, c in groups.items()]).first()
    ranked = ranked_values(rows, features, groups)
    totals = ranked.groupBy("feature").agg(*[F.nullif(F.sum(g), F.lit(0)).alias(f"all_{g}") for g in groups])

    def upto(g: str) -> Column:
        return (F.col(f"below_{g}") + F.col(g)) / F.col(f"all_{g}")

    def nulls(g: str) -> Column:
        return 1 - F.coalesce(F.col(f"all_{g}"), F.lit(0)) / F.lit(sizes[g] or None).cast("double")

    # One row for each feature, so the broadcast is bounded.
    gaps = ranked.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        *[F.first(f"all_{g}").alias(f"all_{g}") for g in groups],
        *[F.max(F.abs(upto("trained") - upto(g))).alias(f"drift_{g}") for g in groups if g != "trained"])
    kinds = [F.struct(F.lit(name).alias("scored_group"), nulls("trained").alias("nulls_trained"),
                      nulls(f"scored_{i}").alias("nulls_scored"), F.col(f"drift_scored_{i}").alias("drift"))
             for i, name in enumerate(scored)]
    return _every(features, gaps).select("feature", F.explode(F.array(*kinds)).alias("x")).select(
        "x.scored_group", "feature", "x.nulls_trained", "x.nulls_scored", "x.drift")


def medians(rows: DataFrame, features: list[str]) -> dict[str, float]:
    """The exact median of each feature that has a value, the mean of the middle two for an even count."""
    ranked = ranked_values(rows, features, {"n": F.lit(True)})
    # One row for each feature, so the broadcast is bounded.
    totals = ranked.groupBy("feature").agg(F.sum("n").alias("total"))

    def at(place: str) -> Column:
        return F.max(F.when(F.expr(f"{place} >= below_n and {place} < below_n + n"), F.col("value")))

    middle = ranked.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        ((at("(total - 1) div 2") + at("total div 2")) / 2).alias("median"))
    return {r["feature"]: r["median"] for r in middle.collect()}
