"""Risk of churning soon, learned from the feature tables of past cutoffs.

Every cutoff gives one training row per customer not churned at that time: the
features describe the days before the cutoff, and the label says whether the
customer is churned on any of the days after it. Cutoffs whose label days
are not over yet can be scored but not learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.rules import STATE_SHARES, ZUMBI
from pulsekit.functions.time import as_date
from pulsekit.operators.distributions import medians

#: Days after a cutoff on which a churned state counts.
HORIZON = 28


def lifecycle_features_series(spans: DataFrame, frequency: DataFrame, cutoffs: list, horizon: int = HORIZON) -> DataFrame:
    """Lifecycle features and ``churned`` per customer seen before each of many cutoffs, in one job.

    ``spans`` comes from :func:`pulsekit.operators.lifecycle.state_spans`. It must reach the day before the last cutoff, and
    ``horizon`` days past a cutoff for its label to be whole; ``frequency`` has ``ref_date, customer_id, frequency``.
    The feature columns equal those of :func:`pulsekit.operators.lifecycle_features.lifecycle_features`.

    A span is sent only to the cutoffs near it: each counts the days since the cutoff before, and a running sum over a
    customer's cutoffs gives the days of its whole past.
    """
    cutoffs = sorted({as_date(c) for c in cutoffs})
    cutoff, since, start, end = F.col("cutoff"), F.col("since"), F.col("span_start"), F.col("span_end")
    # States are numbered, since texts would make Spark sort all rows to aggregate them.
    labels = F.array(*[F.lit(label) for _, label in STATE_SHARES])
    code = {label: i for i, (_, label) in enumerate(STATE_SHARES, 1)}
    steps = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(before).cast("date").alias("since"))
                      for before, c in zip([None, *cutoffs], cutoffs)])
    near = F.filter(steps, lambda x: (F.date_add(x.cutoff, horizon) > start)
                    & F.coalesce(end >= F.least(x.since, F.date_sub(x.cutoff, 29)), F.lit(True)))
    days = F.greatest(F.datediff(F.least(end, F.date_sub(cutoff, 1)), F.greatest(start, since)) + 1, F.lit(0))

    def state_on(days_before: int) -> Column:
        return F.max(F.when(F.date_sub(cutoff, days_before).between(start, end), F.col("code")))

    found = (spans.select("customer_id", F.array_position(labels, F.col("state")).cast("int").alias("code"), "span_start", "span_end",
                          F.explode(near).alias("step")).select("*", "step.*").groupBy("customer_id", "cutoff").agg(
        state_on(1).alias("now"), state_on(29).alias("d28"), F.sum(days).alias("days"),
        *[F.sum(F.when(F.col("code") == code[label], days).otherwise(0)).alias(f"days_{name}") for name, label in STATE_SHARES],
        F.max(F.coalesce((F.col("code") == code[ZUMBI]) & (end >= cutoff), F.lit(False))).alias("churned")))
    upto = Window.partitionBy("customer_id").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)
    past = F.sum("days").over(upto)
    found = found.select(
        F.date_sub("cutoff", 1).alias("ref_date"), "customer_id", F.try_element_at(labels, F.col("now")).alias("state"),
        F.try_element_at(labels, F.col("d28")).alias("state_d28"),
        *[(F.sum(f"days_{name}").over(upto) / F.nullif(past, F.lit(0))).alias(f"share_{name}") for name, _ in STATE_SHARES],
        "churned", past.alias("past")).where("past > 0").drop("past")
    rows = found.join(frequency, ["ref_date", "customer_id"], "left")
    peers = rows.where("state is not null").groupBy("ref_date", "state").agg(F.avg("frequency").alias("peer_frequency"))
    # One row per cutoff and state label, so the broadcast is bounded.
    return rows.join(F.broadcast(peers), ["ref_date", "state"], "left").withColumn(
        "peer_ratio", F.try_divide(F.col("frequency").cast("double"), F.col("peer_frequency")))


def labelled_features(transactions: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Transaction and lifecycle features with ``churned``, for customers not churned at each cutoff.

    ``transactions`` holds the transaction features and ``lifecycle`` the :func:`lifecycle_features_series` of the same cutoffs.
    """
    return (transactions.join(lifecycle, ["ref_date", "customer_id"])
            .where(F.col("state").isNull() | (F.col("state") != ZUMBI)))


def known_outcomes(churned: Column, cutoff: Column, last, horizon: int = HORIZON) -> Column:
    """``churned``, or null where the customer has churned before the cutoff or the days after it are not over by ``last``."""
    open_end = F.date_add(cutoff, horizon - 1) > F.lit(as_date(last))
    return F.when(~open_end & F.coalesce(F.col("state") != ZUMBI, F.lit(True)), churned)


def numeric_features(rows: DataFrame) -> list[str]:
    """The columns that hold numbers, which are the features other than the two states."""
    return [name for name, kind in rows.dtypes if kind in ("int", "bigint", "double")]


def _inputs(rows: DataFrame, *others: str) -> DataFrame:
    """Numbers only, besides the keys and ``others``: states become flags, and a missing value becomes -1, which no present one but a balance takes."""
    flags = [F.coalesce(F.col(c) == label, F.lit(False)).cast("double").alias(f"{c}_{name}")
             for c in ("state", "state_d28") for name, label in STATE_SHARES]
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in numeric_features(rows)]
    return rows.select("ref_date", "customer_id", "churned", F.col("churned").cast("double").alias("label"), *flags, *numbers, *others)


def fit(rows: DataFrame, path: str, seed: int = 42) -> PipelineModel:
    """A random forest over :func:`labelled_features`, stored at ``path``; its leaf shares serve as probabilities.

    The model is returned as it is stored. A freshly fitted one keeps a hold on the session, and tasks cannot take that along.
    """
    data = _inputs(rows)
    forest = RandomForestClassifier(numTrees=50, maxDepth=7, minInstancesPerNode=20, subsamplingRate=0.7, seed=seed)
    names = [c for c in data.columns if c not in ("ref_date", "customer_id", "churned", "label")]
    Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(data).write().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``ref_date, customer_id, churned, risk`` for the rows of :func:`labelled_features`."""
    return model.transform(_inputs(rows)).select(
        "ref_date", "customer_id", "churned", vector_to_array("probability")[1].alias("risk"))


def reasons(model: PipelineModel, rows: DataFrame, most: int = 3) -> DataFrame:
    """The features that raise each customer's risk most: by how much it falls if the feature alone is made typical.

    A typical value is the median over ``rows``, those of :func:`labelled_features` for one cutoff. Columns: ``customer_id,
    rank, risk, feature, value, typical_value, effect``, the greatest effect first, ties by feature.
    """
    typical = medians(rows, numeric_features(rows))
    names = sorted(typical)
    # Each customer is scored as it is, under no name, and once for each feature.
    own = F.create_map(*[x for c in names for x in (F.lit(c), F.col(c).cast("double"))])
    trials = rows.withColumns({"own": own, "changed": F.explode(F.array(*map(F.lit, ["", *names])))})
    trials = trials.withColumns({c: F.when(F.col("changed") == c, F.lit(typical[c])).otherwise(F.col(c)) for c in names})
    risks = model.transform(_inputs(trials, "own", "changed")).withColumn("risk", vector_to_array("probability")[1])
    usual = F.create_map(*[F.lit(x) for c in names for x in (c, typical[c])])
    without = F.when(F.col("changed") != "", F.struct("risk", F.col("changed").alias("feature"), F.col("own")[F.col("changed")].alias("value")))
    return (risks.groupBy("customer_id").agg(F.max(F.when(F.col("changed") == "", F.col("risk"))).alias("risk"),
                                             F.slice(F.array_sort(F.collect_list(without)), 1, most).alias("least"))
            .select("customer_id", "risk", F.posexplode("least").alias("at", "x"))
            .select("customer_id", (F.col("at") + 1).cast("int").alias("rank"), "risk", "x.feature", "x.value",
                    usual[F.col("x.feature")].alias("typical_value"), (F.col("risk") - F.col("x.risk")).alias("effect")))


def held_out_quality(rows: DataFrame, last: dt.date, path: str, horizon: int = HORIZON) -> DataFrame:
    """Quality on the ref date ``last`` of a model that knows only outcomes complete by then, stored at ``path``.

    One row: ``ref_date, customers, churned_share, squared_error`` and ``base_squared_error``, the mean
    squared error of giving everyone the churned share of the training rows.
    """
    known = rows.where(F.col("ref_date") <= F.lit(last - dt.timedelta(days=horizon)))
    base = known.agg(F.avg(F.col("churned").cast("double"))).first()[0]
    if base is None:
        raise ValueError(f"no outcome is complete by {last}")
    outcome = F.col("churned").cast("double")
    return score(fit(known, path), rows.where(F.col("ref_date") == F.lit(last))).groupBy("ref_date").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(outcome).alias("churned_share"),
        F.avg((F.col("risk") - outcome) ** 2).alias("squared_error"),
        F.avg((F.lit(base) - outcome) ** 2).alias("base_squared_error"))
