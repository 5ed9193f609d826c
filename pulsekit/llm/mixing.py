"""Mixing sources to target weights along a time-varying curriculum.

Training runs from time 0 to 1.  Each source has a weight schedule, a list of
``(time, weight)`` knots joined by straight lines.  The integral of a schedule
is the source's share of all tokens, and its running integral is the part of
those tokens demanded up to each moment.  Inverting that curve gives every
document the moment at which the mix needs it.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulsekit.llm.common import Scratch, word_count

Schedule = list[tuple[float, float]]

#: Documents of a source are dealt by hash into so many parts, whose sizes are summed before documents are ordered within a part.
PARTS = 4096


def area(schedule: Schedule) -> float:
    """Integral of a schedule over its knots."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in pairwise(schedule))


def capped_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Tokens per source in proportion to ``weights``, none above ``most`` times its size.

    The total is the total of ``sizes``. What a source cannot use is shared
    again by weight among the others, until none is above its limit.
    """
    targets, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def pieces(schedule: Schedule) -> list[tuple]:
    """Lines of a schedule as (demand at the end, demand at the start, start time, weight there, slope), demand in 0 to 1."""
    total, done, out = area(schedule), 0.0, []
    for (t0, w0), (t1, w1) in pairwise(schedule):
        part = (t1 - t0) * (w0 + w1) / 2
        if part > 0:
            out.append(((done + part) / total, done / total, t0, w0 / total, (w1 - w0) / (t1 - t0) / total))
            done += part
    return out


def demand_time(part: F.Column) -> F.Column:
    """Moment by which the schedule in column ``pieces`` has demanded ``part`` of its tokens."""
    piece = F.coalesce(F.get(F.filter("pieces", lambda p: p["upto"] >= part), F.lit(0)), F.element_at("pieces", -1))
    rest = F.greatest(F.lit(0.0), F.least(part, piece["upto"]) - piece["done"])
    # The x with weight x + slope x^2 / 2 = rest, in a form that also holds for slope 0.
    root = F.sqrt(F.greatest(F.lit(0.0), piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest))
    return piece["time"] + F.when(rest > 0, 2 * rest / (piece["weight"] + root)).otherwise(0.0)


def mix_plan(docs: DataFrame, schedules: dict | None = None, default: Schedule = ((0.0, 1.0), (1.0, 1.0)),
             most: float = 3.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often, and when, a mix of the corpus' own size takes each document.

    ``schedules`` maps a source (or None for documents without one) to its
    schedule; a callable gets the ordered list of sources and returns the
    mapping. Sources that it lacks use ``default``. Sizes are words.

    Returns one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (tokens wanted from the source), ``copies``,
    ``taken`` (``copies`` times ``size``), ``times`` (a moment for each
    copy) and the columns of ``keep``. Documents are taken whole, in an order fixed by a hash of their id,
    as often as the target asks; one more document per source is added or left
    out where that brings the sum closer. Null and empty texts have size 0 and
    are taken once. Only one row per source comes to the driver.
    """
    scratch = Scratch(docs.sparkSession)
    spread = F.xxhash64("doc_id", "size")
    sized = scratch.save(
        docs.select("doc_id", "source", word_count("text").alias("size"), *keep)
        .withColumns({"spread": spread, "part": F.pmod(spread, F.lit(PARTS))}), "document-sizes")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    sizes = {r.source: r.words for r in parts.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    chosen = schedules(order) if callable(schedules) else schedules or {}
    chosen = {s: list(chosen.get(s, default)) for s in order}
    targets = capped_targets(sizes, {s: area(chosen[s]) for s in order}, most)
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s], k, pieces(chosen[s])) for k, s in enumerate(order)],
        "source string, source_size long, target double, nth int, "
        "pieces array<struct<upto double, done double, time double, weight double, slope double>>")

    before = F.sum("words").over(W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = parts.select("source", "part", F.coalesce(before, F.lit(0)).alias("before"))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    within = F.sum("size").over(W.partitionBy("source", "part").orderBy("spread", "doc_id")
                                .rowsBetween(W.unboundedPreceding, 0))
    placed = sized.withColumn("upto", within)
    placed = placed.join(starts, same(placed, starts, "source", "part")).drop(starts.source, starts.part)
    placed = placed.join(F.broadcast(plan), same(placed, plan, "source")).drop(plan.source)
    # The source repeats end to end; a copy is taken if its middle lies before the target.
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size")))).cast("long")
    placed = scratch.save(placed.withColumns({"middle": middle, "copies": copies}), "mix-plan")

    # Per source, the one document whose extra or dropped copy closes most of the gap that is left.
    gap = placed.groupBy("nth").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    step = F.signum("gap").cast("int")
    allowed = (F.col("size") > 0) & (F.col("copies") + step).between(0, int(most))
    fix = (placed.join(F.broadcast(gap), "nth").filter(allowed & (F.abs(F.abs("gap") - F.col("size")) < F.abs("gap")))
           .groupBy("nth").agg(F.min_by(F.struct("doc_id", step.alias("step")),
                                        F.struct(F.abs(F.abs("gap") - F.col("size")), "spread", "doc_id")).alias("fix")))
    mixed = placed.join(F.broadcast(fix), "nth", "left")
    change = F.when(F.col("doc_id") == F.col("fix.doc_id"), F.col("fix.step")).otherwise(0)
    mixed = mixed.withColumn("copies", F.col("copies") + change)

    def moment(copy):
        return demand_time((F.col("middle") + copy * F.col("source_size")) / F.greatest("target", F.lit(1.0)))

    times = F.when(F.col("copies") > 0, F.transform(F.expr("sequence(0L, copies - 1)"), moment)).otherwise(F.array())
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"), times.alias("times"), *keep)


def mix(docs: DataFrame, schedules: dict | None = None, most: float = 3.0, plan: DataFrame | None = None,
        key: str = "doc_id") -> DataFrame:
    """The documents in training order: each as often as :func:`mix_plan` takes it, range-sorted by moment.

    Columns are those of ``docs``. Rows that share a ``key`` are mixed as that
    key's rows are. A ``plan`` made before must hold the key.
    """
    plan = (mix_plan(docs, schedules, most=most) if plan is None else plan).filter("copies > 0")
    plan = plan.groupBy(key).agg(F.first("times").alias("_times"))
    # The plan grows with the corpus, so it is never broadcast.
    placed = docs.join(plan.hint("merge"), key).withColumn("_time", F.explode("_times"))
    return placed.sort("_time", "doc_id").select(docs.columns)


def places(mixed: DataFrame, key: str) -> DataFrame:
    """Per ``key`` of a :func:`mix`: ``taken``, its words in the mix, and ``places``, the words before each of its copies."""
    # Only keys and counts are stored; the number of a task and of a row in it tell the order.
    rows = Scratch(mixed.sparkSession).save(mixed.select(
        key, word_count("text").alias("words"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "mix-order")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per task
    parts = rows.groupBy("part").agg(F.sum("words").alias("all"))
    parts = parts.select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("words").over(W.partitionBy("part").orderBy("at").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return (rows.withColumn("within", within).join(F.broadcast(parts), "part").groupBy(key)
            .agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.col("start") + F.col("within"))).alias("places")))


def ramped(weights: list[float]):
    """Schedules for sources in order: the given weights in turn, heavier sources early and lighter ones late.

    Every schedule has its weight as integral, so ramps move tokens in time without changing shares.
    """
    mean = sum(weights) / len(weights)

    def schedules(sources: list) -> dict:
        out = {}
        for k, source in enumerate(sources):
            weight = weights[k % len(weights)]
            tilt = 0.5 if weight > mean else -0.5
            out[source] = [(0.0, weight * (1 + tilt)), (1.0, weight * (1 - tilt))]
        return out

    return schedules
