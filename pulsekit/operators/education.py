"""Learning-progress and recency features from the course platform."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.time import MICROS_PER_DAY, as_date, before, elapsed_micros, midnight, window_start
from pulsekit.operators.lifecycle import activity_spans, overlay, spans_from_days


def episodes_completed(completions: DataFrame, as_of, distinct_episodes: bool = False) -> DataFrame:
    """``user_id, course, done``: completion rows with an episode before ``as_of``.

    Rewatches and repeated rows all count, so progress can pass 1; with
    ``distinct_episodes`` each episode counts once.  A pair whose rows all
    lack an episode has ``done = 0``.
    """
    done = F.count_distinct("episode") if distinct_episodes else F.count("episode")
    return (completions.where(before("created_at", as_of))
            .groupBy("user_id", "course").agg(done.alias("done")))


def course_lengths(episodes: DataFrame) -> DataFrame:
    """``course, total``: episodes with a title per course of the catalogue."""
    return episodes.groupBy("course").agg(F.count("title").alias("total"))


def course_progress(completions: DataFrame, episodes: DataFrame, as_of,
                    distinct_episodes: bool = False) -> DataFrame:
    """``user_id, course, progress = done / total``; NULL for an unknown or empty course.

    Repeats can push progress above 1.
    """
    lengths = course_lengths(episodes)
    return (episodes_completed(completions, as_of, distinct_episodes).join(lengths, "course", "left")
            .select("user_id", "course",
                    F.try_divide(F.col("done").cast("double"), F.col("total").cast("double"))
                    .alias("progress")))


def course_status_counts(progress: DataFrame) -> DataFrame:
    """``user_id, courses_complete, courses_incomplete``: progress exactly 1 and in (0, 1)."""
    return progress.groupBy("user_id").agg(*_status_aggs())


def _status_aggs() -> list[F.Column]:
    p = F.col("progress")
    return [F.count(F.when(p == 1.0, 1)).alias("courses_complete"),
            F.count(F.when((p > 0.0) & (p < 1.0), 1)).alias("courses_incomplete")]


def pivot_column(course: str) -> str:
    """Column name of a course in the progress pivot."""
    return "progress_" + course.replace("-", "_")


def catalogue_courses(catalog: DataFrame) -> list[str]:
    """Course slugs of the catalogue in its stored order, one for each pivot column."""
    return [r["course"] for r in catalog.select("course").collect()]


def _pivot_aggs(courses: list[str]) -> list[F.Column]:
    return [F.coalesce(F.max(F.when(F.col("course") == F.lit(c), F.col("progress"))), F.lit(0.0))
            .alias(pivot_column(c)) for c in courses]


def course_progress_pivot(progress: DataFrame, courses: list[str]) -> DataFrame:
    """``user_id, progress_<course>...``: one column per listed course, 0.0 if not started.

    Conditional aggregates rather than ``pivot`` so that an absent course gives
    0.0, not NULL, and the column set is fixed by the list, not by the data.
    """
    return progress.groupBy("user_id").agg(*_pivot_aggs(courses))


def course_features(progress: DataFrame, courses: list[str]) -> DataFrame:
    """Status counts and the progress pivot in a single aggregate per user."""
    return progress.groupBy("user_id").agg(*_status_aggs(), *_pivot_aggs(courses))


def latest_activity(rewards: DataFrame, skills: DataFrame, completions: DataFrame,
                    as_of) -> DataFrame:
    """``user_id, source, last_at``: latest timestamp before ``as_of`` per user and source."""
    parts = [
        (rewards, "rewarded_at", "rewards"),
        (skills, "created_at", "skills"),
        (completions, "created_at", "completions"),
    ]
    frames = [df.where(before(ts, as_of)).groupBy("user_id")
              .agg(F.max(ts).alias("last_at")).select("user_id", F.lit(src).alias("source"), "last_at")
              for df, ts, src in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def days_since_activity(rewards: DataFrame, skills: DataFrame, completions: DataFrame,
                        as_of) -> DataFrame:
    """``user_id, days_since_activity``: fractional days from the latest activity to ``as_of`` 00:00."""
    anchor = midnight(as_date(as_of))
    return (latest_activity(rewards, skills, completions, as_of).groupBy("user_id")
            .agg(F.max("last_at").alias("last_at"))
            .select("user_id", (elapsed_micros(anchor, F.col("last_at"))
                                / F.lit(float(MICROS_PER_DAY))).alias("days_since_activity")))


def education_features(completions: DataFrame, episodes: DataFrame, catalog: DataFrame,
                       rewards: DataFrame, skills: DataFrame, accounts: DataFrame,
                       as_of) -> DataFrame:
    """Per linked customer: course status counts, progress pivot and recency.

    Starts from users with a completion before ``as_of`` and keeps those linked
    to a customer; two users linked to one customer give two rows.
    """
    as_of = as_date(as_of)
    courses = catalogue_courses(catalog)
    progress = course_progress(completions, episodes, as_of)
    per_user = course_features(progress, courses)
    recency = days_since_activity(rewards, skills, completions, as_of)
    linked = accounts.where(F.col("customer_id").isNotNull()).select("user_id", "customer_id")
    return (per_user.join(linked, "user_id")
            .join(recency, "user_id", "left")
            .select(F.lit(as_of - dt.timedelta(days=1)).alias("ref_date"), "customer_id",
                    "courses_complete", "courses_incomplete",
                    *[pivot_column(c) for c in courses], "days_since_activity"))


def education_features_series(completions: DataFrame, episodes: DataFrame, catalog: DataFrame,
                              rewards: DataFrame, skills: DataFrame, accounts: DataFrame, cutoffs: list) -> DataFrame:
    """:func:`education_features` for many cutoffs in one job, equal to the union of the single-date tables.

    Every row is counted once, under the first cutoff after it. These counts, few per user and course,
    are then passed on to the later cutoffs and added up, all within the user's partition.
    """
    cutoffs = sorted({as_date(c) for c in cutoffs})
    courses = catalogue_courses(catalog)
    none = F.lit(None).cast("string")
    parts = [completions.select("user_id", "course", "episode", F.col("created_at").alias("at"), F.lit(True).alias("learned")),
             rewards.select("user_id", none.alias("course"), none.alias("episode"), F.col("rewarded_at").alias("at"), F.lit(False)),
             skills.select("user_id", none.alias("course"), none.alias("episode"), F.col("created_at").alias("at"), F.lit(False))]
    events = parts[0].union(parts[1]).union(parts[2]).where(before("at", cutoffs[-1]))
    later = F.filter(F.array(*[F.lit(c) for c in cutoffs]), lambda c: c > F.to_date("at"))
    counted = (events.groupBy("user_id", "course", "learned", later.alias("later"))
               .agg(F.count("episode").alias("done"), F.max("at").alias("last_at")).repartition("user_id"))
    by_course = (counted.withColumn("cutoff", F.explode("later")).groupBy("user_id", "cutoff", "course", "learned")
                 .agg(F.sum("done").alias("done"), F.max("last_at").alias("last_at"))
                 .join(course_lengths(episodes), "course", "left")
                 .withColumn("progress", F.when(F.col("learned"), F.try_divide(F.col("done").cast("double"), F.col("total").cast("double")))))
    per_user = by_course.groupBy("user_id", "cutoff").agg(
        *_status_aggs(), *_pivot_aggs(courses), F.max("last_at").alias("last_at"), F.bool_or("learned").alias("learned"))
    linked = accounts.where(F.col("customer_id").isNotNull()).select("user_id", "customer_id")
    since = elapsed_micros(F.col("cutoff").cast("timestamp_ntz"), F.col("last_at")) / F.lit(float(MICROS_PER_DAY))
    return per_user.where("learned").join(linked, "user_id").select(
        F.date_sub("cutoff", 1).alias("ref_date"), "customer_id", "courses_complete", "courses_incomplete",
        *[pivot_column(c) for c in courses], since.alias("days_since_activity"))


def course_dropoff(completions: DataFrame, episodes: DataFrame, as_of, quiet_days: int = 28) -> DataFrame:
    """Per episode: ``learners`` of its course, those who ``finished`` it, and those who ``stopped`` after it.

    Someone stopped after an episode if it is the highest one they finished, the course goes on, and they finished
    nothing of the course in the ``quiet_days`` days before ``as_of``. The episode of a completion is its course,
    ``-ep`` and the number in at least two digits.
    """
    listed = episodes.select("course", "episode_no").distinct()
    slug = F.concat("course", F.lit("-ep"), F.lpad(F.col("episode_no").cast("string"), F.greatest(
        F.length(F.col("episode_no").cast("string")), F.lit(2)), F.lit("0")))
    last = F.max("episode_no").over(Window.partitionBy("course"))
    finished = (completions.where(before("created_at", as_of)).groupBy("user_id", "course", "episode")
                .agg(F.max("created_at").alias("last_at"))
                .join(listed.select("course", "episode_no", slug.alias("episode"), last.alias("last_no")), ["course", "episode"]))
    quiet = F.max("last_at") < midnight(window_start(as_of, quiet_days))
    learners = (finished.groupBy("user_id", "course", "last_no")
                .agg(F.collect_set("episode_no").alias("done"), F.max("episode_no").alias("top"), quiet.alias("quiet")))
    per_course = learners.groupBy("course").agg(F.count(F.lit(1)).alias("learners"))
    stopped = F.col("quiet") & (F.col("episode_no") == F.col("top")) & (F.col("top") < F.col("last_no"))
    per_episode = (learners.select("course", "top", "last_no", "quiet", F.explode("done").alias("episode_no"))
                   .groupBy("course", "episode_no").agg(F.count(F.lit(1)).alias("finished"), F.count_if(stopped).alias("stopped")))
    none = F.lit(0).cast("long")
    return (listed.join(per_course, "course", "left").join(per_episode, ["course", "episode_no"], "left")
            .select("course", "episode_no", *[F.coalesce(c, none).alias(c) for c in ("learners", "finished", "stopped")]))


def course_finishes(rewards: DataFrame, accounts: DataFrame, courses: DataFrame) -> DataFrame:
    """``customer_id, course, day``: when a linked customer first got the reward for finishing a course."""
    linked = accounts.where(F.col("customer_id").isNotNull()).select("user_id", "customer_id")
    given = rewards.select("user_id", F.col("reward_id").alias("course"), F.to_date("rewarded_at").alias("day"))
    return (given.join(courses.select("course").distinct(), "course").join(linked, "user_id")
            .groupBy("customer_id", "course").agg(F.min("day").alias("day")))


def course_finish_effect(days: DataFrame, finishes: DataFrame, start, stop, around: int = 28) -> DataFrame:
    """Mean active days before and after finishing each course, next to peers in the same state.

    ``days`` has one row per ``customer_id`` and active ``day``. Compared are the ``around`` days before and after
    the day of the finish, which must lie within the history of the cutoffs ``start..stop``. Peers of a finish are all
    customers in the same lifecycle state the day before it. A date lies in one span of a
    customer, so no row per customer and date is made.
    """
    activity = activity_spans(days.withColumn("earned", F.lit(0)), start, stop, around)
    activity = activity.select("customer_id", "span_start", "span_end", F.coalesce("frequency", F.lit(0)).alias("days"))
    moved = {c: F.date_sub(c, around + 1) for c in ("span_start", "span_end")}
    spans = overlay(now=spans_from_days(days, start, stop), before=activity, after=activity.withColumns(moved)).select(
        "customer_id", "span_start", "span_end", F.col("now.state").alias("state"),
        F.col("before.days").alias("before"), F.col("after.days").alias("after"))
    own = (finishes.select("customer_id", "course", F.date_sub("day", 1).alias("ref_date")).join(spans, "customer_id")
           .where("ref_date between span_start and span_end").select("course", "ref_date", "state", "before", "after"))
    peers = _sums_by_date(spans, "state", ["before", "after"])
    same = (own["ref_date"] == peers["ref_date"]) & own["state"].eqNullSafe(peers["state"])
    return own.join(peers, same).groupBy("course").agg(
        F.count(F.lit(1)).alias("finishes"), F.avg("before").alias("days_before"), F.avg("after").alias("days_after"),
        F.avg(F.col("sum_before") / F.col("n")).alias("peer_days_before"),
        F.avg(F.col("sum_after") / F.col("n")).alias("peer_days_after"))


def _sums_by_date(spans: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """``ref_date, {label}, n`` and ``sum_<column>`` over the customers whose spans hold each date.

    A span adds its values at its start and takes them away after its end, so there is one row per label and date to sum up.
    """
    values = {"n": F.lit(1), **{f"sum_{c}": F.col(c) for c in columns}}
    change = [F.struct(at.alias("at"), *[(v * sign).cast("long").alias(k) for k, v in values.items()])
              for at, sign in ((F.col("span_start"), 1), (F.date_add("span_end", 1), -1))]
    totals = (spans.select(label, F.explode(F.array(*change)).alias("x")).groupBy(label, F.col("x.at").alias("at"))
              .agg(*[F.sum(f"x.{k}").alias(k) for k in values]))
    ordered = Window.partitionBy(label).orderBy("at")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    levels = totals.select(label, "at", F.lead("at").over(ordered).alias("next_at"),
                           *[F.sum(k).over(upto).alias(k) for k in values]).where("n > 0")
    return levels.select(F.explode(F.sequence("at", F.date_sub("next_at", 1))).alias("ref_date"), label, *values)
