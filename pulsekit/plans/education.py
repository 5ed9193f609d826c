"""Education feature jobs for the cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.functions.time import month_starts
from pulsekit.operators import education as ed
from pulsekit.operators.transactions import active_days
from pulsekit.plans.backfill import backfill_education_features
from pulsekit.plans.common import AS_OF, HISTORY_START, HISTORY_STOP, load, store_features
from pulsekit.plans.lifecycle import HISTORY_SQL
from pulsekit.session import fresh_path, shared_dir


def education_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The input tables of the education features, by argument name."""
    return {"completions": load(spark, data_dir, "episode_completions"), "episodes": load(spark, data_dir, "course_episodes"),
            "catalog": load(spark, data_dir, "course_catalog"), "rewards": load(spark, data_dir, "user_rewards"),
            "skills": load(spark, data_dir, "user_skill_entries"), "accounts": load(spark, data_dir, "user_accounts")}


def _progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return ed.course_progress(load(spark, data_dir, "episode_completions"),
                              load(spark, data_dir, "course_episodes"), AS_OF)


def _sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (load(spark, data_dir, "user_rewards"), load(spark, data_dir, "user_skill_entries"),
            load(spark, data_dir, "episode_completions"))


def episodes_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rows with an episode per user and course before the cutoff."""
    return ed.episodes_completed(load(spark, data_dir, "episode_completions"), AS_OF)


def course_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled episodes per course of the episode catalogue."""
    return ed.course_lengths(load(spark, data_dir, "course_episodes"))


def course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed fraction of each course per user."""
    return _progress(spark, data_dir)


def course_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses exactly complete and partly done per user."""
    return ed.course_status_counts(_progress(spark, data_dir))


def course_progress_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One progress column per catalogued course, per user."""
    courses = ed.catalogue_courses(load(spark, data_dir, "course_catalog"))
    return ed.course_progress_pivot(_progress(spark, data_dir), courses)


def latest_education_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest activity per user in rewards, skill entries and completions."""
    return ed.latest_activity(*_sources(spark, data_dir), AS_OF)


def days_since_education_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days from the latest platform activity to the cutoff."""
    return ed.days_since_activity(*_sources(spark, data_dir), AS_OF)


def education_feature_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Course progress and recency per linked customer, written (at ``path`` if given) and read back."""
    features = ed.education_features(**education_tables(spark, data_dir), as_of=AS_OF)
    return store_features(features, AS_OF, path or fresh_path(spark, "education_features"))


def education_features_backfill(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Education features at every monthly cutoff of the history, written by date (at ``path`` if given) and read back."""
    path = path or fresh_path(spark, "education_features")
    tables = education_tables(spark, data_dir)
    backfill_education_features(spark, tables, month_starts(HISTORY_START, HISTORY_STOP), path)
    stored = spark.read.parquet(path)
    return stored.select("ref_date", *[c for c in stored.columns if c != "ref_date"])


def course_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners who finished each episode before the cutoff, and those who gave the course up after it."""
    return ed.course_dropoff(load(spark, data_dir, "episode_completions"), load(spark, data_dir, "course_episodes"), AS_OF)


def course_finish_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points activity 28 days before and after finishing each course, next to peers in the same state."""
    finishes = ed.course_finishes(load(spark, data_dir, "user_rewards"), load(spark, data_dir, "user_accounts"),
                                  load(spark, data_dir, "course_catalog"))
    shared_dir(spark)
    days = active_days(load(spark, data_dir, "point_txns"), HISTORY_STOP).checkpoint()  # read once for states and activity
    return ed.course_finish_effect(days, finishes, HISTORY_START, HISTORY_STOP)


_PROGRESS_SQL = """
WITH done AS (
  SELECT user_id, course, COUNT(episode) AS done FROM episode_completions
  WHERE created_at < TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1, 2),
lengths AS (SELECT course, COUNT(title) AS total FROM course_episodes GROUP BY 1),
progress AS (
  SELECT d.user_id, d.course, CAST(d.done AS DOUBLE) / NULLIF(l.total, 0) AS progress
  FROM done d LEFT JOIN lengths l USING (course))"""

EPISODES_COMPLETED_SQL = """
SELECT user_id, course, COUNT(episode) AS done FROM episode_completions
WHERE created_at < TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1, 2
"""

COURSE_LENGTHS_SQL = "SELECT course, COUNT(title) AS total FROM course_episodes GROUP BY 1"

COURSE_PROGRESS_SQL = f"{_PROGRESS_SQL}\nSELECT * FROM progress"

COURSE_STATUS_COUNTS_SQL = f"""{_PROGRESS_SQL}
SELECT user_id, COUNT(CASE WHEN progress = 1 THEN 1 END) AS courses_complete,
       COUNT(CASE WHEN progress > 0 AND progress < 1 THEN 1 END) AS courses_incomplete
FROM progress GROUP BY 1
"""

_LATEST_SQL = """
latest AS (
  SELECT user_id, 'rewards' AS source, MAX(rewarded_at) AS last_at FROM user_rewards
  WHERE rewarded_at < TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1
  UNION ALL
  SELECT user_id, 'skills', MAX(created_at) FROM user_skill_entries
  WHERE created_at < TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1
  UNION ALL
  SELECT user_id, 'completions', MAX(created_at) FROM episode_completions
  WHERE created_at < TIMESTAMP '2025-10-01 00:00:00' GROUP BY 1)"""

LATEST_EDUCATION_ACTIVITY_SQL = f"WITH {_LATEST_SQL}\nSELECT * FROM latest"

DAYS_SINCE_EDUCATION_ACTIVITY_SQL = f"""WITH {_LATEST_SQL}
SELECT user_id, (epoch_us(TIMESTAMP '2025-10-01 00:00:00') - epoch_us(MAX(last_at))) / 86400000000.0
       AS days_since_activity
FROM latest GROUP BY 1
"""

COURSE_FINISH_EFFECT_SQL = f"""
WITH h AS (SELECT ref_date, customer_id, state, COALESCE(frequency, 0) AS f FROM ({HISTORY_SQL})),
finish AS (
  SELECT a.customer_id, r.reward_id AS course, CAST(MIN(r.rewarded_at) AS DATE) AS day
  FROM user_rewards r JOIN user_accounts a USING (user_id)
  WHERE a.customer_id IS NOT NULL AND r.reward_id IN (SELECT course FROM course_catalog) GROUP BY 1, 2),
pairs AS (
  SELECT b.ref_date, b.customer_id, b.state, b.f AS f_before, a.f AS f_after
  FROM h b JOIN h a ON a.customer_id = b.customer_id AND a.ref_date = b.ref_date + 29),
peers AS (SELECT ref_date, state, AVG(f_before) AS p_before, AVG(f_after) AS p_after FROM pairs GROUP BY 1, 2)
SELECT course, COUNT(*) AS finishes, AVG(f_before) AS days_before, AVG(f_after) AS days_after,
       AVG(p_before) AS peer_days_before, AVG(p_after) AS peer_days_after
FROM finish f JOIN pairs x ON x.customer_id = f.customer_id AND x.ref_date = f.day - 1
JOIN peers p ON p.ref_date = x.ref_date AND p.state IS NOT DISTINCT FROM x.state
GROUP BY 1
"""

COURSE_DROPOFF_SQL = """
WITH listed AS (SELECT DISTINCT course, episode_no FROM course_episodes),
done AS (
  SELECT c.user_id, l.course, l.episode_no, MAX(c.created_at) AS last_at
  FROM episode_completions c JOIN listed l ON l.course = c.course
   AND c.episode = l.course || '-ep' || CASE WHEN l.episode_no < 10 THEN '0' ELSE '' END || l.episode_no
  WHERE c.created_at < TIMESTAMP '2025-10-01' GROUP BY 1, 2, 3),
tops AS (SELECT user_id, course, MAX(episode_no) AS top, MAX(last_at) AS last_at FROM done GROUP BY 1, 2),
ends AS (SELECT course, MAX(episode_no) AS last_no FROM listed GROUP BY 1)
SELECT l.course, l.episode_no,
       (SELECT COUNT(*) FROM tops t WHERE t.course = l.course) AS learners,
       (SELECT COUNT(*) FROM done d WHERE d.course = l.course AND d.episode_no = l.episode_no) AS finished,
       (SELECT COUNT(*) FROM tops t JOIN ends e USING (course) WHERE t.course = l.course AND t.top = l.episode_no
         AND t.top < e.last_no AND t.last_at < TIMESTAMP '2025-09-03') AS stopped
FROM listed l
"""
