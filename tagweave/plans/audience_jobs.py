"""Audience reports: activity by profile label, buyers' labels, retention and shared accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import activity as act
from ..operators.groups import shared_contact_groups
from ..operators.profile import PROFILE_COLUMNS, labels_by_tag
from ..session import fresh_path
from ..sources.stores import save_table
from ..sources.tables import TableDirectory
from .feed_jobs import ALL_ACTIVITY_SQL


def activity_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed events and users by the labels that users held when the events happened.

    An event takes its user's labels from the last profile build up to its
    day.  Events are counted per user, day and kind before they meet the
    builds.
    """
    tables = TableDirectory(spark, base_dir)
    builds = tables.table("profile_snapshots")
    days = [row[0] for row in builds.select("dt").distinct().collect()]   # one for each build
    browse = tables.table("browse_clean").where(F.col("event") == act.BROWSE_EVENT[0])
    events = (browse.select("user_id", "act_time", F.lit(act.BROWSE_EVENT[0]).alias("event_ename"))
              .unionByName(tables.table("app_click_clean").select(
                  "user_id", "act_time", F.lit(act.CLICK_EVENT[0]).alias("event_ename"))))
    day = F.regexp_replace(F.substring("act_time", 1, 10), "-", "")
    in_force = F.array_max(F.filter(F.array(*map(F.lit, days)).cast("array<string>"), lambda build: build <= F.col("_day")))
    counted = (events.groupBy("user_id", day.alias("_day"), "event_ename").agg(F.count("*").alias("_n"))
               .withColumn("dt", in_force))
    labelled = counted.join(builds.withColumnRenamed("userId", "user_id"), ["user_id", "dt"], "left")
    return (labelled.select("user_id", "event_ename", "_n", labels_by_tag())
            .groupBy("tag", "label", "event_ename", "user_id").agg(F.sum("_n").alias("_n"))
            .groupBy("tag", "label", "event_ename").agg(F.sum("_n").alias("events"), F.count("user_id").alias("users")))


def audience_portrait(spark: SparkSession, base_dir: str, column: str = "buy_button") -> DataFrame:
    """How much more common each profile label is among users who clicked ``column`` than among all.

    ``preference`` is 100 where a label is equally common in both.
    """
    tables = TableDirectory(spark, base_dir)
    clicked = (tables.table("app_click_clean").where(F.col("colume_type") == column)
               .select(F.col("user_id").alias("userId"), F.lit(1).alias("_clicked")).distinct())
    counted = (tables.table("user_profile").join(clicked, "userId", "left").select("_clicked", labels_by_tag())
               .groupBy("tag", "label").agg(F.count("_clicked").alias("audience_users"), F.count("*").alias("all_users")))
    # One row per label is left, so these windows are small.
    tag = Window.partitionBy("tag")
    audience, everyone = F.sum("audience_users").over(tag), F.sum("all_users").over(tag)
    share = F.try_divide(F.col("audience_users").cast("double"), audience)
    return counted.withColumn("preference", 100 * share / (F.col("all_users") / everyone))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users first active on each day, and how many of them were active again days later."""
    tables = TableDirectory(spark, base_dir)
    text = F.substring("act_time", 1, 10)
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    active = (act.event_activity(tables.table("browse_clean"), tables.table("app_click_clean"))
              .select("user_id", day.alias("day")).where("user_id IS NOT NULL AND day IS NOT NULL"))
    # A user's set holds each calendar day once, however many events there are.
    users = active.groupBy("user_id").agg(F.min("day").alias("cohort"), F.collect_set("day").alias("days"))
    counted = (users.select("cohort", F.explode("days").alias("day"))
               .groupBy("cohort", F.date_diff("day", "cohort").alias("days_later")).agg(F.count("*").alias("users")))
    return counted.select(F.col("cohort").cast("string").alias("cohort_day"), "days_later", "users",
                          F.max("users").over(Window.partitionBy("cohort")).alias("cohort_users"))


def account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that may belong to one person: linked by a shared mobile number or email."""
    return shared_contact_groups(TableDirectory(spark, base_dir).table("user_detail"))


# Each daily summary keeps up to 2 ** this many hashed users, which holds errors to about 1 in 100.
SUMMARY_SIZE = 14


def save_exam_summaries(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Save a sketch of the users of each exam, kind of activity and load day to the new location ``path``.

    A sketch has a greatest size, however many users it covers.
    """
    tables = TableDirectory(spark, base_dir)
    events = [tables.table(table).select("exam_name", "dt", "user_id", F.lit(kind).alias("kind"))
              for table, kind in (("browse_clean", "browse"), ("app_click_clean", "click"))]
    # Sketches pass over empty text, which is a user like any other here.
    user = F.concat(F.lit("u"), "user_id")
    return save_table(events[0].unionByName(events[1]).where("user_id IS NOT NULL AND exam_name IS NOT NULL")
                      .groupBy("exam_name", "kind", "dt").agg(F.theta_sketch_agg(user, SUMMARY_SIZE).alias("users")), path)


def reach_from_summaries(summaries: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """``exam_name, browsers, clickers, both``: estimated users of each exam in a range of load days."""
    def users(kind: str) -> Column:
        return F.theta_union_agg(F.when(F.col("kind") == kind, F.col("users")), SUMMARY_SIZE).alias(kind)

    def estimate(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    return (summaries.where(F.col("dt").between(from_day, to_day)).groupBy("exam_name").agg(users("browse"), users("click"))
            .select("exam_name", estimate("browse").alias("browsers"), estimate("click").alias("clickers"),
                    estimate(F.theta_intersection("browse", "click")).alias("both")))


def exam_reach(spark: SparkSession, base_dir: str, from_day: str = "20240610", to_day: str = "20240623",
               summary_path: str | None = None) -> DataFrame:
    """Users that each exam reached by browsing, clicking and both, from daily summaries."""
    path = summary_path or fresh_path(spark, "exam-summaries")
    return reach_from_summaries(save_exam_summaries(spark, base_dir, path), from_day, to_day)


def _by_label_sql(columns: str, table: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS tag, {c} AS label, {columns} FROM {table} GROUP BY ALL"
                                for c in PROFILE_COLUMNS)


ACTIVITY_BY_LABEL_SQL = f"""
WITH e AS (
  SELECT user_id, 'page_browse' AS event_ename, replace(substr(act_time, 1, 10), '-', '') AS day
  FROM browse_clean WHERE event = 'page_browse'
  UNION ALL
  SELECT user_id, 'app_click', replace(substr(act_time, 1, 10), '-', '') FROM app_click_clean),
d AS (
  SELECT e.day, max(b.dt) AS dt FROM (SELECT DISTINCT day FROM e) e
  JOIN (SELECT DISTINCT dt FROM profile_snapshots) b ON b.dt <= e.day GROUP BY e.day),
j AS (
  SELECT e.user_id, e.event_ename, p.* FROM e LEFT JOIN d ON d.day = e.day
  LEFT JOIN profile_snapshots p ON p.dt = d.dt AND p.userId = e.user_id)
{_by_label_sql("event_ename, count(*) AS events, count(DISTINCT user_id) AS users", "j")}
"""

AUDIENCE_PORTRAIT_SQL = f"""
WITH p AS (
  SELECT *, userId IN (SELECT user_id FROM app_click_clean WHERE colume_type = 'buy_button' AND user_id IS NOT NULL)
            AS bought FROM user_profile),
c AS ({_by_label_sql("count(*) FILTER (WHERE bought) AS audience_users, count(*) AS all_users", "p")})
SELECT *, 100.0 * audience_users / nullif((SELECT count(*) FROM p WHERE bought), 0)
          / (CAST(all_users AS DOUBLE) / (SELECT count(*) FROM p)) AS preference FROM c
"""

USER_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id, CAST(TRY_STRPTIME(substr(act_time, 1, 10), '%Y-%m-%d') AS DATE) AS day
  FROM ({ALL_ACTIVITY_SQL}) WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort FROM a WHERE day IS NOT NULL GROUP BY user_id),
n AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS VARCHAR) AS cohort_day, CAST(a.day - c.cohort AS INTEGER) AS days_later,
       count(*) AS users, any_value(n.cohort_users) AS cohort_users
FROM a JOIN c USING (user_id) JOIN n ON n.cohort = c.cohort WHERE a.day IS NOT NULL GROUP BY 1, 2
"""

EXAM_REACH_SQL = """
WITH e AS (
  SELECT exam_name, user_id, 1 AS browsed, 0 AS clicked, dt FROM browse_clean
  UNION ALL SELECT exam_name, user_id, 0, 1, dt FROM app_click_clean),
u AS (
  SELECT exam_name, user_id, max(browsed) AS browsed, max(clicked) AS clicked FROM e
  WHERE user_id IS NOT NULL AND exam_name IS NOT NULL AND dt BETWEEN '20240610' AND '20240623' GROUP BY ALL)
SELECT exam_name, sum(browsed) AS browsers, sum(clicked) AS clickers, sum(browsed * clicked) AS both, count(*) AS users
FROM u GROUP BY exam_name
"""
