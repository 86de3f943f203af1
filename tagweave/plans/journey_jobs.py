"""What users do over time: sessions, the way to an order, and lasting interests."""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, utc_time, valid_epoch
from ..operators.activity import BROWSE_EVENT_FILTER
from ..operators.timeline import sessions, with_nearest
from ..sources.profiles import latest_build, profile_home, save_build
from ..sources.tables import TableDirectory

# Longest time from a view to the order that it counts for.
FUNNEL_SECONDS = 30 * 86_400

# Days in which activity loses half of its worth.
HALF_LIFE_DAYS = 7


def user_sessions(spark: SparkSession, base_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's browse and click activity, split where more than ``gap_seconds`` pass without an event."""
    tables, columns = TableDirectory(spark, base_dir), ("user_id", "act_time", "page_type")
    return sessions(tables.table("browse_clean").select(*columns)
                    .unionByName(tables.table("app_click_clean").select(*columns)), gap_seconds)


def _views(browse: DataFrame) -> DataFrame:
    """Page views with a user and a time, and the time in epoch seconds."""
    time = F.unix_seconds(utc_time("act_time"))
    return (browse.where(F.col("event") == BROWSE_EVENT_FILTER)
            .select("user_id", "act_time", "page_type", time.alias("time")).where("user_id IS NOT NULL AND time IS NOT NULL"))


def order_last_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page that each member viewed last before each of their orders, however long before."""
    tables = TableDirectory(spark, base_dir)
    orders = (tables.table("member_orders").where("memberid IS NOT NULL")
              .groupBy(F.col("memberid").alias("user_id"), "id").agg(F.max(valid_epoch("finishtime")).alias("time"))
              .where("time IS NOT NULL"))
    views = (_views(tables.table("browse_clean")).groupBy("user_id", "time")
             .agg(F.min("page_type").alias("page_type"), F.first("act_time").alias("act_time")))
    return with_nearest(orders, views, "user_id", "time", "view").select(
        F.col("user_id").alias("memberid"), "id", F.col("time").alias("finishtime"), "view.page_type", "view.act_time")


def purchase_funnel(spark: SparkSession, base_dir: str, column: str = "buy_button") -> DataFrame:
    """Users who viewed each page type, then clicked ``column``, then finished an order within 30 days.

    From any view the next click, and from that click the next order, are the
    ones that come soonest, so no others need to be looked at.
    """
    tables = TableDirectory(spark, base_dir)
    views = _views(tables.table("browse_clean")).select("user_id", "page_type", "time").distinct()
    clicks = (tables.table("app_click_clean").where(F.col("colume_type") == column)
              .select("user_id", F.unix_seconds(utc_time("act_time")).alias("time")).dropna().distinct())
    orders = (tables.table("member_orders")
              .select(F.col("memberid").alias("user_id"), valid_epoch("finishtime").alias("time")).dropna().distinct())
    clicks = with_nearest(clicks, orders, "user_id", "time", "order", after=True).select(
        "user_id", "time", F.col("order.time").alias("ordered"))
    found = with_nearest(views, clicks, "user_id", "time", "click", after=True)

    def in_time(moment: str) -> Column:
        return F.coalesce(F.col(moment) - F.col("time") <= FUNNEL_SECONDS, F.lit(False))

    return (found.groupBy("page_type", "user_id")
            .agg(F.bool_or(in_time("click.time")).alias("pressed"), F.bool_or(in_time("click.ordered")).alias("ordered"))
            .groupBy("page_type").agg(F.count("*").alias("viewers"), F.count_if("pressed").alias("pressed"),
                                      F.count_if("ordered").alias("ordered")))


def save_interests(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                   loaded_to: str | None = None, home: str | None = None) -> DataFrame:
    """Carry each user's interest in each exam on to ``as_of`` and save the scores.

    A view or click is worth 1 on its day and half as much after each
    ``HALF_LIFE_DAYS``.  The last saved scores fade by the days since, and the
    rows that they don't count yet are added: those that happened since, and
    late ones loaded since.  ``loaded_to`` is the last load day (``yyyyMMdd``)
    to read, all by default.  Scores are kept in ``home``, one build a day;
    runs over the same tables share one unless they are given another.
    """
    tables, day, home = TableDirectory(spark, base_dir), as_date(as_of), home or profile_home(spark, base_dir, "exam-interests")
    browse, clicks = tables.table("browse_clean"), tables.table("app_click_clean")
    columns = ("user_id", "exam_name", "act_time", "dt")
    text = F.substring("act_time", 1, 10)
    events = (browse.where(F.col("event") == BROWSE_EVENT_FILTER).select(*columns).unionByName(clicks.select(*columns))
              .withColumn("day", F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text).try_cast("date"))
              .where((F.col("day") < F.lit(day)) & F.col("user_id").isNotNull() & (F.col("exam_name") != "")))
    if loaded_to:
        events = events.where(F.col("dt") <= loaded_to)
    last = latest_build(spark, home, day - dt.timedelta(days=1))
    parts = []
    if last is not None:
        # Every row of a build names its day and the last load day that it counts.
        known = last.select("as_of", "loaded_to").first()
        if known:
            events = events.where((F.col("day") >= F.lit(known["as_of"])) | (F.col("dt") > F.lit(known["loaded_to"])))
            fade = 0.5 ** ((day - known["as_of"]).days / HALF_LIFE_DAYS)
            parts = [last.select("user_id", "exam_name", (F.col("score") * fade).alias("score"))]
    worth = F.pow(F.lit(0.5), F.date_diff(F.lit(day), "day") / HALF_LIFE_DAYS)
    scores = events.select("user_id", "exam_name", worth.alias("score"))
    for part in parts:
        scores = scores.unionByName(part)
    reached = loaded_to or max((table.agg(F.max("dt")).first()[0] or "" for table in (browse, clicks)))
    return save_build(scores.groupBy("user_id", "exam_name").agg(F.sum("score").alias("score"))
                      .withColumns({"as_of": F.lit(day), "loaded_to": F.lit(reached)}), home, day)


def exam_interests(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """How much each user cares about each exam on ``as_of``, with older activity fading.

    Scores are built up in two daily runs: the day before counts what was
    loaded by then, and ``as_of`` adds the rest.
    """
    day = as_date(as_of)
    before, home = day - dt.timedelta(days=1), profile_home(spark, base_dir, f"exam-interests-replay/{uuid4().hex}")
    save_interests(spark, base_dir, before, loaded_to=f"{before - dt.timedelta(days=1):%Y%m%d}", home=home)
    return save_interests(spark, base_dir, day, home=home).select("user_id", "exam_name", "score")


_TIMED_SQL = "CASE WHEN regexp_full_match(act_time, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d') " \
             "THEN CAST(epoch(TRY_STRPTIME(act_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END AS t"

_VIEWS_SQL = f"""
SELECT * FROM (SELECT user_id, act_time, page_type, {_TIMED_SQL} FROM browse_clean WHERE event = 'page_browse')
WHERE user_id IS NOT NULL AND t IS NOT NULL"""

_FINISHED_SQL = """
SELECT memberid, id, TRY_CAST(finishtime AS BIGINT) AS t FROM member_orders
WHERE memberid IS NOT NULL AND regexp_full_match(finishtime, '[0-9]{1,18}')"""

USER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT user_id, act_time, page_type, {_TIMED_SQL} FROM browse_clean
  UNION ALL SELECT user_id, act_time, page_type, {_TIMED_SQL} FROM app_click_clean),
g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g),
b AS (SELECT user_id, session, min(act_time) AS a, max(act_time) AS z, count(*) AS n FROM s GROUP BY ALL)
SELECT b.user_id, a, z, n, min(page_type) FILTER (WHERE act_time = a), min(page_type) FILTER (WHERE act_time = z)
FROM b JOIN s USING (user_id, session) GROUP BY b.user_id, session, a, z, n
"""

ORDER_LAST_PAGE_SQL = f"""
WITH o AS (SELECT memberid, id, max(t) AS t FROM ({_FINISHED_SQL}) GROUP BY ALL),
v AS (SELECT user_id, t, any_value(act_time) AS act_time, min(page_type) AS page_type FROM ({_VIEWS_SQL}) GROUP BY ALL)
SELECT o.memberid, o.id, o.t AS finishtime, v.page_type, v.act_time
FROM o ASOF LEFT JOIN v ON o.memberid = v.user_id AND o.t >= v.t
"""

PURCHASE_FUNNEL_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, page_type, t FROM ({_VIEWS_SQL})),
p AS (SELECT DISTINCT user_id, t FROM (SELECT user_id, {_TIMED_SQL} FROM app_click_clean WHERE colume_type = 'buy_button')
      WHERE t IS NOT NULL),
o AS (SELECT DISTINCT memberid, t FROM ({_FINISHED_SQL})),
x AS (
  SELECT p.user_id, p.t AS pressed, o.t AS ordered FROM p LEFT JOIN o ON o.memberid = p.user_id AND o.t >= p.t)
SELECT page_type, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (WHERE pressed <= v.t + {FUNNEL_SECONDS}) AS pressed,
       count(DISTINCT v.user_id) FILTER (WHERE ordered <= v.t + {FUNNEL_SECONDS}) AS ordered
FROM v LEFT JOIN x ON x.user_id = v.user_id AND x.pressed >= v.t GROUP BY page_type
"""

EXAM_INTERESTS_SQL = f"""
WITH e AS (
  SELECT user_id, exam_name, act_time FROM browse_clean WHERE event = 'page_browse'
  UNION ALL SELECT user_id, exam_name, act_time FROM app_click_clean),
d AS (
  SELECT *, DATE '2024-07-01' - CAST(TRY_STRPTIME(substr(act_time, 1, 10), '%Y-%m-%d') AS DATE) AS age
  FROM e WHERE user_id IS NOT NULL AND exam_name != '')
SELECT user_id, exam_name, sum(pow(0.5, age / {HALF_LIFE_DAYS})) AS score FROM d WHERE age > 0 GROUP BY ALL
"""
