"""Activity-feed jobs: the export, its restartable variant and feed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import activity as act
from ..session import fresh_path
from ..sources.stores import export_documents
from ..sources.tables import TableDirectory

# First load day of the bundled sample export.
SAMPLE_SINCE = "20240615"

# Name of the search index the feed is exported to.
FEED_INDEX = "user_active_list"


def _events(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = TableDirectory(spark, base_dir)
    return tables.table("browse_clean"), tables.table("app_click_clean")


def activity_feed(spark: SparkSession, base_dir: str, since: str) -> DataFrame:
    """The 16-column feed of browse and click events loaded since ``since``."""
    browse, click = _events(spark, base_dir)
    return act.activity_feed(browse, click, since)


def user_activity_feed(spark: SparkSession, base_dir: str, since: str,
                       index_path: str | None = None) -> DataFrame:
    """Build the feed and export it as documents of the activity index."""
    feed = activity_feed(spark, base_dir, since)
    export_documents(feed, index_path or fresh_path(spark, FEED_INDEX), bulk_index=FEED_INDEX)
    return feed


FEED_DOC_SCHEMA = T.StructType([T.StructField(c, T.StringType())
                                for c in ("doc_id",) + act.FEED_COLUMNS])


def feed_export_restart(spark: SparkSession, base_dir: str, since: str,
                        index_path: str | None = None) -> DataFrame:
    """Export the feed under stable document ids; return the exported rows.

    Ids derive from each row's file and position, so a stopped export run
    again writes the same documents and the index, read newest generation
    first (``read_documents`` with ``id_col``), holds each exactly once.
    """
    browse, click = _events(spark, base_dir)
    feed = act.activity_feed_with_ids(browse, click, since,
                                      anchors=("browse_clean.parquet", "app_click_clean.parquet"))
    path = index_path or fresh_path(spark, FEED_INDEX)
    export_documents(feed, path, id_col="doc_id", bulk_index=FEED_INDEX)
    return feed


def feed_daily_activity(spark: SparkSession, base_dir: str, since: str) -> DataFrame:
    """Feed events and distinct users per load day, event kind and platform."""
    return act.feed_daily_activity(activity_feed(spark, base_dir, since))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per event day over browse and click events."""
    return act.daily_active_users(*_events(spark, base_dir))


def approx_daily_active_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Sketch-based estimate of distinct users per event day."""
    return act.approx_daily_active_users(*_events(spark, base_dir), rsd=rsd)


def user_last_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest activity time and event count per user."""
    return act.user_last_active(*_events(spark, base_dir))


def late_event_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and load day, events loaded after the day they happened."""
    return act.late_event_rows(*_events(spark, base_dir))


def feed_text_search(spark: SparkSession, base_dir: str, since: str,
                     query: str = "teacher ANDROID") -> DataFrame:
    """Feed events whose search text holds every query term, any case."""
    return act.feed_text_search(activity_feed(spark, base_dir, since), query)


def user_top_page_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's most browsed page type: the favourite-page candidate."""
    browse, _ = _events(spark, base_dir)
    return act.user_top_page_type(browse)


def _feed_part_sql(table: str, event: tuple[str, str], additive: str, where: str) -> str:
    cols = ["user_id", "user_name", "phone", "device_id", f"'{event[0]}'", f"'{event[1]}'",
            "platfrom", "exam_name", "province", "city", "act_time", "ip", "dt", "page_type",
            additive]
    return (f"SELECT user_id, user_name, phone, device_id, '{event[0]}' AS event_ename, "
            f"'{event[1]}' AS event_cname, platfrom AS platform, exam_name, province, city, "
            f"act_time, ip, dt, page_type AS core_attributes, {additive} AS additive_attribute, "
            f"concat_ws(' ', {', '.join(cols)}) AS text_attribute FROM {table} WHERE {where}")


ACTIVITY_FEED_SQL = (
    _feed_part_sql("browse_clean", act.BROWSE_EVENT, "source_type",
                   f"dt >= '{SAMPLE_SINCE}' AND event = 'page_browse'")
    + "\nUNION ALL\n"
    + _feed_part_sql("app_click_clean", act.CLICK_EVENT, "colume_type", f"dt >= '{SAMPLE_SINCE}'"))

FEED_DAILY_ACTIVITY_SQL = f"""
SELECT dt, event_ename, platform, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({ACTIVITY_FEED_SQL}) GROUP BY dt, event_ename, platform
"""

ALL_ACTIVITY_SQL = """
SELECT user_id, act_time FROM browse_clean UNION ALL SELECT user_id, act_time FROM app_click_clean
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT substr(act_time, 1, 10) AS day, count(DISTINCT user_id) AS active_users
FROM ({ALL_ACTIVITY_SQL}) WHERE user_id IS NOT NULL AND act_time IS NOT NULL GROUP BY 1
"""

USER_LAST_ACTIVE_SQL = f"""
SELECT user_id, max(act_time) AS last_act_time, count(*) AS events
FROM ({ALL_ACTIVITY_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id
"""

LATE_EVENT_ROWS_SQL = """
WITH e AS (
  SELECT 'browse' AS source, dt, CAST(TRY_STRPTIME(substr(act_time, 1, 10), '%Y-%m-%d') AS DATE) AS ev,
         CAST(TRY_STRPTIME(dt, '%Y%m%d') AS DATE) AS ld FROM browse_clean
  UNION ALL
  SELECT 'click', dt, CAST(TRY_STRPTIME(substr(act_time, 1, 10), '%Y-%m-%d') AS DATE),
         CAST(TRY_STRPTIME(dt, '%Y%m%d') AS DATE) FROM app_click_clean)
SELECT source, dt, count(*) AS late_rows, CAST(max(ld - ev) AS INTEGER) AS max_lag_days
FROM e WHERE ld > ev GROUP BY source, dt
"""

TEXT_SEARCH_SQL = f"""
SELECT user_id, act_time, event_ename, text_attribute FROM ({ACTIVITY_FEED_SQL})
WHERE contains(lower(text_attribute), 'teacher') AND contains(lower(text_attribute), 'android')
"""

TOP_PAGE_TYPE_SQL = """
SELECT user_id, page_type, views FROM (
  SELECT user_id, page_type, views,
         row_number() OVER (PARTITION BY user_id ORDER BY views DESC, page_type ASC NULLS LAST) AS rn
  FROM (SELECT user_id, page_type, count(*) AS views FROM browse_clean
        WHERE event = 'page_browse' AND user_id IS NOT NULL GROUP BY user_id, page_type))
WHERE rn = 1
"""
