"""The activity feed: browse and click events in one searchable shape.

Both event tables are filtered on their load day first (partition pruning on
a ``dt``-partitioned table, row-group skipping on plain files), projected to
the same 16 columns and appended.  Nothing here shuffles except the
reports that group the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import contains_all_terms, search_text, split_terms
from ..sources.tables import scan_events_since
from .aggregates import count_per_user_value, most_frequent_value

# Event kind of each source, as stored in the feed: English and Chinese names.
BROWSE_EVENT = ("page_browse", "页面浏览")
CLICK_EVENT = ("app_click", "app点击")

# Browse rows kept in the feed carry exactly this event value.
BROWSE_EVENT_FILTER = "page_browse"

FEED_COLUMNS = ("user_id", "user_name", "phone", "device_id", "event_ename", "event_cname",
                "platform", "exam_name", "province", "city", "act_time", "ip", "dt",
                "core_attributes", "additive_attribute", "text_attribute")


def _normalize(df: DataFrame, event: tuple[str, str], additive_col: str,
               extra: tuple[str, ...] = ()) -> DataFrame:
    base = df.select(
        "user_id", "user_name", "phone", "device_id",
        F.lit(event[0]).alias("event_ename"), F.lit(event[1]).alias("event_cname"),
        F.col("platfrom").alias("platform"),
        "exam_name", "province", "city", "act_time", "ip", "dt",
        F.col("page_type").alias("core_attributes"),
        F.col(additive_col).alias("additive_attribute"),
        *extra)
    text = search_text([F.col(c) for c in FEED_COLUMNS[:-1]])
    return base.select(*FEED_COLUMNS[:-1], text.alias("text_attribute"), *extra)


def normalize_browse(browse: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Browse rows with event exactly ``page_browse`` in feed shape."""
    kept = browse.where(F.col("event") == F.lit(BROWSE_EVENT_FILTER))
    return _normalize(kept, BROWSE_EVENT, "source_type", extra)


def normalize_click(click: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every click row in feed shape; ``colume_type`` is the extra attribute."""
    return _normalize(click, CLICK_EVENT, "colume_type", extra)


def activity_feed(browse: DataFrame, click: DataFrame, since: str,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Browse and click rows loaded on ``since`` or later, repeats kept."""
    return normalize_browse(scan_events_since(browse, since), extra).unionByName(
        normalize_click(scan_events_since(click, since), extra))


def with_row_origin(scan: DataFrame, source: str, anchor: str | None = None) -> DataFrame:
    """Add ``doc_id``: a stable id of each row of a file scan.

    The id hashes the source name, the file's path and the row's position in
    its file, so repeated rows get distinct ids, every run over the same files
    gives the same ids, and no shuffle is needed.  With ``anchor`` (the name
    of the table's folder or file) only the part of the path after it counts,
    so ids survive moving the whole table; partition folders stay part of the
    path, as files in different partitions may share a name.  ``scan`` must
    be a plain file read (the hidden ``_metadata`` column is taken from it).
    """
    path = F.col("_metadata.file_path")
    if anchor:
        path = F.substring_index(path, anchor, -1)
    origin = F.concat_ws("|", F.lit(source), path, F.col("_metadata.row_index").cast("string"))
    return scan.select("*", F.sha2(origin, 256).alias("doc_id"))


def activity_feed_with_ids(browse_scan: DataFrame, click_scan: DataFrame, since: str,
                           anchors: tuple[str | None, str | None] = (None, None)) -> DataFrame:
    """The feed with a stable, unique ``doc_id`` first.

    ``anchors`` are the table folder (or file) names of the two scans; see
    ``with_row_origin``.
    """
    feed = activity_feed(with_row_origin(browse_scan, "browse", anchors[0]),
                         with_row_origin(click_scan, "click", anchors[1]), since, extra=("doc_id",))
    return feed.select("doc_id", *FEED_COLUMNS)


def feed_daily_activity(feed: DataFrame) -> DataFrame:
    """Events and distinct users per load day, event kind and platform."""
    return (feed.groupBy("dt", "event_ename", "platform")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users")))


def event_activity(browse: DataFrame, click: DataFrame) -> DataFrame:
    """``(user_id, act_time)`` of every browse and click row, repeats kept."""
    return (browse.select("user_id", "act_time")
            .unionByName(click.select("user_id", "act_time")))


def _active_days(browse: DataFrame, click: DataFrame) -> DataFrame:
    events = event_activity(browse, click).where(
        F.col("user_id").isNotNull() & F.col("act_time").isNotNull())
    return events.select(F.substring("act_time", 1, 10).alias("day"), "user_id")


def daily_active_users(browse: DataFrame, click: DataFrame) -> DataFrame:
    """Distinct users per event day (first ten characters of ``act_time``)."""
    return (_active_days(browse, click).groupBy("day")
            .agg(F.count_distinct("user_id").alias("active_users")))


def approx_daily_active_users(browse: DataFrame, click: DataFrame,
                              rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per event day.

    ``rsd`` is the relative standard deviation of the sketch; the default
    keeps every day well inside a 5% error bound.  Sketches merge map-side,
    so each task sends one small sketch per day to the shuffle.
    """
    return (_active_days(browse, click).groupBy("day")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("estimate")))


def user_last_active(browse: DataFrame, click: DataFrame) -> DataFrame:
    """Latest ``act_time`` (text order) and event count per user."""
    return (event_activity(browse, click).where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("act_time").alias("last_act_time"),
                 F.count(F.lit(1)).alias("events")))


def _late_rows(df: DataFrame, source: str) -> DataFrame:
    event_day = F.try_to_date(F.substring("act_time", 1, 10), "yyyy-MM-dd")
    load_day = F.try_to_date(F.col("dt"), "yyyyMMdd")
    return (df.select("dt", event_day.alias("_event"), load_day.alias("_load"))
            .where(F.col("_load") > F.col("_event"))
            .select(F.lit(source).alias("source"), "dt",
                    F.datediff("_load", "_event").alias("_lag")))


def late_event_rows(browse: DataFrame, click: DataFrame) -> DataFrame:
    """Per source and load day: rows loaded after the day they happened."""
    return (_late_rows(browse, "browse").unionByName(_late_rows(click, "click"))
            .groupBy("source", "dt")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def feed_text_search(feed: DataFrame, query: str) -> DataFrame:
    """Feed rows whose search text contains every query term, any case."""
    return (feed.where(contains_all_terms(F.col("text_attribute"), split_terms(query)))
            .select("user_id", "act_time", "event_ename", "text_attribute"))


def user_top_page_type(browse: DataFrame) -> DataFrame:
    """Each user's most browsed page type and its view count."""
    views = browse.where(F.col("event") == F.lit(BROWSE_EVENT_FILTER))
    counts = count_per_user_value(views, "user_id", "page_type", "views")
    return most_frequent_value(counts, "user_id", "page_type", "views")
