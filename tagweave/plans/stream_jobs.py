"""Streaming jobs run to completion over the tables read as streams.

Each job starts its streaming query with an ``availableNow`` trigger (process
everything present, then stop), waits for it and returns the sink's current
content.  In production the same ``start_*`` functions run with a processing
time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.catalog import children_of
from ..session import fresh_path
from ..sources.tables import TableDirectory
from ..streaming.feed_stream import start_feed_stream
from ..streaming.quiet_users import quiet_users, start_active_week_stream
from ..streaming.order_streams import (current_pay_type, latest_orders,
                                       start_latest_order_stream, start_payment_count_stream)


def activity_feed_stream(spark: SparkSession, base_dir: str, since: str,
                         sink_path: str | None = None,
                         checkpoint_path: str | None = None) -> DataFrame:
    """The activity feed built by a streaming query over both event tables."""
    tables = TableDirectory(spark, base_dir)
    sink = sink_path or fresh_path(spark, "feed-stream")
    query = start_feed_stream(tables.stream("browse_clean"), tables.stream("app_click_clean"),
                              since, sink, checkpoint_path or sink + "-checkpoint")
    query.awaitTermination()
    return spark.read.parquet(sink)


def latest_order_stream(spark: SparkSession, base_dir: str, sink_path: str | None = None,
                        checkpoint_path: str | None = None) -> DataFrame:
    """Per-member order count and latest finish time, kept by a stream."""
    tables = TableDirectory(spark, base_dir)
    sink = sink_path or fresh_path(spark, "latest-orders")
    query = start_latest_order_stream(tables.stream("member_orders"), sink,
                                      checkpoint_path or sink + "-checkpoint")
    query.awaitTermination()
    return latest_orders(spark, sink)


def pay_type_stream(spark: SparkSession, base_dir: str, sink_path: str | None = None,
                    checkpoint_path: str | None = None) -> DataFrame:
    """Each member's most used payment label, kept by a stream of orders."""
    tables = TableDirectory(spark, base_dir)
    sink = sink_path or fresh_path(spark, "payment-counts")
    query = start_payment_count_stream(tables.stream("member_orders"), sink,
                                       checkpoint_path or sink + "-checkpoint")
    query.awaitTermination()
    return current_pay_type(spark, sink, children_of(tables.table("tag_catalog"), 356))


def quiet_user_alerts(spark: SparkSession, base_dir: str, sink_path: str | None = None,
                      checkpoint_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silences of more than seven days, from browse and click events read as streams."""
    tables = TableDirectory(spark, base_dir)
    sink = sink_path or fresh_path(spark, "active-weeks")
    browse, click = (tables.stream(name, max_files_per_trigger).select("user_id", "act_time")
                     for name in ("browse_clean", "app_click_clean"))
    start_active_week_stream(browse.unionByName(click), sink, checkpoint_path or sink + "-checkpoint").awaitTermination()
    return quiet_users(spark, sink)


QUIET_USER_ALERTS_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, act_time, epoch(TRY_STRPTIME(act_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM (SELECT user_id, act_time FROM browse_clean UNION ALL SELECT user_id, act_time FROM app_click_clean)
  WHERE user_id IS NOT NULL AND regexp_full_match(act_time, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')),
n AS (
  SELECT *, lead(act_time) OVER w AS back_at, coalesce(lead(t) OVER w, (SELECT max(t) FROM e)) AS until
  FROM e WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t))
SELECT user_id, act_time AS quiet_since, back_at FROM n WHERE until - t > 604800
"""

LATEST_ORDERS_SQL = """
SELECT memberid, count(*) AS orders,
       max(CASE WHEN regexp_full_match(finishtime, '[+-]?[0-9]+')
                THEN TRY_CAST(finishtime AS BIGINT) END) AS last_finish
FROM member_orders WHERE memberid IS NOT NULL GROUP BY memberid
"""
