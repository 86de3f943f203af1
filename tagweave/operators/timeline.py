"""Events in the order of time: sessions, and what came last or next.

A key's events may be a large part of all rows.  They are first combined by
second, which leaves at most 86,400 rows a day for any key, and joins in time
work on one day of a key at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import SECONDS_PER_DAY, utc_time
from ..sources.stores import stage_table


def with_nearest(rows: DataFrame, events: DataFrame, key: str, time: str, name: str, after: bool = False) -> DataFrame:
    """``rows`` with ``name``: the latest of ``events`` with the same key at or before each row's time, as a struct.

    With ``after`` it is the first one at or after that time.  It is null
    where there is none.  ``events`` should have one row for each key and time;
    of several the greatest counts.  Times are whole seconds and, like keys,
    never null.

    Rows and events meet in cells of one key and day.  What the earlier days
    leave behind enters a cell as one more event, so no task gets the whole
    history of a key.
    """
    at = -F.col(time) if after else F.col(time)
    event = F.struct(at.alias("_at"), *events.columns)
    points = stage_table(rows.sparkSession, (
        rows.select(F.col(key).alias("_key"), at.alias("_at"), F.struct(*rows.columns).alias("_row"))
        .unionByName(events.select(F.col(key).alias("_key"), at.alias("_at"), event.alias("_event")), allowMissingColumns=True)
        .withColumn("_day", F.floor(F.col("_at") / SECONDS_PER_DAY))), "timeline")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    left = (points.groupBy("_key", "_day").agg(F.max("_event").alias("_last"))
            .select("_key", "_day", F.max("_last").over(earlier).alias("_event")).where("_event IS NOT NULL")
            .withColumn("_at", F.col("_event._at")))
    so_far = Window.partitionBy("_key", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (points.unionByName(left, allowMissingColumns=True)
            .select("_row", F.max("_event").over(so_far).dropFields("_at").alias(name)).where("_row IS NOT NULL")
            .select("_row.*", name))


def sessions(events: DataFrame, seconds: int = 1800) -> DataFrame:
    """Split each user's ``events`` (``user_id, act_time, page_type``) where more than ``seconds`` pass without one.

    Returns ``user_id, start_time, end_time, events, first_page, last_page``.
    Of several rows at a session's first or last second the smallest page
    counts, null last.  Rows without a user or a time are left out.
    """
    by_second = (events.where(F.col("user_id").isNotNull() & utc_time("act_time").isNotNull())
                 .groupBy("user_id", "act_time").agg(F.count("*").alias("n"), F.min("page_type").alias("page")))
    # Times are whole seconds, so half a second more keeps events that are exactly that far apart together.
    session = F.session_window(utc_time("act_time"), f"{seconds} seconds 500 milliseconds")
    return (by_second.groupBy("user_id", session)
            .agg(F.min("act_time").alias("start_time"), F.max("act_time").alias("end_time"), F.sum("n").alias("events"),
                 F.min_by("page", "act_time").alias("first_page"), F.max_by("page", "act_time").alias("last_page"))
            .drop("session_window"))
