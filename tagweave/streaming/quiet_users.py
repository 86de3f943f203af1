"""Alerts for users gone quiet, kept right while events arrive in any order.

No two events of one week lie more than seven days apart, so a silence of
that length can only begin with a user's last event of a week and end with the
first one of a later week.  The stream keeps these two for each user and
week, however many events there are.  Rows that come late or twice change
them only where they should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_time
from .changelog import Snapshot, current_rows
from .order_streams import start_changelog

QUIET_SECONDS = 7 * 86_400

ACTIVE_WEEK_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("week", T.LongType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
])


def start_active_week_stream(events: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """First and last ``act_time`` of each user and week, as a changelog.

    Rows without a user or a time are left out.  A week's state is never
    dropped, as a late row may still split or shorten any silence.
    """
    week = F.floor(F.unix_seconds(utc_time("act_time")) / QUIET_SECONDS)
    agg = (events.where(F.col("user_id").isNotNull() & utc_time("act_time").isNotNull())
           .groupBy("user_id", week.alias("week")).agg(F.min("act_time").alias("first"), F.max("act_time").alias("last")))
    return start_changelog(agg, sink_path, checkpoint_path, available_now, processing_time)


def quiet_users(spark: SparkSession, sink_path: str, snapshot: Snapshot | None = None) -> DataFrame:
    """``user_id, quiet_since, back_at`` of every silence of more than seven days known by now.

    A silence shows as soon as the latest event of any user lies that far
    behind it, with ``back_at`` null until the user returns.  An alert that a
    late row contradicts is gone or changed in the next reading.
    """
    weeks = current_rows(spark, sink_path, ["user_id", "week"], ACTIVE_WEEK_SCHEMA, snapshot)
    latest = weeks.agg(F.max("last")).first()[0]
    following = F.lead("first").over(Window.partitionBy("user_id").orderBy("week"))
    silences = weeks.select("user_id", F.col("last").alias("quiet_since"), following.alias("back_at"))
    until = F.unix_seconds(utc_time("until"))
    return (silences.withColumn("until", F.coalesce("back_at", F.lit(latest).cast("string")))
            .where(until - F.unix_seconds(utc_time("quiet_since")) > QUIET_SECONDS).drop("until"))
