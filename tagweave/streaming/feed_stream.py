"""The activity feed built continuously from streaming event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.activity import activity_feed


def start_feed_stream(browse: DataFrame, click: DataFrame, since: str, sink_path: str,
                      checkpoint_path: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append feed rows to a Parquet sink as event rows arrive.

    The transformation is stateless (filter, project, union), so rows may
    arrive late or in any order.  The file sink's commit log and the
    checkpoint make a stopped and restarted query neither lose nor duplicate
    rows.
    """
    feed = activity_feed(browse, click, since)
    writer = (feed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink_path)
