"""Per-member order aggregates kept current as order rows stream in.

Both streams are update-mode aggregations whose state lives in the query's
checkpoint, so a restart resumes from the last committed batch without
losing or double-counting rows.  The aggregation keeps map-side partial
aggregation: a hot member's rows are combined inside each task of a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import integer_text
from ..operators.aggregates import most_frequent_value
from ..operators.joins import match_tag
from .changelog import ChangelogSink, Snapshot, current_rows

LATEST_ORDER_SCHEMA = T.StructType([
    T.StructField("memberid", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("last_finish", T.LongType()),
])

PAYMENT_COUNT_SCHEMA = T.StructType([
    T.StructField("memberid", T.StringType()),
    T.StructField("paymentcode", T.StringType()),
    T.StructField("count", T.LongType()),
])


# State store kept on local disk by RocksDB: per-member state of a large
# member base does not fit in executor memory with the default store.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one.

    The choice is recorded in a query's checkpoint at its first start, so it
    must be made before then.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)


def start_changelog(agg: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool,
                    processing_time: str | None) -> StreamingQuery:
    """Start a streaming aggregation that appends its changed rows to a changelog."""
    use_disk_state_store(agg.sparkSession)
    sink = ChangelogSink(sink_path)
    sink.seed(agg.sparkSession, agg.schema)
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(sink)
              .option("checkpointLocation", checkpoint_path))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_latest_order_stream(orders: DataFrame, sink_path: str, checkpoint_path: str,
                              available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Order count and latest valid finish time per member, as a changelog."""
    agg = (orders.where(F.col("memberid").isNotNull())
           .groupBy("memberid")
           .agg(F.count(F.lit(1)).alias("orders"),
                F.max(integer_text(F.col("finishtime"))).alias("last_finish")))
    return start_changelog(agg, sink_path, checkpoint_path, available_now, processing_time)


def latest_orders(spark: SparkSession, sink_path: str,
                  snapshot: Snapshot | None = None) -> DataFrame:
    """Current per-member order aggregates from the changelog."""
    return current_rows(spark, sink_path, ["memberid"], LATEST_ORDER_SCHEMA, snapshot)


def start_payment_count_stream(orders: DataFrame, sink_path: str, checkpoint_path: str,
                               available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Rows per member and exact payment code, as a changelog."""
    agg = (orders.where(F.col("memberid").isNotNull())
           .groupBy("memberid", "paymentcode").agg(F.count(F.lit(1)).alias("count")))
    return start_changelog(agg, sink_path, checkpoint_path, available_now, processing_time)


def current_pay_type(spark: SparkSession, sink_path: str, children: DataFrame,
                     on_unmatched: str = "drop", snapshot: Snapshot | None = None) -> DataFrame:
    """Each member's most used payment label from the current counts."""
    counts = current_rows(spark, sink_path, ["memberid", "paymentcode"], PAYMENT_COUNT_SCHEMA,
                          snapshot)
    best = most_frequent_value(counts, "memberid", "paymentcode")
    return match_tag(best, "paymentcode", children, "payment", key="memberid",
                     on_unmatched=on_unmatched)
