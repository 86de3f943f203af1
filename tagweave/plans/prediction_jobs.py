"""Which members will order again soon, learned from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import SECONDS_PER_DAY, as_date, valid_epoch
from ..session import fresh_path
from ..sources.stores import stage_table
from ..sources.tables import TableDirectory
from .tag_jobs import save_labels

# Days ahead for which an order is predicted.
HORIZON_DAYS = 30
# Days before the day of prediction over which orders are counted.
SPANS = (30, 90, 365)
FEATURES = ("orders", "recency", "tenure", *(f"orders_{days}" for days in SPANS))


def _epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def order_habits(orders: DataFrame, day: dt.date) -> DataFrame:
    """``memberid`` and ``FEATURES`` of every member with an order finished before ``day``.

    Numbers of orders and days enter by their logarithm.  Only rows finished
    before ``day`` are used.
    """
    start = _epoch(day)
    finished = (orders.select("memberid", valid_epoch("finishtime").alias("time"))
                .where(F.col("memberid").isNotNull() & (F.col("time") < start)))

    def log_days(time: str) -> Column:
        return F.log1p((F.lit(float(start)) - F.col(time)) / SECONDS_PER_DAY)

    counts = [F.count_if(F.col("time") >= start - days * SECONDS_PER_DAY).alias(f"orders_{days}") for days in SPANS]
    return (finished.groupBy("memberid").agg(F.count("*").alias("orders"), F.min("time").alias("first"),
                                             F.max("time").alias("last"), *counts)
            .select("memberid", log_days("last").alias("recency"), log_days("first").alias("tenure"),
                    *[F.log1p(c).alias(c) for c in FEATURES if c.startswith("orders")]))


def learn_buyers(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                 model_path: str | None = None) -> PipelineModel:
    """Learn who orders again within 30 days, save the model and return it.

    Members are seen as they were 30 days before ``as_of``; those with an
    order since then are the buyers.
    """
    orders, day = TableDirectory(spark, base_dir).table("member_orders"), as_date(as_of)
    past = day - dt.timedelta(days=HORIZON_DAYS)
    buyers = (orders.where(valid_epoch("finishtime").between(_epoch(past), _epoch(day) - 1) & F.col("memberid").isNotNull())
              .select("memberid", F.lit(1.0).alias("label")).distinct())
    # Learning passes over its rows many times.
    rows = stage_table(spark, order_habits(orders, past).join(buyers, "memberid", "left").fillna(0.0, ["label"]), "order-habits")
    if rows.isEmpty():
        raise ValueError(f"no orders finished before {past} to learn from")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
                             StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                             LogisticRegression(regParam=0.001)]).fit(rows)
    model.save(model_path or fresh_path(spark, "buyers-model"))
    return model


def score_buyers(spark: SparkSession, base_dir: str, model: PipelineModel, as_of: str | dt.date | None = None) -> DataFrame:
    """``userId, likelihood`` that each member orders within 30 days from ``as_of`` on, saved into the profile.

    ``model`` may have been learned on another day (``PipelineModel.load``).
    """
    tables = TableDirectory(spark, base_dir)
    scored = model.transform(order_habits(tables.table("member_orders"), as_date(as_of)))
    return save_labels(tables, scored.select(F.col("memberid").alias("userId"),
                                             vector_to_array("probability")[1].alias("likelihood")), None, None)


def likely_buyers(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Learn from the orders before ``as_of`` which members will order again, and score them all."""
    return score_buyers(spark, base_dir, learn_buyers(spark, base_dir, as_of), as_of)
