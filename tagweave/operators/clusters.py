"""Member value groups: order features, clustering and cluster ranking.

Clusters are ranked by the coordinate sum of their centres, highest first,
and the rank (0, 1, ...) selects the label whose rule is that number.  The
ranking runs on one row per cluster; members are labelled by a broadcast of
those few rows, so the member table is never shuffled for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import days_since
from ..functions.text import integer_text
from ..sources.stores import stage_table
from .catalog import match_rules
from .joins import bounded_broadcast


def member_order_features(orders: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per non-null member: ``orders`` (rows, repeats included), ``amount``
    (sum of parseable ``orderamount``, 0 when none parse) and ``recency_days``
    (days from the latest valid finish time to ``as_of``, null if none)."""
    amount = F.col("orderamount").try_cast("decimal(38,6)")
    return (orders.where(F.col("memberid").isNotNull())
            .groupBy("memberid")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,6)")).alias("amount"),
                 F.max(integer_text(F.col("finishtime"))).alias("_latest"))
            .select("memberid", "orders", "amount",
                    days_since(F.col("_latest"), as_of).alias("recency_days")))


def modulo_clusters(members: DataFrame, key: str, k: int) -> DataFrame:
    """A fixed cluster assignment: integer keys go to cluster ``key mod k``."""
    ident = integer_text(F.col(key))
    return (members.where(ident.isNotNull())
            .withColumn("cluster", F.pmod(ident, F.lit(k)).cast("int")))


def rank_clusters(members: DataFrame, key: str, features: Sequence[str],
                  children: DataFrame, cluster_col: str = "cluster") -> DataFrame:
    """Label every member by the rank of its cluster.

    A cluster's centre is the mean of each feature over its members and its
    score the sum of those means.  Ranks start at 0 for the highest score,
    ties to the lower cluster number.  The label is the child whose rule
    equals the rank as text (highest id on repeats), null if none.
    Returns ``(userId, cluster, cluster_rank, label)``.
    """
    centres = members.groupBy(cluster_col).agg(
        *[F.avg(F.col(f)).cast("double").alias(f"_c{i}") for i, f in enumerate(features)])
    score = sum((F.col(f"_c{i}") for i in range(len(features))), F.lit(0.0))
    # One row per cluster: the ordering window is over k rows only.
    ranked = centres.select(
        cluster_col,
        (F.row_number().over(Window.orderBy(score.desc(), F.col(cluster_col).asc())) - 1)
        .cast("int").alias("cluster_rank"))
    rules = match_rules(children).select(F.col("rule").alias("_rule"), F.col("name").alias("label"))
    labelled = (ranked.join(bounded_broadcast(rules),
                            F.col("cluster_rank").cast("string") == F.col("_rule"), "left")
                .select(cluster_col, "cluster_rank", "label"))
    # Measuring and joining the staged rows doesn't aggregate the members again.
    labelled = stage_table(members.sparkSession, labelled, "cluster-ranks")
    return (members.select(F.col(key).cast("string").alias("userId"), cluster_col)
            .join(bounded_broadcast(labelled), cluster_col)
            .select("userId", F.col(cluster_col).cast("int").alias("cluster"), "cluster_rank", "label"))


def kmeans_clusters(members: DataFrame, features: Sequence[str], k: int, seed: int = 7,
                    max_iter: int = 30) -> tuple[DataFrame, list[str]]:
    """Cluster members with k-means on standardised features.

    Returns the members with ``cluster`` and one ``z_<feature>`` column per
    standardised feature (the space the centres live in), and the names of
    those columns.  Training is Spark ML's distributed k-means||.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True),
        KMeans(featuresCol="_z", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ])
    model = pipeline.fit(members)
    scored = model.transform(members)
    zcols = [f"z_{f}" for f in features]
    arr = vector_to_array(F.col("_z"))
    out = scored.select(*members.columns, F.col("cluster").cast("int").alias("cluster"),
                        *[arr[i].alias(z) for i, z in enumerate(zcols)])
    return out, zcols
