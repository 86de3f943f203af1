"""Member-value jobs: label members by the rank of their cluster (tag 400)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import children_of
from ..operators.clusters import (kmeans_clusters, member_order_features, modulo_clusters,
                                  rank_clusters as rank_by_centre)
from ..sources.stores import stage_table
from ..sources.tables import TableDirectory
from .tag_jobs import save_labels

# Business tag of the member-value labels; rules "0".."4" are cluster ranks.
MEMBER_VALUE_TAG = 400


def rank_clusters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Rank fixed member clusters (member id mod ``k``) by centre score.

    Centres are the mean order count and mean order amount of each cluster;
    every member gets the member-value label of its cluster's rank.
    """
    tables = TableDirectory(spark, base_dir)
    features = member_order_features(tables.table("member_orders"))
    members = modulo_clusters(features, "memberid", k)
    children = children_of(tables.table("tag_catalog"), MEMBER_VALUE_TAG)
    return rank_by_centre(members, "memberid", ["orders", "amount"], children)


def cluster_value_tag(spark: SparkSession, base_dir: str, k: int = 5, as_of=None, seed: int = 7,
                      profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Member-value labels, saved into the profile's column ``membervalue``."""
    tables = TableDirectory(spark, base_dir)
    return save_labels(tables, member_values(spark, tables, k, as_of, seed), profile_in, profile_out, "membervalue")


def member_values(spark: SparkSession, tables: TableDirectory, k: int = 5, as_of=None, seed: int = 7) -> DataFrame:
    """Cluster members by order behaviour and label them by cluster rank.

    Features are frequency (log of order count), monetary value (signed log
    of total amount) and recency (minus the log of days since the latest
    order; members without a valid finish time count as ten years idle), all
    standardised, so a higher coordinate always means a more valuable member.
    k-means groups the members; clusters are ranked by the coordinate sum of
    their centres and rank r takes the label whose rule is r.
    """
    feats = member_order_features(tables.table("member_orders"), as_of)
    amount = F.col("amount").cast("double")
    members = feats.select(
        "memberid",
        F.log1p(F.col("orders").cast("double")).alias("frequency"),
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("monetary"),
        (-F.log1p(F.greatest(F.coalesce(F.col("recency_days"), F.lit(3650)), F.lit(0))
                  .cast("double"))).alias("recency"))
    # k-means and the scaler pass over the features several times: stage them
    # once so the order aggregation is not recomputed on every pass.
    members = stage_table(spark, members, "member-features")
    clustered, zcols = kmeans_clusters(members, ["frequency", "monetary", "recency"], k, seed)
    children = children_of(tables.table("tag_catalog"), MEMBER_VALUE_TAG)
    return rank_by_centre(clustered, "memberid", zcols, children)


STAND_IN_CLUSTER_RANKS_SQL = """
WITH m AS (
  SELECT memberid, count(*) AS orders,
         coalesce(sum(TRY_CAST(orderamount AS DECIMAL(38,6))), 0) AS amount
  FROM member_orders WHERE memberid IS NOT NULL GROUP BY memberid),
c AS (
  SELECT memberid, CAST(((TRY_CAST(memberid AS BIGINT) % 5) + 5) % 5 AS INTEGER) AS cluster, orders, amount
  FROM m WHERE regexp_full_match(memberid, '[+-]?[0-9]+')),
centres AS (SELECT cluster, avg(orders) + avg(CAST(amount AS DOUBLE)) AS score FROM c GROUP BY cluster),
ranked AS (
  SELECT cluster, CAST(row_number() OVER (ORDER BY score DESC, cluster ASC) - 1 AS INTEGER) AS cluster_rank
  FROM centres),
labels AS (SELECT rule, arg_max(name, id) AS name FROM tag_catalog WHERE pid = 400 AND rule IS NOT NULL GROUP BY rule)
SELECT c.memberid AS userId, c.cluster, r.cluster_rank, l.name AS label
FROM c JOIN ranked r ON r.cluster = c.cluster LEFT JOIN labels l ON l.rule = CAST(r.cluster_rank AS VARCHAR)
"""
