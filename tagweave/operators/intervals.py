"""Overlap of integer intervals within groups, by a sort-based sweep.

Pairs are found without comparing every interval with every other one of its
group: intervals are ranked by start, and for each interval a running maximum
over the sorted starts tells how far its overlapping successors reach.  The
work is one sort per group plus output-sized explosion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(intervals: DataFrame, group: str, id_col: str,
                      start: str, end: str) -> DataFrame:
    """All ordered pairs ``(group, id, other_id)`` of overlapping intervals.

    Intervals are inclusive ``[start, end]`` with ``start <= end``; two
    intervals of the same group overlap when they share at least one integer.
    Each overlapping pair appears twice, once from each side.
    """
    ranked = intervals.select(
        F.col(group).alias("_g"), F.col(id_col).alias("_id"),
        F.col(start).alias("_start"), F.col(end).alias("_end"),
        F.row_number().over(Window.partitionBy(group).orderBy(start, id_col)).alias("_rank"))
    # Starts are points carrying their rank; ends are queries asking for the
    # highest rank whose start is at or before them.  Points sort first on ties.
    points = ranked.select("_g", F.col("_start").alias("_pos"), F.lit(0).alias("_kind"),
                           F.col("_rank"), F.lit(None).cast("int").alias("_qrank"),
                           F.lit(None).cast(ranked.schema["_id"].dataType).alias("_qid"))
    queries = ranked.select("_g", F.col("_end").alias("_pos"), F.lit(1).alias("_kind"),
                            F.lit(None).cast("int").alias("_rank"), F.col("_rank").alias("_qrank"),
                            F.col("_id").alias("_qid"))
    sweep = Window.partitionBy("_g").orderBy("_pos", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reach = (points.unionByName(queries)
             .withColumn("_reach", F.max("_rank").over(sweep))
             .where((F.col("_kind") == 1) & (F.col("_reach") > F.col("_qrank"))))
    forward = reach.select(
        "_g", F.col("_qid").alias("_id"),
        F.explode(F.sequence(F.col("_qrank") + 1, F.col("_reach"))).alias("_orank"))
    others = ranked.select("_g", F.col("_rank").alias("_orank"), F.col("_id").alias("_oid"))
    pairs = forward.join(others, ["_g", "_orank"]).select("_g", "_id", "_oid")
    both = pairs.unionByName(pairs.select("_g", F.col("_oid").alias("_id"), F.col("_id").alias("_oid")))
    return both.select(F.col("_g").alias(group), F.col("_id").alias(id_col),
                       F.col("_oid").alias("other_id"))
