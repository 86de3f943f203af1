"""Groups of similar rows: comparing members in blocks, connecting them, naming the groups.

Similarity joins share this frame.  Equal rows form a class; classes that may
be similar are connected; within each group that results, every two classes
are compared exactly; and what is found is told for every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.groups import connected_groups
from .common import broadcast_if_small, staged


def in_blocks(members: DataFrame, group: str, limit: int, payload: list[str]) -> DataFrame:
    """Rows ``within, left, right`` that together hold each pair of a group's members once.

    ``members`` also has the group's ``size``, and the first column of
    ``payload`` tells members apart.  A group of a size up to ``limit`` is one
    row.  A larger one is dealt into blocks, with a row for each block
    (``within``: its pairs are those in ``left``) and one for each two blocks
    (their pairs are those between ``left`` and ``right``).
    """
    blocks = F.ceil(F.col("size") / limit).cast("int")
    dealt = (members.withColumn("_own", F.pmod(F.xxhash64(payload[0]), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"_first": F.least("_own", "_other"), "_second": F.greatest("_own", "_other")}))
    left, row = F.col("_own") == F.col("_first"), F.struct(*payload)
    return (dealt.groupBy(group, "_first", "_second")
            .agg(F.collect_list(F.when(left, row)).alias("left"), F.collect_list(F.when(~left, row)).alias("right"))
            .select((F.col("_first") == F.col("_second")).alias("within"), "left", "right"))


def block_members(batch: pa.RecordBatch, row: int) -> tuple[pa.StructArray, int, bool]:
    """Both lists of a row of ``in_blocks`` behind each other, the first one's length, and ``within``."""
    left, right = (batch.column(i)[row].values for i in (1, 2))
    return pa.concat_arrays([left, right]), len(left), batch.column(0)[row].as_py()


def forest(similar: np.ndarray) -> np.ndarray:
    """For each member the first one that it is connected to, from a symmetric matrix of who is similar to whom."""
    label, waiting = np.arange(len(similar)), similar.any(axis=1)
    for first in np.flatnonzero(waiting):
        reached = np.array([first])[waiting[[first]]]
        while len(reached):
            label[reached], waiting[reached] = first, False
            reached = np.flatnonzero(similar[reached].any(axis=0) & waiting)
    return label


def equal_classes(rows: DataFrame, key: str, row_id: str, values: list[str]) -> DataFrame:
    """One row for each ``key``: ``node, key, copies, least_id``, and ``row_id`` and ``values`` of its first row.

    ``rows`` has a column ``node`` that tells its rows apart.
    """
    first = rows.groupBy(key).agg(F.min("node").alias("node"), F.min(row_id).alias("least_id"),
                                  F.count("*").alias("copies"))
    return first.join(rows.select("node", row_id, *values), "node")


def groups_of_classes(possible: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``classes`` that ``possible`` links connect to others, with their ``group`` and its ``size``.

    The size is the number of members or, if ``classes`` has a column
    ``weight``, the sum of their weights.
    """
    groups = connected_groups(possible).join(classes, "node")
    if "weight" not in classes.columns:
        groups = groups.withColumn("weight", F.lit(1))
    groups = staged(groups, "possible-groups")
    sizes = groups.groupBy("group").agg(F.ceil(F.sum("weight")).alias("size"))
    return staged(groups.drop("weight").join(sizes, "group"), "grouped-classes")


def label_rows(rows: DataFrame, classes: DataFrame, links: DataFrame, key: str, row_id: str) -> DataFrame:
    """``rows`` with ``class_id``, the smallest id reached over links, and ``n_links``, the rows linked to each.

    ``links`` holds ``a, b, n_links``: for a class ``a`` another one that it is
    connected to, or itself, and how many rows of other classes it was found
    similar to.  Rows without a ``key`` are linked to nothing.
    """
    label = connected_groups(links.select("a", "b")).join(classes.select("node", "least_id"), "node")
    names = label.groupBy("group").agg(F.min("least_id").alias("class_id"))
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    linked = label.join(names, "group").select("node", "class_id").join(others, "node")
    found = staged(classes.join(linked, "node", "left").where("copies > 1 or others > 0").select(
        key, F.coalesce("class_id", "least_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")), "linked-classes")
    return rows.join(broadcast_if_small(found), key, "left").withColumns({
        "class_id": F.coalesce("class_id", row_id), "n_links": F.coalesce("n_links", F.lit(0))})
