"""Dealing documents into shards of near equal size.

Equal texts stay together: the texts are hashed into an ordered row of atomic
groups, and the row is cut into contiguous runs, one per shard, so that the
largest shard is as small as it can be.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import number_rows, read_table, staged

#: Atomic groups into which texts are hashed. Their sizes are all that the
#: cutting sees, so it takes the same memory for any number of documents.
TEXT_GROUPS = 1 << 16


def smallest_capacity_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """The group at which each shard after the first begins.

    ``sizes`` are the sizes of ordered groups that can't be split.  A binary
    search finds the smallest capacity for which ``n_shards`` contiguous runs
    suffice, checking each capacity by filling run after run greedily.
    Shards left over stay empty and begin behind the last group.
    """
    ends = list(accumulate(sizes, initial=0))

    def cuts_within(capacity: int) -> list[int] | None:
        cuts, at = [], 0
        for _ in range(n_shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            cuts.append(at)
        return cuts[:-1] if at == len(sizes) else None

    low, high = max(max(sizes, default=0), -(-ends[-1] // n_shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if cuts_within(middle) is None:
            low = middle + 1
        else:
            high = middle
    return cuts_within(low) or []


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, and the shards' sums of it
    are near equal: none exceeds the mean by more than the largest atomic
    group.  Rows of equal text share a shard, so a text that fills more than
    a shard's part makes that shard larger.  ``slot`` numbers a shard's rows
    from 0 without gaps.  A null text counts as an empty one, a null
    ``doc_id`` and repeated rows are kept as rows of their own, other columns
    are ignored, and an empty table gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(TEXT_GROUPS)).cast("int").alias("_group")), "shard-rows")
    sizes = [0] * TEXT_GROUPS
    for group, size in rows.groupBy("_group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = F.lit(0)
    for cut in smallest_capacity_cuts(sizes, n_shards):
        shard = shard + (F.col("_group") >= cut).cast("int")
    dealt = rows.withColumn("shard", shard).drop("_group")
    return number_rows(dealt, ["shard"], F.struct("doc_id", "text_crc32"), "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    shards = shard_documents(read_table(spark, base_dir, "documents"), 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
