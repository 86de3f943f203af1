"""Rows that belong together over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.stores import stage_table


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``links``: the smallest node that it is connected to.

    ``links`` has two columns of comparable ids.  Each round hangs every
    node's larger neighbours, then its smaller ones, on the smallest of them,
    until all groups are stars; the number of rounds grows with the logarithm
    of the longest path.  Each round is written to the work folder.
    """
    def staged(df: DataFrame) -> DataFrame:
        return stage_table(df.sparkSession, df, "links")

    a, b = links.columns
    pairs = staged(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = staged(both.join(least, "a").where(F.col("b") > F.col("a"))
                        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where(F.col("b") != F.col("least"))
                   .select(F.col("b").alias("a"), F.col("least").alias("b")))
        pairs = staged(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
    return (pairs.select(F.col("a").alias("node"), F.col("b").alias("group"))
            .unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()))


def shared_contact_groups(users: DataFrame) -> DataFrame:
    """``userId, group_id, group_size``: users linked by a shared ``mobile`` or ``email``.

    Spaces around a contact and the case of an email's letters A-Z don't
    count; null and empty contacts link nothing.  Each contact ties its users
    to the smallest of them, so a widely shared one gives a link per user.
    """
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    contacts = users.select(F.col("id").alias("user"), F.posexplode(F.array(
        F.trim("mobile"), F.translate(F.trim("email"), letters, letters.lower()))).alias("kind", "contact")).where("contact != ''")
    shared = (contacts.groupBy("kind", "contact").agg(F.min("user").alias("first"), F.max("user").alias("last"))
              .where("first != last").drop("last"))
    groups = connected_groups(contacts.join(shared, ["kind", "contact"]).select("user", "first"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    found = groups.join(sizes, "group").select(F.col("node").alias("id"), "group", "size")
    return users.select("id").join(found, "id", "left").select(
        F.col("id").alias("userId"), F.coalesce("group", "id").alias("group_id"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("group_size"))
