"""An index of users by label, and audiences picked from it.

Users are numbered and kept in segments.  For each label, the index holds one
bit for every user of a segment, in 64-bit words, so that a combination of
labels is worked out for 64 users at once and without the profile.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.stores import save_table, stage_table
from .profile import labels_by_tag

# Words of 64 users in a segment; small rows keep any audience spread over many tasks.
WORDS = 64
SEGMENT_USERS = 64 * WORDS


@dataclass(frozen=True)
class Condition:
    """A combination of labels.  Conditions combine with ``&``, ``|`` and ``~``."""

    labels: frozenset[tuple[str, str]]
    word: Callable[[Mapping[tuple[str, str], Column]], Column]

    def __and__(self, other: Condition) -> Condition:
        return Condition(self.labels | other.labels, lambda bits: self.word(bits).bitwiseAND(other.word(bits)))

    def __or__(self, other: Condition) -> Condition:
        return Condition(self.labels | other.labels, lambda bits: self.word(bits).bitwiseOR(other.word(bits)))

    def __invert__(self) -> Condition:
        return Condition(self.labels, lambda bits: F.bitwise_not(self.word(bits)))


def has_label(column: str, label: str) -> Condition:
    """Users whose ``column`` in the profile is exactly ``label``."""
    return Condition(frozenset([(column, label)]), lambda bits: bits[column, label])


def save_label_index(profile: DataFrame, path: str) -> None:
    """Save the index of a profile's users by label to the new location ``path``.

    ``users`` has the user ids of each segment, ``labels`` the words of each
    label and segment in which it occurs.
    """
    # Numbers must not change between the two tables, so they are written first.
    numbered = stage_table(profile.sparkSession, profile.withColumn("_n", F.monotonically_increasing_id()), "numbered-users")
    segment, place = F.floor(F.col("_n") / SEGMENT_USERS).alias("segment"), F.pmod("_n", F.lit(SEGMENT_USERS)).cast("int")
    save_table(numbered.groupBy(segment).agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), "userId"))).alias("users"))
               .select("segment", "users.userId"), f"{path}/users")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("place", F.lit(64)).cast("int"))
    words = (numbered.select(segment, place.alias("place"), labels_by_tag([c for c in profile.columns if c != "userId"])).where("label IS NOT NULL")
             .groupBy("tag", "label", "segment", F.floor(F.col("place") / 64).cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits"))
             .groupBy("tag", "label", "segment").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")))
    save_table(words, f"{path}/labels")


def select_audiences(spark: SparkSession, path: str, audiences: Mapping[str, Condition]) -> DataFrame:
    """``audience, userId`` for every user that a named condition takes, from a saved index alone.

    Only the labels that occur in the conditions are read.  A label that
    nobody has takes nobody.
    """
    wanted = sorted(frozenset().union(*(condition.labels for condition in audiences.values())))
    found = [(F.col("tag") == column) & (F.col("label") == label) for column, label in wanted]
    words = (spark.read.parquet(f"{path}/labels").where(reduce(or_, found)).groupBy("segment")
             .agg(*[F.any_value(F.when(one, F.col("words")), True).alias(f"_{i}") for i, one in enumerate(found)]))
    segments = spark.read.parquet(f"{path}/users").join(words, "segment", "left")

    def taken(condition: Condition) -> Column:
        def word(at: Column) -> Column:
            none = F.lit(0).cast("bigint")
            return condition.word({label: F.coalesce(F.try_element_at(f"_{i}", at), none) for i, label in enumerate(wanted)})

        return F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), word)

    # A segment's words are worked out before its users are listed, not again for each user.
    picked = [F.struct(F.lit(name).alias("audience"), taken(condition).alias("taken")) for name, condition in audiences.items()]
    bit = F.getbit(F.get("taken", F.shiftright("place", 6)), F.pmod("place", F.lit(64)))
    return (segments.select("userId", F.inline(F.array(*picked)))
            .select("audience", "taken", F.posexplode("userId").alias("place", "userId"))
            .where(bit == 1).select("audience", "userId"))
