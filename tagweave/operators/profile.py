"""The wide profile: one row per user, one label column per tag model.

Upserts are expressed as a union of the old profile and the updates followed
by one aggregation on the user key.  That is a single shuffle whatever the
number of updates, with map-side combine, instead of a chain of full outer
joins that would re-shuffle the profile once per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Label columns of the profile, one per tag model, in profile order.
PROFILE_COLUMNS = ("gender", "job", "nationality", "politicalface", "agerange",
                   "consumercycle", "payment")

PREVIOUS_PREFIX = "previous_"


def upsert_by_key(old: DataFrame | None, updates: Sequence[DataFrame], key: str = "userId",
                  replace: Sequence[str] = (), with_previous: bool = False,
                  columns: Sequence[str] | None = None,
                  order_by: str | None = None) -> DataFrame:
    """Insert new keys and replace the supplied columns of existing ones.

    For each column an update carries, the result holds the update's value
    when it has a non-null one for the key, else the old value; other rows
    and columns stay.  Columns listed in ``replace`` take the update's value
    or null, discarding the old one.  A null key in an update, or a key that
    occurs twice within one update, fails the job, unless ``order_by`` names
    an ordering column of the updates: then an update's rows apply in that
    order, the last non-null value of each column winning.  Later updates win
    when two carry the same column.  With ``with_previous`` the old values are
    kept in ``previous_<column>`` columns as well.

    Laws: applying the same update twice equals applying it once, and
    updates of different columns commute.
    """
    if columns is None:
        columns = []
        for df in ([old] if old is not None else []) + list(updates):
            for c in df.columns:
                if c != key and c != order_by and c not in columns:
                    columns.append(c)
    columns = list(columns)

    order_type = "string"
    if order_by:
        typed = [u.schema[order_by].dataType for u in updates if order_by in u.columns]
        if not typed:
            raise ValueError(f"no update has the order column {order_by!r}")
        order_type = typed[0]

    # A column keeps its type, and a new one has that of the first update that carries it.
    kept_types = {f.name: f.dataType for df in [*reversed(updates), *([old] if old is not None else [])] for f in df.schema}

    def widen(df: DataFrame, src: int) -> DataFrame:
        have = set(df.columns)
        k = F.col(key).cast("string")
        if src > 0:
            k = F.coalesce(k, F.raise_error(F.lit(f"null {key} in update {src}")))
        order = F.col(order_by) if (order_by and src > 0 and order_by in have) else F.lit(None)
        return df.select(
            k.alias(key), F.lit(src).alias("_src"), order.cast(order_type).alias("_ord"),
            *[(F.col(c) if c in have else F.lit(None)).cast(kept_types.get(c, "string")).alias(c)
              for c in columns])

    parts = [widen(old, 0)] if old is not None else []
    parts += [widen(u, i + 1) for i, u in enumerate(updates)]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)

    aggs = []
    for i in range(1, len(updates) + 1):
        aggs.append(F.count(F.when(F.col("_src") == i, F.lit(1))).alias(f"_n{i}"))
    rank = F.struct(F.col("_src"), F.col("_ord")) if order_by else F.col("_src")
    for c in columns:
        fresh = (F.col("_src") > 0) & F.col(c).isNotNull()
        aggs.append(F.max_by(F.when(fresh, F.col(c)), F.when(fresh, rank)).alias(f"_new_{c}"))
        aggs.append(F.max(F.when(F.col("_src") == 0, F.col(c))).alias(f"_old_{c}"))
    grouped = unioned.groupBy(key).agg(*aggs)

    dup = F.lit(False)
    if not order_by:
        for i in range(1, len(updates) + 1):
            dup = dup | (F.col(f"_n{i}") > 1)
    guard = F.when(dup, F.raise_error(F.concat(
        F.lit(f"{key} "), F.col(key), F.lit(" occurs more than once in one update"))))

    # A filter is never pruned away, so the guard also holds for count().
    grouped = grouped.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
    out = [F.col(key)]
    for c in columns:
        value = F.col(f"_new_{c}") if c in replace else F.coalesce(F.col(f"_new_{c}"), F.col(f"_old_{c}"))
        out.append(value.alias(c))
    if with_previous:
        out += [F.col(f"_old_{c}").alias(PREVIOUS_PREFIX + c) for c in columns]
    return grouped.select(*out)


def labels_by_tag(columns: Sequence[str] = PROFILE_COLUMNS) -> Column:
    """One ``tag, label`` row for each label column of a profile row."""
    return F.inline(F.array(*[F.struct(F.lit(c).alias("tag"), F.col(c).cast("string").alias("label")) for c in columns]))


def label_changes(merged: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS,
                  key: str = "userId") -> DataFrame:
    """``(userId, tag, old_label, new_label)`` where a label changed.

    ``merged`` is an upsert result with ``previous_`` columns.  Null is a
    value: a label given to a user with no old one is a change, and two
    nulls are equal.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("tag"),
                                 F.col(PREVIOUS_PREFIX + c).alias("old_label"),
                                 F.col(c).alias("new_label")) for c in columns])
    return (merged.select(key, F.inline(entries))
            .where(~F.col("old_label").eqNullSafe(F.col("new_label"))))


def label_transitions(builds: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """``userId, tag, from_dt, to_dt, old_label, new_label`` where a label differs between consecutive builds.

    ``builds`` holds whole profiles, each with its day in ``dt``.  A user who
    is missing from a build has null labels in it.
    """
    # One row per build, however many users it has: ordered by one task and sent to all.
    by_day = Window.orderBy("dt")
    days = F.broadcast(builds.select("dt").distinct().select(
        "dt", F.row_number().over(by_day).alias("build"),
        F.lag("dt").over(by_day).alias("before"), F.lead("dt").over(by_day).alias("after")))
    # Each user's labels are moved once and then compared in the order of days.
    labels = (builds.select("dt", "userId", F.struct(*columns).alias("labels")).repartition("userId")
              .groupBy("userId", "dt").agg(F.max("labels").alias("labels")))
    own = Window.partitionBy("userId").orderBy("dt")
    seen = labels.select("userId", "dt", "labels", F.lag("dt").over(own).alias("last_dt"),
                         F.lag("labels").over(own).alias("last_labels"), F.lead("dt").over(own).alias("next_dt")).join(days, "dt")
    none = F.lit(None).cast(labels.schema["labels"].dataType)

    def step(since: str, until: str, old: Column, new: Column) -> Column:
        return F.struct(F.col(since).alias("from_dt"), F.col(until).alias("to_dt"), old.alias("old"), new.alias("new"))

    entered = F.when(F.col("build") > 1, step(
        "before", "dt", F.when(F.col("last_dt") == F.col("before"), F.col("last_labels")), F.col("labels")))
    missing_next = F.when(F.col("after").isNotNull() & ~F.col("next_dt").eqNullSafe(F.col("after")),
                          step("dt", "after", F.col("labels"), none))
    merged = seen.select("userId", F.inline(F.array(entered, missing_next))).where("to_dt IS NOT NULL")
    entries = F.array(*[F.struct(F.lit(c).alias("tag"), F.col("old")[c].alias("old_label"),
                                 F.col("new")[c].alias("new_label")) for c in columns])
    return (merged.select("userId", "from_dt", "to_dt", F.inline(entries))
            .where(~F.col("old_label").eqNullSafe(F.col("new_label")))
            .select("userId", "tag", "from_dt", "to_dt", "old_label", "new_label"))


def label_counts(profile: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Profile rows per tag column and label, null counted as a label."""
    entries = F.array(*[F.struct(F.lit(c).alias("tag"), F.col(c).cast("string").alias("label"))
                        for c in columns])
    return (profile.select(F.inline(entries))
            .groupBy("tag", "label").agg(F.count(F.lit(1)).alias("users")))
