"""Nightly runs: every tag saved into one profile that builds up, and its history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators.profile import PROFILE_COLUMNS, label_transitions, upsert_by_key
from ..session import fresh_path
from ..sources.profiles import latest_build, profile_home, save_build, saved_builds
from ..sources.tables import TableDirectory
from .cluster_jobs import member_values
from .profile_jobs import PROFILE_BUILD_SQL, build_profile, fused_model_updates
from .tag_jobs import favourite_page_labels, order_value_labels

NIGHTLY_COLUMNS = (*PROFILE_COLUMNS, "ordervalue", "favouritepage", "membervalue")


def save_all_tags(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                  on_unmatched: str = "error", home: str | None = None) -> DataFrame:
    """Compute all ten tags for one day and save them into the profile that all tag jobs share.

    The run goes on from the last build up to that day, or from
    ``user_profile`` where there is none; columns and users that it doesn't
    label stay.  ``home`` names the folder of another profile.
    """
    tables, day, home = TableDirectory(spark, base_dir), as_date(as_of), home or profile_home(spark, base_dir)
    old = latest_build(spark, home, day)
    updates = [*fused_model_updates(spark, tables, as_of=day, on_unmatched=on_unmatched),
               order_value_labels(tables), favourite_page_labels(tables, on_unmatched),
               member_values(spark, tables, as_of=day).select("userId", F.col("label").alias("membervalue"))]
    merged = upsert_by_key(tables.table("user_profile") if old is None else old, updates)
    return save_build(merged, home, day)


def nightly_profile(spark: SparkSession, base_dir: str, nights: Sequence[str], on_unmatched: str = "error",
                    home: str | None = None) -> DataFrame:
    """Run ``save_all_tags`` for several nights, one after the other, and return the last profile.

    Replaying nights starts from ``user_profile`` in a home of its own, unless
    ``home`` names one to go on with.
    """
    home = home or fresh_path(spark, "profiles")
    for night in nights:
        saved = save_all_tags(spark, base_dir, night, on_unmatched, home)
    return saved.select("userId", *NIGHTLY_COLUMNS)


def profile_history(spark: SparkSession, base_dir: str, as_of: str | dt.date | None = None,
                    on_unmatched: str = "error", home: str | None = None) -> DataFrame:
    """Save the day's profile build beside the earlier ones and list every label transition.

    Earlier builds are those of ``profile_snapshots`` and of ``home``, which
    replaces a day that both have.  Runs over the same tables share a home
    for their builds unless they are given one.
    """
    tables, day = TableDirectory(spark, base_dir), as_date(as_of)
    home = home or profile_home(spark, base_dir, "profile-history")
    save_build(build_profile(spark, base_dir, as_of=day, on_unmatched=on_unmatched), home, day)
    saved = saved_builds(spark, home).select("dt", "userId", *PROFILE_COLUMNS)
    days = [row[0] for row in saved.select("dt").distinct().collect()]   # one for each build
    earlier = tables.table("profile_snapshots").where(~F.col("dt").isin(days))
    return label_transitions(earlier.select(*saved.columns).unionByName(saved))


PROFILE_HISTORY_SQL = f"""
WITH b AS (
  SELECT dt, userId, {', '.join(PROFILE_COLUMNS)} FROM profile_snapshots WHERE dt != '20240701'
  UNION ALL SELECT '20240701', userId, {', '.join(PROFILE_COLUMNS)} FROM ({PROFILE_BUILD_SQL})),
d AS (SELECT dt AS from_dt, lead(dt) OVER (ORDER BY dt) AS to_dt FROM (SELECT DISTINCT dt FROM b)),
u AS (SELECT from_dt, to_dt, userId FROM d JOIN b ON b.dt IN (from_dt, to_dt) WHERE to_dt IS NOT NULL GROUP BY ALL),
j AS (
  SELECT u.*, {', '.join(f'o.{c} AS old_{c}, n.{c} AS new_{c}' for c in PROFILE_COLUMNS)} FROM u
  LEFT JOIN b o ON o.dt = from_dt AND o.userId = u.userId LEFT JOIN b n ON n.dt = to_dt AND n.userId = u.userId)
""" + "\nUNION ALL\n".join(
    f"SELECT userId, '{c}' AS tag, from_dt, to_dt, old_{c} AS old_label, new_{c} AS new_label FROM j "
    f"WHERE old_{c} IS DISTINCT FROM new_{c}" for c in PROFILE_COLUMNS)
