"""Store jobs: cell conversion, filtered reads and the key-value rewrite."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import children_of
from ..operators.filters import filter_conditions as keep_matching
from ..operators.filters import filter_lookback as keep_recent
from ..operators.joins import match_tag
from ..session import fresh_path
from ..sources.cells import cells_to_rows as rebuild_rows
from ..sources.cells import rows_to_cells as split_cells
from ..sources.stores import write_keyed_rows
from ..sources.tables import TableDirectory
from .tag_jobs import SNAPSHOT_AS_OF

# Fields of the user rows kept in the ``detail`` column family.
DETAIL_FIELDS = ("id", "gender", "job", "nationality", "politicalface", "birthday", "modified")

USER_DETAIL_COLUMNS = ("id", "username", "mobile", "email", "gender", "job", "nationality",
                       "politicalface", "birthday", "modified")


def cells_to_rows(spark: SparkSession, base_dir: str, family: str = "detail",
                  fields=DETAIL_FIELDS) -> DataFrame:
    """User rows rebuilt from the newest version of each stored cell."""
    cells = TableDirectory(spark, base_dir).table("user_cells")
    return rebuild_rows(cells, family, list(fields))


def rows_to_cells(spark: SparkSession, base_dir: str, key: str = "id",
                  family: str = "detail") -> DataFrame:
    """One stored cell per non-null column of every user row."""
    users = TableDirectory(spark, base_dir).table("user_detail")
    return split_cells(users, key, family)


def tag_job_from_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupation labels computed straight from the cell store."""
    tables = TableDirectory(spark, base_dir)
    cells = tables.table("user_cells").where(F.col("qualifier").isin("id", "job"))
    rows = rebuild_rows(cells, "detail", ["id", "job"])
    labels = match_tag(rows, "job", children_of(tables.table("tag_catalog"), 321), "job",
                       key="row_key", user_col="row_key", on_unmatched="drop", keep=("id",))
    return labels.select("row_key", labels["id"].alias("userId"), "job")


def filter_conditions(spark: SparkSession, base_dir: str,
                      conditions: str = "weight[GE]90") -> DataFrame:
    """Key-value users meeting every condition, missing values passing."""
    return keep_matching(TableDirectory(spark, base_dir).table("kv_user"), conditions)


def filter_lookback(spark: SparkSession, base_dir: str, condition: str = "modified#day#7",
                    as_of: str | dt.date | None = None) -> DataFrame:
    """User rows changed within the lookback window ending yesterday."""
    return keep_recent(TableDirectory(spark, base_dir).table("user_detail"), condition, as_of)


def kv_user_rewrite_age(spark: SparkSession, base_dir: str,
                        store_path: str | None = None) -> DataFrame:
    """Set every age to ``'001'`` and write the rows back keyed by phone.

    The write replaces, in the store the rows came from, the row of every
    phone written; the new version of the store goes to ``store_path`` (a new
    location).  Rows without a phone cannot be stored.  Returns the rows
    handed to the write (all of them).
    """
    tables = TableDirectory(spark, base_dir)
    users = tables.table("kv_user").select("name", "age", "height", "weight", "phone")
    rewritten = spark.sql("SELECT name, '001' AS age, height, weight, phone FROM {users}",
                          users=users)
    write_keyed_rows(rewritten, "phone", store_path or fresh_path(spark, "kv_user"),
                     existing=users, inputs=[tables.path("kv_user")])
    return rewritten


NEWEST_DETAIL_CELLS_SQL = (
    "SELECT row_key, "
    + ", ".join(f"arg_max(value, version) FILTER (WHERE qualifier = '{f}') AS {f}"
                for f in DETAIL_FIELDS)
    + " FROM user_cells WHERE family = 'detail' GROUP BY row_key")

USER_DETAIL_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT id AS row_key, 'detail' AS family, '{c}' AS qualifier, {c} AS value "
    f"FROM user_detail WHERE {c} IS NOT NULL" for c in USER_DETAIL_COLUMNS)

JOB_FROM_CELLS_SQL = """
WITH r AS (
  SELECT row_key, arg_max(value, version) FILTER (WHERE qualifier = 'id') AS id,
         arg_max(value, version) FILTER (WHERE qualifier = 'job') AS job
  FROM user_cells WHERE family = 'detail' GROUP BY row_key),
l AS (SELECT rule, arg_max(name, id) AS name FROM tag_catalog WHERE pid = 321 AND rule IS NOT NULL GROUP BY rule)
SELECT r.row_key, r.id AS userId, l.name AS job FROM r JOIN l ON r.job = l.rule
"""

HEAVY_USERS_SQL = "SELECT * FROM kv_user WHERE weight IS NULL OR weight >= '90'"

RECENTLY_CHANGED_USERS_SQL = f"""
SELECT * FROM user_detail
WHERE modified IS NULL
   OR (modified >= strftime(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 8 DAY, '%Y-%m-%d')
       AND modified < '{SNAPSHOT_AS_OF}')
"""

AGE_REWRITE_SQL = "SELECT name, '001' AS age, height, weight, phone FROM kv_user"
