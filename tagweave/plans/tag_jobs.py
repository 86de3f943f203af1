"""The seven tag models as jobs over a folder of tables.

Each job reads the tag and its children from ``tag_catalog``, follows the
tag's spec to the business table, labels the users, saves the labels into the
profile that all tag jobs share and returns the labels.  ``as_of`` defaults to today.

The ``*_SQL`` constants state each job's result in DuckDB SQL over the same
tables (registered under their names); the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, days_since
from ..operators.activity import BROWSE_EVENT
from ..operators.aggregates import approx_quantiles, count_per_user_value, latest_per_user, most_frequent_value
from ..operators.catalog import range_rules
from ..operators.joins import match_tag, range_tag
from ..operators.profile import upsert_by_key
from ..session import fresh_path
from ..sources.profiles import latest_build, profile_home, save_build
from ..sources.specs import SpecReader
from ..sources.stores import save_table, stage_table
from ..sources.tables import TableDirectory
from .models import (AGE_RANGE, CONSUME_CYCLE, GENDER, JOB, NATIONALITY, PAY_TYPE,
                     POLITICAL_STATUS, TagFunction, TagModel, model_labels, run_model)

# The day of the reference SQL below: the day after the sample tables' last order.
SNAPSHOT_AS_OF = "2024-07-01"

ORDER_VALUE_TAG, FAVOURITE_PAGE_TAG = 390, 397


def save_labels(tables: TableDirectory, labels: DataFrame, profile_in: str | None,
                profile_out: str | None, column: str | None = None) -> DataFrame:
    """Upsert ``labels`` into the profile and return them.

    Without paths, the labels go into the profile that all jobs over these
    tables share: its last build, or the table ``user_profile`` before the
    first, is taken up and saved with them as today's build.  ``profile_in``
    or ``profile_out`` name a profile of its own instead; it starts from
    ``user_profile`` if ``profile_in`` is missing.

    The labels are staged once; the upsert and the returned table both read
    the staged copy.  ``column`` names the label among more columns and in
    the profile.
    """
    spark = tables.spark
    staged = stage_table(spark, labels, "labels")
    update = staged.select("userId", F.col("label").alias(column)) if column else staged
    if profile_in or profile_out:
        old = spark.read.parquet(profile_in) if profile_in else tables.table("user_profile")
        save_table(upsert_by_key(old, [update]), profile_out or fresh_path(spark, "profile"),
                   inputs=[profile_in or tables.path("user_profile"), tables.path("tag_catalog")])
    else:
        home = profile_home(spark, tables.base_dir)
        old = latest_build(spark, home)
        save_build(upsert_by_key(tables.table("user_profile") if old is None else old, [update]), home, as_date(None))
    return staged


def label_and_save(spark: SparkSession, base_dir: str, model: TagModel, *,
                   as_of: str | dt.date | None = None, on_unmatched: str = "error",
                   profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Run one model, upsert its labels into the profile, return the labels.

    Runs accumulate columns in the profile that the jobs share, or in the one
    that ``profile_in`` and ``profile_out`` name; see ``save_labels``.
    """
    tables = TableDirectory(spark, base_dir)
    labels = model_labels(tables.table("tag_catalog"), model, SpecReader.for_directory(tables),
                          as_of=as_of, on_unmatched=on_unmatched)
    return save_labels(tables, labels, profile_in, profile_out)


def tag_gender(spark: SparkSession, base_dir: str, as_of=None,
               profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Gender labels of users changed within the gender tag's lookback."""
    return label_and_save(spark, base_dir, GENDER, as_of=as_of,
                          profile_in=profile_in, profile_out=profile_out)


def tag_job(spark: SparkSession, base_dir: str, on_unmatched: str = "error",
            profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Occupation labels by exact job code."""
    return label_and_save(spark, base_dir, JOB, on_unmatched=on_unmatched,
                          profile_in=profile_in, profile_out=profile_out)


def tag_nationality(spark: SparkSession, base_dir: str, on_unmatched: str = "error",
                    profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Nationality labels by exact code; code 5 is a label, not a fallback."""
    return label_and_save(spark, base_dir, NATIONALITY, on_unmatched=on_unmatched,
                          profile_in=profile_in, profile_out=profile_out)


def tag_political_status(spark: SparkSession, base_dir: str,
                         on_unmatched: str = "error",
                         profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Political-status labels by exact code."""
    return label_and_save(spark, base_dir, POLITICAL_STATUS, on_unmatched=on_unmatched,
                          profile_in=profile_in, profile_out=profile_out)


def tag_age_range(spark: SparkSession, base_dir: str,
                  profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Birth-cohort labels from the ``yyyyMMdd`` key of the birthday."""
    return label_and_save(spark, base_dir, AGE_RANGE,
                          profile_in=profile_in, profile_out=profile_out)


def tag_consume_cycle(spark: SparkSession, base_dir: str, as_of=None,
                      profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Purchase-recency labels from days since each member's latest order."""
    return label_and_save(spark, base_dir, CONSUME_CYCLE, as_of=as_of,
                          profile_in=profile_in, profile_out=profile_out)


def tag_pay_type(spark: SparkSession, base_dir: str, on_unmatched: str = "error",
                 profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Labels of each member's most used payment method."""
    return label_and_save(spark, base_dir, PAY_TYPE, on_unmatched=on_unmatched,
                          profile_in=profile_in, profile_out=profile_out)


def approx_recency_quantiles(spark: SparkSession, base_dir: str, *, as_of=None,
                             qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of members' days since their latest order.

    Days are computed as for the purchase-recency tag (latest valid finish
    time, UTC day, negative values kept); members without a valid finish
    time are left out.  The rank error is at most ``n / accuracy``.
    """
    orders = TableDirectory(spark, base_dir).table("member_orders")
    latest = latest_per_user(orders, "memberid", "finishtime", "_latest")
    days = latest.where(F.col("_latest").isNotNull()).select(
        days_since(F.col("_latest"), as_of).alias("days"))
    return approx_quantiles(days, "days", qs, accuracy).select(
        "q", F.col("days").try_cast("int").alias("days"))


def trimmed_job_codes(business: DataFrame, children: DataFrame) -> DataFrame:
    """A user-written model: occupation codes matched after trimming spaces.

    Codes typed with padding (`` 2``) get the label of the bare code; null,
    empty and unknown codes give no row.
    """
    cleaned = business.withColumn("job", F.trim(F.col("job")))
    return match_tag(cleaned, "job", children, "job", key="id", on_unmatched="drop")


def run_custom_model(spark: SparkSession, base_dir: str, tag_id: int = 321,
                     tag_fn: TagFunction = trimmed_job_codes, *,
                     as_of: str | dt.date | None = None,
                     profile_out: str | None = None) -> DataFrame:
    """Apply a user-written model to its tag's data and upsert the labels.

    The function receives the rows the tag's spec names and the tag's
    attribute rows; its ``(userId, <column>)`` output is saved into the
    profile like a built-in model's.
    """
    tables = TableDirectory(spark, base_dir)
    labels = run_model(tables.table("tag_catalog"), tag_id, tag_fn,
                       SpecReader.for_directory(tables), as_of=as_of)
    return save_labels(tables, labels, None, profile_out)


def current_catalog(tables: TableDirectory) -> DataFrame:
    """The tag catalog with its later rows, which replace those of the same id."""
    updates = tables.table("tag_catalog_updates")
    kept = tables.table("tag_catalog").join(updates.select("id"), "id", "left_anti")
    return updates.unionByName(kept)


def order_totals(orders: DataFrame) -> DataFrame:
    """``memberid, total``: the exact sum of each member's orders, rounded down.

    Rows with the same ``memberid`` and ``id`` are versions of one order; the
    one with the latest ``modified`` counts, of equal ones the greatest.  Rows
    without a member or with an amount that isn't a plain number are left
    out.  Digits before and after the point are summed apart, so that both
    stay exact; an amount with more than 28 of either fails the job.
    """
    amount = F.col("orderamount")
    valid = F.col("memberid").isNotNull() & amount.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    too_long = amount.rlike(r"^-?0*[1-9][0-9]{28}|\.[0-9]{28}[0-9]*[1-9]")
    refused = F.raise_error(F.concat(F.lit("order amount with too many digits: "), amount))
    sign = F.when(amount.startswith("-"), "-").otherwise("")
    whole = F.when(too_long, refused).otherwise(F.regexp_extract(amount, r"^(-?[0-9]+)", 1))
    fraction = F.concat(sign, F.lit("0."), F.regexp_extract(amount, r"\.([0-9]{1,28})", 1))
    version = F.struct("modified", whole.try_cast("decimal(28,0)").alias("whole"),
                       fraction.try_cast("decimal(28,28)").alias("fraction"))
    return (orders.where(valid).groupBy("memberid", "id").agg(F.max(version).alias("last"))
            .groupBy("memberid").agg(F.sum("last.whole").alias("whole"), F.sum("last.fraction").alias("fraction"))
            .select("memberid", (F.col("whole") + F.floor("fraction")).cast("bigint").alias("total")))


def order_value_labels(tables: TableDirectory, reader: SpecReader | None = None) -> DataFrame:
    """Labels ``userId, ordervalue`` by the ranges of each member's order total."""
    def label(orders: DataFrame, children: DataFrame) -> DataFrame:
        return range_tag(order_totals(orders), "total", range_rules(children, ORDER_VALUE_TAG), "ordervalue", key="memberid")

    return run_model(current_catalog(tables), ORDER_VALUE_TAG, label, reader or SpecReader.for_directory(tables))


def favourite_page_labels(tables: TableDirectory, on_unmatched: str = "error") -> DataFrame:
    """Labels ``userId, favouritepage`` of the page type that each user browses most."""
    def label(events: DataFrame, children: DataFrame) -> DataFrame:
        views = count_per_user_value(events.where(F.col("event") == BROWSE_EVENT[0]), "user_id", "page_type")
        return match_tag(most_frequent_value(views, "user_id", "page_type"), "page_type", children, "favouritepage",
                         key="user_id", on_unmatched=on_unmatched)

    return run_model(current_catalog(tables), FAVOURITE_PAGE_TAG, label, SpecReader.for_directory(tables))


def tag_order_value(spark: SparkSession, base_dir: str, profile_in: str | None = None,
                    profile_out: str | None = None) -> DataFrame:
    """Order-value labels of members, saved into the profile."""
    tables = TableDirectory(spark, base_dir)
    return save_labels(tables, order_value_labels(tables), profile_in, profile_out)


def tag_favourite_page(spark: SparkSession, base_dir: str, on_unmatched: str = "error",
                       profile_in: str | None = None, profile_out: str | None = None) -> DataFrame:
    """Favourite-page labels of users, saved into the profile."""
    tables = TableDirectory(spark, base_dir)
    return save_labels(tables, favourite_page_labels(tables, on_unmatched), profile_in, profile_out)


def _code_labels_sql(tag_id: int) -> str:
    return (f"SELECT rule, arg_max(name, id) AS name FROM tag_catalog "
            f"WHERE pid = {tag_id} AND rule IS NOT NULL GROUP BY rule")


def _range_labels_sql(tag_id: int) -> str:
    return (f"SELECT name, CAST(split_part(rule, '-', 1) AS BIGINT) AS lo, "
            f"CAST(split_part(rule, '-', 2) AS BIGINT) AS hi FROM tag_catalog WHERE pid = {tag_id}")


GENDER_LABELS_SQL = f"""
SELECT u.id AS userId, l.name AS gender
FROM user_detail u JOIN ({_code_labels_sql(315)}) l ON u.gender = l.rule
WHERE u.modified IS NULL
   OR (u.modified >= strftime(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 31 DAY, '%Y-%m-%d')
       AND u.modified < '{SNAPSHOT_AS_OF}')
"""

JOB_LABELS_SQL = f"""
SELECT u.id AS userId, l.name AS job
FROM user_detail u JOIN ({_code_labels_sql(321)}) l ON u.job = l.rule
"""

NATIONALITY_LABELS_SQL = f"""
SELECT u.id AS userId, l.name AS nationality
FROM user_detail u JOIN ({_code_labels_sql(332)}) l ON u.nationality = l.rule
"""

POLITICAL_STATUS_LABELS_SQL = f"""
SELECT u.id AS userId, l.name AS politicalface
FROM user_detail u JOIN ({_code_labels_sql(328)}) l ON u.politicalface = l.rule
"""

BIRTH_COHORT_LABELS_SQL = f"""
SELECT k.id AS userId, r.name AS agerange
FROM (SELECT id, TRY_CAST(replace(birthday, '-', '') AS INTEGER) AS date_key FROM user_detail) k
JOIN ({_range_labels_sql(338)}) r ON k.date_key BETWEEN r.lo AND r.hi
"""

LATEST_FINISH_SQL = """
SELECT memberid,
       max(CASE WHEN regexp_full_match(finishtime, '[+-]?[0-9]+')
                THEN TRY_CAST(finishtime AS BIGINT) END) AS latest
FROM member_orders WHERE memberid IS NOT NULL GROUP BY memberid
"""

RECENCY_DAYS_SQL = f"""
SELECT memberid,
       CAST((DATE '{SNAPSHOT_AS_OF}' - DATE '1970-01-01') - floor(latest / 86400.0) AS INTEGER) AS days
FROM ({LATEST_FINISH_SQL}) WHERE latest IS NOT NULL
"""

PURCHASE_RECENCY_LABELS_SQL = f"""
SELECT d.memberid AS userId, r.name AS consumercycle
FROM ({RECENCY_DAYS_SQL}) d JOIN ({_range_labels_sql(347)}) r ON d.days BETWEEN r.lo AND r.hi
"""

MOST_USED_PAYMENT_SQL = """
SELECT memberid, paymentcode, n FROM (
  SELECT memberid, paymentcode, n,
         row_number() OVER (PARTITION BY memberid ORDER BY n DESC, paymentcode ASC NULLS LAST) AS rn
  FROM (SELECT memberid, paymentcode, count(*) AS n FROM member_orders
        WHERE memberid IS NOT NULL GROUP BY memberid, paymentcode))
WHERE rn = 1
"""

PAYMENT_LABELS_SQL = f"""
SELECT m.memberid AS userId, l.name AS payment
FROM ({MOST_USED_PAYMENT_SQL}) m JOIN ({_code_labels_sql(356)}) l ON m.paymentcode = l.rule
"""

_CURRENT_LABELS_SQL = """
SELECT id, name, rule, pid FROM tag_catalog_updates
UNION ALL SELECT id, name, rule, pid FROM tag_catalog WHERE id NOT IN (SELECT id FROM tag_catalog_updates)
"""

ORDER_VALUE_LABELS_SQL = f"""
WITH v AS (
  SELECT memberid, id, CAST(orderamount AS DECIMAL(28,8)) AS amount,
         row_number() OVER (PARTITION BY memberid, id ORDER BY modified DESC NULLS LAST,
                            CAST(orderamount AS DECIMAL(28,8)) DESC) AS rn
  FROM member_orders WHERE memberid IS NOT NULL AND regexp_full_match(orderamount, '-?[0-9]+([.][0-9]+)?')),
t AS (SELECT memberid, floor(sum(amount)) AS total FROM v WHERE rn = 1 GROUP BY memberid)
SELECT t.memberid AS userId, r.name AS ordervalue FROM t JOIN ({_CURRENT_LABELS_SQL}) r
ON r.pid = 390 AND t.total BETWEEN CAST(split_part(r.rule, '-', 1) AS BIGINT) AND CAST(split_part(r.rule, '-', 2) AS BIGINT)
"""

FAVOURITE_PAGE_LABELS_SQL = f"""
WITH p AS (
  SELECT user_id, page_type, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, page_type NULLS LAST) AS rn
  FROM browse_clean WHERE event = 'page_browse' AND user_id IS NOT NULL GROUP BY user_id, page_type)
SELECT p.user_id AS userId, l.name AS favouritepage
FROM p JOIN (SELECT rule, arg_max(name, id) AS name FROM ({_CURRENT_LABELS_SQL}) WHERE pid = 397 GROUP BY rule) l
ON p.page_type = l.rule WHERE p.rn = 1
"""

# Label SQL of each profile column, in profile order.
PROFILE_LABELS_SQL = {
    "gender": GENDER_LABELS_SQL,
    "job": JOB_LABELS_SQL,
    "nationality": NATIONALITY_LABELS_SQL,
    "politicalface": POLITICAL_STATUS_LABELS_SQL,
    "agerange": BIRTH_COHORT_LABELS_SQL,
    "consumercycle": PURCHASE_RECENCY_LABELS_SQL,
    "payment": PAYMENT_LABELS_SQL,
}
