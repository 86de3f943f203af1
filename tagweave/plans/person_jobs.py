"""Labels of persons, who may have several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.groups import shared_contact_groups
from ..operators.profile import upsert_by_key
from ..session import fresh_path
from ..sources.specs import SpecReader
from ..sources.stores import save_table, stage_table
from ..sources.tables import TableDirectory
from .models import CONSUME_CYCLE, PAY_TYPE, model_labels
from .tag_jobs import ORDER_VALUE_LABELS_SQL, PAYMENT_LABELS_SQL, PURCHASE_RECENCY_LABELS_SQL, order_value_labels

PERSON_LABELS = ("consumercycle", "payment", "ordervalue")


def person_profile(spark: SparkSession, base_dir: str, as_of=None, on_unmatched: str = "error",
                   out_path: str | None = None) -> DataFrame:
    """Merge the orders of accounts with shared contacts, then apply the three order tags to each person.

    A member without an account row is a person of their own.  The result is
    a table of its own, saved to the new location ``out_path``; the profile,
    which is kept for each account, stays as it is.
    """
    tables = TableDirectory(spark, base_dir)
    accounts = shared_contact_groups(tables.table("user_detail")).select(F.col("userId").alias("memberid"), "group_id")
    members = tables.table("member_orders").select("memberid").where("memberid IS NOT NULL").distinct()
    persons = stage_table(spark, members.join(accounts, "memberid", "full").select(
        "memberid", F.coalesce("group_id", "memberid").alias("personId")), "persons")
    # Only accounts that share a person change their id, and few do, so most orders meet no partner here.
    renamed = persons.where("memberid != personId")

    def read(table: str, family: str) -> DataFrame:
        rows = tables.table(table)
        return (rows.join(renamed, "memberid", "left")
                .withColumn("memberid", F.coalesce("personId", "memberid")).select(*rows.columns))

    reader, catalog = SpecReader({"hbase": read}), tables.table("tag_catalog")
    labels = [model_labels(catalog, model, reader, as_of=as_of, on_unmatched=on_unmatched) for model in (CONSUME_CYCLE, PAY_TYPE)]
    counted = persons.groupBy(F.col("personId").alias("userId")).agg(F.count("*").alias("accounts"))
    merged = upsert_by_key(counted, [*labels, order_value_labels(tables, reader)], columns=["accounts", *PERSON_LABELS])
    return save_table(merged.withColumnRenamed("userId", "personId"), out_path or fresh_path(spark, "person-profile"),
                      inputs=[tables.path(name) for name in ("user_detail", "member_orders", "user_profile")])


def _labels_sql(sql: str) -> str:
    """A tag's SQL over the orders of persons instead of accounts."""
    return "(" + sql.replace("member_orders", "person_orders") + ")"


PERSON_PROFILE_SQL = f"""
WITH RECURSIVE contacts AS (
  SELECT id, 'm' || trim(mobile) AS contact FROM user_detail WHERE trim(mobile) != ''
  UNION SELECT id, 'e' || translate(trim(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  FROM user_detail WHERE trim(email) != ''),
linked AS (SELECT DISTINCT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact)),
reached AS (SELECT id, id AS other FROM user_detail UNION SELECT r.id, l.other FROM reached r JOIN linked l ON l.id = r.other),
groups AS (SELECT id AS memberid, min(other) AS personId FROM reached GROUP BY id),
persons AS (
  SELECT * FROM groups
  UNION SELECT memberid, memberid FROM member_orders WHERE memberid IS NOT NULL AND memberid NOT IN (SELECT id FROM user_detail)),
person_orders AS (SELECT o.* REPLACE (p.personId AS memberid) FROM member_orders o JOIN persons p USING (memberid)),
sizes AS (SELECT personId, count(*) AS accounts FROM persons GROUP BY personId)
SELECT s.personId, s.accounts, r.consumercycle, m.payment, v.ordervalue FROM sizes s
LEFT JOIN {_labels_sql(PURCHASE_RECENCY_LABELS_SQL)} r ON r.userId = s.personId
LEFT JOIN {_labels_sql(PAYMENT_LABELS_SQL)} m ON m.userId = s.personId
LEFT JOIN {_labels_sql(ORDER_VALUE_LABELS_SQL)} v ON v.userId = s.personId
"""
