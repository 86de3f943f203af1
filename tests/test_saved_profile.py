"""Saves keep every column, and recency survives any whole number."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tagweave.functions.dates import days_since, epoch_to_time
from tagweave.plans import nightly_jobs, profile_jobs, tag_jobs

from .conftest import data_root, on_sample, rows_of


@pytest.fixture
def tables(spark, tmp_dir):
    """A folder with the sample tables, some of which a test replaces."""
    def build(**replaced):
        for name in ("tag_catalog", "user_detail", "member_orders", "user_profile"):
            df = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
            replaced.get(name, lambda df: df)(df).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
        return tmp_dir
    return build


def test_saved_profile_keeps_unknown_columns(spark, tables):
    base = tables(user_profile=lambda df: df.withColumn("membervalue", F.lit(7)))
    out = os.path.join(base, "saved")
    on_sample(tag_jobs.tag_job, spark, base, profile_out=out)
    saved = spark.read.parquet(out)
    assert dict(saved.dtypes)["membervalue"] == "int"
    assert saved.where("membervalue = 7").count() == spark.read.parquet(f"{base}/user_profile.parquet").count()


def test_saved_profile_gains_a_new_label(spark, tables):
    base = tables()
    out = os.path.join(base, "saved")
    on_sample(tag_jobs.run_custom_model, spark, base, profile_out=out, tag_fn=lambda business, children: business.select(
        F.col("id").alias("userId"), F.lit("x").alias("newtag")))
    assert spark.read.parquet(out).where("newtag = 'x'").count() > 0


def test_a_later_run_finds_the_earlier_build(spark, tables):
    base = tables()
    spark.read.parquet(os.path.join(data_root(), "sf0.001", "profile_snapshots.parquet")).write.parquet(
        f"{base}/profile_snapshots.parquet")
    on_sample(nightly_jobs.profile_history, spark, base, as_of="2024-06-30")
    days = on_sample(nightly_jobs.profile_history, spark, base).select("from_dt", "to_dt").distinct().collect()
    assert ("20240628", "20240630") in map(tuple, days) and max(days)[1] in ("20240630", "20240701")


def test_order_totals_are_exact(spark):
    def total(*amounts: str) -> int:
        rows = spark.createDataFrame([(str(i), a) for i, a in enumerate(amounts)], "id string, orderamount string")
        return tag_jobs.order_totals(rows.selectExpr("'m' AS memberid", "id", "orderamount", "'' AS modified")).first().total

    assert total("2999.999999999") == 2999
    assert total("2999.999999999", "0.000000001") == 3000
    assert total("-0.5") == -1 and total("-1.5", "1.5", "7.") == 0
    assert total("0.1" + "0" * 40, "4") == 4
    with pytest.raises(Exception, match="too many digits"):
        total("0." + "1" * 29)


@pytest.mark.parametrize("stamp", ["1719000000000000", "9223372036854775807"])
def test_huge_finish_time_only_unlabels_its_member(spark, tables, stamp):
    def spoil(df):
        return df.unionByName(df.limit(1).withColumns({"memberid": F.lit("odd"), "finishtime": F.lit(stamp)}))

    before = rows_of(on_sample(tag_jobs.tag_consume_cycle, spark, os.path.join(data_root(), "sf0.001")).collect())
    assert rows_of(on_sample(tag_jobs.tag_consume_cycle, spark, tables(member_orders=spoil)).collect()) == before


def test_time_functions_take_any_whole_number(spark):
    row = spark.range(1).select(days_since(F.lit(2**63 - 1), "2024-07-01").alias("days"),
                                epoch_to_time(F.lit(1719000000000000)).alias("beyond"),
                                epoch_to_time(F.lit(0)).alias("start")).first()
    assert row["days"] < -10**13 and row["beyond"] is None and row["start"] == "1970-01-01 00:00:00"


def test_coverage_has_every_model_without_recent_users(spark, tables):
    base = tables(user_detail=lambda df: df.withColumn("modified", F.lit("2001-01-01 00:00:00")))
    got = {row["tag_id"]: tuple(row)[1:] for row in on_sample(profile_jobs.tag_coverage, spark, base).collect()}
    assert len(got) == 7 and got[315] == (0, 0, 0)
