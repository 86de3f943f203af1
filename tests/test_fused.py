"""Shared-scan profile builds agree with running the models one by one."""

import os

import pytest

from tagweave.operators.profile import PROFILE_COLUMNS, upsert_by_key
from tagweave.plans.models import (AGE_RANGE, GENDER, JOB, NATIONALITY, PAY_TYPE,
                                   POLITICAL_STATUS, PROFILE_MODELS)
from tagweave.plans.profile_jobs import all_model_labels, fused_model_updates
from tagweave.sources.tables import TableDirectory

from .conftest import assert_same_rows, data_root

# The odd catalog's recency rules are unusable, so compare the other six models.
WITHOUT_RECENCY = (GENDER, JOB, POLITICAL_STATUS, NATIONALITY, AGE_RANGE, PAY_TYPE)


@pytest.mark.parametrize("folder,models", [("odd", WITHOUT_RECENCY), ("sf0.01", PROFILE_MODELS)])
def test_fused_build_equals_model_by_model(spark, folder, models):
    tables = TableDirectory(spark, os.path.join(data_root(), folder))
    old = tables.table("user_profile")
    kw = dict(as_of="2024-07-01", on_unmatched="drop", models=models)
    fused = upsert_by_key(old, fused_model_updates(spark, tables, **kw), columns=PROFILE_COLUMNS)
    single = upsert_by_key(old, all_model_labels(spark, tables, **kw), columns=PROFILE_COLUMNS)
    assert_same_rows(fused.collect(), single.collect())


def test_fused_build_fails_on_two_labels_for_one_user(spark, tmp_dir):
    base = os.path.join(tmp_dir, "tables")
    src = os.path.join(data_root(), "sf0.01")
    for name in ("user_detail", "member_orders", "user_profile"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    catalog = spark.read.parquet(f"{src}/tag_catalog.parquet")
    # An extra cohort overlapping the 1980s, made up for this test.
    extra = spark.createDataFrame([(999, "eighties overlap", "19850101-19941231", 5, 338)],
                                  catalog.schema)
    catalog.unionByName(extra).write.parquet(f"{base}/tag_catalog.parquet")
    tables = TableDirectory(spark, base)
    updates = fused_model_updates(spark, tables, as_of="2024-07-01", on_unmatched="drop",
                                  models=(AGE_RANGE,))
    with pytest.raises(Exception, match="more than once"):
        upsert_by_key(tables.table("user_profile"), updates, columns=PROFILE_COLUMNS).collect()
