"""The shared profile builds up over runs; accounts with shared contacts form groups."""

import os

from tagweave.operators.groups import shared_contact_groups
from tagweave.plans.nightly_jobs import NIGHTLY_COLUMNS, nightly_profile

from .conftest import data_root, rows_of


def test_nightly_runs_share_one_profile(spark, tmp_dir):
    base, home = os.path.join(data_root(), "sf0.001"), os.path.join(tmp_dir, "profiles")
    first = rows_of(nightly_profile(spark, base, ["2024-06-30"], "drop", home).collect())
    second = nightly_profile(spark, base, ["2024-07-01"], "drop", home)
    rows = rows_of(second.collect())
    assert second.columns == ["userId", *NIGHTLY_COLUMNS] and len({r[0] for r in rows}) == len(rows)
    labels = {r[0]: r for r in rows}
    assert all(new is not None for r in first for old, new in zip(r, labels[r[0]], strict=True) if old is not None)
    members = {r[0] for r in spark.read.parquet(f"{base}/member_orders.parquet").select("memberid").collect()} - {None}
    assert all(labels[m][-1] for m in members)
    again = rows_of(nightly_profile(spark, base, ["2024-07-01"], "drop", home).collect())
    assert [r[:-1] for r in again] == [r[:-1] for r in rows]
    assert sorted(os.listdir(home)) == ["dt=20240630", "dt=20240701"]
    assert len([v for v in os.listdir(os.path.join(home, "dt=20240701")) if v.startswith("version")]) == 2


def test_accounts_are_grouped_by_shared_contacts(spark):
    # Contacts made up for the test.
    users = spark.createDataFrame([
        ("5", "111", " A@x.test"), ("10", " 111 ", None), ("7", None, "a@X.test  "), ("8", "", ""), ("9", "", "111"),
        ("6", "222", "É@x.test"), ("4", "333", "é@x.test")], "id string, mobile string, email string")
    got = sorted(map(tuple, shared_contact_groups(users).collect()))
    assert got == [("10", "10", 3), ("4", "4", 1), ("5", "10", 3), ("6", "6", 1), ("7", "10", 3), ("8", "8", 1), ("9", "9", 1)]
