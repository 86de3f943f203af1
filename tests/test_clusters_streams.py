"""Cluster ranking, streaming restarts and plan shape."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tagweave.operators.clusters import rank_clusters
from tagweave.plans import feed_jobs, profile_jobs, tag_jobs
from tagweave.plans.stream_jobs import latest_order_stream, pay_type_stream

from .conftest import assert_same_rows, data_root, duck_views

CAT = "id bigint, name string, rule string, level int, pid bigint"


def test_rank_clusters_by_centre_sum(spark):
    members = spark.createDataFrame(
        [("a", 0, 4.0, 6.0), ("b", 1, 0.0, 0.0), ("c", 2, 10.0, 10.0), ("d", 2, 10.0, 10.0)],
        "memberid string, cluster int, x double, y double")
    children = spark.createDataFrame([(1, "top", "0", 5, 9), (2, "mid", "1", 5, 9),
                                      (3, "low", "2", 5, 9)], CAT)
    got = {r.userId: (r.cluster_rank, r.label)
           for r in rank_clusters(members, "memberid", ["x", "y"], children).collect()}
    assert got == {"a": (1, "mid"), "b": (2, "low"), "c": (0, "top"), "d": (0, "top")}


def _split_orders(tmp_dir):
    """Two halves of the sample orders; the second is written in reverse order."""
    src = pq.read_table(os.path.join(data_root(), "sf0.01", "member_orders.parquet"))
    half = src.num_rows // 2
    base = os.path.join(tmp_dir, "tables")
    folder = os.path.join(base, "member_orders.parquet")
    os.makedirs(folder)
    shutil.copy(os.path.join(data_root(), "sf0.01", "tag_catalog.parquet"), base)
    pq.write_table(src.slice(0, half), os.path.join(folder, "part-0.parquet"))
    later = src.slice(half).take(list(range(src.num_rows - half - 1, -1, -1)))
    return base, folder, later


@pytest.mark.parametrize("job,sql", [
    (latest_order_stream, "latest"),
    (pay_type_stream, "payment"),
])
def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_dir, job, sql):
    base, folder, later = _split_orders(tmp_dir)
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    job(spark, base, sink_path=sink, checkpoint_path=ckpt)
    pq.write_table(later, os.path.join(folder, "part-1.parquet"))
    got = job(spark, base, sink_path=sink, checkpoint_path=ckpt).collect()
    from tagweave.plans.stream_jobs import LATEST_ORDERS_SQL
    query = LATEST_ORDERS_SQL if sql == "latest" else tag_jobs.PAYMENT_LABELS_SQL
    con = duck_views(os.path.join(data_root(), "sf0.01"))
    assert_same_rows(got, con.execute(query).fetchall())


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_rule_lookups_are_broadcast_and_fields_pruned(spark, capsys, tmp_dir):
    base = os.path.join(data_root(), "sf0.01")
    from tagweave.plans.models import GENDER, PAY_TYPE, model_labels
    from tagweave.sources.specs import SpecReader
    from tagweave.sources.tables import TableDirectory
    tables = TableDirectory(spark, base)
    reader = SpecReader.for_directory(tables)
    gender = plan_text(model_labels(tables.table("tag_catalog"), GENDER, reader,
                                    as_of="2024-07-01"), capsys)
    assert "BroadcastHashJoin" in gender
    assert "ReadSchema: struct<id:string,gender:string,modified:string>" in gender
    assert "PushedFilters: [Or(IsNull(modified)" in gender
    pay = plan_text(model_labels(tables.table("tag_catalog"), PAY_TYPE, reader,
                                 on_unmatched="drop"), capsys)
    assert "BroadcastHashJoin" in pay and "Window" not in pay
    assert pay.count("HashAggregate") >= 4  # partial and final, twice


def test_feed_filters_reach_the_scan(spark, capsys):
    base = os.path.join(data_root(), "sf0.01")
    text = plan_text(feed_jobs.activity_feed(spark, base, "20240615"), capsys)
    assert "GreaterThanOrEqual(dt,20240615)" in text
    assert "EqualTo(event,page_browse)" in text


@pytest.mark.parametrize("job", [profile_jobs.tag_label_counts, profile_jobs.unmatched_codes,
                                 feed_jobs.daily_active_users, feed_jobs.user_top_page_type,
                                 feed_jobs.late_event_rows])
def test_no_python_rows_or_cartesian_products(spark, capsys, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.01")), capsys)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert bad not in text


def test_kmeans_recovers_separated_groups_and_ranks_the_best_first(spark):
    import random
    from tagweave.operators.clusters import kmeans_clusters
    rnd = random.Random(11)
    rows = []
    for group, centre in (("low", 1.0), ("mid", 10.0), ("high", 20.0)):
        for i in range(60):
            rows.append((f"{group}{i}", centre + rnd.gauss(0, 0.5), centre + rnd.gauss(0, 0.5)))
    members = spark.createDataFrame(rows, "memberid string, x double, y double")
    clustered, zcols = kmeans_clusters(members, ["x", "y"], k=3, seed=5)
    by_group = {}
    for r in clustered.select("memberid", "cluster").collect():
        by_group.setdefault(r.memberid.rstrip("0123456789"), set()).add(r.cluster)
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 3
    children = spark.createDataFrame([(1, "top", "0", 5, 9), (2, "mid", "1", 5, 9),
                                      (3, "low", "2", 5, 9)], CAT)
    labels = rank_clusters(clustered, "memberid", zcols, children)
    got = {r.userId.rstrip("0123456789"): r.label for r in labels.collect()}
    assert got == {"high": "top", "mid": "mid", "low": "low"}


def test_compacted_changelog_reads_the_same(spark, tmp_dir):
    from tagweave.sources.tables import TableDirectory
    from tagweave.streaming.changelog import compact
    from tagweave.streaming.order_streams import (LATEST_ORDER_SCHEMA, latest_orders,
                                                  start_latest_order_stream)
    base, folder, later = _split_orders(tmp_dir)
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    start_latest_order_stream(TableDirectory(spark, base).stream("member_orders"), sink, ckpt
                              ).awaitTermination()
    snap = compact(spark, sink, ["memberid"], LATEST_ORDER_SCHEMA, os.path.join(tmp_dir, "snap1"))
    assert snap.last_batch >= 0
    pq.write_table(later, os.path.join(folder, "part-1.parquet"))
    start_latest_order_stream(TableDirectory(spark, base).stream("member_orders"), sink, ckpt
                              ).awaitTermination()
    full = latest_orders(spark, sink).collect()
    assert_same_rows(latest_orders(spark, sink, snap).collect(), full)
    snap2 = compact(spark, sink, ["memberid"], LATEST_ORDER_SCHEMA, os.path.join(tmp_dir, "snap2"),
                    previous=snap)
    assert snap2.last_batch > snap.last_batch
    assert_same_rows(latest_orders(spark, sink, snap2).collect(), full)
    from tagweave.plans.stream_jobs import LATEST_ORDERS_SQL
    con = duck_views(os.path.join(data_root(), "sf0.01"))
    assert_same_rows(full, con.execute(LATEST_ORDERS_SQL).fetchall())


def test_late_rows_correct_the_alerts_of_quiet_users(spark, tmp_dir):
    from tagweave.streaming.quiet_users import quiet_users, start_active_week_stream
    source, sink = f"{tmp_dir}/events", f"{tmp_dir}/weeks"

    def arrive(*rows):
        spark.createDataFrame(rows, "user_id string, act_time string").coalesce(1).write.mode("append").parquet(source)
        events = spark.readStream.schema("user_id string, act_time string").parquet(source)
        start_active_week_stream(events, sink, f"{tmp_dir}/checkpoint").awaitTermination()
        return sorted(map(tuple, quiet_users(spark, sink).collect()))

    start = ("a", "2024-06-01 10:00:00")
    assert arrive(start, start, ("b", "2024-06-08 10:00:00"), (None, "2024-07-01 00:00:00"), ("a", "odd")) == []
    # Another user's event one second later is enough to tell that the first has been quiet for more than seven days.
    assert arrive(("b", "2024-06-08 10:00:01")) == [(*start, None)]
    assert arrive(("a", "2024-06-20 00:00:00")) == [(*start, "2024-06-20 00:00:00"), ("b", "2024-06-08 10:00:01", None)]
    # A late row splits the silence into two, of which only one is long enough.
    assert arrive(("a", "2024-06-08 10:00:00")) == [("a", "2024-06-08 10:00:00", "2024-06-20 00:00:00"), ("b", "2024-06-08 10:00:01", None)]
    assert arrive(("a", "2024-06-14 00:00:00")) == [("b", "2024-06-08 10:00:01", None)]
