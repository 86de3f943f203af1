"""Job-level behaviour: failure modes, round trips, partitioned inputs, restarts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from tagweave.operators.activity import activity_feed
from tagweave.plans import cluster_jobs, feed_jobs, profile_jobs, stream_jobs, tag_jobs
from tagweave.plans.store_jobs import USER_DETAIL_COLUMNS, rows_to_cells
from tagweave.sources.cells import cells_to_rows
from tagweave.sources.tables import TableDirectory

from .conftest import assert_same_rows, data_root, duck_views, on_sample, rows_of


def sample(name="sf0.01"):
    return os.path.join(data_root(), name)


def copy_tables(dest, names, folder="sf0.01"):
    os.makedirs(dest, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(sample(folder), f"{n}.parquet"), dest)
    return dest


def test_strict_lookup_fails_on_unknown_codes(spark):
    with pytest.raises(Exception, match="no job label for code"):
        tag_jobs.tag_job(spark, sample()).collect()


def test_build_refuses_to_overwrite_its_input(spark, tmp_dir):
    base = copy_tables(os.path.join(tmp_dir, "t"),
                       ["tag_catalog", "user_detail", "member_orders", "user_profile"])
    target = os.path.join(base, "user_profile.parquet")
    size = os.path.getsize(target)
    with pytest.raises(ValueError, match="refusing"):
        on_sample(profile_jobs.build_profile, spark, base, out_path=target)
    assert os.path.getsize(target) == size


def test_build_rerun_gives_the_same_profile(spark, tmp_dir):
    out = os.path.join(tmp_dir, "profile")
    first = rows_of(on_sample(profile_jobs.build_profile, spark, sample(), out_path=out).collect())
    with pytest.raises(Exception, match="already exists"):
        on_sample(profile_jobs.build_profile, spark, sample(), out_path=out)
    again = rows_of(on_sample(
        profile_jobs.build_profile, spark, sample(), out_path=os.path.join(tmp_dir, "profile-rerun")).collect())
    assert first == again


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cells_round_trip_gives_back_the_rows(spark, folder):
    cells = rows_to_cells(spark, sample(folder))
    back = cells_to_rows(cells, "detail", list(USER_DETAIL_COLUMNS))
    users = TableDirectory(spark, sample(folder)).table("user_detail")
    assert back.where("row_key <> id").count() == 0
    assert_same_rows(back.drop("row_key").collect(), users.select(*USER_DETAIL_COLUMNS).collect())


def test_feed_reads_only_recent_partitions(spark, tmp_dir, capsys):
    base = os.path.join(tmp_dir, "t")
    for name in ("browse_clean", "app_click_clean"):
        spark.read.parquet(os.path.join(sample(), f"{name}.parquet")).write.partitionBy("dt") \
            .parquet(os.path.join(base, f"{name}.parquet"))
    tables = TableDirectory(spark, base)
    feed = activity_feed(tables.table("browse_clean"), tables.table("app_click_clean"), "20240615")
    capsys.readouterr()
    feed.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt#" in plan and ">= 20240615)" in plan
    expected = on_sample(feed_jobs.activity_feed, spark, sample())
    assert_same_rows(feed.select(*expected.columns).collect(), expected.collect())


def test_feed_stream_restart_keeps_every_row_once(spark, tmp_dir):
    base = os.path.join(tmp_dir, "t")
    parts = {}
    for name in ("browse_clean", "app_click_clean"):
        table = pq.read_table(os.path.join(sample(), f"{name}.parquet"))
        folder = os.path.join(base, f"{name}.parquet")
        os.makedirs(folder)
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
        parts[folder] = table.slice(half)
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    on_sample(stream_jobs.activity_feed_stream, spark, base, sink_path=sink, checkpoint_path=ckpt)
    for folder, rest in parts.items():
        pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
    got = on_sample(stream_jobs.activity_feed_stream, spark, base, sink_path=sink, checkpoint_path=ckpt)
    assert_same_rows(got.collect(), on_sample(feed_jobs.activity_feed, spark, sample()).collect())


def test_cluster_value_tag_labels_every_member_by_rank(spark):
    out = on_sample(cluster_jobs.cluster_value_tag, spark, sample()).collect()
    orders = TableDirectory(spark, sample()).table("member_orders")
    members = orders.where("memberid is not null").select("memberid").distinct().count()
    assert len(out) == members == len({r.userId for r in out})
    ranks = {r.cluster: r.cluster_rank for r in out}
    assert sorted(ranks.values()) == list(range(len(ranks)))
    names = {0: "top value", 1: "high value", 2: "middle value", 3: "low value", 4: "dormant"}
    assert all(r.label == names[r.cluster_rank] for r in out)


def test_second_search_query(spark):
    got = on_sample(feed_jobs.feed_text_search, spark, sample(), query="西岭 exam").collect()
    feed = on_sample(feed_jobs.activity_feed, spark, sample()).collect()
    expected = [(r.user_id, r.act_time, r.event_ename, r.text_attribute) for r in feed
                if "西岭" in r.text_attribute.lower() and "exam" in r.text_attribute.lower()]
    assert rows_of(got) == rows_of(expected) and expected


def test_command_line_runs_a_job(spark, tmp_dir):
    from tagweave.__main__ import available_jobs, main
    assert {"build_profile", "tag_job", "daily_active_users"} <= set(available_jobs())
    out = os.path.join(tmp_dir, "dau")
    main(["daily_active_users", sample(), out])
    expected = on_sample(feed_jobs.daily_active_users, spark, sample()).collect()
    assert_same_rows(spark.read.parquet(out).collect(), expected)


def test_feed_stream_over_partitioned_folders(spark, tmp_dir):
    base = os.path.join(tmp_dir, "t")
    for name in ("browse_clean", "app_click_clean"):
        spark.read.parquet(os.path.join(sample(), f"{name}.parquet")).write.partitionBy("dt") \
            .parquet(os.path.join(base, f"{name}.parquet"))
    got = on_sample(stream_jobs.activity_feed_stream, spark, base)
    expected = on_sample(feed_jobs.activity_feed, spark, sample())
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_profile_build_reads_each_source_once(spark, capsys):
    from tagweave.operators.profile import PROFILE_COLUMNS, upsert_by_key
    from tagweave.plans.profile_jobs import fused_model_updates
    tables = TableDirectory(spark, sample())
    updates = fused_model_updates(spark, tables, as_of="2024-07-01", on_unmatched="drop")
    merged = upsert_by_key(tables.table("user_profile"), updates, columns=PROFILE_COLUMNS)
    capsys.readouterr()
    merged.explain()
    plan = capsys.readouterr().out
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    # Gender's lookback reads its own rows; the other user models share one scan.
    assert sum("user_detail.parquet" in s for s in scans) == 2
    assert sum("member_orders.parquet" in s for s in scans) == 1
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_levels_do_not_matter(spark, tmp_dir):
    from pyspark.sql import functions as F
    base = copy_tables(os.path.join(tmp_dir, "t"), ["user_detail", "member_orders", "user_profile"])
    catalog = spark.read.parquet(os.path.join(sample(), "tag_catalog.parquet"))
    catalog.withColumn("level", F.col("level") - 1).write.parquet(os.path.join(base, "tag_catalog.parquet"))
    for job in (tag_jobs.tag_job, tag_jobs.tag_age_range, tag_jobs.tag_pay_type):
        assert_same_rows(on_sample(job, spark, base).collect(), on_sample(job, spark, sample()).collect())


def test_command_line_keeps_text_parameters_as_text():
    from tagweave.__main__ import _typed
    assert _typed(feed_jobs.activity_feed, {"since": "20240615"}) == {"since": "20240615"}
    assert _typed(cluster_jobs.rank_clusters, {"k": "4"}) == {"k": 4}
    with pytest.raises(SystemExit):
        _typed(feed_jobs.activity_feed, {"nope": "1"})


def test_kv_rewrite_stores_one_row_per_phone(spark, tmp_dir):
    from tagweave.plans.store_jobs import kv_user_rewrite_age
    store = os.path.join(tmp_dir, "kv")
    handed = kv_user_rewrite_age(spark, sample("odd"), store_path=store).collect()
    stored = spark.read.parquet(store).collect()
    phones = {r.phone for r in handed if r.phone is not None}
    assert {r.phone for r in stored} == phones and len(stored) == len(phones)
    assert all(r.age == "001" for r in stored)
    assert all(tuple(r) in {tuple(h) for h in handed} for r in stored)


def test_custom_model_matches_brute_force(spark):
    detail = TableDirectory(spark, sample()).table("user_detail").select("id", "job").collect()
    catalog = TableDirectory(spark, sample()).table("tag_catalog").collect()
    labels = {}
    for r in sorted((r for r in catalog if r.pid == 321 and r.rule is not None), key=lambda r: r.id):
        labels[r.rule] = r.name
    expected = [(u.id, labels[u.job.strip()]) for u in detail
                if u.job is not None and u.job.strip() in labels]
    got = on_sample(tag_jobs.run_custom_model, spark, sample()).collect()
    assert rows_of(got) == rows_of(expected)


def test_epoch_to_time_matches_python(spark):
    import datetime as dt
    import re
    from tagweave.plans.operator_jobs import epoch_to_time
    rows = epoch_to_time(spark, sample()).collect()
    assert len(rows) == TableDirectory(spark, sample()).table("member_orders").count()
    for r in rows:
        t = r.finishtime
        if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
            assert r.finish_time is None
        elif abs(int(t)) < 253402300800:  # within years 1..9999
            expected = dt.datetime.fromtimestamp(int(t), dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            assert r.finish_time == expected


def test_chained_tag_saves_accumulate_columns(spark, tmp_dir):
    from tagweave.plans.profile_jobs import JOB_AND_PAYMENT_UPSERT_SQL
    first, second = os.path.join(tmp_dir, "p1"), os.path.join(tmp_dir, "p2")
    on_sample(tag_jobs.tag_job, spark, sample(), profile_out=first)
    on_sample(tag_jobs.tag_pay_type, spark, sample(), profile_in=first, profile_out=second)
    expected = duck_views(sample()).execute(JOB_AND_PAYMENT_UPSERT_SQL).fetchall()
    assert_same_rows(spark.read.parquet(second).collect(), expected)
    with pytest.raises(ValueError, match="refusing"):
        on_sample(tag_jobs.tag_job, spark, sample(), profile_in=second, profile_out=second)
