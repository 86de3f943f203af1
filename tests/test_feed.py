"""Activity feed: normalisation, document export, restartable export."""

import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from tagweave.operators.activity import (activity_feed, activity_feed_with_ids,
                                         approx_daily_active_users, daily_active_users)
from tagweave.plans.feed_jobs import FEED_DOC_SCHEMA
from tagweave.sources.stores import export_documents, read_documents

from .conftest import assert_same_rows, data_root, on_sample, rows_of

BROWSE = ("user_id string, user_name string, phone string, device_id string, platfrom string, "
          "exam_name string, province string, city string, act_time string, ip string, dt string, "
          "page_type string, source_type string, event string")
CLICK = ("user_id string, user_name string, phone string, device_id string, platfrom string, "
         "exam_name string, province string, city string, act_time string, ip string, dt string, "
         "page_type string, colume_type string")


def test_feed_keeps_repeats_and_filters_events(spark):
    row = ("1", "名字", None, "d", "ios", "", "西岭", "c", "2024-06-15 01:00:00", "ip", "20240615",
           "home", None)
    browse = spark.createDataFrame([row + ("page_browse",), row + ("page_browse",),
                                    row + ("Page_Browse",), row + (None,),
                                    row[:10] + ("20240614",) + row[11:] + ("page_browse",)], BROWSE)
    click = spark.createDataFrame([row], CLICK)
    feed = activity_feed(browse, click, "20240615").collect()
    assert len(feed) == 3
    assert sorted(r.event_ename for r in feed) == ["app_click", "page_browse", "page_browse"]
    assert feed[0].text_attribute.startswith("1 名字 d ")
    assert "ios  西岭" in feed[0].text_attribute  # the empty exam name is kept


def requests(path, files):
    """The lines of each request in a folder that has so many files."""
    found = [f for f in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(f)]
    assert len(found) == files
    texts = [open(f, encoding="utf-8").read() for f in found]
    return [request.splitlines() for text in texts for request in text.split("\n\n")]


def test_export_documents_batches_and_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(str(i), "页面浏览" if i % 2 else None) for i in range(10)],
                               "a string, b string")
    path = os.path.join(tmp_dir, "index")
    export_documents(df.coalesce(1), path, max_docs=3)
    docs = []
    for request in requests(path, files=1):
        assert 0 < len(request) <= 3
        docs += [json.loads(x) for x in request]
    assert len(docs) == 10
    assert {"a": "0"} in docs and {"a": "1", "b": "页面浏览"} in docs


def test_export_documents_byte_limit(spark, tmp_dir):
    df = spark.createDataFrame([("x" * 100,)] * 20, "a string")
    path = os.path.join(tmp_dir, "index")
    export_documents(df.coalesce(1), path, max_bytes=500)
    sizes = [sum(len(line.encode()) + 1 for line in request) for request in requests(path, files=1)]
    assert sum(sizes) == 20 * 109 and max(sizes) <= 500


def test_one_large_document_leaves_other_requests_alone(spark, tmp_dir):
    df = spark.createDataFrame([("x" * 10,)] * 20 + [("y" * 2000,)] + [("x" * 10,)] * 20, "a string")
    path = os.path.join(tmp_dir, "index")
    export_documents(df.coalesce(1), path, max_docs=10, max_bytes=1000)
    assert [len(request) for request in requests(path, files=1)] == [10, 10, 1, 10, 10]


def test_doc_ids_unique_stable_and_restart_exactly_once(spark, tmp_dir):
    base = os.path.join(data_root(), "odd")
    browse = lambda: spark.read.parquet(f"{base}/browse_clean.parquet")
    click = lambda: spark.read.parquet(f"{base}/app_click_clean.parquet")
    feed = activity_feed_with_ids(browse(), click(), "20240615")
    first = rows_of(feed.collect())
    again = rows_of(activity_feed_with_ids(browse(), click(), "20240615").collect())
    assert first == again
    assert feed.select("doc_id").distinct().count() == len(first)
    assert len(first) == activity_feed(browse(), click(), "20240615").count()
    index = os.path.join(tmp_dir, "index")
    # Runs stopped midway: only some documents reached the index, twice over.
    partial = feed.where(F.col("user_id") < "10001000")
    export_documents(partial, index, id_col="doc_id")
    export_documents(partial, index, id_col="doc_id")
    export_documents(feed, index, id_col="doc_id")
    stored = rows_of(read_documents(spark, index, FEED_DOC_SCHEMA, id_col="doc_id").collect())
    assert stored == first


def test_approx_daily_active_users_within_bound(spark):
    base = os.path.join(data_root(), "sf0.01")
    browse = spark.read.parquet(f"{base}/browse_clean.parquet")
    click = spark.read.parquet(f"{base}/app_click_clean.parquet")
    exact = {r.day: r.active_users for r in daily_active_users(browse, click).collect()}
    approx = {r.day: r.estimate for r in approx_daily_active_users(browse, click).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_doc_ids_unique_across_partition_folders(spark, tmp_dir):
    src = os.path.join(data_root(), "sf0.01")
    for name in ("browse_clean", "app_click_clean"):
        # Two partitions whose files share names: one file per dt folder.
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.partitionBy("dt") \
            .parquet(os.path.join(tmp_dir, "a", f"{name}.parquet"))
    tables = os.path.join(tmp_dir, "a")
    from tagweave.plans.feed_jobs import feed_export_restart
    index = os.path.join(tmp_dir, "index")
    docs = on_sample(feed_export_restart, spark, tables, index_path=index)
    n = docs.count()
    assert n == docs.select("doc_id").distinct().count() > 0
    stored = read_documents(spark, index, FEED_DOC_SCHEMA, id_col="doc_id")
    assert_same_rows(stored.collect(), docs.collect())
    shutil.copytree(tables, os.path.join(tmp_dir, "moved"))
    again = on_sample(feed_export_restart, spark, os.path.join(tmp_dir, "moved"),
                                index_path=os.path.join(tmp_dir, "index2"))
    assert sorted(r.doc_id for r in docs.collect()) == sorted(r.doc_id for r in again.collect())


def test_bulk_files_pair_actions_with_documents(spark, tmp_dir):
    df = spark.createDataFrame([(f"id{i}", "页面浏览" if i % 2 else None) for i in range(7)],
                               "doc_id string, b string")
    path = os.path.join(tmp_dir, "index")
    export_documents(df.coalesce(1), path, id_col="doc_id", bulk_index="user_active_list", max_docs=3)
    seen = []
    for request in requests(os.path.join(path, "generation=*"), files=1):
        lines = [json.loads(x) for x in request]
        assert 0 < len(lines) <= 6 and len(lines) % 2 == 0
        for action, doc in zip(lines[::2], lines[1::2]):
            assert action == {"index": {"_index": "user_active_list", "_id": doc["doc_id"]}}
            seen.append(doc)
    assert sorted(d["doc_id"] for d in seen) == [f"id{i}" for i in range(7)]
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("b", T.StringType())])
    back = read_documents(spark, path, schema, id_col="doc_id").collect()
    assert rows_of(back) == rows_of(df.collect())
