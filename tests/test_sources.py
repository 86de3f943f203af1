"""Spec-driven reads, cells and stores."""

import os

import pytest

from tagweave.sources.cells import cells_to_rows, rows_to_cells
from tagweave.sources.specs import SourceSpec, SpecReader
from tagweave.sources.stores import check_not_input, save_table, write_keyed_rows
from tagweave.sources.tables import scan_fields


def spec(**kw):
    base = dict(inType="HBase", zkHosts="h", zkPort="1", hbaseTable="users", family="detail",
                selectFieldNames="id, gender", whereCondition=None)
    base.update(kw)
    return SourceSpec(1, base)


def users(spark):
    return spark.createDataFrame(
        [("1", "m", "2024-01-30 23:59:59"), ("2", "f", "2024-01-31 00:00:00"),
         ("3", "f", None), ("4", "m", "2023-12-30 10:00:00")],
        "id string, gender string, modified string")


def test_scan_fields_unknown_field_is_null(spark):
    out = scan_fields(users(spark), ["id", "nope"])
    assert out.columns == ["id", "nope"]
    assert {r.nope for r in out.collect()} == {None}


def test_reader_any_case_and_lookback_column_not_selected(spark):
    reader = SpecReader({"hbase": lambda table, family: users(spark)})
    out = reader.read(spec(whereCondition="modified#day#30"), as_of="2024-01-31")
    assert out.columns == ["id", "gender"]
    assert sorted(r.id for r in out.collect()) == ["1", "3"]


def test_reader_rejects_unknown_kind_and_missing_keys(spark):
    reader = SpecReader({"hbase": lambda table, family: users(spark)})
    with pytest.raises(ValueError, match="unsupported"):
        reader.read(spec(inType="kafka"))
    with pytest.raises(ValueError, match="family, zkPort|zkPort, family"):
        reader.read(spec(family=None, zkPort=None))


def test_cells_newest_version_and_other_family_ignored(spark):
    cells = spark.createDataFrame([
        ("k1", "detail", "job", "1", 10), ("k1", "detail", "job", "2", 20),
        ("k1", "ext", "job", "9", 99), ("k2", "detail", "other", "x", 1),
        ("k3", "ext", "job", "3", 5)],
        "row_key string, family string, qualifier string, value string, version bigint")
    got = {r.row_key: (r.id, r.job) for r in cells_to_rows(cells, "detail", ["id", "job"]).collect()}
    assert got == {"k1": (None, "2"), "k2": (None, None)}


def test_rows_to_cells_round_trip(spark):
    rows = spark.createDataFrame([("1", "", " 2"), ("2", None, "x")], "id string, a string, b string")
    cells = rows_to_cells(rows, "id", "detail")
    assert cells.where("value is null").count() == 0
    back = cells_to_rows(cells, "detail", ["id", "a", "b"])
    assert sorted(tuple(r) for r in back.drop("row_key").collect()) == sorted(
        tuple(r) for r in rows.collect())


def test_rows_to_cells_null_key_fails(spark):
    rows = spark.createDataFrame([(None, "a")], "id string, a string")
    with pytest.raises(Exception, match="null row key"):
        rows_to_cells(rows, "id", "detail").collect()


def test_save_refuses_its_input(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    df = save_table(spark.range(3), path)
    with pytest.raises(ValueError, match="refusing"):
        save_table(df, path, inputs=[path])
    with pytest.raises(ValueError):
        check_not_input(tmp_dir, [path])
    with pytest.raises(ValueError):
        check_not_input(os.path.join(path, "inner"), [path])
    check_not_input(os.path.join(tmp_dir, "other"), [path])


def test_keyed_rows_one_per_key_null_key_skipped(spark, tmp_dir):
    rows = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", None), ("d", "2")],
                                 "name string, phone string")
    old = spark.createDataFrame([("z", "2"), ("y", "3")], "name string, phone string")
    stored = write_keyed_rows(rows, "phone", os.path.join(tmp_dir, "kv"), existing=old)
    got = {r.phone: r.name for r in stored.collect()}
    assert set(got) == {"1", "2", "3"} and got["1"] in ("a", "b")
    assert got["2"] == "d" and got["3"] == "y"


def test_reader_serves_other_kinds_from_spark_tables(spark):
    users(spark).createOrReplaceTempView("users_view")
    reader = SpecReader({"hbase": lambda table, family: spark.table(table)})
    out = reader.read(spec(hbaseTable="users_view", selectFieldNames="gender,id"))
    assert out.columns == ["gender", "id"] and out.count() == 4


def test_work_dir_refuses_cluster_sessions_without_a_shared_folder():
    from tagweave.session import work_dir

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(Session())
