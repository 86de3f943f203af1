"""Filters, lookups, aggregates and column functions on small frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagweave.functions.dates import (date_key, days_since, epoch_to_time, lookback_bounds,
                                      shift_date)
from tagweave.functions.text import contains_all_terms, integer_text, search_text
from tagweave.operators.aggregates import (approx_quantiles, count_per_user_value,
                                           latest_per_user, most_frequent_value)
from tagweave.operators.filters import filter_conditions, filter_lookback
from tagweave.operators.joins import SizeBound, label_by_range, match_tag, range_tag

CAT = "id bigint, name string, rule string, level int, pid bigint"


def kv(spark):
    return spark.createDataFrame(
        [("a", "9", "90"), ("b", "100", "89.5"), ("c", None, "100"), ("d", "30", None)],
        "name string, age string, weight string")


@pytest.mark.parametrize("cond,expected", [
    ("weight[GE]90", {"a", "d"}),  # '100' < '90' as text
    ("weight[ge]90", {"a", "d"}),
    ("age[LT]30", {"b", "c"}),
    ("age[gt]30", {"a", "c"}),
    ("age[EQ]9", {"a", "c"}),
    ("age[ne]9", {"b", "c", "d"}),
    ("age[Le]100", {"b", "c"}),
    ("age[lt]30, weight[ge]100", {"b", "c"}),
])
def test_filter_conditions(spark, cond, expected):
    assert {r.name for r in filter_conditions(kv(spark), cond).collect()} == expected


def test_filter_conditions_missing_values(spark):
    # As text '30' < '5' and '100' < '5'; the null age is dropped.
    got = filter_conditions(kv(spark), "age[GE]5", keep_missing=False)
    assert {r.name for r in got.collect()} == {"a"}
    with pytest.raises(ValueError, match="unknown operator"):
        filter_conditions(kv(spark), "age[XX]5")


@pytest.mark.parametrize("unit,amount,start", [
    ("day", 30, "2023-12-31"), ("month", 6, "2023-08-03"), ("year", 1, "2023-01-30")])
def test_lookback_bounds(unit, amount, start):
    assert lookback_bounds(unit, amount, "2024-01-31") == (start, "2024-01-31")


def test_filter_lookback_edges(spark):
    df = spark.createDataFrame([("1", "2024-01-30 23:59:59"), ("2", "2024-01-31 00:00:00"),
                                ("3", None), ("4", "2023-12-31"), ("5", "2023-12-30 23:59:59")],
                               "id string, modified string")
    got = {r.id for r in filter_lookback(df, " modified # day # 30", "2024-01-31").collect()}
    assert got == {"1", "3", "4"}


def test_match_tag_error_and_drop(spark):
    children = spark.createDataFrame([(2, "one", "1", 5, 9), (3, "two", "2", 5, 9)], CAT)
    users = spark.createDataFrame([("u1", "1"), ("u2", "7"), ("u3", None)], "id string, code string")
    dropped = match_tag(users, "code", children, "label", on_unmatched="drop")
    assert [tuple(r) for r in dropped.collect()] == [("u1", "one")]
    with pytest.raises(Exception, match="no label label for code"):
        match_tag(users, "code", children, "label").collect()
    only_known = users.where("id = 'u1'")
    assert match_tag(only_known, "code", children, "label").count() == 1


def test_range_tag_bounds_and_overlaps(spark):
    rules = spark.createDataFrame([("week", 0, 7), ("fortnight", 8, 14), ("half", 151, 180)],
                                  "name string, start bigint, end bigint")
    vals = spark.createDataFrame([(str(v), v) for v in (-1, 0, 7, 8, 180, 181)] + [("n", None)],
                                 "id string, v int")
    got = {tuple(r) for r in range_tag(vals, "v", rules, "label", key="id").collect()}
    assert got == {("0", "week"), ("7", "week"), ("8", "fortnight"), ("180", "half")}
    overlap = spark.createDataFrame([("a", 0, 7), ("b", 7, 14)], "name string, start bigint, end bigint")
    seven = spark.createDataFrame([("u", 7)], "id string, v int")
    assert range_tag(seven, "v", overlap, "label", key="id").count() == 2


def test_many_ranges_are_looked_up_by_equality(spark, capsys):
    rules = [(f"r{i}", start, start + width) for i, (start, width) in enumerate(
        [(-9, 4), (0, 0), (0, 7), (5, 900), (1 << 40, 3), (7, -2), (-(1 << 62), (1 << 63) - 1)])]
    ranges = spark.createDataFrame(rules, "name string, start bigint, end bigint")
    values = [-9, -5, -4, 0, 7, 8, 905, 906, (1 << 40) + 3, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    for how in ("inner", "left"):
        many = label_by_range(df, F.col("v"), ranges, "label", how, SizeBound(10**9, 10**12))
        expected = [(v, name) for v in values for name, lo, hi in rules if v is not None and lo <= v <= hi]
        expected += [(v, None) for v in values if how == "left" and v not in {e[0] for e in expected}]
        assert sorted(map(tuple, many.collect()), key=repr) == sorted(expected, key=repr)
        many.explain()
        plan = capsys.readouterr().out
        assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_latest_per_user_numeric(spark):
    df = spark.createDataFrame([("m", "999999999"), ("m", "1000000000"), ("m", ""), ("m", "1.5"),
                                ("n", None), (None, "5")], "memberid string, t string")
    got = {r.memberid: r.latest for r in latest_per_user(df, "memberid", "t").collect()}
    assert got == {"m": 1000000000, "n": None}


def test_most_frequent_ties_lowest_code_nulls_last(spark):
    df = spark.createDataFrame(
        [("u", "cod"), ("u", "cod"), ("u", "alipay"), ("u", "alipay"),
         ("v", None), ("v", None), ("v", "wxpay"), ("v", "wxpay"), ("w", None)],
        "memberid string, code string")
    best = most_frequent_value(count_per_user_value(df, "memberid", "code"), "memberid", "code")
    assert {(r.memberid, r.code, r["count"]) for r in best.collect()} == {
        ("u", "alipay", 2), ("v", "wxpay", 2), ("w", None, 1)}


def test_column_functions(spark):
    df = spark.createDataFrame([("1982-01-11",), ("1982-1-1",), ("1982-01-11 00:00:00",),
                                ("1982/01/11",)], "b string")
    assert [r[0] for r in df.select(date_key(F.col("b"))).collect()] == [19820111, 198211, None, None]
    row = spark.createDataFrame([("a", None, "", "b")], "a string, b string, c string, d string")
    assert row.select(search_text(["a", "b", "c", "d"])).first()[0] == "a  b"
    t = spark.createDataFrame([("2024-02-28 10:30:00",)], "t string")
    assert t.select(shift_date(F.col("t"), 2)).first()[0] == "2024-03-01 10:30:00"
    nums = spark.createDataFrame([("12",), ("-3",), ("",), ("1e3",), ("99999999999999999999",)], "s string")
    assert [r[0] for r in nums.select(integer_text(F.col("s"))).collect()] == [12, -3, None, None, None]


def test_days_since_far_and_negative(spark):
    df = spark.createDataFrame([(1719705600,), (1719792000,), (1719792000000,), (-1,)], "s bigint")
    got = [r[0] for r in df.select(days_since(F.col("s"), dt.date(2024, 7, 1))).collect()]
    assert got[0] == 1 and got[1] == 0 and got[2] < 0 and got[3] == 19906


def test_contains_all_terms(spark):
    df = spark.createDataFrame([("Teacher on Android",), ("teacher ios",), ("西岭 Exam",)], "t string")
    pick = lambda terms: {r.t for r in df.where(contains_all_terms(F.col("t"), terms)).collect()}
    assert pick(["teacher", "ANDROID"]) == {"Teacher on Android"}
    assert pick(["西岭", "exam"]) == {"西岭 Exam"}
    assert len(pick([])) == 3


def test_approx_quantiles_rank_error(spark):
    vals = list(range(1000)) + [5] * 300
    df = spark.createDataFrame([(v,) for v in vals], "d int")
    got = {r.q: r.d for r in approx_quantiles(df, "d", (0.5, 0.9, 0.99)).collect()}
    ordered = sorted(vals)
    n = len(vals)
    for q, v in got.items():
        target = -(-int(q * n * 1000) // 1000)
        ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
        assert any(abs(r - target) <= 0.01 * n for r in ranks)


def test_epoch_to_time_in_session_zone(spark):
    df = spark.createDataFrame([(1719792000,), (None,)], "s bigint")
    assert [r[0] for r in df.select(epoch_to_time(F.col("s"))).collect()] == [
        "2024-07-01 00:00:00", None]


def test_broadcast_only_within_bounds(spark):
    from tagweave.operators.joins import SizeBound, bounded_broadcast, measure
    df = spark.createDataFrame([(str(i), "x" * 10) for i in range(10)], "a string, b string")
    bound = measure(df)
    assert bound.rows == 10 and bound.bytes == sum(16 + len(str(i)) + 10 for i in range(10))
    assert bounded_broadcast(df, max_rows=5) is df
    assert bounded_broadcast(df, max_bytes=100) is df
    assert bounded_broadcast(df, known=SizeBound(3, 10**9)) is df
    assert bounded_broadcast(df) is not df


def test_repartitioning_changes_no_aggregate(spark):
    import os
    from tagweave.operators.activity import daily_active_users, user_top_page_type
    from .conftest import data_root, rows_of
    base = os.path.join(data_root(), "odd")
    orders = spark.read.parquet(f"{base}/member_orders.parquet")
    browse = spark.read.parquet(f"{base}/browse_clean.parquet")
    click = spark.read.parquet(f"{base}/app_click_clean.parquet")

    def results(o, b, c):
        counts = count_per_user_value(o, "memberid", "paymentcode")
        return [rows_of(latest_per_user(o, "memberid", "finishtime").collect()),
                rows_of(most_frequent_value(counts, "memberid", "paymentcode").collect()),
                rows_of(user_top_page_type(b).collect()),
                rows_of(daily_active_users(b, c).collect())]

    plain = results(orders, browse, click)
    shuffled = results(orders.repartition(7, "paymentcode"), browse.repartition(5),
                       click.repartition(3, "user_id"))
    assert plain == shuffled
