"""Catalog parsing and audits on small hand-built catalogs."""

import pytest
from pyspark.sql import Row

from tagweave.operators import catalog as cat
from tagweave.operators.intervals import overlapping_pairs
from tagweave.sources.specs import load_spec

SCHEMA = "id bigint, name string, rule string, level int, pid bigint"


def catalog(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_tag_with_children_skips_grandchildren(spark):
    df = catalog(spark, [(1, "job", "inType=hbase", 4, 0), (2, "student", "1", 5, 1),
                         (3, "graduate", "1-2", 6, 2), (4, "other", "x", 4, 0)])
    assert sorted(r.id for r in cat.tag_with_children(df, 1).collect()) == [1, 2]


def test_source_specs_trims_skips_and_keeps_last(spark):
    rule = ("inType=HBase\r\n  zkHosts=a,b  \r\n\r\nzkPort=2181\nhbaseTable=old\n"
            "family=detail\nselectFieldNames=id,job\nhbaseTable=new\nwhereCondition=a=b#day#1\n")
    row = cat.source_specs(catalog(spark, [(7, "t", rule, 4, 1)])).collect()[0]
    assert row.inType == "HBase" and row.zkHosts == "a,b" and row.zkPort == "2181"
    assert row.hbaseTable == "new" and row.whereCondition == "a=b#day#1"


def test_source_specs_ignores_attribute_rows(spark):
    df = catalog(spark, [(1, "a", "1", 5, 9), (2, "b", "0-7", 5, 9), (3, "c", None, 3, 1)])
    assert cat.source_specs(df).count() == 0


def test_validate_reports_missing_and_unsupported(spark):
    rule = "inType=hive\nzkHosts=h\nhbaseTable=t\nselectFieldNames=a"
    got = sorted(tuple(r) for r in cat.validate_source_specs(
        catalog(spark, [(5, "t", rule, 4, 1)])).collect())
    assert got == [(5, "family", "missing"), (5, "inType", "unsupported"), (5, "zkPort", "missing")]


def test_match_rules_highest_id_wins(spark):
    df = catalog(spark, [(10, "old", "1", 5, 1), (12, "new", "1", 5, 1), (11, "b", "2", 5, 1)])
    got = {r.rule: r.name for r in cat.match_rules(df).collect()}
    assert got == {"1": "new", "2": "b"}


@pytest.mark.parametrize("rule", ["7", "a-b", "-1-5", " 0-7", None])
def test_range_rules_reject_malformed(spark, rule):
    df = catalog(spark, [(1, "ok", "0-7", 5, 9), (2, "bad", rule, 5, 9)])
    with pytest.raises(ValueError, match="tag 9"):
        cat.range_rules(df, 9)


def test_range_rules_parse_bounds(spark):
    df = catalog(spark, [(1, "week", "0-7", 5, 9)])
    assert [tuple(r) for r in cat.range_rules(df, 9).collect()] == [(1, "week", 0, 7)]


def test_duplicate_rule_codes(spark):
    df = catalog(spark, [(10, "a", "1", 5, 1), (12, "b", "1", 5, 1), (13, "c", "1 ", 5, 1),
                         (14, "d", "1", 5, 2)])
    assert [tuple(r) for r in cat.duplicate_rule_codes(df).collect()] == [(1, "1", 2, 12, "b")]


def test_range_rule_check_problems(spark):
    df = catalog(spark, [(1, "a", "0-10", 5, 9), (2, "b", "10-20", 5, 9), (3, "c", "30-25", 5, 9),
                         (4, "d", "500+", 5, 9), (5, "e", "21-29", 5, 9), (6, "f", "0-1", 5, 8)])
    got = sorted(tuple(r) for r in cat.range_rule_check(df, [9]).collect())
    assert got == [(9, 1, "0-10", "overlap", 2), (9, 2, "10-20", "overlap", 1),
                   (9, 3, "30-25", "reversed", None), (9, 4, "500+", "malformed", None)]


def brute_force_pairs(intervals):
    out = set()
    for g, i, s, e in intervals:
        for g2, j, s2, e2 in intervals:
            if g == g2 and i != j and s <= e2 and s2 <= e:
                out.add((g, i, j))
    return out


def test_overlapping_pairs_matches_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(200):
        s = rnd.randint(0, 300)
        rows.append((rnd.randint(0, 3), i, s, s + rnd.randint(0, 25)))
    rows.append((0, 1000, 50, 50))
    rows.append((0, 1001, 50, 50))
    df = spark.createDataFrame(rows, "g int, id int, s int, e int")
    got = {tuple(r) for r in overlapping_pairs(df, "g", "id", "s", "e").collect()}
    assert got == brute_force_pairs(rows)


def test_load_spec_by_id_whatever_the_level(spark):
    rule = "inType=hbase\nzkHosts=h\nzkPort=1\nhbaseTable=t\nfamily=f\nselectFieldNames=id,x"
    df = catalog(spark, [Row(id=3, name="t", rule=rule, level=3, pid=1)])
    spec = load_spec(df, 3)
    assert spec.fields == ["id", "x"] and spec.table == "t"
