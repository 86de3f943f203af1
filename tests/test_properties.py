"""Property tests: operators against plain-Python statements of their rules."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagweave.operators.aggregates import count_per_user_value, most_frequent_value
from tagweave.operators.intervals import overlapping_pairs
from tagweave.operators.profile import upsert_by_key

from .conftest import rows_of

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["1", "2", "3", "4", "5", "é", " 6"])
labels = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "", "日本"]))


def python_upsert(old, update, column):
    out = {k: dict(v) for k, v in old.items()}
    for k, v in update.items():
        row = out.setdefault(k, {"job": None, "payment": None})
        if v is not None:
            row[column] = v
    return sorted((k, r["job"], r["payment"]) for k, r in out.items())


@SETTINGS
@given(old=st.dictionaries(keys, st.tuples(labels, labels), max_size=6),
       update=st.dictionaries(keys, labels, max_size=6))
def test_upsert_matches_python(spark, old, update):
    old_df = spark.createDataFrame([(k, j, p) for k, (j, p) in old.items()],
                                   "userId string, job string, payment string")
    upd_df = spark.createDataFrame(list(update.items()), "userId string, payment string")
    got = rows_of(upsert_by_key(old_df, [upd_df]).collect())
    expected = python_upsert({k: {"job": j, "payment": p} for k, (j, p) in old.items()},
                             update, "payment")
    assert got == rows_of(expected)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["u", "v", "w"]), labels), max_size=25))
def test_most_frequent_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "user string, code string")
    got = {r.user: (r.code, r["count"]) for r in
           most_frequent_value(count_per_user_value(df, "user", "code"), "user", "code").collect()}
    expected = {}
    for user in {u for u, _ in rows}:
        counts = Counter(c for u, c in rows if u == user)
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0]
        expected[user] = best
    assert got == expected


@SETTINGS
@given(spans=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(0, 8)),
                      max_size=20))
def test_overlapping_pairs_match_brute_force(spark, spans):
    rows = [(g, i, s, s + w) for i, (g, s, w) in enumerate(spans)]
    df = spark.createDataFrame(rows, "g int, id int, s int, e int")
    got = {tuple(r) for r in overlapping_pairs(df, "g", "id", "s", "e").collect()}
    expected = {(g, i, j) for g, i, s, e in rows for g2, j, s2, e2 in rows
                if g == g2 and i != j and s <= e2 and s2 <= e}
    assert got == expected


@SETTINGS
@given(cuts=st.lists(st.integers(0, 60), min_size=1, max_size=6, unique=True),
       values=st.lists(st.one_of(st.none(), st.integers(-5, 70)), max_size=20))
def test_disjoint_ranges_give_at_most_one_label(spark, cuts, values):
    from tagweave.operators.joins import range_tag
    bounds = sorted(cuts)
    ranges = [(f"r{i}", lo, hi - 1) for i, (lo, hi) in enumerate(zip(bounds, bounds[1:]))]
    ranges.append((f"r{len(bounds)}", bounds[-1], bounds[-1] + 3))
    rules = spark.createDataFrame(ranges, "name string, start bigint, end bigint")
    vals = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, v int")
    got = {}
    for r in range_tag(vals, "v", rules, "label", key="id").collect():
        got.setdefault(r.userId, []).append(r.label)
    expected = {str(i): [n for n, lo, hi in ranges if lo <= v <= hi]
                for i, v in enumerate(values) if v is not None}
    expected = {k: v for k, v in expected.items() if v}
    assert got == expected and all(len(v) == 1 for v in got.values())


texts = st.one_of(st.none(), st.sampled_from(["9", "100", "45", "", "b", "Ä", " 7"]))
ops = {"EQ": lambda a, b: a == b, "NE": lambda a, b: a != b, "GT": lambda a, b: a > b,
       "LT": lambda a, b: a < b, "GE": lambda a, b: a >= b, "LE": lambda a, b: a <= b}


@SETTINGS
@given(rows=st.lists(st.tuples(texts, texts), max_size=15),
       conds=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(sorted(ops)),
                                st.sampled_from(["9", "100", "b", ""])), min_size=1, max_size=3))
def test_filter_conditions_match_python(spark, rows, conds):
    from tagweave.operators.filters import filter_conditions
    df = spark.createDataFrame(rows, "a string, b string")
    text = ",".join(f"{f}[{op.lower()}]{v}" for f, op, v in conds)
    got = rows_of(filter_conditions(df, text).collect())
    # Python compares str by code point, as Spark compares UTF-8 bytes.
    keep = [r for r in rows if all(r["ab".index(f)] is None or ops[op](r["ab".index(f)], v)
                                   for f, op, v in conds)]
    assert got == rows_of(keep)


@SETTINGS
@given(cells=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]),
                                st.sampled_from(["detail", "ext", "Detail"]),
                                st.sampled_from(["id", "job", "other"]),
                                st.text(max_size=3), st.integers(0, 50)),
                      max_size=25, unique_by=lambda c: c[:3] + (c[4],)))
def test_cells_to_rows_match_python(spark, cells):
    from tagweave.sources.cells import cells_to_rows
    df = spark.createDataFrame(cells, "row_key string, family string, qualifier string, "
                                      "value string, version bigint")
    got = rows_of(cells_to_rows(df, "detail", ["id", "job"]).collect())
    expected = {}
    for key, fam, qual, value, version in cells:
        if fam != "detail":
            continue
        row = expected.setdefault(key, {})
        if qual in ("id", "job") and (qual not in row or row[qual][0] < version):
            row[qual] = (version, value)
    want = [(k, r.get("id", (0, None))[1], r.get("job", (0, None))[1]) for k, r in expected.items()]
    assert got == rows_of(want)


@SETTINGS
@given(old=st.dictionaries(keys, labels, max_size=5),
       rows=st.lists(st.tuples(keys, labels, st.integers(0, 1000)), max_size=12,
                     unique_by=lambda r: r[2]))
def test_ordered_upsert_applies_rows_in_order(spark, old, rows):
    old_df = spark.createDataFrame(list(old.items()), "userId string, job string")
    upd = spark.createDataFrame(rows, "userId string, job string, seq int")
    got = rows_of(upsert_by_key(old_df, [upd], order_by="seq").collect())
    state = dict(old)
    for key, value, _ in sorted(rows, key=lambda r: r[2]):
        if value is not None or key not in state:
            state[key] = value if value is not None else state.get(key)
    assert got == rows_of(list(state.items()))


def python_spec(rule):
    out = {}
    for line in rule.split("\n"):
        line = line.strip(" \t\r\f\x0b")
        if "=" in line:
            key, value = line.split("=", 1)
            out[key] = value
    return out


spec_lines = st.lists(st.tuples(st.sampled_from(["inType", "family", "zkPort", "hbaseTable", " family", ""]),
                                st.sampled_from(["=", ""]),
                                st.sampled_from(["hbase", "a=b", "", " x ", "HBase"]),
                                st.sampled_from(["\n", "\r\n", "\n\n"])),
                      max_size=8)


@SETTINGS
@given(lines=spec_lines)
def test_spec_parsing_matches_python(spark, lines):
    from tagweave.operators.catalog import SPEC_KEYS, source_specs
    rule = "".join(f"  {k}{eq}{v}{end}" for k, eq, v, end in lines)
    df = spark.createDataFrame([(1, "t", rule, 4, 0)], "id bigint, name string, rule string, level int, pid bigint")
    rows = source_specs(df).collect()
    expected = python_spec(rule)
    if not any("=" in line for line in rule.split("\n")):
        assert rows == []
    else:
        assert len(rows) == 1
        assert {k: rows[0][k] for k in SPEC_KEYS} == {k: expected.get(k) for k in SPEC_KEYS}


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.from_regex(r"\A[0-9+\- /:]{0,12}\Z")), max_size=20))
def test_number_helpers_match_python(spark, values):
    import re
    from pyspark.sql import functions as F
    from tagweave.functions.dates import date_key
    from tagweave.functions.text import integer_text
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [(r[0], r[1]) for r in df.select(date_key(F.col("s")), integer_text(F.col("s"))).collect()]

    def as_int(text, bits):
        if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
            return None
        n = int(text)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None

    expected = []
    for v in values:
        key = as_int(v.replace("-", "") if v is not None else None, 32)
        whole = as_int(v, 64) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None
        expected.append((key, whole))
    assert got == expected


words = st.one_of(st.none(), st.sampled_from(["", "Teacher", "ANDROID", "西岭", "exam", "Ä b"]))


@SETTINGS
@given(rows=st.lists(st.tuples(words, words, words), max_size=12),
       query=st.lists(st.sampled_from(["teacher", "android", "西岭", "EXAM", "ä"]), max_size=3))
def test_search_text_and_terms_match_python(spark, rows, query):
    from pyspark.sql import functions as F
    from tagweave.functions.text import contains_all_terms, search_text
    df = spark.createDataFrame(rows, "a string, b string, c string")
    text = search_text(["a", "b", "c"])
    got = [(r[0], r[1]) for r in df.select(text, contains_all_terms(text, query)).collect()]
    expected = []
    for r in rows:
        joined = " ".join(v for v in r if v is not None)
        expected.append((joined, all(t.lower() in joined.lower() for t in query)))
    assert got == expected


@SETTINGS
@given(stamps=st.lists(st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2022, 1, 1),
                                                         max_value=dt.datetime(2024, 12, 31))),
                       max_size=15),
       unit=st.sampled_from(["day", "month", "year"]), amount=st.integers(0, 3))
def test_lookback_matches_python(spark, stamps, unit, amount):
    from tagweave.operators.filters import filter_lookback
    as_of = dt.date(2024, 7, 1)
    texts = [None if s is None else s.strftime("%Y-%m-%d %H:%M:%S") for s in stamps]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, modified string")
    got = sorted(r.id for r in filter_lookback(df, f"modified#{unit}#{amount}", as_of).collect())
    days = {"day": 1, "month": 30, "year": 365}[unit] * amount
    start = dt.datetime.combine(as_of - dt.timedelta(days=days + 1), dt.time())
    end = dt.datetime.combine(as_of, dt.time())
    expected = sorted(str(i) for i, s in enumerate(stamps)
                      if s is None or start <= s.replace(microsecond=0) < end)
    assert got == expected
