"""Profile upserts: semantics, failure cases and algebraic laws."""

import pytest

from tagweave.operators.profile import label_changes, label_counts, label_transitions, upsert_by_key

from .conftest import rows_of

P = "userId string, job string, payment string"


def frame(spark, rows, schema=P):
    return spark.createDataFrame(rows, schema)


def test_upsert_inserts_and_replaces_supplied_columns(spark):
    old = frame(spark, [("1", "A", None), ("2", "B", None)])
    new = frame(spark, [("2", "X"), ("3", "Y")], "userId string, payment string")
    got = upsert_by_key(old, [new]).collect()
    assert rows_of(got) == rows_of([("1", "A", None), ("2", "B", "X"), ("3", None, "Y")])


def test_null_update_keeps_old_value(spark):
    old = frame(spark, [("1", "A", "P")])
    new = frame(spark, [("1", None)], "userId string, job string")
    assert rows_of(upsert_by_key(old, [new]).collect()) == [("1", "A", "P")]


def test_replace_column_drops_stale_labels(spark):
    old = frame(spark, [("1", "A", "P"), ("2", "B", "Q")])
    new = frame(spark, [("2", "Z")], "userId string, payment string")
    got = upsert_by_key(old, [new], replace=["payment"]).collect()
    assert rows_of(got) == [("1", "A", None), ("2", "B", "Z")]


def test_null_key_and_repeated_key_fail(spark):
    old = frame(spark, [("1", "A", None)])
    with pytest.raises(Exception, match="null userId"):
        upsert_by_key(old, [frame(spark, [(None, "X")], "userId string, job string")]).collect()
    repeated = frame(spark, [("1", "X"), ("1", "Y")], "userId string, job string")
    with pytest.raises(Exception, match="more than once"):
        upsert_by_key(old, [repeated]).count()


def test_upsert_is_idempotent_and_commutes(spark):
    old = frame(spark, [("1", "A", "P"), ("2", None, "Q"), ("4", "D", None)])
    jobs = frame(spark, [("1", "J1"), ("3", "J3"), ("4", None)], "userId string, job string")
    pays = frame(spark, [("2", "P2"), ("3", "P3")], "userId string, payment string")
    once = rows_of(upsert_by_key(old, [jobs]).collect())
    twice = rows_of(upsert_by_key(upsert_by_key(old, [jobs]), [jobs]).collect())
    assert once == twice
    ab = rows_of(upsert_by_key(upsert_by_key(old, [jobs]), [pays]).collect())
    ba = rows_of(upsert_by_key(upsert_by_key(old, [pays]), [jobs]).collect())
    together = rows_of(upsert_by_key(old, [jobs, pays]).collect())
    assert ab == ba == together


def test_repartitioning_changes_nothing(spark):
    old = frame(spark, [(str(i), f"j{i % 3}", None) for i in range(50)])
    new = frame(spark, [(str(i), f"p{i}") for i in range(25, 75)], "userId string, payment string")
    a = rows_of(upsert_by_key(old, [new]).collect())
    b = rows_of(upsert_by_key(old.repartition(7), [new.repartition(3, "payment")]).collect())
    assert a == b


def test_label_changes_treat_null_as_value(spark):
    old = frame(spark, [("1", "A", None), ("2", "B", "P")])
    new = frame(spark, [("1", "A", "X"), ("3", "C", None)], "userId string, job string, payment string")
    merged = upsert_by_key(old, [new], with_previous=True)
    got = rows_of(label_changes(merged, ["job", "payment"]).collect())
    assert got == rows_of([("1", "payment", None, "X"), ("3", "job", None, "C")])


def test_label_counts_add_up(spark):
    old = frame(spark, [("1", "A", None), ("2", "A", "P"), ("3", None, None)])
    got = rows_of(label_counts(old, ["job", "payment"]).collect())
    assert got == rows_of([("job", "A", 2), ("job", None, 1), ("payment", "P", 1),
                           ("payment", None, 2)])


def test_order_column_resolves_repeated_keys(spark):
    old = frame(spark, [("1", "A", "P")])
    rows = [("1", "X", 9), ("1", "Y", 10), ("1", None, 11), ("2", "Z", 1)]
    new = spark.createDataFrame(rows, "userId string, job string, seq int")
    got = rows_of(upsert_by_key(old, [new], order_by="seq").collect())
    assert got == rows_of([("1", "Y", "P"), ("2", "Z", None)])


def test_label_transitions_move_each_build_once(spark, tmp_dir, capsys):
    # User a misses a build, b leaves, c comes late, d comes twice, e has no label, one has no id and one build no day.
    rows = [("1", "a", "x", None), ("3", "a", "x", "p"), ("4", "a", "x", "p"), ("1", "b", "x", "p"), ("2", "b", "y", "p"),
            ("4", "c", "", "p"), ("2", "d", "x", "p"), ("2", "d", "y", None), ("3", "e", None, None), ("2", None, "x", None),
            (None, "f", "x", "p")]
    spark.createDataFrame(rows, "dt string, userId string, job string, payment string").write.parquet(f"{tmp_dir}/builds")
    labels = {}
    for day, user, *own in rows:   # of several rows the greatest counts, null first
        labels[day, user] = max([own, labels.get((day, user), own)], key=lambda row: [(v is not None, v or "") for v in row])
    days, users = [None, "1", "2", "3", "4"], {user for _, user, *_ in rows}
    expected = [(user, tag, old, new, labels.get((old, user) if old else None, [None] * 2)[i], labels.get((new, user), [None] * 2)[i])
                for old, new in zip(days, days[1:], strict=False) for user in users for i, tag in enumerate(["job", "payment"])]
    found = label_transitions(spark.read.parquet(f"{tmp_dir}/builds"), ["job", "payment"])
    assert rows_of(found.collect()) == rows_of(row for row in expected if row[4] != row[5])
    found.explain()
    initial = capsys.readouterr().out.split("Initial Plan")[-1]
    assert initial.count("FileScan") == 2   # one for the labels, one for the days alone
