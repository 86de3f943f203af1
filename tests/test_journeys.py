"""Time joins, sessions, interests, audiences and predictions on small made-up rows and the sample tables."""

import os
import random
import shutil

import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tagweave.operators.catalog import rows_above
from tagweave.operators.label_index import has_label, save_label_index, select_audiences
from tagweave.operators.timeline import sessions, with_nearest
from tagweave.plans import audience_jobs, journey_jobs, prediction_jobs

from .conftest import data_root, duck_views, rows_of

DAY = 86_400


@pytest.mark.parametrize("after", [False, True])
def test_nearest_event_matches_a_plain_search(spark, after):
    # Most rows have one key; times lie within a second, within a day and years apart.
    chance = random.Random(3)
    times = [0, 1, DAY - 1, DAY, DAY + 1, 3 * DAY, 900 * DAY, 10**12]
    rows = [(chance.choice("aaab"), chance.choice(times) + chance.randrange(3), i) for i in range(60)]
    events = sorted({(chance.choice("aaac"), chance.choice(times) + chance.randrange(3)) for _ in range(15)})
    found = with_nearest(spark.createDataFrame(rows, "user string, time long, n int"),
                         spark.createDataFrame(events, "user string, time long"), "user", "time", "event", after)

    def nearest(user, time):
        fitting = [t for u, t in events if u == user and (t >= time if after else t <= time)]
        return (min if after else max)(fitting, default=None)

    assert rows_of((r.n, r.event and r.event.time) for r in found.collect()) == rows_of((n, nearest(u, t)) for u, t, n in rows)


def test_sessions_end_after_more_than_the_gap(spark):
    rows = [("u", "2024-06-01 23:50:00", "b"), ("u", "2024-06-01 23:50:00", "a"), ("u", "2024-06-02 00:20:00", None),
            ("u", "2024-06-02 00:50:01", "c"), ("u", "2024-06-02", "c"), ("u", None, "c"), (None, "2024-06-02 00:20:00", "c")]
    got = sessions(spark.createDataFrame(rows, "user_id string, act_time string, page_type string"))
    assert rows_of(got.collect()) == rows_of([
        ("u", "2024-06-01 23:50:00", "2024-06-02 00:20:00", 3, "a", None), ("u", "2024-06-02 00:50:01", "2024-06-02 00:50:01", 1, "c", "c")])


def test_interests_carried_on_equal_those_from_all_rows(spark, tmp_dir):
    base = os.path.join(data_root(), "sf0.001")
    for day, loaded in (("2024-06-10", "20240609"), ("2024-06-20", "20240619"), ("2024-07-01", None)):
        got = journey_jobs.save_interests(spark, base, day, loaded, home=tmp_dir)
    want = duck_views(base).execute(journey_jobs.EXAM_INTERESTS_SQL).fetchall()
    assert rows_of(got.select("user_id", "exam_name", "score").collect()) == rows_of(want)
    assert len(os.listdir(tmp_dir)) == 3


def test_saved_index_answers_without_the_profile(spark, tmp_dir):
    rows = [(str(i), ["x", "y", None][i % 3], ["p", None][i % 2]) for i in range(9000)]
    save_label_index(spark.createDataFrame(rows, "userId string, a string, b string").coalesce(1), f"{tmp_dir}/index")
    x, p, nobody = has_label("a", "x"), has_label("b", "p"), has_label("b", "missing")
    found = select_audiences(spark, f"{tmp_dir}/index", {"both": x & p, "not": ~(x & p), "none": nobody, "either": x | p | nobody})
    users = {name: {r.userId for r in found.where(F.col("audience") == name).collect()} for name in ("both", "not", "none", "either")}
    assert found.count() == sum(map(len, users.values()))
    assert users["both"] == {i for i, a, b in rows if a == "x" and b == "p"}
    assert users["not"] == {i for i, *_ in rows} - users["both"] and not users["none"]
    assert users["either"] == {i for i, a, b in rows if a == "x" or b == "p"}


def test_labels_are_combined_once_for_many_users(spark, tmp_dir, capsys):
    rows = [("1", "x"), ("1", "x"), (None, "x"), (None, None), ("2", None), ("3", "")]
    save_label_index(spark.createDataFrame(rows, "userId string, a string"), f"{tmp_dir}/index")
    x = has_label("a", "x")
    found = select_audiences(spark, f"{tmp_dir}/index", {"x": x, "not": ~x, "empty": has_label("a", "")})
    assert rows_of(found.collect()) == rows_of([
        ("x", "1"), ("x", "1"), ("x", None), ("not", None), ("not", "2"), ("not", "3"), ("empty", "3")])
    found.explain()
    combining = [step for step in capsys.readouterr().out.splitlines() if "element_at(" in step]
    assert combining and not any("getbit(" in step for step in combining)   # users' bits are read in a later step


def test_a_loop_in_the_tag_tree_ends(spark):
    rows = spark.createDataFrame([(1, 3), (2, 1), (3, 2), (4, 3), (5, None)], "id long, pid long")
    got = {(r.id, r.above) for r in rows_above(rows).collect()}
    assert got == {(i, above) for i in (1, 2, 3, 4) for above in (1, 2, 3)}


def test_reach_is_within_its_error(spark, tmp_dir):
    base = os.path.join(data_root(), "sf0.01")
    exact = duck_views(base).execute(audience_jobs.EXAM_REACH_SQL).fetchall()
    got = {r.exam_name: r for r in audience_jobs.exam_reach(spark, base).collect()}
    assert set(got) == {row[0] for row in exact}
    assert all(abs(got[exam][i + 1] - n) <= 0.05 * users for exam, *counts, users in exact for i, n in enumerate(counts))


def test_large_audiences_are_estimated_from_limited_summaries(spark):
    # User 0 to 99,999 browse on two days, every third of them clicks.
    users = spark.range(100_000).select(F.concat(F.lit("u"), "id").alias("user"), "id")
    rows = users.select("user", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(d).alias("dt"))
                                                    for k, d in (("browse", "1"), ("browse", "2"), ("click", "2"))])).alias("e"), "id")
    sketches = (rows.where("e.kind = 'browse' OR id % 3 = 0").groupBy(F.lit("exam").alias("exam_name"), "e.kind", "e.dt")
                .agg(F.theta_sketch_agg("user", audience_jobs.SUMMARY_SIZE).alias("users")))
    assert sketches.agg(F.max(F.octet_length("users"))).first()[0] < 300_000
    row = audience_jobs.reach_from_summaries(sketches, "1", "2").first()
    assert all(abs(got - n) < 5000 for got, n in zip(row[1:], (100_000, 33_334, 33_334), strict=True))


def test_a_saved_model_scores_other_days(spark, tmp_dir):
    base = os.path.join(data_root(), "sf0.001")
    prediction_jobs.learn_buyers(spark, base, "2024-05-01", f"{tmp_dir}/model")
    scored = prediction_jobs.score_buyers(spark, base, PipelineModel.load(f"{tmp_dir}/model"), "2024-06-01")
    assert scored.where("likelihood BETWEEN 0 AND 1").count() == scored.count() > 0
