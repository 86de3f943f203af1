"""Profile jobs: full builds, partial upserts, refreshes and profile reports.

A profile build runs all seven models and merges their labels into the
saved profile with one aggregation on ``userId`` and one write to a new
location.  Nothing is deleted by a merge: a user who now falls in no range
keeps an old label unless the column is refreshed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalog import check_range_rules, match_rules
from ..operators.joins import SizeBound, bounded_broadcast, measure
from ..operators.profile import PROFILE_COLUMNS, label_changes, label_counts, upsert_by_key
from ..session import fresh_path
from ..sources.specs import SpecReader, load_specs
from ..sources.stores import save_table, stage_table
from ..sources.tables import TableDirectory
from .fused_models import fused_updates, source_groups
from .models import CONSUME_CYCLE, JOB, PAY_TYPE, PROFILE_MODELS, TagModel, model_labels
from .tag_jobs import PROFILE_LABELS_SQL, SNAPSHOT_AS_OF


def _catalog_once(spark: SparkSession, tables: TableDirectory,
                  models: tuple[TagModel, ...]) -> tuple[DataFrame, SizeBound]:
    """Every model tag and its children, read from the catalog in one scan.

    Returns the staged rows and their size, which bounds the size of every
    label table derived from them.  Range rules of all range models are
    checked here, before any business data is read.
    """
    ids = [m.tag_id for m in models]
    rows = tables.table("tag_catalog").where(F.col("id").isin(ids) | F.col("pid").isin(ids))
    staged = stage_table(spark, rows, "catalog")
    check_range_rules(staged, [m.tag_id for m in models if m.uses_ranges])
    return staged, measure(staged)


def all_model_labels(spark: SparkSession, tables: TableDirectory, *,
                     as_of: str | dt.date | None, on_unmatched: str,
                     models: tuple[TagModel, ...] = PROFILE_MODELS) -> list[DataFrame]:
    """Labels of every model; the catalog and the specs are read once."""
    catalog, bound = _catalog_once(spark, tables, models)
    specs = load_specs(catalog, [m.tag_id for m in models])
    reader = SpecReader.for_directory(tables)
    return [model_labels(catalog, m, reader, as_of=as_of, on_unmatched=on_unmatched,
                         spec=specs[m.tag_id], rules_bound=bound, ranges_checked=True)
            for m in models]


def fused_model_updates(spark: SparkSession, tables: TableDirectory, *,
                        as_of: str | dt.date | None, on_unmatched: str,
                        models: tuple[TagModel, ...] = PROFILE_MODELS) -> list[DataFrame]:
    """Label updates of every model, sharing one scan per source."""
    catalog, bound = _catalog_once(spark, tables, models)
    specs = load_specs(catalog, [m.tag_id for m in models])
    for spec in specs.values():
        spec.check()
    return fused_updates(catalog, models, specs, SpecReader.for_directory(tables), as_of=as_of,
                         on_unmatched=on_unmatched, rules_bound=bound,
                         code_labels=_code_labels_once(spark, catalog))


def _code_labels_once(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """The code-to-label table of every staged tag, computed and staged once."""
    return stage_table(spark, match_rules(catalog.where(F.col("pid").isNotNull())), "code-labels")


def _profile_inputs(tables: TableDirectory) -> list[str]:
    return [tables.path(t) for t in ("user_profile", "tag_catalog", "user_detail", "member_orders")]


def build_profile(spark: SparkSession, base_dir: str, *, as_of=None,
                  on_unmatched: str = "error", out_path: str | None = None) -> DataFrame:
    """Run all seven models and merge their labels into the saved profile.

    One row per user in the old profile or in any model's output; a model's
    label replaces the old one, a missing or null label keeps it.  A model
    giving two labels to one user fails the save.  The result is written
    once, to a new location, and read back.
    """
    tables = TableDirectory(spark, base_dir)
    updates = fused_model_updates(spark, tables, as_of=as_of, on_unmatched=on_unmatched)
    merged = upsert_by_key(tables.table("user_profile"), updates, key="userId")
    saved = save_table(merged, out_path or fresh_path(spark, "profile"), inputs=_profile_inputs(tables))
    return saved.select("userId", *PROFILE_COLUMNS)


def merge_profile_updates(spark: SparkSession, base_dir: str, *, on_unmatched: str = "error",
                          out_path: str | None = None) -> DataFrame:
    """Upsert fresh occupation and payment labels into the saved profile."""
    tables = TableDirectory(spark, base_dir)
    updates = fused_model_updates(spark, tables, as_of=None, on_unmatched=on_unmatched,
                                  models=(JOB, PAY_TYPE))
    merged = upsert_by_key(tables.table("user_profile"), updates, key="userId")
    saved = save_table(merged, out_path or fresh_path(spark, "profile"), inputs=_profile_inputs(tables))
    return saved.select("userId", *PROFILE_COLUMNS)


def profile_refresh_tag(spark: SparkSession, base_dir: str, *, as_of=None,
                        out_path: str | None = None) -> DataFrame:
    """Recompute the purchase-recency column from scratch.

    Users the model no longer labels lose their old label; the other columns
    keep the saved values.
    """
    tables = TableDirectory(spark, base_dir)
    labels = model_labels(tables.table("tag_catalog"), CONSUME_CYCLE,
                          SpecReader.for_directory(tables), as_of=as_of)
    merged = upsert_by_key(tables.table("user_profile"), [labels], key="userId",
                           replace=[CONSUME_CYCLE.column])
    saved = save_table(merged, out_path or fresh_path(spark, "profile"), inputs=_profile_inputs(tables))
    return saved.select("userId", *PROFILE_COLUMNS)


def profile_label_changes(spark: SparkSession, base_dir: str, *, as_of=None,
                          on_unmatched: str = "drop") -> DataFrame:
    """Every user and tag whose label a fresh build would change.

    The comparison rides on the build's own merge (which keeps the previous
    values alongside), so it costs no extra join.
    """
    tables = TableDirectory(spark, base_dir)
    updates = fused_model_updates(spark, tables, as_of=as_of, on_unmatched=on_unmatched)
    merged = upsert_by_key(tables.table("user_profile"), updates, key="userId",
                           columns=PROFILE_COLUMNS, with_previous=True)
    return label_changes(merged)


def tag_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per label of every tag column of the saved profile."""
    return label_counts(TableDirectory(spark, base_dir).table("user_profile"))


def tag_coverage(spark: SparkSession, base_dir: str, *, as_of=None,
                 on_unmatched: str = "drop") -> DataFrame:
    """Per model: users in its source data, and how many got a label.

    Models sharing a source are counted from one scan: the distinct users of
    each source are counted once, and each model's labelled users come from
    its column of the shared label update.
    """
    tables = TableDirectory(spark, base_dir)
    catalog, bound = _catalog_once(spark, tables, PROFILE_MODELS)
    specs = load_specs(catalog, [m.tag_id for m in PROFILE_MODELS])
    for spec in specs.values():
        spec.check()
    groups = source_groups(catalog, PROFILE_MODELS, specs, SpecReader.for_directory(tables),
                           as_of=as_of, on_unmatched=on_unmatched, rules_bound=bound,
                           code_labels=_code_labels_once(spark, catalog))
    subjects, labelled = None, None
    for g in groups:
        tag_ids = F.array(*[F.lit(m.tag_id).cast("bigint") for m in g.models])
        s = (g.business.where(F.col(g.key).isNotNull())
             .groupBy(F.col(g.key).alias("user")).agg(F.lit(1).alias("_one"))
             .select(F.explode(tag_ids).alias("tag_id"), "user"))
        subjects = s if subjects is None else subjects.unionByName(s)
        for u in g.updates:
            cols = [m for m in g.models if m.column in u.columns]
            entries = F.array(*[F.struct(F.lit(m.tag_id).cast("bigint").alias("tag_id"),
                                         F.when(F.col(m.column).isNotNull(), F.col("userId"))
                                         .alias("user")) for m in cols])
            part = u.select(F.inline(entries)).where(F.col("user").isNotNull())
            labelled = part if labelled is None else labelled.unionByName(part)
    s_counts = subjects.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n"))
    l_counts = labelled.groupBy("tag_id").agg(F.count_distinct("user").alias("n"))
    # A model without any subject still has its row.
    models = spark.range(1).select(
        F.explode(F.array(*[F.lit(m.tag_id).cast("bigint") for m in PROFILE_MODELS])).alias("tag_id"),
        F.lit(0).cast("bigint").alias("subjects"), F.lit(0).cast("bigint").alias("labelled"))
    both = (s_counts.select("tag_id", F.col("n").alias("subjects"), F.lit(0).cast("bigint").alias("labelled"))
            .unionByName(l_counts.select("tag_id", F.lit(0).cast("bigint").alias("subjects"),
                                         F.col("n").alias("labelled"))))
    return (both.unionByName(models).groupBy("tag_id")
            .agg(F.sum("subjects").alias("subjects"), F.sum("labelled").alias("labelled"))
            .withColumn("unlabelled", F.col("subjects") - F.col("labelled")))


# Match tags and the source field each reads, by table.
MATCH_TAG_FIELDS = {
    "user_detail": ((315, "gender"), (321, "job"), (328, "politicalface"), (332, "nationality")),
    "member_orders": ((356, "paymentcode"),),
}


def unmatched_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source codes of match tags that no label rule matches, with row counts.

    Codes are counted first (one small row per tag and code leaves each map
    task), then the few counted codes are anti-joined with the rules.
    """
    tables = TableDirectory(spark, base_dir)
    codes = None
    for table, pairs in MATCH_TAG_FIELDS.items():
        entries = F.array(*[F.struct(F.lit(t).cast("bigint").alias("tag_id"),
                                     F.col(f).alias("code")) for t, f in pairs])
        part = tables.table(table).select(F.inline(entries))
        codes = part if codes is None else codes.unionByName(part)
    counted = codes.groupBy("tag_id", "code").agg(F.count(F.lit(1)).alias("rows"))
    tag_ids = [t for pairs in MATCH_TAG_FIELDS.values() for t, _ in pairs]
    catalog = tables.table("tag_catalog")
    rules = (catalog.where(F.col("pid").isin(tag_ids) & F.col("rule").isNotNull())
             .select(F.col("pid").alias("_pid"), F.col("rule").alias("_rule")).distinct())
    return counted.join(bounded_broadcast(rules),
                        (F.col("tag_id") == F.col("_pid")) & (F.col("code") == F.col("_rule")),
                        "left_anti")


def _labels_ctes() -> str:
    return ",\n".join(f"{c}_labels AS ({sql})" for c, sql in PROFILE_LABELS_SQL.items())


def _merged_profile_sql(columns: tuple[str, ...], replace: tuple[str, ...] = ()) -> str:
    ids = " UNION ".join(["SELECT userId FROM user_profile"]
                         + [f"SELECT userId FROM {c}_labels" for c in columns])
    picks = []
    for c in PROFILE_COLUMNS:
        if c in replace:
            picks.append(f"{c}_labels.{c} AS {c}")
        elif c in columns:
            picks.append(f"coalesce({c}_labels.{c}, p.{c}) AS {c}")
        else:
            picks.append(f"p.{c} AS {c}")
    joins = "\n".join(f"LEFT JOIN {c}_labels ON {c}_labels.userId = i.userId" for c in columns)
    return (f"WITH {_labels_ctes()},\nids AS ({ids})\n"
            f"SELECT i.userId, {', '.join(picks)}\nFROM ids i\n"
            f"LEFT JOIN user_profile p ON p.userId = i.userId\n{joins}")


PROFILE_BUILD_SQL = _merged_profile_sql(PROFILE_COLUMNS)

JOB_AND_PAYMENT_UPSERT_SQL = _merged_profile_sql(("job", "payment"))

JOB_UPSERT_SQL = _merged_profile_sql(("job",))

RECENCY_REFRESH_SQL = _merged_profile_sql(("consumercycle",), replace=("consumercycle",))

PROFILE_CHANGES_SQL = (
    f"WITH new_profile AS ({PROFILE_BUILD_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT n.userId, '{c}' AS tag, o.{c} AS old_label, n.{c} AS new_label "
        f"FROM new_profile n LEFT JOIN user_profile o ON o.userId = n.userId "
        f"WHERE o.{c} IS DISTINCT FROM n.{c}" for c in PROFILE_COLUMNS))

LABEL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS tag, {c} AS label, count(*) AS users FROM user_profile GROUP BY {c}"
    for c in PROFILE_COLUMNS)

_LOOKBACK_GENDER_ROWS = (
    f"modified IS NULL OR (modified >= strftime(DATE '{SNAPSHOT_AS_OF}' - INTERVAL 31 DAY, "
    f"'%Y-%m-%d') AND modified < '{SNAPSHOT_AS_OF}')")

TAG_COVERAGE_SQL = f"""
WITH {_labels_ctes()},
subjects AS (
  SELECT 315 AS tag_id, count(DISTINCT id) AS n FROM user_detail WHERE {_LOOKBACK_GENDER_ROWS}
  UNION ALL SELECT 321, count(DISTINCT id) FROM user_detail
  UNION ALL SELECT 328, count(DISTINCT id) FROM user_detail
  UNION ALL SELECT 332, count(DISTINCT id) FROM user_detail
  UNION ALL SELECT 338, count(DISTINCT id) FROM user_detail
  UNION ALL SELECT 347, count(DISTINCT memberid) FROM member_orders
  UNION ALL SELECT 356, count(DISTINCT memberid) FROM member_orders),
labelled AS (
  SELECT 315 AS tag_id, count(DISTINCT userId) AS n FROM gender_labels
  UNION ALL SELECT 321, count(DISTINCT userId) FROM job_labels
  UNION ALL SELECT 328, count(DISTINCT userId) FROM politicalface_labels
  UNION ALL SELECT 332, count(DISTINCT userId) FROM nationality_labels
  UNION ALL SELECT 338, count(DISTINCT userId) FROM agerange_labels
  UNION ALL SELECT 347, count(DISTINCT userId) FROM consumercycle_labels
  UNION ALL SELECT 356, count(DISTINCT userId) FROM payment_labels)
SELECT CAST(s.tag_id AS BIGINT) AS tag_id, s.n AS subjects, l.n AS labelled, s.n - l.n AS unlabelled
FROM subjects s JOIN labelled l ON l.tag_id = s.tag_id
"""

UNMATCHED_CODES_SQL = """
WITH codes AS (
  SELECT 315 AS tag_id, gender AS code FROM user_detail
  UNION ALL SELECT 321, job FROM user_detail
  UNION ALL SELECT 328, politicalface FROM user_detail
  UNION ALL SELECT 332, nationality FROM user_detail
  UNION ALL SELECT 356, paymentcode FROM member_orders)
SELECT CAST(c.tag_id AS BIGINT) AS tag_id, c.code, count(*) AS "rows"
FROM codes c
WHERE NOT EXISTS (SELECT 1 FROM tag_catalog t WHERE t.pid = c.tag_id AND t.rule = c.code)
GROUP BY c.tag_id, c.code
"""
