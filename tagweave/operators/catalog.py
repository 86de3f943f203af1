"""Operators over the tag catalog ``(id, name, rule, level, pid)``.

The catalog is a tree: a business tag's ``rule`` is a source spec of
``key=value`` lines, and its children (rows whose ``pid`` is its id) are the
attribute tags whose ``name`` is a label and whose ``rule`` is a code or a
``start-end`` range.  Tags are always found by id and labels by pid, whatever
levels the rows carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import spec_entries, spec_value
from .intervals import overlapping_pairs

# Keys every source spec must have.
REQUIRED_SPEC_KEYS = ("inType", "zkHosts", "zkPort", "hbaseTable", "family", "selectFieldNames")
# All keys a source spec may set; whereCondition is optional.
SPEC_KEYS = REQUIRED_SPEC_KEYS + ("whereCondition",)
# Source kinds the spec-driven reader supports, compared in lower case.
SUPPORTED_IN_TYPES = ("hbase",)

CATALOG_COLUMNS = ("id", "name", "rule", "level", "pid")

# A well-formed range rule: two runs of decimal digits joined by one '-'.
RANGE_RULE_PATTERN = r"\A([0-9]+)-([0-9]+)\z"


def tags_at_level(catalog: DataFrame, level: int) -> DataFrame:
    """Catalog rows of one level."""
    return catalog.where(F.col("level") == F.lit(level))


def tag_with_children(catalog: DataFrame, tag_id: int) -> DataFrame:
    """The tag itself and its direct children (not grandchildren).

    Catalog ids are unique, so the union of the two needs no de-duplication.
    """
    return (catalog.where((F.col("id") == F.lit(tag_id)) | (F.col("pid") == F.lit(tag_id)))
            .select(*CATALOG_COLUMNS))


def children_of(catalog: DataFrame, tag_id: int) -> DataFrame:
    """Attribute tags of a business tag: rows whose pid is the tag id."""
    return catalog.where(F.col("pid") == F.lit(tag_id)).select(*CATALOG_COLUMNS)


def first_tag_rule(tags: DataFrame, level: int) -> DataFrame:
    """The rule of the first row at ``level``, ordered by level and id."""
    return tags_at_level(tags, level).orderBy("level", "id").limit(1).select("rule")


def rows_above(catalog: DataFrame) -> DataFrame:
    """``id, above``: every row that each catalog row lies below, over any number of steps.

    A loop of parents ends where it comes back to a row already passed.
    """
    return catalog.sparkSession.sql("""
        WITH RECURSIVE passed(id, above, path) AS (
          SELECT id, pid, array(pid) FROM {catalog} WHERE pid IS NOT NULL
          UNION ALL
          SELECT p.id, c.pid, array_append(p.path, c.pid) FROM passed p JOIN {catalog} c ON c.id = p.above
          WHERE c.pid IS NOT NULL AND NOT array_contains(p.path, c.pid))
        SELECT DISTINCT id, above FROM passed""", catalog=catalog)


def source_specs(catalog: DataFrame) -> DataFrame:
    """Parse every business tag's spec into one row of named settings.

    A business tag is a row whose rule has a line containing ``=``.  Lines are
    stripped of white space (carriage returns too), blank lines skipped, the
    key is the text before the first ``=`` and keys compare case-sensitively;
    the last repeat of a key wins.  Keys not in ``SPEC_KEYS`` are ignored.
    """
    return _spec_columns(spec_entry_lists(catalog), SPEC_KEYS)


def spec_entry_lists(catalog: DataFrame) -> DataFrame:
    """``(id, entries)`` of business tags, entries as ``array<struct<k, v>>``."""
    parsed = catalog.select(F.col("id").cast("bigint").alias("id"),
                            spec_entries(F.col("rule")).alias("entries"))
    return parsed.where(F.size("entries") > 0)


def _spec_columns(entries: DataFrame, keys) -> DataFrame:
    return entries.select("id", *[spec_value(F.col("entries"), k).alias(k) for k in keys])


def validate_source_specs(catalog: DataFrame) -> DataFrame:
    """Problems of every business tag's spec: ``(id, key, problem)``.

    One row per missing required key (problem ``missing``), and one row with
    key ``inType`` and problem ``unsupported`` when the source kind is present
    but not supported in any letter case.
    """
    entries = spec_entry_lists(catalog)
    required = F.array(*[F.lit(k) for k in REQUIRED_SPEC_KEYS])
    present = F.transform(F.col("entries"), lambda e: e["k"])
    missing = entries.select(
        "id", F.explode(F.array_except(required, present)).alias("key"),
        F.lit("missing").alias("problem"))
    kinds = _spec_columns(entries, ["inType"])
    unsupported = (kinds.where(F.col("inType").isNotNull()
                               & ~F.lower(F.col("inType")).isin(*SUPPORTED_IN_TYPES))
                   .select("id", F.lit("inType").alias("key"), F.lit("unsupported").alias("problem")))
    return missing.unionByName(unsupported)


def match_rules(children: DataFrame) -> DataFrame:
    """Code-to-label table ``(pid, rule, name, label_id)``: one label per code.

    Rules compare exactly; when several children share a code the one with
    the highest id wins.
    """
    return (children.where(F.col("rule").isNotNull())
            .groupBy("pid", "rule")
            .agg(F.max_by("name", "id").alias("name"), F.max("id").alias("label_id")))


def parse_range_rules(children: DataFrame) -> DataFrame:
    """Children with their rule split into integer bounds.

    Adds ``start`` and ``end`` (DECIMAL(38,0), null unless the rule is
    well formed), ``well_formed`` and ``reversed``.
    """
    ok = F.coalesce(F.col("rule").rlike(RANGE_RULE_PATTERN), F.lit(False))
    start = F.when(ok, F.regexp_extract("rule", RANGE_RULE_PATTERN, 1).try_cast("decimal(38,0)"))
    end = F.when(ok, F.regexp_extract("rule", RANGE_RULE_PATTERN, 2).try_cast("decimal(38,0)"))
    return (children.withColumn("start", start).withColumn("end", end)
            .withColumn("well_formed", ok & F.col("start").isNotNull() & F.col("end").isNotNull())
            .withColumn("reversed", F.col("well_formed") & (F.col("start") > F.col("end"))))


def check_range_rules(catalog: DataFrame, tag_ids: Sequence[int]) -> None:
    """Fail, naming the tag, when a child of a range tag has a malformed rule.

    A rule must be two non-negative integers joined by ``-``.  One small job
    checks all the given tags before any business data is read.
    """
    ids = [int(t) for t in tag_ids]
    if not ids:
        return
    parsed = parse_range_rules(catalog.where(F.col("pid").isin(ids)))
    bad = parsed.where(~F.col("well_formed")).select("pid", "id", "rule").limit(20).collect()
    if bad:
        first = bad[0]["pid"]
        shown = ", ".join(f"{r['id']}:{r['rule']!r}" for r in bad if r["pid"] == first)
        raise ValueError(f"tag {first} has malformed range rules: {shown}")


def range_rules(children: DataFrame, tag_id: int, checked: bool = False) -> DataFrame:
    """Range labels ``(name, start, end)`` of one tag.

    Unless the caller has already run ``check_range_rules`` for the tag, the
    rules are checked eagerly first: a malformed rule fails the job, naming
    the tag.
    """
    if not checked:
        check_range_rules(children, [tag_id])
    parsed = parse_range_rules(children.where(F.col("pid") == F.lit(tag_id)))
    return parsed.select("id", "name", F.col("start").cast("bigint").alias("start"),
                         F.col("end").cast("bigint").alias("end"))


def duplicate_rule_codes(catalog: DataFrame) -> DataFrame:
    """Codes held by several children of one tag, with the winning child.

    ``(pid, rule, children, winner_id, winner_name)``: the winner is the
    highest id, the label a code lookup uses.
    """
    return (catalog.where(F.col("pid").isNotNull() & F.col("rule").isNotNull())
            .groupBy("pid", "rule")
            .agg(F.count(F.lit(1)).alias("children"),
                 F.max("id").alias("winner_id"),
                 F.max_by("name", "id").alias("winner_name"))
            .where(F.col("children") > 1))


def range_rule_check(catalog: DataFrame, tag_ids: Sequence[int]) -> DataFrame:
    """Problems of range rules under ``tag_ids``.

    ``(pid, id, rule, problem, other_id)`` with problem ``malformed`` (not two
    runs of digits joined by one ``-``, null included), ``reversed`` (start
    after end) or ``overlap`` (a well-formed sibling range shares an integer;
    one row from each side, ``other_id`` naming the sibling).
    """
    rows = parse_range_rules(catalog.where(F.col("pid").isin([int(t) for t in tag_ids])))
    rows = rows.select("pid", "id", "rule", "start", "end", "well_formed", "reversed")
    malformed = rows.where(~F.col("well_formed")).select(
        "pid", "id", "rule", F.lit("malformed").alias("problem"),
        F.lit(None).cast("bigint").alias("other_id"))
    reversed_ = rows.where(F.col("reversed")).select(
        "pid", "id", "rule", F.lit("reversed").alias("problem"),
        F.lit(None).cast("bigint").alias("other_id"))
    sound = rows.where(F.col("well_formed") & ~F.col("reversed"))
    pairs = overlapping_pairs(sound, "pid", "id", "start", "end")
    overlap = (pairs.join(sound.select("id", "rule"), "id")
               .select("pid", "id", "rule", F.lit("overlap").alias("problem"),
                       F.col("other_id").cast("bigint").alias("other_id")))
    return malformed.unionByName(reversed_).unionByName(overlap)
