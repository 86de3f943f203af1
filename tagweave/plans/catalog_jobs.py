"""Catalog jobs: compile and audit every tag in one pass over the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import catalog as cat
from ..sources.tables import TableDirectory

# Range tags audited by default: birth cohort, purchase recency, order value.
RANGE_TAG_IDS = (338, 347, 390)


def compile_source_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of named settings per business tag's spec."""
    return cat.source_specs(TableDirectory(spark, base_dir).table("tag_catalog"))


def validate_source_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing required keys and unsupported source kinds of every spec."""
    return cat.validate_source_specs(TableDirectory(spark, base_dir).table("tag_catalog"))


def range_rule_check(spark: SparkSession, base_dir: str,
                     tag_ids: Sequence[int] = RANGE_TAG_IDS) -> DataFrame:
    """Malformed, reversed and overlapping range rules under ``tag_ids``."""
    return cat.range_rule_check(TableDirectory(spark, base_dir).table("tag_catalog"), tag_ids)


def duplicate_rule_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes shared by several children of one tag, with the winning child."""
    return cat.duplicate_rule_codes(TableDirectory(spark, base_dir).table("tag_catalog"))


_SPEC_LINES_SQL = r"""
SELECT id, list_filter(
         list_transform(string_split(rule, chr(10)), lambda l: regexp_replace(l, '^\s+|\s+$', '', 'g')),
         lambda l: position('=' IN l) > 0) AS lines
FROM tag_catalog WHERE rule IS NOT NULL
"""


def _spec_value_sql(key: str) -> str:
    last = f"list_filter(lines, lambda l: l[1:position('=' IN l) - 1] = '{key}')[-1]"
    return f"substr({last}, position('=' IN {last}) + 1) AS {key}"


SOURCE_SPECS_SQL = (
    f"SELECT CAST(id AS BIGINT) AS id, "
    f"{', '.join(_spec_value_sql(k) for k in cat.SPEC_KEYS)} "
    f"FROM ({_SPEC_LINES_SQL}) WHERE len(lines) > 0")

SPEC_PROBLEMS_SQL = (
    f"WITH specs AS ({SOURCE_SPECS_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT id, '{k}' AS key, 'missing' AS problem FROM specs WHERE {k} IS NULL"
        for k in cat.REQUIRED_SPEC_KEYS)
    + "\nUNION ALL\nSELECT id, 'inType' AS key, 'unsupported' AS problem FROM specs "
      "WHERE inType IS NOT NULL AND lower(inType) <> 'hbase'")

RANGE_RULE_PROBLEMS_SQL = f"""
WITH r AS (
  SELECT pid, id, rule, coalesce(regexp_full_match(rule, '[0-9]+-[0-9]+'), false) AS ok
  FROM tag_catalog WHERE pid IN ({', '.join(str(t) for t in RANGE_TAG_IDS)})),
p AS (
  SELECT *, CASE WHEN ok THEN CAST(split_part(rule, '-', 1) AS DECIMAL(38,0)) END AS lo,
            CASE WHEN ok THEN CAST(split_part(rule, '-', 2) AS DECIMAL(38,0)) END AS hi
  FROM r)
SELECT pid, id, rule, 'malformed' AS problem, CAST(NULL AS BIGINT) AS other_id FROM p WHERE NOT ok
UNION ALL
SELECT pid, id, rule, 'reversed', CAST(NULL AS BIGINT) FROM p WHERE ok AND lo > hi
UNION ALL
SELECT a.pid, a.id, a.rule, 'overlap', b.id
FROM p a JOIN p b ON a.pid = b.pid AND a.id <> b.id
WHERE a.ok AND b.ok AND a.lo <= a.hi AND b.lo <= b.hi AND a.lo <= b.hi AND b.lo <= a.hi
"""

DUPLICATE_RULE_CODES_SQL = """
SELECT pid, rule, count(*) AS children, max(id) AS winner_id, arg_max(name, id) AS winner_name
FROM tag_catalog WHERE pid IS NOT NULL AND rule IS NOT NULL
GROUP BY pid, rule HAVING count(*) > 1
"""
