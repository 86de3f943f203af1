"""Running several tag models over shared scans.

Models whose specs name the same source (same kind, table, family and
lookback) read it once:

* row-level models (code match, birth cohort) become a chain of broadcast
  lookups on that one scan, each adding a label column, so the table is
  read once and never shuffled;
* the purchase-recency and payment models on the same order table share one
  two-level aggregation: rows per (member, code) with their latest finish
  time, then per member the most used code and the overall latest time.

The result is one wide update per source group, ready for ``upsert_by_key``;
a user with no label at all gives no row, and a user labelled twice by one
model (overlapping ranges) fails the merge as a repeated key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key, days_since
from ..functions.text import integer_text
from ..operators.catalog import children_of, match_rules, range_rules
from ..operators.joins import SizeBound, bounded_broadcast, label_by_range
from ..sources.specs import SourceSpec, SpecReader
from .models import BIRTH_COHORT, MATCH, MOST_USED, RECENCY, TagModel


def _source_key(spec: SourceSpec, model: TagModel) -> tuple:
    return ((spec.in_type or "").strip().lower(), spec.table, spec.family,
            (spec.where_condition or "").strip(), model.key)


def _merged_spec(specs: Sequence[SourceSpec]) -> SourceSpec:
    fields: list[str] = []
    for s in specs:
        for f in s.fields:
            if f not in fields:
                fields.append(f)
    settings = dict(specs[0].settings)
    settings["selectFieldNames"] = ",".join(fields)
    return SourceSpec(specs[0].tag_id, settings)


def _unmatched(label: Column, code: Column, column: str, policy: str) -> Column:
    if policy == "drop":
        return label
    return F.coalesce(label, F.raise_error(F.concat(
        F.lit(f"no {column} label for code "),
        F.coalesce(F.concat(F.lit("'"), code, F.lit("'")), F.lit("null")))))


def _code_lookup(df: DataFrame, code: Column, children: DataFrame, model: TagModel,
                 policy: str, bound: SizeBound | None,
                 code_labels: DataFrame | None = None) -> DataFrame:
    tag = model.tag_id
    if code_labels is not None:
        table = code_labels.where(F.col("pid") == F.lit(tag))
    else:
        table = match_rules(children)
    rules = bounded_broadcast(table.select(
        F.col("rule").alias(f"_rule{tag}"), F.col("name").alias(f"_name{tag}")), known=bound)
    joined = df.join(rules, code == F.col(f"_rule{tag}"), "left")
    return joined.withColumn(model.column, _unmatched(F.col(f"_name{tag}"), code, model.column,
                                                      policy)).drop(f"_rule{tag}", f"_name{tag}")


def _range_lookup(df: DataFrame, value: Column, children: DataFrame, model: TagModel,
                  bound: SizeBound | None) -> DataFrame:
    ranges = range_rules(children, model.tag_id, checked=True)
    return label_by_range(df, value, ranges, model.column, "left", bound)


def _row_level(business: DataFrame, key: str, models: list[TagModel], catalog: DataFrame,
               policy: str, bound: SizeBound | None,
               code_labels: DataFrame | None = None) -> DataFrame:
    df = business
    for m in models:
        children = children_of(catalog, m.tag_id)
        if m.kind == MATCH:
            df = _code_lookup(df, F.col(m.field), children, m, m.unmatched_fixed or policy, bound,
                              code_labels)
        else:
            df = _range_lookup(df, date_key(F.col(m.field)), children, m, bound)
    return df.select(F.col(key).alias("userId"), *[m.column for m in models])


def _orders(business: DataFrame, key: str, recency: TagModel | None, most_used: TagModel | None,
            catalog: DataFrame, as_of, policy: str, bound: SizeBound | None,
            code_labels: DataFrame | None = None) -> DataFrame:
    code_field = most_used.field if most_used else None
    time_field = recency.field if recency else None
    rows = business.where(F.col(key).isNotNull())
    group = [key] + ([code_field] if code_field else [])
    first = [F.count(F.lit(1)).alias("_n")]
    if time_field:
        first.append(F.max(integer_text(F.col(time_field))).alias("_latest"))
    counted = rows.groupBy(*group).agg(*first)
    second = []
    if code_field:
        second.append(F.min(F.struct((-F.col("_n")).alias("neg"),
                                     F.col(code_field).isNull().alias("is_null"),
                                     F.col(code_field).alias("v"))).alias("_best"))
    if time_field:
        second.append(F.max("_latest").alias("_latest"))
    df = counted.groupBy(key).agg(*second)
    columns = []
    if most_used:
        df = _code_lookup(df, F.col("_best.v"), children_of(catalog, most_used.tag_id), most_used,
                          policy, bound, code_labels)
        columns.append(most_used.column)
    if recency:
        df = df.withColumn("_days", days_since(F.col("_latest"), as_of))
        df = _range_lookup(df, F.col("_days"), children_of(catalog, recency.tag_id), recency, bound)
        columns.append(recency.column)
    return df.select(F.col(key).alias("userId"), *columns)


@dataclass
class SourceGroup:
    """Models reading one source, the rows read once for them, their labels."""

    models: list[TagModel]
    key: str
    business: DataFrame
    updates: list[DataFrame]


def source_groups(catalog: DataFrame, models: Sequence[TagModel], specs: dict[int, SourceSpec],
                  reader: SpecReader, *, as_of: str | dt.date | None, on_unmatched: str,
                  rules_bound: SizeBound | None = None,
                  code_labels: DataFrame | None = None) -> list[SourceGroup]:
    """Group ``models`` by source and plan each group's shared scan.

    Range rules must already be checked (``check_range_rules``).
    ``code_labels`` is an optional precomputed ``match_rules`` table of the
    catalog, so code lookups need no aggregation of their own.
    """
    grouped: dict[tuple, list[TagModel]] = {}
    for m in models:
        grouped.setdefault(_source_key(specs[m.tag_id], m), []).append(m)
    out = []
    for key_tuple, group in grouped.items():
        key = key_tuple[-1]
        business = reader.read(_merged_spec([specs[m.tag_id] for m in group]), as_of)
        row_level = [m for m in group if m.kind in (MATCH, BIRTH_COHORT)]
        recency = [m for m in group if m.kind == RECENCY]
        most_used = [m for m in group if m.kind == MOST_USED]
        parts = []
        if row_level:
            parts.append(_row_level(business, key, row_level, catalog, on_unmatched, rules_bound,
                                    code_labels))
        # One shared aggregation serves at most one recency and one payment model.
        while recency or most_used:
            r = recency.pop(0) if recency else None
            u = most_used.pop(0) if most_used else None
            parts.append(_orders(business, key, r, u, catalog, as_of, on_unmatched, rules_bound,
                                 code_labels))
        updates = []
        for part in parts:
            any_label = F.lit(False)
            for c in part.columns:
                if c != "userId":
                    any_label = any_label | F.col(c).isNotNull()
            updates.append(part.where(any_label))
        out.append(SourceGroup(group, key, business, updates))
    return out


def fused_updates(catalog: DataFrame, models: Sequence[TagModel], specs: dict[int, SourceSpec],
                  reader: SpecReader, *, as_of: str | dt.date | None, on_unmatched: str,
                  rules_bound: SizeBound | None = None,
                  code_labels: DataFrame | None = None) -> list[DataFrame]:
    """Wide label updates of ``models``, one per shared scan."""
    groups = source_groups(catalog, models, specs, reader, as_of=as_of,
                           on_unmatched=on_unmatched, rules_bound=rules_bound,
                           code_labels=code_labels)
    return [u for g in groups for u in g.updates]
