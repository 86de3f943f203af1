"""The tag models and the runner that applies a model to its tag's data.

A model turns the business rows its tag's spec names, plus the tag's
attribute rows from the catalog, into ``(userId, <label column>)``.  The
runner reads the tag and its children, checks and follows the spec (source
kind, table, fields, lookback) and applies the model; saving the labels into
the profile is a separate upsert so several models can be saved in one write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_key, days_since
from ..operators.aggregates import count_per_user_value, latest_per_user, most_frequent_value
from ..functions.text import spec_entries, spec_value
from ..operators.catalog import (SPEC_KEYS, children_of, parse_range_rules, range_rules,
                                 tag_with_children)
from ..operators.joins import SizeBound, match_tag, range_tag
from ..sources.specs import SourceSpec, SpecReader

# A user-written model: (business rows, the tag's children) -> labels.
TagFunction = Callable[[DataFrame, DataFrame], DataFrame]

MATCH, BIRTH_COHORT, RECENCY, MOST_USED = "match", "birth_cohort", "recency", "most_used"


@dataclass(frozen=True)
class TagModel:
    """A built-in model: which tag, which field, which labelling rule."""

    tag_id: int
    column: str          # label column in the profile
    key: str             # user key field of the business rows
    field: str           # field the label is derived from
    kind: str            # MATCH, BIRTH_COHORT, RECENCY or MOST_USED
    unmatched_fixed: str | None = None   # fixed unmatched policy, if any

    @property
    def uses_ranges(self) -> bool:
        return self.kind in (BIRTH_COHORT, RECENCY)

    def label(self, business: DataFrame, children: DataFrame, *,
              as_of: str | dt.date | None = None, on_unmatched: str = "error",
              rules_bound: SizeBound | None = None, ranges_checked: bool = False) -> DataFrame:
        """Labels ``(userId, <column>)`` from business rows and the tag's children.

        ``rules_bound`` is a known size bound (rows and bytes) of the children
        (it saves the size check before broadcasting them) and
        ``ranges_checked`` says the range rules were already validated.
        """
        policy = self.unmatched_fixed or on_unmatched
        if self.kind == MATCH:
            return match_tag(business, self.field, children, self.column, key=self.key,
                             on_unmatched=policy, rules_bound=rules_bound)
        if self.kind == BIRTH_COHORT:
            keyed = business.select(self.key, date_key(F.col(self.field)).alias("_date_key"))
            return range_tag(keyed, "_date_key",
                             range_rules(children, self.tag_id, checked=ranges_checked),
                             self.column, key=self.key, rules_bound=rules_bound)
        if self.kind == RECENCY:
            latest = latest_per_user(business, self.key, self.field, "_latest")
            days = latest.select(self.key, days_since(F.col("_latest"), as_of).alias("_days"))
            return range_tag(days, "_days",
                             range_rules(children, self.tag_id, checked=ranges_checked),
                             self.column, key=self.key, rules_bound=rules_bound)
        if self.kind == MOST_USED:
            counts = count_per_user_value(business, self.key, self.field)
            best = most_frequent_value(counts, self.key, self.field)
            return match_tag(best, self.field, children, self.column, key=self.key,
                             on_unmatched=policy, rules_bound=rules_bound)
        raise ValueError(f"unknown model kind {self.kind!r}")


# Gender: recently changed users only (the spec's lookback); codes without a
# label are skipped.
GENDER = TagModel(315, "gender", "id", "gender", MATCH, unmatched_fixed="drop")
JOB = TagModel(321, "job", "id", "job", MATCH)
POLITICAL_STATUS = TagModel(328, "politicalface", "id", "politicalface", MATCH)
NATIONALITY = TagModel(332, "nationality", "id", "nationality", MATCH)
AGE_RANGE = TagModel(338, "agerange", "id", "birthday", BIRTH_COHORT)
CONSUME_CYCLE = TagModel(347, "consumercycle", "memberid", "finishtime", RECENCY)
PAY_TYPE = TagModel(356, "payment", "memberid", "paymentcode", MOST_USED)

PROFILE_MODELS = (GENDER, JOB, POLITICAL_STATUS, NATIONALITY, AGE_RANGE, CONSUME_CYCLE, PAY_TYPE)


@dataclass
class TagInputs:
    """What a model works on: the checked spec, the business rows, the labels' rows."""

    spec: SourceSpec
    business: DataFrame
    children: DataFrame


@dataclass
class TagDefinition:
    """A business tag as read from the catalog in one pass."""

    spec: SourceSpec
    children: DataFrame
    bound: SizeBound          # rows and bytes of the children
    malformed_ranges: int     # children whose rule is not a ``start-end`` range
    first_malformed: int | None


def load_tag(catalog: DataFrame, tag_id: int) -> TagDefinition:
    """Read a tag's spec, and the size and range-rule health of its children.

    One small aggregation over the tag and its direct children answers all
    three questions, so a model run starts with a single catalog job.
    """
    tags = parse_range_rules(tag_with_children(catalog, tag_id))
    child = F.col("pid") == F.lit(tag_id)
    row_bytes = (F.lit(40) + F.coalesce(F.octet_length("name"), F.lit(0))
                 + F.coalesce(F.octet_length("rule"), F.lit(0)))
    summary = tags.agg(
        F.max(F.when(F.col("id") == F.lit(tag_id), F.col("rule"))).alias("_spec"),
        F.count(F.when(child, F.lit(1))).alias("_rows"),
        F.coalesce(F.sum(F.when(child, row_bytes)), F.lit(0)).alias("_bytes"),
        F.count(F.when(child & ~F.col("well_formed"), F.lit(1))).alias("_bad"),
        F.min(F.when(child & ~F.col("well_formed"), F.col("id"))).alias("_bad_id"))
    entries = spec_entries(F.col("_spec"))
    row = summary.select(F.size(entries).alias("_lines"),
                         *[spec_value(entries, k).alias(k) for k in SPEC_KEYS],
                         "_rows", "_bytes", "_bad", "_bad_id").first()
    if not row["_lines"] or row["_lines"] < 1:
        raise ValueError(f"no source spec for tag {tag_id} in the catalog")
    spec = SourceSpec(int(tag_id), {k: row[k] for k in SPEC_KEYS})
    return TagDefinition(spec, children_of(catalog, tag_id),
                         SizeBound(int(row["_rows"]), int(row["_bytes"])),
                         int(row["_bad"]), row["_bad_id"])


def tag_inputs(catalog: DataFrame, tag_id: int, reader: SpecReader,
               as_of: str | dt.date | None = None,
               spec: SourceSpec | None = None) -> TagInputs:
    """Read a tag and its direct children, check its spec and open its data."""
    if spec is None:
        spec = load_tag(catalog, tag_id).spec
    business = reader.read(spec, as_of)
    return TagInputs(spec, business, children_of(catalog, tag_id))


def run_model(catalog: DataFrame, tag_id: int, tag_fn: TagFunction, reader: SpecReader, *,
              as_of: str | dt.date | None = None) -> DataFrame:
    """Apply a user-written tagging function to the data its tag names.

    ``tag_fn`` receives the business rows (the spec's fields, after its
    lookback) and the tag's attribute rows, and returns ``(userId, label)``
    rows ready to be upserted into the profile.
    """
    inputs = tag_inputs(catalog, tag_id, reader, as_of)
    return tag_fn(inputs.business, inputs.children)


def model_labels(catalog: DataFrame, model: TagModel, reader: SpecReader, *,
                 as_of: str | dt.date | None = None, on_unmatched: str = "error",
                 spec: SourceSpec | None = None, rules_bound: SizeBound | None = None,
                 ranges_checked: bool = False) -> DataFrame:
    """Labels of one built-in model, following its tag's spec.

    Without a spec given, the tag is loaded with ``load_tag``, whose single
    catalog job also bounds the label table and checks range rules, failing
    before any business data is read.
    """
    if spec is None:
        definition = load_tag(catalog, model.tag_id)
        spec = definition.spec
        if model.uses_ranges:
            if definition.malformed_ranges:
                bad = catalog.where(F.col("id") == F.lit(definition.first_malformed)).first()
                raise ValueError(f"tag {model.tag_id} has malformed range rules: "
                                 f"{definition.first_malformed}:{bad['rule']!r}")
            ranges_checked = True
        rules_bound = rules_bound or definition.bound
    inputs = tag_inputs(catalog, model.tag_id, reader, as_of, spec)
    return model.label(inputs.business, inputs.children, as_of=as_of, on_unmatched=on_unmatched,
                       rules_bound=rules_bound, ranges_checked=ranges_checked)
