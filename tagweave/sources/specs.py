"""Source specs: what business data a tag reads, and reading it.

A business tag's spec names a source kind (``inType``), a table
(``hbaseTable``), a column family, the fields to read and an optional
lookback (``whereCondition=field#unit#amount``).  The spec of one tag is the
only thing brought to the driver: it decides which reader to use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.catalog import (REQUIRED_SPEC_KEYS, SPEC_KEYS, SUPPORTED_IN_TYPES,
                                 source_specs)
from ..operators.filters import filter_lookback
from .tables import TableDirectory, scan_fields

# A reader takes the spec's table name and family and returns the table.
TableReader = Callable[[str, "str | None"], DataFrame]


@dataclass(frozen=True)
class SourceSpec:
    tag_id: int
    settings: Mapping[str, str | None] = field(default_factory=dict)

    def get(self, key: str) -> str | None:
        return self.settings.get(key)

    @property
    def in_type(self) -> str | None:
        return self.get("inType")

    @property
    def table(self) -> str | None:
        return self.get("hbaseTable")

    @property
    def family(self) -> str | None:
        return self.get("family")

    @property
    def fields(self) -> list[str]:
        raw = self.get("selectFieldNames") or ""
        return [f.strip() for f in raw.split(",") if f.strip()]

    @property
    def where_condition(self) -> str | None:
        return self.get("whereCondition")

    def missing_keys(self) -> list[str]:
        return [k for k in REQUIRED_SPEC_KEYS if self.get(k) is None]

    def check(self, supported: tuple[str, ...] = SUPPORTED_IN_TYPES) -> None:
        """Raise when required keys are missing or the source kind is unknown."""
        missing = self.missing_keys()
        if missing:
            raise ValueError(f"spec of tag {self.tag_id} lacks {', '.join(missing)}")
        if self.in_type.strip().lower() not in supported:
            raise ValueError(f"tag {self.tag_id} has unsupported inType {self.in_type!r}")


def load_specs(catalog: DataFrame, tag_ids: list[int]) -> dict[int, SourceSpec]:
    """Parse and fetch the specs of ``tag_ids`` (one small row per tag)."""
    rows = (source_specs(catalog.where(F.col("id").isin([int(t) for t in tag_ids])))
            .collect())
    found = {int(r["id"]): SourceSpec(int(r["id"]), {k: r[k] for k in SPEC_KEYS}) for r in rows}
    absent = [t for t in tag_ids if int(t) not in found]
    if absent:
        raise ValueError(f"no source spec for tag(s) {absent} in the catalog")
    return found


def load_spec(catalog: DataFrame, tag_id: int) -> SourceSpec:
    return load_specs(catalog, [tag_id])[int(tag_id)]


class SpecReader:
    """Loads the business data a spec asks for.

    ``readers`` maps a source kind (lower case) to a function of the table
    name and family.  Existing specs keep working without the original store:
    the caller decides which Spark source stands behind each kind.
    """

    def __init__(self, readers: Mapping[str, TableReader]):
        self.readers = {k.lower(): v for k, v in readers.items()}

    @classmethod
    def for_directory(cls, tables: TableDirectory) -> "SpecReader":
        """Serve every ``hbase`` spec from Parquet tables of one folder."""
        return cls({"hbase": lambda table, family: tables.table(table)})

    def read(self, spec: SourceSpec, as_of: str | dt.date | None = None,
             keep_missing: bool = True) -> DataFrame:
        """The spec's fields, after its lookback, as nullable strings.

        The lookback filter is applied before the projection, so its column
        need not be one of the listed fields; both reach the scan.
        """
        spec.check(tuple(self.readers))
        reader = self.readers[spec.in_type.strip().lower()]
        df = reader(spec.table, spec.family)
        if spec.where_condition:
            df = filter_lookback(df, spec.where_condition, as_of, keep_missing=keep_missing)
        return scan_fields(df, spec.fields)
