"""Comparison conditions written ``field[OP]value``.

A condition list such as ``modified[GE]20190601,modified[LE]20191201`` is a
job parameter; it is parsed once on the driver into Spark predicates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operators a condition may use, in any letter case.
OPERATORS = ("EQ", "NE", "GT", "LT", "GE", "LE")

_ITEM = re.compile(r"^(?P<field>[^\[]*)\[(?P<op>[^\]]*)\](?P<value>.*)$", re.DOTALL)


@dataclass(frozen=True)
class Condition:
    field: str
    op: str
    value: str

    def predicate(self, col: Column) -> Column:
        value = F.lit(self.value)
        return {
            "EQ": col == value,
            "NE": col != value,
            "GT": col > value,
            "LT": col < value,
            "GE": col >= value,
            "LE": col <= value,
        }[self.op]


def parse_conditions(text: str) -> list[Condition]:
    """Parse comma-separated ``field[OP]value`` items.

    Field names are trimmed; the value is the text after ``]``, unchanged.
    An unknown operator raises ``ValueError``.
    """
    out = []
    for item in text.split(","):
        if not item.strip():
            continue
        m = _ITEM.match(item)
        if not m:
            raise ValueError(f"condition {item!r} is not of the form field[OP]value")
        op = m.group("op").strip().upper()
        if op not in OPERATORS:
            raise ValueError(f"unknown operator {m.group('op')!r} in condition {item!r}")
        out.append(Condition(m.group("field").strip(), op, m.group("value")))
    return out
