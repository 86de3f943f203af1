"""Row filters of spec-driven reads: comparison lists and lookbacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.conditions import Condition, parse_conditions
from ..functions.dates import lookback_bounds


def _field(df: DataFrame, name: str) -> Column:
    # A column-family row without the cell behaves like a null value.
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def filter_conditions(df: DataFrame, conditions: str | list[Condition],
                      keep_missing: bool = True) -> DataFrame:
    """Keep rows meeting every ``field[OP]value`` comparison.

    Comparison is in the column's type, so string columns compare by code
    point (``'9' > '100'``); cast first for numeric order.  With
    ``keep_missing`` a null field passes its condition.
    """
    conds = parse_conditions(conditions) if isinstance(conditions, str) else conditions
    pred = F.lit(True)
    for c in conds:
        col = _field(df, c.field)
        test = c.predicate(col)
        pred = pred & ((col.isNull() | test) if keep_missing else F.coalesce(test, F.lit(False)))
    return df.where(pred)


def parse_lookback(condition: str) -> tuple[str, str, int]:
    """``field#unit#amount`` -> (field, unit, amount), parts trimmed."""
    parts = [p.strip() for p in condition.split("#")]
    if len(parts) != 3 or not parts[0]:
        raise ValueError(f"lookback {condition!r} is not of the form field#unit#amount")
    try:
        amount = int(parts[2])
    except ValueError:
        raise ValueError(f"lookback amount {parts[2]!r} is not an integer") from None
    return parts[0], parts[1], amount


def filter_lookback(df: DataFrame, condition: str, as_of: str | dt.date | None = None,
                    keep_missing: bool = True) -> DataFrame:
    """Keep rows whose field lies in the lookback window ending yesterday.

    The window is N + 1 whole days before ``as_of`` (N = amount times 1, 30
    or 365 days).  The bare column is compared with ``yyyy-MM-dd`` text
    bounds, which also orders ``yyyy-MM-dd HH:mm:ss`` values correctly and
    lets the bounds reach the Parquet scan.
    """
    name, unit, amount = parse_lookback(condition)
    start, end = lookback_bounds(unit, amount, as_of)
    col = _field(df, name)
    inside = (col >= F.lit(start)) & (col < F.lit(end))
    return df.where((col.isNull() | inside) if keep_missing else inside)
