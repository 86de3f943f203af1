"""Column-family cells and rows.

A column-family store keeps one cell per (row key, family, qualifier,
version).  These two operators convert between that long shape and the flat
rows the tag models read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cells_to_rows(cells: DataFrame, family: str, fields: Sequence[str],
                  key: str = "row_key") -> DataFrame:
    """One row per row key with the newest version of each listed field.

    Only cells of ``family`` count (family and qualifier compare exactly).
    Each field holds the value of the cell with the greatest version; a field
    without a cell is null.  Cells without a ``version`` column have one
    version each.  This is a single aggregation on the row key with
    map-side partial aggregation, so a row key with very many cells does not
    overload one task.
    """
    if "version" not in cells.columns:
        cells = cells.withColumn("version", F.lit(0))
    fam = cells.where(F.col("family") == F.lit(family))
    aggs = []
    for name in fields:
        hit = F.col("qualifier") == F.lit(name)
        aggs.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version")))
                    .cast("string").alias(name))
    if not aggs:
        return fam.select(key).distinct()
    return fam.groupBy(key).agg(*aggs)


def rows_to_cells(rows: DataFrame, key: str, family: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One cell ``(row_key, family, qualifier, value)`` per non-null column.

    The key column is written as a cell too.  Values keep their text exactly,
    empty strings and padding included.  A null key cannot be stored and
    fails the job.
    """
    cols = list(columns) if columns is not None else list(rows.columns)
    entries = F.array(*[F.struct(F.lit(c).alias("qualifier"),
                                 F.col(c).cast("string").alias("value")) for c in cols])
    row_key = F.coalesce(F.col(key).cast("string"),
                         F.raise_error(F.lit(f"null row key in column {key}")))
    return (rows.select(row_key.alias("row_key"), F.inline(entries))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))
