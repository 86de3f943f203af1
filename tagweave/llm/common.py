"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.stores import stage_table


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps re-read these files after a lost executor instead of
    recomputing the plan, and see the same rows each time.
    """
    return stage_table(df.sparkSession, df, name)


def carried(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` of ``docs``, and all others in one column ``_given``.

    Steps that add columns of their own can then not clash with the input's.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(None).cast("int")).alias("_given"))


def restored(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``rows`` made from ``carried(docs, *used)``, with the columns of ``docs`` alone."""
    return rows.select(*[(F.col(c) if c in used else F.col("_given").getField(c)).alias(c) for c in docs.columns])


#: Cells into which each key's rows are dealt while they are numbered.
NUMBERING_CELLS = 1024


def number_rows(df: DataFrame, keys: Sequence[str], by: Column, name: str) -> DataFrame:
    """Add column ``name``: a gapless number from 0 among the rows that share ``keys``.

    A key's rows are dealt into cells by a hash of ``by``; each cell is
    numbered on its own and starts where the cells before it end.  A key that
    holds a third of all rows is thus numbered by many tasks.  ``df`` should
    be a staged table, as it is read twice, and ``by`` should tell rows
    apart, as rows equal in it share a cell.
    """
    dealt = df.withColumn("_by", by).withColumn(
        "_cell", F.pmod(F.xxhash64("_by"), F.lit(NUMBERING_CELLS)))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "_cell").agg(F.count("*").alias("_n"))
              .select(*keys, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy("_by"))
    return (dealt.withColumn("_row", within)
            .join(starts, [*keys, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_by", "_cell", "_row", "_start"))


#: Rows up to which a staged table is sent whole to every task.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A staged table of short rows, marked for broadcast if it has few of them.

    A larger one is returned as it is, and Spark joins it by shuffling.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def added_rows(parts: DataFrame, width: int) -> list[tuple]:
    """For each ``row`` of ``parts``, the sums of its ``width`` places of ``values``, by ascending row.

    Tasks that each count or learn something of fixed size hand it over in
    such rows; Spark adds them up, so the driver receives it once.
    """
    sums = [F.sum(F.get("values", F.lit(i))) for i in range(width)]
    return [tuple(r) for r in parts.groupBy("row").agg(*sums).orderBy("row").collect()]
