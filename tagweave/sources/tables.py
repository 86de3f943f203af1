"""Reading business tables.

Tables are stored as ``<base>/<name>.parquet``, either one file or a folder of
part files (possibly partitioned by ``dt``).  Every reader here is lazy: it
declares a scan, and the columns and filters applied later are pruned and
pushed into it by Catalyst.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableDirectory:
    """Parquet tables kept side by side in one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        # Schemas of tables already read, so repeat reads skip schema inference.
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table as stored; partition values (such as ``dt``) read as text.

        Inferring partition types would turn ``dt=20240615`` into an integer
        and break text comparisons with ``yyyyMMdd`` bounds.
        """
        if name in self._schemas:
            return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))
        key = "spark.sql.sources.partitionColumnTypeInference.enabled"
        before = self.spark.conf.get(key, None)
        self.spark.conf.set(key, "false")
        try:
            df = self.spark.read.parquet(self.path(name))
            self._schemas[name] = df.schema
            return df
        finally:
            if before is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, before)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table read as a stream of files, with the batch schema."""
        path = self.path(name)
        reader = self.spark.readStream.schema(self.table(name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_local_file(path):
            # A single-file table: watch its folder and pick the file by name.
            return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
                os.path.dirname(path))
        return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def scan_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select ``fields`` in list order as nullable strings.

    A field the table does not have becomes an all-null string column, as a
    column-family store returns no cell for an unknown qualifier.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name in fields:
        if name in present:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def scan_events_since(df: DataFrame, since: str, day_col: str = "dt") -> DataFrame:
    """Rows whose load day is ``since`` or later, compared as ``yyyyMMdd`` text.

    On a table partitioned by ``day_col`` this prunes whole partitions; on
    plain files the bound reaches the Parquet row-group statistics.
    """
    return df.where(F.col(day_col) >= F.lit(since))


def read_catalog_jdbc(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str] | None = None,
                      tag_ids: Sequence[int] | None = None) -> DataFrame:
    """Read the tag catalog ``(id, name, rule, level, pid)`` over JDBC.

    With ``tag_ids`` only those tags and their direct children are read; the
    predicate is pushed to the database.
    """
    df = spark.read.jdbc(url, table, properties=properties or {})
    df = df.select(F.col("id").cast("bigint"), F.col("name").cast("string"),
                   F.col("rule").cast("string"), F.col("level").cast("int"),
                   F.col("pid").cast("bigint"))
    if tag_ids:
        ids = [int(t) for t in tag_ids]
        df = df.where(F.col("id").isin(ids) | F.col("pid").isin(ids))
    return df
