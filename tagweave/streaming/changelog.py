"""A changelog sink for update-mode streaming aggregations.

Each micro-batch's updated rows are appended under ``batch=<id>``.  A batch
replayed after a restart recomputes the same rows from the same state and
offsets, so a second copy changes nothing: the current table is the newest
row of every key across batches, and reading it is one aggregation on the
key.  Nothing is ever deleted.  ``compact`` folds the batches so far into a
snapshot table at a new location; reading with that snapshot touches only
the batches written after it (pruned by the ``batch`` partition).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.stores import save_table


class ChangelogSink:
    """``foreachBatch`` target writing each batch to its own folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def seed(self, spark: SparkSession, schema: StructType) -> None:
        """Create the changelog with an empty batch ``-1``, so it is readable
        before the first micro-batch commits."""
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/batch=-1")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/batch={batch_id}")


def _log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType(schema.fields + [StructField("batch", LongType())])
                             ).parquet(path)


def _newest(rows: DataFrame, keys: Sequence[str], schema: StructType,
            keep_batch: bool = False) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max_by(F.struct(*values, "batch"), F.col("batch"))
    out = [F.col("_row")[v].alias(v) for v in values]
    if keep_batch:
        out.append(F.col("_row.batch").alias("batch"))
    return rows.groupBy(*keys).agg(newest.alias("_row")).select(*keys, *out)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
                 snapshot: Snapshot | None = None) -> DataFrame:
    """The newest row of every key in a changelog folder.

    With a ``snapshot`` from ``compact``, only batches after it are read and
    merged with the snapshot's rows.
    """
    log = _log(spark, path, schema)
    if snapshot is not None:
        later = log.where(F.col("batch") > F.lit(snapshot.last_batch))
        folded = spark.read.schema(log.schema).parquet(snapshot.path)
        log = folded.unionByName(later)
    return _newest(log, keys, schema)


@dataclass(frozen=True)
class Snapshot:
    """Current rows of a changelog up to and including ``last_batch``."""

    path: str
    last_batch: int


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType,
            snapshot_path: str, previous: Snapshot | None = None) -> Snapshot:
    """Fold the changelog up to its latest batch into a snapshot table.

    The snapshot (written to the new location ``snapshot_path``) keeps each
    key's newest row with the batch it came from, so later batches still
    override it.  Starting from a ``previous`` snapshot, only the batches after
    it are read.  Old batches are left in place.
    """
    log = _log(spark, path, schema)
    if previous is not None:
        log = (spark.read.schema(log.schema).parquet(previous.path)
               .unionByName(log.where(F.col("batch") > F.lit(previous.last_batch))))
    last = log.agg(F.max("batch")).first()[0]
    last = -1 if last is None else int(last)
    rows = _newest(log.where(F.col("batch") <= F.lit(last)), keys, schema, keep_batch=True)
    save_table(rows, snapshot_path)
    return Snapshot(snapshot_path, last)
