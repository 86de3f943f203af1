"""Writers: staged tables, saved profiles, keyed stores and document exports.

Plain Parquet has no in-place update, so every save writes a complete new
table to a new location: it refuses a location that exists or that the job
reads, and never deletes anything.  A write that is stopped midway leaves no
committed table; running the job again to a new location produces the same
table.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_path


def _norm(path: str) -> str:
    p = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in p:
        p = os.path.abspath(p)
    return p.rstrip("/")


def check_not_input(out_path: str, inputs: Sequence[str]) -> None:
    """Raise when ``out_path`` is, contains or lies inside one of ``inputs``."""
    out = _norm(out_path)
    for src in inputs:
        s = _norm(src)
        if s == out or s.startswith(out + "/") or out.startswith(s + "/"):
            raise ValueError(f"refusing to write {out_path}: it is an input of the same job ({src})")


def save_table(df: DataFrame, out_path: str, inputs: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new location ``out_path`` and return it.

    ``inputs`` are the locations the plan reads; writing over or into one of
    them is refused before anything is written, and so is a location that
    already exists.
    """
    check_not_input(out_path, inputs)
    df.write.mode("errorifexists").parquet(out_path)
    # The schema is known: reading it back needs no footer-inference job.
    return df.sparkSession.read.schema(df.schema).parquet(out_path)


def stage_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` in the shared work folder and read it back.

    This cuts the lineage, so later jobs (and lost executors) re-read the
    staged files instead of recomputing the plan.
    """
    return save_table(df, fresh_path(spark, name))


def write_keyed_rows(rows: DataFrame, key: str, out_path: str,
                     existing: DataFrame | None = None,
                     inputs: Sequence[str] = ()) -> DataFrame:
    """Store rows keyed by ``key``: one stored row per key.

    Rows with a null key are not stored.  When several rows share a key the
    stored row is one of them.  Rows of ``existing`` whose key is not written
    stay; those whose key is written are replaced.  The choice per key is a
    single aggregation with map-side combine, so a heavily repeated key does
    not gather in one task.
    """
    cols = rows.columns
    new = rows.where(F.col(key).isNotNull()).select(*cols, F.lit(1).alias("_src"))
    both = new
    if existing is not None:
        old = existing.where(F.col(key).isNotNull()).select(*cols, F.lit(0).alias("_src"))
        both = old.unionByName(new)
    values = [c for c in cols if c != key]
    chosen = (both.groupBy(key)
              .agg(F.max_by(F.struct(*values), F.col("_src")).alias("_row"))
              .select(key, *[F.col("_row")[c].alias(c) for c in values])
              .select(*cols))
    return save_table(chosen, out_path, inputs)


# Batch limits of the activity index: documents per request and bytes per request.
DOC_BATCH_MAX_DOCS = 2000
DOC_BATCH_MAX_BYTES = 20 * 1024 * 1024


def to_documents(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One JSON document per row in column ``value``.

    Null fields are left out of the document; non-ASCII text is written as
    UTF-8, not escaped.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.select(document_column(cols))


def document_column(columns: Sequence[str]):
    """The JSON document of the given columns, without null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"}).alias("value")


def cut_requests(documents: DataFrame, max_docs: int, max_bytes: int) -> DataFrame:
    """Documents in column ``value``, with an empty line in front of each new request.

    Each task counts the documents and bytes that it writes and begins a new
    request before either limit is passed.  A document beyond ``max_bytes``
    is a request of its own.  Only the documents' lengths are handed to
    Python; the documents themselves stay in Spark.
    """
    @F.arrow_udf("boolean")
    def begins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        docs = size = 0
        for lengths in batches:
            cuts = []
            for length in lengths.to_pylist():
                cuts.append(docs > 0 and (docs == max_docs or size + length + 1 > max_bytes))
                if cuts[-1]:
                    docs = size = 0
                docs, size = docs + 1, size + length + 1
            yield pa.array(cuts, pa.bool_())

    # Counting on from row to row, the function must not be run on other rows than those written.
    cut = documents.withColumn("_cut", begins.asNondeterministic()(F.octet_length("value")))
    return cut.select(F.when(F.col("_cut"), F.concat(F.lit("\n"), "value")).otherwise(F.col("value")).alias("value"))


def export_documents(df: DataFrame, index_path: str, *,
                     id_col: str | None = None,
                     bulk_index: str | None = None,
                     max_docs: int = DOC_BATCH_MAX_DOCS,
                     max_bytes: int = DOC_BATCH_MAX_BYTES,
                     connector_format: str | None = None,
                     connector_options: dict[str, str] | None = None) -> None:
    """Export rows as documents of a search index.

    With ``connector_format`` (an installed index connector) the rows are
    handed to it with its batch options.  Otherwise the index is a folder of
    newline-delimited JSON files, each with many requests that an empty line
    parts.  No request holds more than ``max_docs`` documents or ``max_bytes``
    bytes, unless a single document does.  Requests are cut while the files
    are written, so the rows are read once.

    Without ``id_col`` documents are appended, so a rerun adds them again.
    With ``id_col`` every document is stored under its id: each run writes a
    new generation folder (named by its start time), and ``read_documents``
    keeps the newest generation's copy of each id.  Runs that were stopped
    midway and a final complete run therefore leave every document exactly
    once, and nothing is ever deleted.

    With ``bulk_index`` every document is preceded by its bulk action line
    (``{"index":{"_index":...}}``, with ``"_id"`` when ids are kept), so each
    request is a complete bulk body for that index; the byte limit then
    applies to the action and document lines together.
    """
    if connector_format:
        opts = {"es.batch.size.entries": str(max_docs),
                "es.batch.size.bytes": str(max_bytes)}
        if id_col:
            opts["es.mapping.id"] = id_col
        opts.update(connector_options or {})
        df.write.format(connector_format).options(**opts).mode("append").save(index_path)
        return

    docs = to_documents(df)
    if bulk_index:
        target = {"_index": F.lit(bulk_index)}
        if id_col:
            target["_id"] = F.col(id_col)
        action = F.to_json(F.struct(F.struct(*[v.alias(k) for k, v in target.items()]).alias("index")))
        docs = df.select(F.concat(action, F.lit("\n"), document_column(df.columns)).alias("value"))
    target = index_path
    if id_col:
        target = f"{index_path.rstrip('/')}/generation={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    cut_requests(docs, max_docs, max_bytes).write.mode("append").text(target)


def read_documents(spark: SparkSession, index_path: str, schema,
                   id_col: str | None = None) -> DataFrame:
    """Read an exported document folder back with the given schema.

    Bulk action lines and the lines between requests are skipped.  With
    ``id_col`` the folder holds generations of an id-keyed export; each id's
    copy from the newest generation is returned.
    """
    fields = schema.fieldNames()
    lines = spark.read.text(index_path).where((F.col("value") != "") & ~F.col("value").startswith('{"index":{'))
    cols = [F.from_json("value", schema).alias("_doc")]
    if id_col:
        cols.append(F.col("generation"))
    docs = lines.select(*cols).select("_doc.*", *(["generation"] if id_col else []))
    if not id_col:
        return docs.select(*fields)
    values = [f for f in fields if f != id_col]
    newest = F.max_by(F.struct(*values), F.col("generation"))
    return (docs.groupBy(id_col).agg(newest.alias("_doc"))
            .select(*[F.col(id_col) if f == id_col else F.col("_doc")[f].alias(f) for f in fields]))
