"""Drawing the documents that resemble a target collection.

Texts are described by hashed runs of words.  A run that is more frequent in
the target than in the corpus speaks for a document; random noise, fixed by
the document's id, makes the highest scores a sample by importance instead of
the same few favourites.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from re import compile
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import added_rows, broadcast_if_small, read_table, staged
from .words import texts_of, with_columns

#: Hashed runs of words are counted in this many buckets.
BUCKETS = 10_000
#: Buckets that are handed over in one row.
IN_A_ROW = 50
#: Letters, digits and everything beyond ASCII, in UTF-8 and lower case.
WORD = compile(rb"[0-9a-z\x80-\xff]+")
OF_WORD = np.zeros(256, dtype=bool)
OF_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True


def runs_of_words(texts: Sequence[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words, the place of each run's text and the run's checksum.

    The texts are joined, so that all their words are found at once; a run
    counts if its first and last word begin in the same text.
    """
    parts = [text.encode() for text in texts]
    joined = b"\n".join(parts).lower()
    words = WORD.findall(joined)
    inside = OF_WORD[np.frombuffer(joined, dtype=np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
    place = np.searchsorted(offsets, starts, side="right") - 1
    sums = list(map(crc32, words))
    yield place, np.array(sums, dtype=np.int64)
    following = [b" " + word for word in words] if longest > 1 else []
    for n in range(1, longest):
        # A checksum goes on from that of the words before.
        sums = list(map(crc32, following[n:], sums))
        whole = place[n:] == place[:-n]
        yield place[n:][whole], np.array(sums, dtype=np.int64)[whole]


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-buckets // IN_A_ROW) * IN_A_ROW, dtype=np.int64)
        for batch in batches:
            for texts in texts_of(batch):
                for _, sums in runs_of_words(texts, longest):
                    counts += np.bincount(sums % buckets, minlength=len(counts))
        rows = counts.reshape(-1, IN_A_ROW)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)),
                                          pa.array(list(rows), pa.list_(pa.int64()))], names=["row", "values"])

    parts = docs.select("text").mapInArrow(count, "row int, values array<long>")
    counts = np.array([row[1:] for row in added_rows(parts, IN_A_ROW)], dtype=np.int64).reshape(-1)[:buckets]
    return counts if len(counts) else np.zeros(buckets, dtype=np.int64)   # a table without partitions has no counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How strongly a run in each bucket speaks for the target, in thousandths of the log ratio of shares."""
    all_corpus, all_target = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``docs`` with its text's number of words and runs, ``_words`` and ``_runs``, and their mean gain, ``_weight``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, batch.num_rows), dtype=np.int64)
            first = 0
            for texts in texts_of(batch):
                words, runs, total = found[:, first:first + len(texts)]
                for n, (place, sums) in enumerate(runs_of_words(texts, longest)):
                    counts = np.bincount(place, minlength=len(texts))
                    words += counts if n == 0 else 0
                    runs += counts
                    np.add.at(total, place, gains[sums % len(gains)])
                first += len(texts)
            words, runs, total = found
            weight = np.where(runs > 0, total // np.maximum(runs, 1), 0)
            yield with_columns(batch.drop_columns(["text"]), [
                ("_words", pa.array(words)), ("_runs", pa.array(runs)), ("_weight", pa.array(weight))])

    schema = docs.drop("text").schema
    for name in ("_words", "_runs", "_weight"):
        schema = schema.add(name, LongType())
    return docs.mapInArrow(weigh, schema)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise of a document, in thousandths: with it, the highest scores are a sample by weight."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_documents(docs: DataFrame, target: DataFrame, *, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
                   least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document's likeness to the texts of ``target``, and its rank among those drawn.

    Returns ``doc_id, n_features, weight, score, rank``.  ``weight`` is the
    mean gain of a text's runs of 1 to ``longest`` words, ``score`` adds noise
    drawn from ``seed`` and the id.  Of the documents with ``least_words``
    words, ``percent`` in a hundred are drawn, by falling score and then
    rising id; the others have no rank.  A null text is empty and weighs 0;
    rows that share an id share its noise.  Empty tables give no rows, and an
    empty target prefers rare words.
    """
    docs, target = docs.select("doc_id", "text"), target.select("text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = staged(weigh_texts(docs, gains, longest)
                    .withColumn("score", F.col("_weight") + noise(F.col("doc_id"), seed)), "scored-documents")
    # Scores are whole numbers from a narrow range, so there are few different ones, however many documents.
    falling = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = staged(scored.where(F.col("_words") >= least_words).groupBy("score").agg(F.count("*").alias("_n"))
                    .withColumn("_before", F.coalesce(F.sum("_n").over(falling), F.lit(0))), "score-levels")
    drawn = (levels.agg(F.sum("_n")).first()[0] or 0) * percent // 100
    reached = levels.where(F.col("_before") < drawn).select("score", "_before", F.lit(least_words).alias("_least"))
    joined = scored.join(broadcast_if_small(reached), (scored["score"] == reached["score"])
                         & (F.col("_words") >= F.col("_least")), "left").drop(reached["score"])
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "_runs", "_weight")) + F.col("_before")
    result = ["doc_id", F.col("_runs").alias("n_features"), F.col("_weight").alias("weight"), "score"]
    ranked = (joined.where(F.col("_before").isNotNull()).withColumn("_place", place)
              .select(*result, F.when(F.col("_place") <= drawn, F.col("_place")).cast("long").alias("rank")))
    return ranked.unionByName(joined.where(F.col("_before").isNull()).select(*result, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents ranked by their likeness to the benchmark's texts."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
