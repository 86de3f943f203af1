"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become whole numbers, so that sums over any number of vectors are
exact and come out the same however the rows are dealt to tasks.  The scatter
of each two dimensions is counted from bits: every bit of a dimension, over
all rows of a block, is packed into machine words, and the ones that two such
planes share add up to the product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from .common import read_table, staged

#: Whole steps into which one unit of an entry is divided.
STEPS = 256
#: Entries of this size or more are treated like infinite ones.
TOO_LARGE = 2.0 ** 40
#: Vectors whose bits are packed at once.
ROWS_AT_ONCE = 1 << 13

#: What is returned for each vector and component.
RESULT = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
          "identity_error": "double"}


def in_steps(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that can be whitened, with ``_steps`` for ``column``: whole numbers, rounded down.

    Null vectors and those with a null, non-finite or huge entry are left out.
    """
    usable = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    kept = vectors.where(F.col(column).isNotNull() & usable)
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS))
    return kept.select(*[c for c in vectors.columns if c != column], steps.alias("_steps"))


def scatter(rows: np.ndarray) -> np.ndarray:
    """The sum of each two columns' products, as exact Python integers."""
    lowest = rows.min(axis=0)
    shifted, n = (rows - lowest).astype(np.uint64), rows.shape[1]
    bits = max(int(shifted.max()).bit_length(), 1)
    planes = np.zeros((n * bits, -len(rows) % 64 + len(rows)), dtype=bool)
    for bit in range(bits):
        planes[bit::bits, :len(rows)] = (shifted.T >> np.uint64(bit)) & np.uint64(1)
    words = np.packbits(planes, axis=1).view(np.uint64)
    shared = np.zeros((n * bits, n * bits), dtype=np.int64)
    for i, plane in enumerate(words):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    shared = shared.reshape(n, bits, n, bits)
    products = np.zeros((n, n), dtype=object)
    for power in range(2 * bits - 1):
        pairs = range(max(0, power - bits + 1), min(power, bits - 1) + 1)
        products += sum(shared[:, a, :, power - a] for a in pairs).astype(object) * (1 << power)
    # The shift is taken back: (s + l)(t + m) = st + sm + lt + lm.
    sums, lowest = shifted.astype(object).sum(axis=0), lowest.astype(object)
    crossed = np.outer(sums, lowest)
    return products + crossed + crossed.T + len(rows) * np.outer(lowest, lowest)


def vectors_of(batch: pa.RecordBatch, dimensions: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of the batch's ``_steps`` as a matrix, each with the place of its first row."""
    lists = batch.column(batch.schema.get_field_index("_steps"))
    matrix = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    for start in range(0, len(matrix), ROWS_AT_ONCE):
        yield start, matrix[start:start + ROWS_AT_ONCE]


@dataclass
class Whitening:
    """Sums over the vectors that it was fitted to, and their components by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, rows: np.ndarray, components: int) -> np.ndarray:
        """The first components of each row, centred and of variance 1."""
        centred = rows - (self.sums / self.n).astype(np.float64)
        return centred @ self.directions[:, :components] / np.sqrt(self.variances[:components])

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The squared distance of each row from the mean, times ``n`` squared, as exact integers."""
        return ((rows.astype(object) * self.n - self.sums) ** 2).sum(axis=1)


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Fit to the column ``_steps`` of a staged table, whose vectors count once for each row.

    Vectors must have one length; where lengths differ, those of the most
    frequent one count, the longer in a tie.  Components without variance are
    left out.  An empty table gives no model.
    """
    lengths = distinct.groupBy(F.size("_steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None or not lengths["size"]:
        return None
    dimensions = lengths["size"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dimensions, dtype=object), np.zeros((dimensions, dimensions), dtype=object)
        for batch in batches:
            for _, rows in vectors_of(batch, dimensions):
                n, sums, products = n + len(rows), sums + rows.astype(object).sum(axis=0), products + scatter(rows)
        if n:
            # Row -1 holds the sums, and their number in place -1.
            left, right = np.triu_indices(dimensions)
            i = np.concatenate([left, np.full(dimensions + 1, -1)])
            j = np.concatenate([right, np.arange(-1, dimensions)])
            total = pa.array([*products[left, right], n, *sums], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), total],
                                             names=["i", "j", "total"])

    parts = distinct.where(F.size("_steps") == dimensions).mapInArrow(add_up, "i int, j int, total decimal(38,0)")
    # One row for each two dimensions, however many vectors there are.
    totals = {(i, j): int(total) for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect()}
    n, sums = totals[-1, -1], np.array([totals[-1, j] for j in range(dimensions)], dtype=object)
    products = np.array([[totals[min(i, j), max(i, j)] for j in range(dimensions)] for i in range(dimensions)], dtype=object)
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    falling = np.argsort(-variances, kind="stable")
    falling = falling[variances[falling] > max(variances.max(), 0.0) * dimensions * np.finfo(np.float64).eps]
    return Whitening(n, sums, directions[:, falling], variances[falling], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """``vectors`` from ``in_steps`` with ``_white``, their first components, and ``_deviation`` from the mean.

    Rows whose vector has another length than the model's are left out.
    """
    dimensions, columns = len(model.sums), [c for c in vectors.columns if c != "_steps"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in vectors_of(batch, dimensions):
                white = pa.array(list(model.project(rows, components)), pa.list_(pa.float64()))
                others = [batch.column(batch.schema.get_field_index(c)).slice(start, len(rows)) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [*others, white, pa.array(model.deviations(rows), pa.decimal128(38, 0))],
                    names=[*columns, "_white", "_deviation"])

    schema = vectors.select(*columns).schema.add("_white", ArrayType(DoubleType())).add("_deviation", DecimalType(38, 0))
    return vectors.where(F.size("_steps") == dimensions).mapInArrow(project, schema)


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """The largest difference between the whitened vectors' covariance and the identity matrix."""
    white = whiten(distinct, model, components)
    pairs = list(combinations_with_replacement(range(min(components, len(model.variances))), 2))
    found = white.agg(*[F.covar_pop(F.col("_white")[i], F.col("_white")[j]) for i, j in pairs]).first() if pairs else ()
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True)), default=0.0)


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row for each row of ``vec_id, embedding`` and each of its first whitened components.

    The model is fitted to every distinct vector once, so repeated rows don't
    weigh more; each still gets its own result.  ``deviation`` is null where
    it exceeds a long.  Vectors that can't be whitened have no rows, and
    neither have components without variance; an empty table gives no rows.
    """
    rows = in_steps(vectors.select("vec_id", "embedding"))
    distinct = staged(rows.select("_steps").distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    if model is None:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in RESULT.items()]).limit(0)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:components]])
    return (whiten(rows, model, components)
            .select("vec_id", "_deviation", F.posexplode("_white").alias("_at", "whitened"))
            .select("vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("_deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained.cast("array<double>"), F.col("_at")).alias("explained"),
                    F.lit(identity_error(distinct, model, components)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten_vectors(read_table(spark, base_dir, "embeddings"))
