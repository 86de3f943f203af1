"""Finding near copies among embeddings: all pairs with a high cosine.

Vectors are projected on many random directions.  In the middle of a
projection every vector has a crowd around it, so each vector is only looked
up on the projections where it lies farthest out.  Two vectors collide where
one lies in a window around the other; pairs that collide often enough are
compared by their true cosine.  How often is enough is calibrated on pairs with
exactly the wanted cosine.  All vectors of a group that links connect are then
compared, which counts every link in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from .common import read_table, staged
from .components import block_members, equal_classes, forest, groups_of_classes, in_blocks, label_rows

#: Projections on which a vector is looked up at first; calibration may double them.
LOOKED_UP = 40
#: Directions in a set up to which two sets are enough; more vectors take more sets.
DIRECTIONS = 4096
#: Vectors in one place of a projection up to which pairs are counted one by
#: one; more are compared in blocks at once.
SPARSE = 16
BLOCK = 200


class Projections:
    """Projections on the sums of directions, one of each of several sets.

    There are as many projections as lookups of ``n`` vectors, so that
    strangers seldom meet.  Two or more sets of ``width`` directions give that
    many sums, and the highest projections of a vector are found by adding one
    set at a time to the highest so far.
    """

    def __init__(self, n: int, looked_up: int = LOOKED_UP) -> None:
        self.looked_up, self.sets = looked_up, 2
        while (n * looked_up) ** (1 / self.sets) > DIRECTIONS:
            self.sets += 1
        self.width = max(2 * looked_up, math.ceil((n * looked_up) ** (1 / self.sets)))
        self.directions: dict[int, np.ndarray] = {}

    def highest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector the numbers of its ``looked_up`` highest projections, and its values there."""
        size = vectors.shape[1]
        if size not in self.directions:
            self.directions[size] = np.random.default_rng(size).normal(size=(self.sets, size, self.width)).astype(np.float32)
        numbers, values = np.zeros((len(vectors), 1), dtype=np.int64), np.zeros((len(vectors), 1), dtype=np.float32)
        for directions in self.directions[size]:
            along = vectors.astype(np.float32) @ directions
            own = np.argpartition(-along, self.looked_up, axis=1)[:, :self.looked_up]
            own, added = in_descending_order(own, np.take_along_axis(along, own, axis=1))
            # The i-th highest value plus the j-th is at best the (i * j)-th highest sum.
            i, j = np.nonzero(np.outer(np.arange(values.shape[1]) + 1, np.arange(self.looked_up) + 1) <= self.looked_up)
            sums, places = values[:, i] + added[:, j], numbers[:, i] * self.width + own[:, j]
            best = np.argpartition(-sums, self.looked_up - 1, axis=1)[:, :self.looked_up]
            numbers, values = in_descending_order(np.take_along_axis(places, best, axis=1), np.take_along_axis(sums, best, axis=1))
        return numbers, values / np.float32(math.sqrt(self.sets))


def in_descending_order(numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays with each row ordered by its ``values``, the highest first."""
    order = np.argsort(-values, axis=1)
    return np.take_along_axis(numbers, order, axis=1), np.take_along_axis(values, order, axis=1)


def usual_collisions(projections: Projections, size: int, cosine: float, window: float, recall: float) -> int:
    """The most collisions that a share of ``recall`` of pairs with that cosine still reaches."""
    random = np.random.default_rng(3)
    one, other = random.normal(size=(2, 2000, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
    other = cosine * one + math.sqrt(1 - cosine**2) * other
    found = []
    for at in range(0, len(one), 250):
        (places, values), (others, their_values) = (projections.highest(some[at:at + 250]) for some in (one, other))
        collide = (places[:, :, None] == others[:, None, :]) & (
            np.abs(values[:, :, None] - their_values[:, None, :]) <= window)
        found.append(collide.sum(axis=(1, 2)))
    return int(np.quantile(np.concatenate(found), 1 - recall, method="lower"))


def calibrated(n: int, sizes: list[int], cosine: float, window: float, recall: float) -> tuple[Projections, int]:
    """Projections for ``n`` vectors with ``sizes`` components, and the collisions that count.

    Lookups are doubled until a share of ``recall`` of pairs collides at all.
    """
    looked_up = LOOKED_UP
    while True:
        projections = Projections(n, looked_up)
        enough = min((usual_collisions(projections, size, cosine, window, recall) for size in sizes), default=1)
        if enough:
            return projections, enough
        looked_up *= 2


def project_vectors(vectors: DataFrame, projections: Projections) -> DataFrame:
    """``vec_id, vector_key, vector, places, values``; the last four are null for a vector without a direction."""
    # Single precision stays single, which halves what later steps move.
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            given = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            usable = np.zeros(len(sizes), dtype=bool)
            keys: list[bytes | None] = [None] * len(sizes)
            places = np.zeros((len(sizes), projections.looked_up), dtype=np.int64)
            values = np.zeros((len(sizes), projections.looked_up), dtype=np.float32)
            for size in np.unique(sizes[sizes > 0]):
                all_own = np.flatnonzero(sizes == size)
                for own in np.split(all_own, range(512, len(all_own), 512)):
                    at = (ends[own] - size)[:, None] + np.arange(size)
                    fit = np.isfinite(given[at]).all(axis=1) & given[at].any(axis=1)
                    own, at = own[fit], at[fit]
                    usable[own] = True
                    # A power of two brings any length near 1 without rounding, so that squares stay in range.
                    units = given[at]
                    units = given[at] = np.ldexp(units, -np.frexp(np.abs(units).max(axis=1, keepdims=True))[1])
                    for i, unit in zip(own, units + 0.0, strict=True):
                        keys[i] = blake2b(unit.tobytes(), digest_size=16).digest()
                    highest, values[own] = projections.highest(units / np.linalg.norm(units, axis=1, keepdims=True))
                    places[own] = highest + int(size) * projections.width**projections.sets

            def lists(flat: np.ndarray, lengths: np.ndarray, without: np.ndarray = ~usable) -> pa.ListArray:
                starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(starts), pa.array(flat), mask=pa.array(without))

            kept = given[np.repeat(usable, sizes)].astype(np.float32 if single else np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), lists(kept, sizes * usable),
                 *[lists(found[usable].ravel(), projections.looked_up * usable) for found in (places, values)]],
                names=["vec_id", "vector_key", "vector", "places", "values"])

    kind, number = vectors.schema["vec_id"].dataType.simpleString(), "float" if single else "double"
    return vectors.select("vec_id", "embedding").mapInArrow(
        project, f"vec_id {kind}, vector_key binary, vector array<{number}>, places array<long>, values array<float>")


def cosine_links(blocks: DataFrame, cosine: float) -> DataFrame:
    """``a, b, n_links``: for each class its similar vectors in a block, and one of those that it is connected to."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0), dtype=np.int64)]
            for row in range(batch.num_rows):
                members, n_left, within = block_members(batch, row)
                nodes, copies = members.field("node").to_numpy(), members.field("copies").to_numpy()
                vectors = members.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(nodes), -1)
                vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                similar = vectors @ vectors.T >= cosine
                np.fill_diagonal(similar, False)
                if not within:
                    similar[:n_left, :n_left] = similar[n_left:, n_left:] = False
                linked = np.flatnonzero(similar.any(axis=1))
                found.append(np.stack([nodes[linked], nodes[forest(similar)[linked]], (similar @ copies)[linked]]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))),
                                             names=["a", "b", "n_links"])

    return blocks.mapInArrow(compare, "a long, b long, n_links long")


def similar_pairs(pairs: DataFrame, cosine: float) -> DataFrame:
    """``a, b`` of those ``pairs`` whose vectors ``one`` and ``other`` are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same_size = pc.equal(pc.list_value_length(batch["one"]), pc.list_value_length(batch["other"]))
            batch = batch.filter(same_size)
            sizes = pc.list_value_length(batch["one"]).to_numpy()
            if len(sizes):
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                one, other = (batch[name].flatten().to_numpy().astype(np.float64) for name in ("one", "other"))
                dot, own, their = (np.add.reduceat(product, starts) for product in (one * other, one**2, other**2))
                # A little slack for rounding: the comparison within groups decides.
                batch = batch.filter(pa.array(dot >= (cosine - 1e-9) * np.sqrt(own * their)))
            yield batch.select(["a", "b"])

    return pairs.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def links_found(classes: DataFrame, cosine: float, window: float, enough: int) -> DataFrame:
    """``a, b``: similar pairs among those that collide on ``enough`` projections, and within crowded places."""
    looked_up = (classes.select("node", F.explode(F.arrays_zip("places", "values")).alias("at"))
                 .select("node", F.col("at.places").alias("place"), F.col("at.values").alias("value")))
    sizes = classes.select(F.explode("places").alias("place")).groupBy("place").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(looked_up.join(sizes, "place"), "shared-places")
    sparse, crowded = shared.where(F.col("size") <= SPARSE), shared.where(F.col("size") > SPARSE)
    one, other = (sparse.select("place", F.col("node").alias(n), F.col("value").alias(f"at_{n}")) for n in "ab")
    pairs = (one.join(other, "place").where((F.col("a") < F.col("b")) & (F.abs(F.col("at_a") - F.col("at_b")) <= window))
             .groupBy("a", "b").count().where(F.col("count") >= enough).select("a", "b"))
    vectors = classes.select("node", "vector")
    pairs = similar_pairs(pairs.join(vectors.toDF("a", "one"), "a").join(vectors.toDF("b", "other"), "b"), cosine)
    members = crowded.select("place", "size", "node").join(classes.select("node", "copies", "vector"), "node")
    blocks = in_blocks(members, "place", BLOCK, ["node", "copies", "vector"])
    return pairs.unionByName(cosine_links(blocks, cosine).select("a", "b"))


def join_near_vectors(vectors: DataFrame, *, cosine: float = 0.9, recall: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``.

    Two rows are linked if the cosine of their ``embedding`` is ``cosine`` or
    more; a pair at just that cosine is found with a probability of about
    ``recall``, a closer one or one in a larger group almost surely.
    ``component_id`` is the smallest ``vec_id`` reached over links, its own
    included, and ``kept`` marks the row that has it.  Vectors that are null,
    empty, zero or not finite are linked to nothing, and neither are rows
    without ``vec_id`` or vectors of different lengths.  Repeated rows are
    copies, other columns are ignored, and an empty table gives an empty
    result.
    """
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding")).count().collect()
    window = 2 * math.sqrt(2 * (1 - cosine))
    projections, enough = calibrated(sum(row[1] for row in lengths), [row[0] for row in lengths], cosine, window, recall)
    projections.directions.clear()   # tasks make them anew
    rows = staged(project_vectors(vectors, projections).withColumns({
        "vector_key": F.when(F.col("vec_id").isNotNull(), F.col("vector_key")),
        "node": F.monotonically_increasing_id()}), "projected-vectors")
    known = rows.where(F.col("vector_key").isNotNull())
    classes = staged(equal_classes(known, "vector_key", "vec_id", ["vector", "places", "values"]), "vector-classes")
    possible = links_found(classes, cosine, window, enough)
    grouped = groups_of_classes(possible, classes.select("node", "copies", "vector"))
    links = staged(cosine_links(in_blocks(grouped, "group", BLOCK, ["node", "copies", "vector"]), cosine), "vector-links")
    return label_rows(rows, classes, links, "vector_key", "vec_id").select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("class_id"), F.lit(False)).alias("kept"))


def near_vector_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all embeddings: a cosine of 0.9 or more."""
    return join_near_vectors(read_table(spark, base_dir, "embeddings"))
