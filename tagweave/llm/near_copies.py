"""Finding near copies among texts: all pairs whose word n-grams overlap enough.

Texts with equal sets of n-grams form one class, and only classes are
compared.  A chosen-path join finds which ones may be similar: a set of
classes is split by tokens sampled from their MinHash sketches, again and again
until the parts are small enough to compare each with each; whole runs are
repeated until a similar pair is missed with less than a set probability.
Within the groups found so, the true n-gram sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import broadcast_if_small, carried, read_table, restored, staged
from .components import block_members, equal_classes, forest, groups_of_classes, in_blocks, label_rows
from .words import WordHashes, mixed_windows, texts_of

#: Tokens in a sketch: the least hash of a text's n-grams under as many hash functions.
SKETCH = 64
#: Classes that are compared each with each at once; long texts count for more,
#: by one for so many n-grams.
SMALL, LONG = 200, 10_000
#: Splits after which a set that is still large is compared in blocks instead.
DEEPEST = 4


def ngram_set(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted hashes of a text's word n-grams; a shorter text is one n-gram."""
    if not len(words):
        return words
    return np.unique(mixed_windows(words, min(n, len(words))))


def set_key(ngrams: np.ndarray) -> bytes:
    return blake2b(ngrams.tobytes(), digest_size=16).digest()


def sketch_texts(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, set_key, sketch, n_ngrams`` of every text; equal sets have equal keys, empty ones none."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        factors = np.random.default_rng(2).integers(0, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            keys, sketches, sizes = [], [], []
            for text in chain.from_iterable(texts_of(batch)):
                ngrams = ngram_set(hashes(text.encode()), n)
                keys.append(set_key(ngrams) if len(ngrams) else None)
                sizes.append(len(ngrams))
                least = np.full(SKETCH, 2**64 - 1, dtype=np.uint64)
                for at in range(0, len(ngrams), 4096):
                    np.minimum(least, (ngrams[at:at + 4096, None] * factors).min(axis=0), out=least)
                sketches.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
            flat = pa.array(np.concatenate([np.zeros(0, np.int32), *sketches]), pa.int32())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * SKETCH, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), lists, pa.array(sizes, pa.int64())],
                                             names=["doc_id", "set_key", "sketch", "n_ngrams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, set_key binary, sketch array<int>, n_ngrams long")


def chance_to_meet(similarity: float, depth: int) -> float:
    """The probability that a pair of that similarity shares a path of ``depth`` tokens in one run.

    A node samples one token, and with the probability of ``1 / similarity -
    1`` a second one, so that similar pairs keep one path on average.
    """
    chance, second = 1.0, 1 / similarity - 1
    for _ in range(depth):
        each = similarity * chance
        chance = 1 - (1 - each) * (1 - second * each)
    return chance


def _children(path: Column, sketch: Column, similarity: float) -> Column:
    """The paths on which a sketch goes on from ``path``: one for each sampled token."""
    def token(k: int) -> Column:
        place = F.pmod(F.xxhash64(path, F.lit(k)), F.lit(SKETCH)).cast("int")
        return F.xxhash64(path, place, F.get(sketch, place))

    second = F.pmod(F.xxhash64(path, F.lit(0)), F.lit(1 << 20)) < (1 / similarity - 1) * (1 << 20)
    return F.when(second, F.array_distinct(F.array(token(1), token(2)))).otherwise(F.array(token(1)))


def possible_links(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``a, b``: links that connect all classes that may be similar, by the chosen-path join.

    ``classes`` is a staged table of ``node, sketch``.  Similar pairs are
    missed with a probability of at most ``1 - recall``, if no other pair
    connects them.  Pairs count as possible down to a sketch overlap of three
    standard deviations below ``similarity``.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - chance_to_meet(similarity, DEEPEST)))
    enough = similarity - 3 * math.sqrt(similarity * (1 - similarity) / SKETCH)
    starts = F.array(*[F.xxhash64(F.lit(run)) for run in range(runs)])
    paths = F.flatten(F.transform(starts, lambda path: _children(path, F.col("sketch"), similarity)))
    reached, leaves = classes.select("node", F.explode(paths).alias("path"), F.lit(None).cast("long").alias("parent")), []
    sketches = None
    for depth in range(1, DEEPEST + 1):
        reached = staged(reached, "paths") if depth == 1 else reached
        sizes = reached.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        shared = staged(reached.join(sizes, "path"), "shared-paths")
        if sketches is None:
            # Most texts share no path with any other and end here.
            sketches = staged(classes.join(shared.select("node").distinct(), "node"), "sketches")
        # A set that a token hardly splits is made of similar texts, which no other token would split either.
        dense = F.coalesce(2 * F.col("size") > F.col("parent"), F.lit(False))
        whole = (F.col("size") <= SMALL) | dense | F.lit(depth == DEEPEST)
        leaves.append(shared.where(whole).drop("parent"))
        large = shared.where(~whole)
        if large.isEmpty():
            break
        reached = large.join(sketches, "node").select(
            "node", F.explode(_children(F.col("path"), F.col("sketch"), similarity)).alias("path"),
            F.col("size").alias("parent"))
    parts = leaves[0]
    for more in leaves[1:]:
        parts = parts.unionByName(more)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), dtype=np.int64)]
            for row in range(batch.num_rows):
                members, n_left, within = block_members(batch, row)
                nodes = members.field("node").to_numpy()
                sketch = members.field("sketch").flatten().to_numpy().reshape(-1, SKETCH)
                similar = np.stack([(sketch == one).mean(axis=1) >= enough for one in sketch])
                if not within:
                    similar[:n_left, :n_left] = similar[n_left:, n_left:] = False
                label = forest(similar)
                linked = np.flatnonzero(label != np.arange(len(label)))
                found.append(np.stack([nodes[linked], nodes[label[linked]]]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), names=["a", "b"])

    grouped = in_blocks(parts.join(sketches, "node"), "path", SMALL, ["node", "sketch"])
    return grouped.mapInArrow(compare, "a long, b long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sorted sets share."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    used = count[place] > 1
    owner, column = owner[used], shared[place[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    at_once = 1 << 14
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, at_once):
        some = slice(*np.searchsorted(column, [first, first + at_once]))
        holds = np.zeros((len(sets), at_once), dtype=np.float32)
        holds[owner[some], column[some] - first] = 1
        total += holds @ holds.T
    return total


def true_links(docs: DataFrame, grouped: DataFrame, similarity: float, n: int) -> DataFrame:
    """``a, b, n_links``: for each class its similar texts in a block, and one of those that it is connected to.

    ``grouped`` holds the classes to compare: ``node, doc_id, set_key, copies,
    group, size``.  Every two classes of a group are compared by their whole
    n-gram sets.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [ngram_set(hashes(text.encode()), n) for text in chain.from_iterable(texts_of(batch))]
            # Another row may have the same doc_id and a different text.
            own = [set_key(found) == key.as_py() for found, key in zip(sets, batch.column(0), strict=True)]
            ngrams = pa.array([found.tobytes() for found in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], ngrams], names=[*batch.schema.names[2:], "ngrams"]
                                             ).filter(pa.array(own, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((3, 0), dtype=np.int64)]
            for row in range(batch.num_rows):
                members, n_left, within = block_members(batch, row)
                nodes, first = np.unique(members.field("node").to_numpy(), return_index=True)  # repeated rows count once
                copies = members.field("copies").to_numpy()[first]
                sets = [np.frombuffer(members.field("ngrams")[int(i)].as_buffer(), dtype=np.uint64) for i in first]
                shared, sizes = overlaps(sets), np.array(list(map(len, sets)))
                similar = shared / (sizes[:, None] + sizes - shared) >= similarity
                np.fill_diagonal(similar, False)
                if not within:
                    left = first < n_left
                    similar &= left[:, None] != left
                linked = np.flatnonzero(similar.any(axis=1))
                found.append(np.stack([nodes[linked], nodes[forest(similar)[linked]], (similar @ copies)[linked]]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))),
                                             names=["a", "b", "n_links"])

    wanted = grouped.select("doc_id", "set_key", "node", "copies", "group", "size")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id").select(
        "set_key", "text", "node", "copies", "group", "size")
    sets = texts.mapInArrow(read, "node long, copies long, group long, size long, ngrams binary")
    return in_blocks(sets, "group", SMALL, ["node", "copies", "ngrams"]).mapInArrow(compare, "a long, b long, n_links long")


def join_near_copies(docs: DataFrame, *, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, n_links`` of every row of ``docs``.

    Two rows are linked if the Jaccard similarity of their texts' word
    ``n``-grams is ``similarity`` or more, copies included.  ``n_links`` counts
    the rows linked to a row; ``class_id`` is the smallest ``doc_id`` that it
    reaches over links, its own included.  Texts that are null or have no word
    are linked to nothing, and neither are rows without ``doc_id``.  Repeated
    rows are copies, other columns are ignored, and an empty table gives an
    empty result.
    """
    rows = staged(sketch_texts(docs, n).withColumns({
        "set_key": F.when(F.col("doc_id").isNotNull(), F.col("set_key")), "node": F.monotonically_increasing_id()}),
        "text-sketches")
    known = rows.where(F.col("set_key").isNotNull())
    classes = staged(equal_classes(known, "set_key", "doc_id", ["sketch", "n_ngrams"]), "text-classes")
    possible = possible_links(classes.select("node", "sketch"), similarity, recall)
    weighed = classes.drop("sketch").withColumn("weight", 1 + F.col("n_ngrams") / LONG)
    links = true_links(docs, groups_of_classes(possible, weighed), similarity, n)
    return label_rows(rows, classes, staged(links, "near-links"), "set_key", "doc_id").select(
        "doc_id", "class_id", "n_links")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, that with the smallest ``doc_id``; all columns stay.

    Different texts that share a ``doc_id`` are documents of their own.  Of
    rows that repeat both one stays; rows without ``doc_id`` all stay.
    """
    known = carried(docs.where(F.col("doc_id").isNotNull()), "doc_id", "text").withColumn(
        "_document", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    kept = (join_near_copies(known.select(F.col("_document").alias("doc_id"), "text"))
            .where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("_document")).distinct())
    one = Window.partitionBy("_document").orderBy("text")
    found = (known.join(kept, "_document", "left_semi").withColumn("_row", F.row_number().over(one)).where("_row = 1"))
    return restored(found, docs, "doc_id", "text").union(docs.where(F.col("doc_id").isNull()))


def near_copy_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents: five-word n-grams, a similarity of 0.8 or more."""
    return join_near_copies(read_table(spark, base_dir, "documents"))
