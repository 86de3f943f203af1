"""How likely a language model of the corpus finds each text.

The model is log-bilinear: the vectors of the words before a place add up to a
context, whose product with a word's vector says how much more likely the word
is there than elsewhere.  A word's probability is that of its class times its
own within the class, so both are normalised by one matrix product for many
places.  Vectors are learned by noise-contrastive estimation: true words are
told from words drawn by their frequency.

Words are counted over the whole corpus.  Frequent ones have vectors; the
others share a class and are told apart by their counts alone, which Spark
joins to the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType

from .common import added_rows, read_table, staged
from .words import texts_of, with_columns

#: Most frequent words, with vectors of their own, and those whose counts every task is sent.
WITH_VECTORS, WITH_COUNTS = 1 << 14, 1 << 18
#: Numbers in a vector, and words before a place that make up its context.
DIMENSIONS, CONTEXT = 8, 4
#: Noise words for each true one.
NOISE = 4
LEARNING_RATE, PLACES_AT_ONCE = 0.3, 1024
#: Places scored together, and those of them in one matrix product, which should fit a processor's cache.
SCORED_AT_ONCE, IN_PRODUCT = 1 << 16, 1 << 10
#: Different words that a task counts before it hands them over.
COUNTED_AT_ONCE = 1 << 20
#: The end of a text is counted like a word; no word is empty.
END = b""


def words_of(text: str) -> list[bytes]:
    """The words of a text between ASCII white space, with A-Z in lower case, and the end."""
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text``; each text has one empty word for its end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                               pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for texts in texts_of(batch):
                for text in texts:
                    counts.update(words_of(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Numbers(dict):
    """Numbers of words as four bytes each; words without one have the last number."""

    def __init__(self, words: list[bytes]) -> None:
        super().__init__((word, i.to_bytes(4, "little")) for i, word in enumerate(words))
        self.unknown = len(words).to_bytes(4, "little")

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        """The numbers of all words of the texts in a row."""
        found = [b"".join(map(self.get, words, repeat(self.unknown))) for words in texts]
        return np.frombuffer(b"".join(found), dtype=np.uint32).astype(np.int64)


class Draws:
    """Finds the part of a line on which each of many places lies; ``ends`` are those of its parts.

    The line is cut into even cells.  Most lie within one part, which is
    looked up; only places in other cells are searched for.
    """

    def __init__(self, ends: np.ndarray) -> None:
        self.ends, cells = ends, 16 * len(ends)
        self.scale = cells / ends[-1]
        part = np.searchsorted(ends, np.arange(cells + 1) / self.scale, side="right")
        self.part = np.where(part[:-1] == part[1:], part[:-1], -1).astype(np.int32)

    def __call__(self, places: np.ndarray) -> np.ndarray:
        found = self.part.take((places * self.scale).astype(np.int64), mode="clip")
        unsure = np.nonzero(found < 0)
        found[unsure] = np.searchsorted(self.ends, places[unsure], side="right")
        return np.minimum(found, len(self.ends) - 1)


def log_sum(context: np.ndarray, vectors: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For each context the log of the sum of ``share`` times the exponential of its product with a vector."""
    found = np.empty(len(context), dtype=np.float32)
    for start in range(0, len(context), IN_PRODUCT):
        part = slice(start, start + IN_PRODUCT)
        tilted = context[part] @ vectors.T
        found[part] = np.exp(tilted, out=tilted) @ share
    return np.log(found)


@dataclass
class LanguageModel:
    """Counts of the corpus and vectors of its most frequent words.

    ``words`` and ``counts`` go by falling frequency; the first ``heads`` of
    them have vectors.  ``tokens`` and ``types`` count all words of the corpus.
    """

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int
    heads: int = field(init=False)

    def __post_init__(self) -> None:
        self.heads = min(len(self.words), WITH_VECTORS)
        self.classes = isqrt(self.heads)
        # Neighbours in frequency share a class; the class behind the last holds all words without vectors.
        self.edges = np.arange(self.classes + 1) * self.heads // max(self.classes, 1)
        self.class_of = np.append(np.repeat(np.arange(self.classes), np.diff(self.edges)), self.classes)
        weights = self.counts[:self.heads] + 1.0
        self.rest = self.tokens + self.types + 1 - weights.sum()
        mass = np.append(np.add.reduceat(weights, self.edges[:-1]) if self.heads else [], self.rest)
        self.class_share = np.log(mass / mass.sum()).astype(np.float32)
        self.word_share = np.log(weights / mass[self.class_of[:-1]]).astype(np.float32)
        self.upto = np.concatenate([[0.0], np.cumsum(weights)])
        # Two more inputs: words without a vector, and places before the text.
        self.inputs = np.random.default_rng(0).normal(0, 0.3, (self.heads + 2, DIMENSIONS)).astype(np.float32)
        self.outputs = np.zeros((self.classes + 1 + self.heads, DIMENSIONS), dtype=np.float32)

    def number(self, texts: list[str], numbers: Numbers) -> tuple[list[list[bytes]], np.ndarray]:
        """The words of the texts, and all their numbers in a row."""
        words = [words_of(text) for text in texts]
        return words, numbers.of(words)

    def places(self, numbers: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs with room before each text, and the place of every word among them."""
        place = np.arange(len(numbers)) + CONTEXT * (np.repeat(np.arange(len(lengths)), lengths) + 1)
        inputs = np.full(len(numbers) + CONTEXT * len(lengths), self.heads + 1)
        inputs[place] = np.minimum(numbers, self.heads)
        return inputs, place

    def contexts(self, inputs: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The inputs before each place, one row for each distance."""
        return inputs.take(place - np.arange(1, CONTEXT + 1)[:, None])

    def log_probabilities(self, inputs: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Natural log of each place's word given those before it; of its class for words without vectors."""
        context = sum(self.inputs.take(seen, axis=0) for seen in self.contexts(inputs, place)) / np.float32(CONTEXT)
        word, first = inputs[place], self.classes + 1
        of_class = self.class_of[word]

        found = np.einsum("nd,nd->n", context, self.outputs.take(of_class, axis=0)) + self.class_share[of_class]
        found -= log_sum(context, self.outputs[:first], np.exp(self.class_share))
        order = np.argsort(of_class.astype(np.int16), kind="stable")
        cuts = np.searchsorted(of_class[order], np.arange(first))
        for one in range(self.classes):
            rows, (low, high) = order[cuts[one]:cuts[one + 1]], self.edges[one:one + 2]
            if len(rows):
                here, words = context[rows], word[rows]
                found[rows] += (np.einsum("nd,nd->n", here, self.outputs.take(first + words, axis=0)) + self.word_share[words]
                                - log_sum(here, self.outputs[first + low:first + high], np.exp(self.word_share[low:high])))
        return found


class Learner:
    """Learns a model's vectors by noise-contrastive estimation, with steps that shrink for often changed ones.

    Vectors lie in columns here, so that each step works on one dimension of
    many places at a time and needs little memory.
    """

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.random = model, np.random.default_rng(1)
        # Arrays that were sent to a task have a copy of numpy's type, with which np.add.at is 40 times slower.
        self.inputs, self.outputs = (vectors.T.astype(np.float32, order="C") for vectors in (model.inputs, model.outputs))
        self.squares = [np.full_like(vectors, 0.01) for vectors in (self.inputs, self.outputs)]
        self.steps = [np.zeros_like(vectors) for vectors in (self.inputs, self.outputs)]
        self.times = [np.zeros(vectors.shape[1], dtype=np.int64) for vectors in (self.inputs, self.outputs)]
        self.draw_class, self.draw_word = Draws(np.cumsum(np.exp(model.class_share))), Draws(model.upto[1:])

    def learn(self, inputs: np.ndarray, place: np.ndarray) -> None:
        m, n = self.model, len(place)
        seen, word = m.contexts(inputs, place), inputs[place]
        of_class = m.class_of[word]
        context = sum(self.inputs.take(one, axis=1, mode="clip") for one in seen) / np.float32(CONTEXT)
        # Noise classes are drawn by their share, noise words by theirs within the true word's class.
        drawn = self.random.random((2, NOISE, n))
        in_class = np.minimum(of_class, m.classes - 1)
        low, high = m.upto[m.edges[in_class]], m.upto[m.edges[in_class + 1]]
        first = m.classes + 1
        rows = np.concatenate([of_class[None], self.draw_class(drawn[0]), first + np.minimum(word, m.heads - 1)[None],
                               first + self.draw_word(low + drawn[1] * (high - low))])
        vectors = self.outputs.take(rows, axis=1, mode="clip")
        error = -1 / (1 + NOISE * np.exp(-np.einsum("dkn,dn->kn", vectors, context)))
        error[[0, NOISE + 1]] += 1
        error[NOISE + 1:, word == m.heads] = 0   # these have a class only
        to_context = np.einsum("kn,dkn->dn", error, vectors) / np.float32(CONTEXT)
        seen, rows = seen.ravel(), rows.ravel()
        for i in range(DIMENSIONS):
            np.add.at(self.steps[0][i], seen, np.tile(to_context[i], CONTEXT))
            np.add.at(self.steps[1][i], rows, (error * context[i]).ravel())
        for vectors, squares, step in zip((self.inputs, self.outputs), self.squares, self.steps, strict=True):
            self.change(vectors, squares, step)
        for times, used in zip(self.times, (seen, rows), strict=True):
            times += np.bincount(used, minlength=len(times))

    @staticmethod
    def change(vectors: np.ndarray, squares: np.ndarray, step: np.ndarray) -> None:
        """Move the vectors along ``step``, which is zero afterwards."""
        size = np.square(step)
        squares += size
        step /= np.sqrt(squares, out=size)
        step *= LEARNING_RATE
        vectors += step
        step.fill(0)


def learn_vectors(docs: DataFrame, model: LanguageModel) -> None:
    """Learn the model's vectors from every place of every text of ``docs``.

    Each task starts from the same vectors and learns from its own texts; what
    it changed is averaged, weighted by how often it met each word.
    """
    if not model.heads:
        return

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, learner = Numbers(model.words[:model.heads]), Learner(model)
        before = np.concatenate([model.inputs, model.outputs])
        for batch in batches:
            for texts in texts_of(batch):
                words, found = model.number(texts, numbers)
                inputs, place = model.places(found, [len(text) for text in words])
                place = learner.random.permutation(place)
                for start in range(0, len(place), PLACES_AT_ONCE):
                    learner.learn(inputs, place[start:start + PLACES_AT_ONCE])
        times = np.concatenate(learner.times)
        rows = np.flatnonzero(times)
        changed = (np.concatenate([learner.inputs, learner.outputs], axis=1).T - before)[rows] * times[rows, None]
        values = np.column_stack([changed, times[rows]]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(list(values), pa.list_(pa.float32()))],
                                         names=["row", "values"])

    # One row for each vector, however many texts there are.
    parts = docs.select("text").mapInArrow(learn, "row int, values array<float>")
    found = np.array(added_rows(parts, DIMENSIONS + 1)).reshape(-1, DIMENSIONS + 2)
    rows, changes = found[:, 0].astype(int), found[:, 1:-1] / found[:, -1:]
    both = np.concatenate([model.inputs, model.outputs])
    both[rows] += changes
    model.inputs, model.outputs = both[:len(model.inputs)], both[len(model.inputs):]


def train_language_model(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """A model of the texts in ``docs``, and the staged count ``n`` of every ``word``.

    A null text is empty and has only its end.  Without any rows every word
    is unknown.
    """
    counts = staged(count_words(docs), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words that are equally frequent come together, as long as there are no more than WITH_COUNTS in all.
    more_frequent = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    least = (counts.groupBy("n").agg(F.count("*").alias("words")).select("n", F.sum("words").over(more_frequent).alias("upto"))
             .where(F.col("upto") <= WITH_COUNTS).agg(F.min("n")).first()[0])
    frequent = sorted(counts.where(F.col("n") >= F.lit(least)).collect(), key=lambda row: (-row["n"], row["word"]))
    model = LanguageModel([row["word"].encode() for row in frequent], np.array([row["n"] for row in frequent], dtype=np.int64),
                          tokens, types)
    learn_vectors(docs, model)
    return model, counts


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with four columns on each text's words and end.

    ``_tokens`` counts them and ``_known`` those that the model's corpus has.
    ``_base`` is the sum of their log10 probabilities by count alone, ``_score``
    that of the model.  Both share one place for all unknown words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, logs = Numbers(model.words), np.append(np.log10(model.counts + 1.0), 0.0)
        for batch in batches:
            found, rare, first = np.zeros((4, batch.num_rows)), [], 0
            for texts in texts_of(batch):
                words, number = model.number(texts, numbers)
                lengths = [len(text) for text in words]
                row = np.repeat(np.arange(first, first + len(texts)), lengths)
                inputs, place = model.places(number, lengths)
                for start in range(0, len(place), SCORED_AT_ONCE):
                    part = slice(start, start + SCORED_AT_ONCE)
                    by_model = model.log_probabilities(inputs, place[part]) / np.log(10)
                    by_count = logs[number[part]]
                    # Words without vectors share their class's probability by their counts.
                    by_model += np.where(number[part] >= model.heads, by_count - np.log10(model.rest), 0.0)
                    for i, values in enumerate((None, number[part] < len(model.words), by_count, by_model)):
                        found[i] += np.bincount(row[part], weights=values, minlength=batch.num_rows)
                missing, at = number == len(model.words), 0
                for length, text in zip(lengths, words, strict=True):
                    times = Counter(text[i] for i in np.flatnonzero(missing[at:at + length]))
                    rare.append([(word.decode(), n) for word, n in times.items()])
                    at += length
                first += len(texts)
            tokens, known, by_count, by_model = found
            by_count -= tokens * np.log10(model.tokens + model.types + 1)
            yield with_columns(batch.drop_columns(["text"]), [
                ("_tokens", pa.array(tokens.astype(np.int64))), ("_known", pa.array(known.astype(np.int64))),
                ("_base", pa.array(by_count)), ("_score", pa.array(by_model)),
                ("_rare", pa.array(rare, pa.map_(pa.string(), pa.int64())))])

    kept = [c for c in docs.columns if c != "text"]
    numbered = docs.select(*kept, "text", F.monotonically_increasing_id().alias("_row"))
    schema = numbered.drop("text").schema
    for name, kind in (("_tokens", "long"), ("_known", "long"), ("_base", "double"), ("_score", "double")):
        schema = schema.add(name, kind)
    schema = schema.add("_rare", MapType(StringType(), LongType()))
    scored = staged(numbered.mapInArrow(score, schema), "scored-texts")
    # Words that few texts have are looked up in the counts of the whole corpus.
    more = (scored.select("_row", F.explode("_rare").alias("word", "_times")).join(counts, "word")
            .groupBy("_row").agg(F.sum("_times").alias("_found"), F.sum(F.col("_times") * F.log10(F.col("n") + 1)).alias("_more")))
    extra = F.coalesce("_more", F.lit(0.0))
    return scored.join(more, "_row", "left").select(
        *kept, "_tokens", (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("_known"),
        (F.col("_base") + extra).alias("_base"), (F.col("_score") + extra).alias("_score"))


def held_out(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and whether a document is kept from learning: one in seven, by its id."""
    return docs.select("doc_id", "text", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False)).alias("held_out"))


def score_documents(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: how likely its text is by counts and by a model of the others.

    One in seven documents, told by the id, is kept from learning.  A null
    text is empty and has one token, its end; rows without an id are learned
    from.  An empty table gives no rows.
    """
    parts = held_out(docs)
    model, counts = train_language_model(parts.where("NOT held_out"))
    return score_texts(parts, model, counts).select(
        "doc_id", "held_out", F.col("_tokens").alias("n_tokens"), F.col("_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("_base").alias("base_score"), F.col("_score").alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, scored by a model of six in seven of them."""
    return score_documents(read_table(spark, base_dir, "documents"))
