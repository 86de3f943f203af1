"""Telling the language of texts.

A text is the mean of the embeddings of its subwords, hashed into a fixed
table, and a linear softmax layer gives the share of each language.  Each word
adds a fixed vector, which is computed once per word; a text of any length is a
sum over its words.  One more class stands for text in no learned language: it
is trained on words of random letters.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import broadcast_if_small, carried, read_table, restored, staged
from .words import WordTable, texts_of, with_columns

#: Subwords are hashed into this many embeddings.
BUCKETS = 1 << 16
#: Labelled texts that training sees at most: of each language, and of all
#: together, unless there are more languages than that.
TRAINING_TEXTS, ALL_TRAINING_TEXTS = 400, 20_000
UNKNOWN = "und"


class Subwords:
    """Splits words into hashed subwords of two, three and four characters."""

    def __init__(self) -> None:
        #: For each code point, whether it is a letter.
        self.letters = np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)

    def __call__(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length, the subwords and the places of their words, in ascending order.

        Only letters count, in lower case; the space before and behind a word
        marks its ends.
        """
        text = f" {b' '.join(words).decode().lower()} "
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        used = self.letters[codes] | (codes == 32)
        codes = codes[used].astype(np.uint64)
        space = codes == 32
        place = np.cumsum(space) - 1
        part, inner, found = codes * np.uint64(0x9E3779B97F4A7C15), np.zeros(len(codes), dtype=bool), []
        for n in range(1, 4):
            part = (part[:-1] ^ (part[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[n:]
            # No space may stand between the first character and the last, nor may there be nothing else.
            inner = inner[:-1] | (space[n - 1:-1] if n > 1 else space[:-1] & space[1:])
            whole = np.flatnonzero(~inner)
            found.append((((part[whole] * np.uint64(0x94D049BB133111EB)) >> np.uint64(48)).astype(np.int64), place[whole]))
            if n == 1:
                inner = np.zeros(len(part), dtype=bool)
        return found


@dataclass
class LanguageModel:
    """Embeddings of hashed subwords, the layer that scores them, and how sure to be.

    The layer's last class is text in no learned language.  ``sharpness``
    scales scores so that probabilities match how often they are right; texts
    below ``least`` probability are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def describe(self, words: list[bytes], subwords: Subwords) -> np.ndarray:
        """The summed embeddings of each word's subwords, and their count."""
        rows = np.zeros((len(words), self.embeddings.shape[1] + 1), dtype=np.float32)
        for hashed, place in subwords(words):
            if len(place):
                first = np.flatnonzero(np.diff(place, prepend=-1))
                rows[place[first], :-1] += np.add.reduceat(self.embeddings[hashed], first)
                rows[:, -1] += np.bincount(place, minlength=len(words))
        return rows

    def probabilities(self, summed: np.ndarray) -> np.ndarray:
        """Shares of each language from sums over words, one text a row; the rest to 1 is for no language."""
        means = summed[:, :-1] / np.maximum(summed[:, -1:], 1)
        return softmax((means @ self.layer + self.bias) * self.sharpness)[:, :-1]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def random_words(text: str, letters: np.ndarray, n: int = 200) -> str:
    """Up to ``n`` words of random letters, as long as words of ``text`` are.

    Letters come as often as in the text or, for every other text, each as
    often as any other.  ``letters`` says which code points are letters.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    used, often = np.unique(codes[letters[codes]], return_counts=True)
    if not len(used):
        return ""
    seed = zlib.crc32(text.encode())
    random = np.random.default_rng(seed)
    lengths = np.array([len(word) for word in text.split()])
    lengths = random.choice(lengths, min(n, len(lengths))).clip(max=20)
    drawn = random.choice(used, lengths.sum(), p=None if seed % 2 else often / often.sum()).tobytes().decode("utf-32-le")
    return " ".join(drawn[end - size:end] for size, end in zip(lengths, np.cumsum(lengths), strict=True))


def training_counts(labelled: DataFrame) -> tuple[list[str], list[tuple[str | None, np.ndarray, np.ndarray]]]:
    """Languages, and the subword counts of a bounded sample of whole texts of each.

    The sample takes the rows of each language whose hashed ``doc_id`` is
    lowest, about ``TRAINING_TEXTS`` of them.  For each there is one of random
    words, without a language.
    """
    named = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    counts = staged(named.groupBy("lang").agg(F.count("*").alias("n")), "languages")
    each = min(TRAINING_TEXTS, math.ceil(ALL_TRAINING_TEXTS / max(counts.count(), 1)))
    drawn = F.pmod(F.xxhash64(F.lit("training"), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords()
        for batch in batches:
            found = []
            for lang, text in zip(batch.column(0).to_pylist(), chain.from_iterable(texts_of(batch)), strict=True):
                for name, given in ((lang, text), (None, random_words(text, subwords.letters))):
                    hashed = np.concatenate([of_length for of_length, _ in subwords(given.encode().split())])
                    ids, n = np.unique(hashed, return_counts=True)
                    found.append((name, ids.astype(np.int32).tobytes(), n.astype(np.int32).tobytes()))
            columns = list(zip(*found, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, (pa.string(), pa.binary(), pa.binary()))),
                                             names=["lang", "ids", "counts"])

    sample = (named.join(broadcast_if_small(counts), "lang").where(drawn * F.col("n") < each).select("lang", "text")
              .mapInArrow(count, "lang string, ids binary, counts binary"))
    rows = [(lang, np.frombuffer(ids, dtype=np.int32), np.frombuffer(n, dtype=np.int32))
            for lang, ids, n in sample.orderBy("lang", "ids").collect() if ids]
    return sorted({row[0] for row in rows if row[0] is not None}), rows


def train_language_model(labelled: DataFrame, *, dimensions: int = 16, epochs: int = 8, rate: float = 0.5,
                         lost: float = 0.001, seed: int = 7) -> LanguageModel | None:
    """Fit a model to the columns ``doc_id, text, lang``, by stochastic gradient descent.

    A fifth of the sampled texts is held back to calibrate the model: it sets
    the sharpness that makes them most likely, and the least probability,
    which lies halfway between what all but a share of ``lost`` of the rightly
    told texts reach and what random words reach.  Without labelled
    texts there is no model.
    """
    languages, rows = training_counts(labelled)
    if not languages:
        return None
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    classes = len(languages) + 1
    layer, bias = np.zeros((dimensions, classes), dtype=np.float32), np.zeros(classes, dtype=np.float32)
    number = {name: i for i, name in enumerate([*languages, None])}
    targets = np.array([number[row[0]] for row in rows])
    shares = [(row[2] / row[2].sum()).astype(np.float32)[:, None] for row in rows]
    order = random.permutation(len(rows))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(used):
            ids = rows[i][1]
            mean = (embeddings[ids] * shares[i]).sum(axis=0)
            error = softmax((mean @ layer + bias)[None])[0]
            error[targets[i]] -= 1
            pull = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            # Words spread a text's gradient thinly; scaling it by the text's size keeps rare subwords learning.
            embeddings[ids] -= step * np.minimum(shares[i] * len(ids), 5.0) * pull

    model = LanguageModel(languages, embeddings, layer, bias)
    if len(held):
        scores = np.stack([(embeddings[rows[i][1]] * shares[i]).sum(axis=0) @ layer + bias for i in held])
        right = np.arange(len(held)), targets[held]
        model.sharpness = float(min((0.25, 0.5, 1.0, 2.0, 4.0),
                                    key=lambda k: -np.log(softmax(scores * k)[right] + 1e-9).mean()))
        sure = softmax(scores * model.sharpness)[:, :-1]
        told, random_ones = sure.argmax(axis=1) == targets[held], targets[held] == len(languages)
        if told.any():
            reached = np.quantile(sure.max(axis=1)[told], lost)
            others = np.quantile(sure.max(axis=1)[random_ones], 0.99) if random_ones.any() else 0.0
            model.least = float((reached + min(reached, others)) / 2)
    return model


def tell_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``_lang``, its probability ``_score`` and whether it is sure enough, ``_accepted``.

    A null text, or one without a letter, has the language ``und``, the score
    0 and isn't accepted; so has every text where there is no model.  Only the
    text is looked at.  Rows and other columns stay as they are.
    """
    columns = docs.columns

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords()
        table = WordTable(lambda words: model.describe(words, subwords)) if model else None
        for batch in batches:
            sums = np.zeros((batch.num_rows, model.embeddings.shape[1] + 1 if model else 1))
            done = 0
            for texts in texts_of(batch) if table else ():
                numbers, rows = table.look_up(texts)
                for of_text in numbers:
                    sums[done] = rows[of_text].sum(axis=0, dtype=np.float64)
                    done += 1
            known = sums[:, -1] > 0
            names, scores = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if known.any():
                shares = model.probabilities(sums[known])
                names[known] = np.array(model.languages, dtype=object)[shares.argmax(axis=1)]
                scores[known] = shares.max(axis=1)
            accepted = known & (scores >= (model.least if model else 1))
            yield with_columns(batch, [("_lang", pa.array(names, pa.string())), ("_score", pa.array(scores)),
                                       ("_accepted", pa.array(accepted))])

    schema = StructType(list(docs.schema.fields)).add("_lang", "string").add("_score", "double").add("_accepted", "boolean")
    return docs.select(*columns).mapInArrow(tell, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a third of all."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is told with enough certainty, with all their columns."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    told = tell_languages(carried(docs, "text"), model)
    return restored(told.where("_accepted"), docs, "text")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    out = held_out(F.col("doc_id"))
    told = tell_languages(docs.select("doc_id", "text"), train_language_model(docs.where(~out)))
    return told.select("doc_id", out.alias("held_out"), F.col("_lang").alias("lang_pred"), F.col("_score").alias("score"),
                       F.col("_accepted").alias("accepted"))
