"""Quality rules for texts: repetition, and how well a public vocabulary fits.

Text that reads like its language splits into tokens of a usual length, needs
few byte tokens and spreads over many different ones.  What is usual is taken
from the corpus itself, for each language and length of text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .common import broadcast_if_small, carried, read_table, restored, staged
from .words import WordTable, repeated_ngram_words, texts_of, with_columns

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

#: Scripts by the code point at which they begin, for texts without a language.
SCRIPTS = (("latin", 0x41), ("greek", 0x370), ("cyrillic", 0x400), ("armenian", 0x530), ("hebrew", 0x590),
           ("arabic", 0x600), ("indic", 0x900), ("southeast_asian", 0xE00), ("other", 0x1000), ("cjk", 0x2E80),
           ("hangul", 0xAC00), ("rare", 0xD7B0))

MEASURES = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("n_tokens", pa.int64()),
                      ("chars_per_token", pa.float64()), ("byte_share", pa.float64()),
                      ("token_entropy", pa.float64()), ("script", pa.string())])
MEASURES_TYPE = from_arrow_schema(pa.schema(list(MEASURES)))

#: The usual spread of each measure among clean texts of one language, so that
#: texts that happen to be alike don't make a narrow band: for very long texts,
#: and what the square root of a text's tokens divides for shorter ones.
LEAST_SPREAD = {"chars_per_token": (0.02, 0.95), "byte_share": (0.02, 0.0), "token_entropy": (0.05, 2.5)}

#: How far the medians of two languages of one script usually lie apart.
LANGUAGE_SPREAD = {"chars_per_token": 0.15, "byte_share": 0.02, "token_entropy": 0.15}
#: Texts that a group needs to count as much as what is expected of it.
LEANING = 20.0


class WordTokens:
    """Tokens of words: ``start, count, byte tokens, script`` for each; their ids lie in ``ids``."""

    def __init__(self, vocabulary: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=vocabulary)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.starts = np.array([first for _, first in SCRIPTS])
        self.forget()

    def forget(self) -> None:
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.used = 0

    def __call__(self, words: list[bytes]) -> np.ndarray:
        texts = [word.decode() for word in words]
        encoded = self.model.encode(texts, num_threads=1)
        rows = np.zeros((len(words), 4), dtype=np.int64)
        rows[:, 1] = counts = np.fromiter(map(len, encoded), dtype=np.int64, count=len(words))
        new = np.fromiter(chain.from_iterable(encoded), dtype=np.int32, count=int(counts.sum()))
        while self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(new)] = new
        ends = np.cumsum(counts)
        rows[:, 0] = self.used + ends - counts
        self.used += len(new)
        byte_ends = np.concatenate([[0], np.cumsum(self.is_byte[new])])
        rows[:, 2] = byte_ends[ends] - byte_ends[ends - counts]
        letters = np.fromiter((ord(next(filter(str.isalpha, text), "\0")) for text in texts), dtype=np.int64,
                              count=len(texts))
        rows[:, 3] = np.searchsorted(self.starts, letters, side="right")
        return rows


def _measures(text: str, numbers: np.ndarray, rows: np.ndarray, tokens: WordTokens) -> tuple:
    """The values of ``MEASURES`` for a text whose words have ``numbers`` in ``rows``."""
    n_words = len(numbers)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    start, counts, n_bytes, script = rows[numbers].T if n_words else np.zeros((4, 0), dtype=np.int64)
    n_tokens = int(counts.sum())
    # Place k of the text's tokens is k places behind the start of its word's.
    places = np.arange(n_tokens) + np.repeat(start - np.cumsum(counts) + counts, counts)
    used = np.bincount(tokens.ids[places]) if n_tokens > 4096 else np.unique(tokens.ids[places], return_counts=True)[1]
    shares = used[used > 0] / max(n_tokens, 1)
    word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
    main_script = int(np.bincount(script[script > 0]).argmax()) if (script > 0).any() else 0
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_ngram_words(numbers, 5), n_tokens, word_chars / max(n_tokens, 1),
            float(n_bytes.sum()) / max(n_tokens, 1), float(-(shares * np.log2(shares)).sum()),
            SCRIPTS[main_script - 1][0] if main_script else "none")


def measure_texts(docs: DataFrame, keep: Sequence[str], vocabulary: str | None = None) -> DataFrame:
    """The columns ``keep`` of every row, a hash ``_text_key`` and a struct ``_measures`` of its whole ``text``.

    ``vocabulary`` is a SentencePiece model that every executor can open; by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kept = list(dict.fromkeys(keep))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(model)
        table = WordTable(tokens)
        for batch in batches:
            found = []
            for texts in texts_of(batch):
                numbers, rows = table.look_up(texts)
                found += [_measures(text, of_text, rows, tokens) for text, of_text in zip(texts, numbers, strict=True)]
            columns = [pa.array(values, type=field.type) for values, field in
                       zip(zip(*found) if found else [[]] * len(MEASURES), MEASURES, strict=True)]
            measures = pa.StructArray.from_arrays(columns, fields=list(MEASURES))
            yield with_columns(batch.select([*kept, "_text_key"]), [("_measures", measures)])

    schema = docs.select(*kept).schema.add("_text_key", "long").add("_measures", MEASURES_TYPE)
    return docs.select(*kept, *[c for c in ("text",) if c not in kept], F.xxhash64("text").alias("_text_key")
                       ).mapInArrow(measure, schema)


def _lean_on_neighbours(groups: DataFrame, names: Sequence[str]) -> DataFrame:
    """``groups`` with ``_middle_`` and ``_apart_`` of each measure.

    ``groups`` has ``_language, _length, _script, _n`` and each measure's
    median.  The middle of a small group leans on neighbouring lengths of its
    language, these on the whole language, and this on other languages of the
    script; a group's own texts don't count in what is expected of it.
    ``_apart_`` is how far the middle may be off because the language has few
    other texts.
    """
    near = (-2, 2)
    script = Window.partitionBy("_script")
    of_language = Window.partitionBy("_language")
    wider = [script, script.orderBy("_length").rangeBetween(*near), of_language,
             of_language.orderBy("_length").rangeBetween(*near)]
    others = F.sum("_n").over(of_language) - F.col("_n")
    found = {}
    for name in names:
        own, expected = F.col(name), F.lit(None).cast("double")
        for window in wider:
            n = F.sum("_n").over(window) - F.col("_n")
            total = F.sum(F.col("_n") * own).over(window) - F.col("_n") * own
            expected = F.when(n > 0, (total + LEANING * F.coalesce(expected, total / n)) / (n + LEANING)).otherwise(expected)
        expected = F.coalesce(expected, own)
        if name == "token_entropy":
            # No text has more bits a token than the logarithm of its length.
            expected = F.least(expected, F.col("_length") + 0.5)
        found[f"_middle_{name}"] = (F.col("_n") * own + LEANING * expected) / (F.col("_n") + LEANING)
        n = F.count("*").over(wider[1]) - 1
        mean = (F.sum(own).over(wider[1]) - own) / n
        variance = (F.sum(own * own).over(wider[1]) - own * own) / n - mean * mean
        between = F.greatest(F.lit(LANGUAGE_SPREAD[name]), F.when(n > 0, F.sqrt(F.greatest(variance, F.lit(0.0)))))
        found[f"_apart_{name}"] = between * LEANING / (F.col("_n") + others + LEANING)
    return groups.withColumns(found)


def judge_quality(measured: DataFrame, *, width: float = 4.0, shortest: int = 10,
                  most_repeated: int = 20) -> DataFrame:
    """The staged output of ``measure_texts`` with ``_base_failed`` and ``_kept``.

    A text fails the base rules with fewer than ``shortest`` words, or more
    than ``most_repeated`` percent of them in repeated five-word windows.
    Others are kept if their characters per token, share of byte tokens and
    token entropy lie within ``width`` spreads of the median of their language
    (the main script, where ``lang`` is null or missing) and length class.
    Only a low entropy and a high byte share count against a text.  Copies of
    a text count once in medians and spreads.  A small group's median leans on
    neighbouring lengths of its language or script, its spread on that of all
    texts of its length.
    """
    language = F.col("_measures.script")
    if "lang" in measured.columns:
        language = F.coalesce(F.col("lang").cast("string"), language)
    length = F.floor(F.log2(F.greatest(F.col("_measures.n_tokens"), F.lit(1)))).cast("int")
    rows = measured.withColumns({"_language": language, "_length": length})

    def quartiles(name: str) -> Column:
        return F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)

    def spread(of: Column) -> Column:
        return (F.get(of, F.lit(2)) - F.get(of, F.lit(0))) / 1.349

    def least(name: str) -> Column:
        longest, one_token = LEAST_SPREAD[name]
        return F.greatest(F.lit(longest), one_token / F.sqrt(1.5 * F.pow(F.lit(2.0), F.col("_length"))))

    names = list(LEAST_SPREAD)
    texts = staged(rows.groupBy("_language", "_length", "_text_key", F.col("_measures.script").alias("_script")).agg(
        *[F.min(f"_measures.{n}").alias(n) for n in names]), "distinct-measures")
    groups = texts.groupBy("_language", "_length").agg(
        F.mode("_script", True).alias("_script"), F.count("*").alias("_n"), *map(quartiles, names))
    overall = texts.groupBy("_length").agg(*map(quartiles, names)).select(
        "_length", *[spread(F.col(n)).alias(f"all_{n}") for n in names])
    spreads = staged(groups.join(overall, "_length").select(
        "_language", "_length", "_script", "_n", *[F.get(F.col(n), F.lit(1)).alias(n) for n in names],
        *[F.greatest(least(n), (F.col("_n") * spread(F.col(n)) + LEANING * F.col(f"all_{n}")) / (F.col("_n") + LEANING))
          .alias(f"_usual_{n}") for n in names]), "quality-spreads")
    bands = staged(_lean_on_neighbours(spreads, names).select("_language", "_length", *chain.from_iterable(
        (f"_middle_{n}", (F.col(f"_usual_{n}") + F.col(f"_apart_{n}")).alias(f"_spread_{n}")) for n in names)), "quality-bands")

    def off(name: str) -> Column:
        return (F.col(f"_measures.{name}") - F.col(f"_middle_{name}")) / F.col(f"_spread_{name}")

    fits = (F.abs(off("chars_per_token")) <= width) & (off("byte_share") <= width) & (off("token_entropy") >= -width)
    failed = (F.col("_measures.n_words") < shortest) | (
        100 * F.col("_measures.n_repeat_words") > most_repeated * F.col("_measures.n_words"))
    return (rows.join(broadcast_if_small(bands), ["_language", "_length"])
            .select(*measured.columns, failed.alias("_base_failed"), (~failed & fits).alias("_kept")))


def quality_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, the measures and the verdict of every row of ``docs``.

    A null text counts as an empty one, which fails.  Repeated rows are kept,
    other columns are ignored, and an empty table gives an empty result.
    """
    keep = ["doc_id", *[c for c in ("lang",) if c in docs.columns]]
    judged = judge_quality(staged(measure_texts(docs, keep, vocabulary), "text-measures"))
    return judged.select("doc_id", "_measures.*", F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def keep_good_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with all their columns."""
    used = ["text", *[c for c in ("lang",) if c in docs.columns]]
    judged = judge_quality(staged(measure_texts(carried(docs, *used), [*used, "_given"], vocabulary), "measured-documents"))
    return restored(judged.where("_kept"), docs, *used)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return quality_report(read_table(spark, base_dir, "documents"))
