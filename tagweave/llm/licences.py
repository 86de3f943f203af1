"""Finding the licence of each file of a tree.

Whole licence files, the comments at the head of other files and single lines
that speak of rights are compared with the texts, standard headers and notices
of known licences by the cosine of their TF-IDF vectors.  An SPDX line names
its licence itself.  A file without a notice of its own has the licence of the
nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import broadcast_if_small, staged

#: The notice by which each licence is usually named in a file.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("Proprietary", "All rights reserved."),
)
#: Licence texts, and standard headers as ``<licence>.header*.txt``.
TEXTS = Path(__file__).with_name("licence_texts")
#: Lines without any of these words are no notice.
MARKS = r"(?i)licen[sc]|rights reserved|redistribut|public domain|copyright"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)([-.][^/]*)?$"

#: The licence expression of an SPDX line, without the end of a comment.
SPDX = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
BLOCK_COMMENT = r"^\s*(?:<\?[^\n]*\n\s*|#![^\n]*\n\s*)?(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"{3}[\s\S]*?\"{3})"
COMMENT_LINE = r"^\s*($|#|//|--|;|%)"


def known_texts() -> list[tuple[str, str]]:
    """``NOTICES`` and the licence texts and standard headers of ``TEXTS``, each with its licence."""
    files = sorted(TEXTS.glob("*.txt"))
    return [*NOTICES, *[(file.name.removesuffix(".txt").split(".header")[0], file.read_text()) for file in files]]


def _header(text: Column) -> Column:
    """The comments at the head of a file: one block, or all lines up to the first that is no comment."""
    block = F.regexp_extract(text, BLOCK_COMMENT, 1)
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), F.lit(False)).cast("int")
    return F.when(block != "", block).otherwise(F.array_join(F.when(code > 0, F.slice(lines, 1, code - 1)).otherwise(lines), "\n"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda word: word != "")


def nearest_notices(passages: DataFrame, notices: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """``key, licence, cosine`` of the passages whose best cosine is ``least`` or more.

    ``passages`` is a staged table of distinct ``key, passage, count``; how
    rare a word is, is counted over all passages and notices.  Of equally near
    notices the first by licence wins.
    """
    known = passages.sparkSession.createDataFrame(
        [(number, *notice) for number, notice in enumerate(notices)], "notice int, licence string, passage string")
    terms = (passages.select("key", "count", F.explode(_words("passage")).alias("word"))
             .groupBy("key", "count", "word").agg(F.count("*").alias("times")))
    notice_terms = (known.select("notice", "licence", F.explode(_words("passage")).alias("word"))
                    .groupBy("notice", "licence", "word").agg(F.count("*").alias("times")))
    total = (passages.agg(F.sum("count")).first()[0] or 0) + len(notices)
    weights = (terms.select("word", "count").unionByName(notice_terms.select("word", F.lit(1).cast("long").alias("count")))
               .groupBy("word").agg((F.log(F.lit(total + 1.0) / F.sum("count")) + 1).alias("weight")))

    def vectors(counted: DataFrame, *names: str) -> tuple[DataFrame, DataFrame]:
        weighed = counted.join(weights, "word").select(
            *names, "word", (F.col("times") * F.col("weight")).alias(f"{names[0]}_w"))
        return weighed, weighed.groupBy(names[0]).agg(F.sqrt(F.sum(F.col(f"{names[0]}_w") ** 2)).alias(f"{names[0]}_length"))

    (of_passages, passage_lengths), (of_notices, notice_lengths) = vectors(terms, "key"), vectors(notice_terms, "notice", "licence")
    near = (of_passages.join(F.broadcast(of_notices), "word").groupBy("key", "notice", "licence")
            .agg(F.sum(F.col("key_w") * F.col("notice_w")).alias("dot"))
            .join(passage_lengths, "key").join(F.broadcast(notice_lengths), "notice")
            .withColumn("cosine", F.round(F.col("dot") / F.col("key_length") / F.col("notice_length"), 9)))
    best = F.min(F.struct(-F.col("cosine"), F.col("licence"))).alias("best")
    return near.groupBy("key").agg(best).select(
        "key", F.col("best.licence").alias("licence"), (-F.col("best.col1")).alias("cosine")).where(F.col("cosine") >= least)


def folders_above(folder: Column) -> Column:
    """A folder and all those above it; the top one is empty."""
    parts = F.split(folder, "/")
    return F.when(folder == "", F.array(F.lit(""))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/")))


def find_licences(files: DataFrame, *, notices: Sequence[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """``doc_id, path, licence, cosine, found_in`` of every row of ``files``.

    ``files`` has ``doc_id, path, text``, and ``notices`` are those of
    ``known_texts`` by default.  ``found_in`` is ``text`` where the text has an
    SPDX line or is near a notice: a licence file as a whole, else the comments
    at its head, else a line (the nearest counts).  It is ``folder``
    where the licence comes from a licence file in the file's folder or the
    nearest one above, and null where there is none.  Of several licence files
    in a folder the one with the first path counts.  A null text has no
    notice, a null path no folder; repeated rows are kept, other columns are
    ignored, and an empty table gives an empty result.
    """
    marked = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(MARKS) & ~line.rlike(SPDX)), F.trim)
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.col("text"))
    passages = F.concat(F.array(F.struct(F.lit(1).alias("rank"), whole.alias("passage")),
                                F.struct(F.lit(2).alias("rank"), _header(F.col("text")).alias("passage"))),
                        F.transform(F.array_distinct(marked), lambda line: F.struct(F.lit(3).alias("rank"), line.alias("passage"))))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    spdx = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-only\b|-or-later\b|\+", "")
    rows = staged(files.select(
        "doc_id", "path", folder.alias("folder"), F.when(spdx != "", spdx).alias("spdx"),
        F.filter(passages, lambda p: p["passage"].rlike(MARKS)).alias("passages"),
        F.monotonically_increasing_id().alias("row")), "licence-passages")
    found = rows.where("spdx is null").select("row", F.explode("passages").alias("p")).select(
        "row", "p.rank", "p.passage", F.md5("p.passage").alias("key"))
    distinct = staged(found.groupBy("key", "passage").count(), "distinct-passages")
    notices_near = staged(nearest_notices(distinct, notices or known_texts(), least), "near-notices")
    own = (found.select("row", "rank", "key").join(broadcast_if_small(notices_near), "key").groupBy("row")
           .agg(F.min(F.struct("rank", -F.col("cosine"), F.col("licence"))).alias("best"))
           .select("row", F.col("best.licence").alias("near"), (-F.col("best.col2")).alias("cosine")))
    told = staged(rows.drop("passages").join(own, "row", "left").select(
        "doc_id", "path", "folder", F.coalesce("spdx", "near").alias("own"),
        F.when(F.col("spdx").isNotNull(), 1.0).otherwise(F.col("cosine")).alias("cosine")), "own-licences")

    holders = (told.where(F.col("own").isNotNull() & F.col("path").rlike(LICENCE_FILE)).groupBy("folder")
               .agg(F.min_by("own", F.struct("path", "own")).alias("held")).withColumnRenamed("folder", "above"))
    inherited = (told.where(F.col("path").isNotNull()).select("folder").distinct()
                 .select("folder", F.explode(folders_above(F.col("folder"))).alias("above"))
                 .join(holders, "above").groupBy("folder").agg(F.max_by("held", F.length("above")).alias("held")))
    of_folder = broadcast_if_small(staged(inherited, "folder-licences"))
    return told.join(of_folder, "folder", "left").select(
        "doc_id", "path", F.coalesce("own", "held").alias("licence"), "cosine",
        F.when(F.col("own").isNotNull(), "text").when(F.col("held").isNotNull(), "folder").alias("found_in"))
