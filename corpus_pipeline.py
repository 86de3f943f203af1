"""Preparing a corpus of documents for training, in five stages.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``; the last returns where each piece of each document
lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.llm.common import read_table, staged
from tagweave.llm.credentials import redact_secrets
from tagweave.llm.language import keep_known_languages
from tagweave.llm.near_copies import drop_near_copies
from tagweave.llm.packing import pack_documents
from tagweave.llm.quality import keep_good_texts


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts that repeat themselves or don't read like their language."""
    return keep_good_texts(docs)


def language_id(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts whose language can't be told."""
    return keep_known_languages(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into sequences for training."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("n-gram Jaccard join", near_copies),
    ("secret scans", secret_scans),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
