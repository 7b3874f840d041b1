"""Prepare a text corpus for training: quality rules, removal of repeated
lines, of near copies and of benchmark passages, then tokenisation.

Each stage takes (spark, docs, folder) and returns the documents it keeps,
with the columns they came with; the last returns their tokens. ``run``
applies all stages, each to what the one before it wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import decontaminate, lines, quality, simhash
from feedlake.llm.bpe import BytePairCoder
from feedlake.llm.jobs import TOKENIZER_FILE
from feedlake.llm.rows import stored
from feedlake.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of characters, if it has such a column,
    brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines common to many documents of a source, and drop documents
    that fail the rules or lose too much by it. Null and empty texts fail."""
    return _recounted(quality.apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand earlier in the corpus, small edits aside."""
    return _recounted(lines.drop_repeated_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies. Null and empty texts
    form one group."""
    return simhash.drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def tokenisation(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document; TOKENIZER_DIR names the folder of
    tokenizers."""
    coder = BytePairCoder(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return docs.select("doc_id", coder.encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
