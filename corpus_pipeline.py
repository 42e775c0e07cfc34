"""Turn a table of documents into packed training sequences.

The stages, in order: drop documents of low quality, drop toxic ones, drop
exact copies, keep one document of each group of near copies, and pack what
remains into token sequences.  Each stage takes (spark, docs, folder), where
``folder`` holds the ``labels`` table that the classifiers learn from, and all
but the last return rows of ``docs`` with every column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyline.llm import exact_dedup, line_quality, near_dedup, packing, toxicity
from keyline.llm.batches import held_out
from keyline.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly junk."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return line_quality.drop_bad(docs, line_quality.learn(docs, labels))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity.drop_toxic(docs, toxicity.learn(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, 80 percent alike)."""
    return near_dedup.drop_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
