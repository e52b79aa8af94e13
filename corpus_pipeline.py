"""Preparation of a document corpus for training a language model, from raw documents to packed sequences.

Each stage is a function of the session, its predecessor's documents and the folder of the input tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratingrift.llm import decontaminate, language_id, line_dedup, packing, simhash
from ratingrift.session import scratch_path
from ratingrift.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language_id.with_known_language(docs)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that ten or more documents share."""
    return line_dedup.with_other_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences; TOKENIZER_DIR names the folder of the tokenizer's files."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", own_lines),
    ("near_dedup", distinct_documents),
    ("decontamination", clean_of_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``. Each one's result is written as Parquet and read again by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_path(spark, f"corpus_{uuid.uuid4().hex}", sf_dir)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
