"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables) and returns the documents it keeps, or in the last stage
the packed pieces. `run` writes every stage's result to the cluster's shared folder and reads it again, so that a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.decontamination import without_items
from changeflow.llm.languages import with_known_language
from changeflow.llm.near_documents import without_near_duplicates
from changeflow.llm.packing import packed_documents
from changeflow.llm.repeats import without_repeated_passages
from changeflow.sources.tables import read_table, run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without letters and name the language of those without a label."""
    return with_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of more than 50 words, or of 400 bytes, that stand more than once."""
    return without_repeated_passages(docs, words=50)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return without_items(docs, read_table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("no_repeated_passages", no_repeated_passages),
    ("no_benchmark_items", no_benchmark_items),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder, docs = run_dir(spark, "corpus"), read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
