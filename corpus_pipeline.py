"""From raw documents to token numbers: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, folder)`` and returns the documents it leaves, with their
columns; the last one returns token numbers. ``folder`` holds the tables as
``<name>.parquet``; the first stage learns from its ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import bpe, exact_dedup, mixing, simhash, toxicity
from strata.llm.queries import toxicity_model
from strata.session import read_table, run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, folder))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return docs.select("doc_id", "source", bpe.Tokenizer(spark).encode("text").alias("tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes a table that the next one reads."""
    root, docs = run_dir(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
