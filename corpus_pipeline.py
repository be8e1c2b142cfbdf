"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes every
stage's result to a new folder under ``spark.checkpoint.dir`` and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from strata.llm.queries import word_count
from strata.llm.text import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with thresholds learned from the labels."""
    return quality_rules.accepted(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs, shingle_words=4, distance=4)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secret_scan.redacted(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources by weight: documents are left out or repeated as their source's target asks."""
    return mixing.mixed(docs, word_count(F.col("text")))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 words; repeats of a document are in different ones."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("source mix", balanced_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
