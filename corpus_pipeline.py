"""Preparing ``documents`` for training in five stages.

Low-quality documents go, one document of each group of near duplicates stays,
passages seen before are cut out, secrets are replaced by a mark, and what is
left is packed into training sequences.  Each stage's result is written as
Parquet and read again by the next, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solvestats.llm import byte_repeats, decision_list, packing, secrets, set_join
from solvestats.session import cut_lineage, path_join


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; rules are learned from ``labels``."""
    return decision_list.without_rejected(docs, spark.read.parquet(path_join(sf_dir, "labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return set_join.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes that also start earlier."""
    return byte_repeats.without_repeated_bytes(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with passwords, keys and tokens replaced by a mark."""
    return secrets.redact_secrets(docs, owner="source", repository="doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(path_join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus {name}".replace(" ", "_"))
    return docs
