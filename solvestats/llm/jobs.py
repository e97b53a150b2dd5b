"""Jobs over the stored tables ``documents``, ``labels`` and ``embeddings``.

Each takes ``(spark, data_dir)`` and applies one operator, with its
production settings, to whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solvestats.llm import (
    byte_repeats,
    decision_list,
    licenses,
    packing,
    piece_codec,
    secrets,
    set_join,
    sharding,
    simhash_index,
    vector_tree,
    window_repeats,
)
from solvestats.session import path_join

SEARCH_EVERY = 100


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, told apart by how many sources hold them."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"), owner="source", repository="doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards, by rendezvous hashing of its id."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return vector_tree.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % SEARCH_EVERY == 0)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen before."""
    return byte_repeats.repeated_bytes(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return set_join.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the learned quality verdict of each document."""
    judged = decision_list.judge(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1,024."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 50-word passages of earlier ones."""
    return window_repeats.repeated_words(_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded to SentencePiece ids and decoded again."""
    return piece_codec.encode_documents(_table(spark, data_dir, "documents"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are nearly equal."""
    return simhash_index.near_duplicate_prints(_table(spark, data_dir, "documents"))
