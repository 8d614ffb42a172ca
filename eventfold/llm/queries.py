"""The corpus jobs over the stored tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventfold.llm import (
    contamination,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    repeated_passages,
    secret_scan,
    set_join,
    sharding,
    token_counts,
    toxicity,
)
from eventfold.session import scratch_path
from eventfold.sources.tables import read_table

MAX_TOKENS = 512


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, and the spans of mixed ones."""
    return languages.language_report(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the training mix takes of each document."""
    return mixing.mix_report(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be labelled toxic."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return toxicity.toxicity_report(docs, labels)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, beside its half-replaced text's and the next document's."""
    return fingerprints.compare_with_next(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document for 16 shards."""
    return sharding.shard_report(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count of each document, and whether it exceeds the context length.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counted.withColumn("over_limit", counted.n_tokens > MAX_TOKENS)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return contamination.contamination_report(contamination.find_contamination(docs, benchmark))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word runs are 85 % alike."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), percent=85)


def nearly_equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word runs are 90 % alike."""
    return set_join.nearly_equal_documents(read_table(spark, tables_dir, "documents"), percent=90)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return repeated_passages.passage_report(cut)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document, found through a ledger that starts empty."""
    docs = read_table(spark, tables_dir, "documents")
    return secret_scan.secret_report(secret_scan.scan_documents(docs, scratch_path(spark, "secrets")))
