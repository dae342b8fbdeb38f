"""The text operators over a folder of Parquet tables, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow.llm import (digests, line_dedup, nearest_vectors, packing, personal_data, quality_classifier, quality_rules,
                         simhash, source_audit, source_mixing, token_counts)
from reqflow.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path() -> str:
    """The word tokeniser in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    return quality_classifier.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicate_groups(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return source_mixing.mixing_order(read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_rules.rule_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_path())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_report(read(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_dedup.line_report(read(spark, folder, "documents"))


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    return digests.compare_with_edits(read(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    return source_audit.audit_sources(read(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest rows of every ``QUERY_STEP``-th id."""
    queries = F.col("vec_id") % nearest_vectors.QUERY_STEP == 0
    return nearest_vectors.nearest_vectors(read(spark, folder, "embeddings"), queries)
