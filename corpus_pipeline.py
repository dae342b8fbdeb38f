"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow.llm import line_dedup, packing, quality_rules, simhash, source_mixing
from reqflow.llm.jobs import read, tokenizer_path
from reqflow.llm.texts import free_name
from reqflow.session import work_folder


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs, read(spark, sf_dir, "labels"))


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that many documents share stay in one document only."""
    return line_dedup.drop_shared_lines(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.drop_near_duplicates(docs)


def source_mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix; those of sources with a raised weight come more than once."""
    return source_mixing.mixed_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, which follow the order of the mix.

    That order is the one in which the mixing stage wrote its files and their rows.
    """
    # Names don't sort by the number of the task that wrote the file once there are over 99,999 tasks.
    name = F.col("_metadata.file_name")
    place = F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).cast("long").alias("task"), name.alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    order = free_name(docs, "mix_order")
    return packing.pack_documents(docs.withColumn(order, place), tokenizer_path(), order=order)


STAGES = [
    ("quality rules", quality_rules_stage),
    ("line dedup", line_dedup_stage),
    ("near-duplicates", near_dedup_stage),
    ("source mixing", source_mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
