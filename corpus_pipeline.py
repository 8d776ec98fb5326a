"""A training corpus from raw documents, in stages that each write their result.

Quality rules, near-duplicates, benchmark decontamination and personal data each
return a table with the columns of the documents; packing returns the sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm.decontamination import benchmark_overlaps
from railspark.llm.packing import pack_documents
from railspark.llm.personal_data import mask_personal_data
from railspark.llm.quality import judge_quality
from railspark.llm.simhash import near_duplicates
from railspark.session import materialize


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number per row in ``_row``, and the same with that number as doc_id: ids can repeat or be missing."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    return rows, rows.withColumn("doc_id", F.col("_row"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``rows`` without those whose number is a doc_id in ``dropped``."""
    return rows.join(dropped.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    rows, judged = _numbered(docs)
    return _without(rows, judge_quality(judged).where("NOT kept")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, that with the smallest id."""
    rows, judged = _numbered(docs)
    groups = near_duplicates(judged).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    rows, judged = _numbered(docs)
    return _without(rows, benchmark_overlaps(judged, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))).select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets by their kind."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
