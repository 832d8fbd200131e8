"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``; its result is written as Parquet and read again as the
next stage's documents, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import jaccard, language, packing, pieces, quality
from paddock.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.recognised(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return quality.good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its places in the training sequences."""
    return packing.pack_documents(docs, pieces.read_vocabulary(packing.VOCABULARY))


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("near_duplicates", near_duplicates),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns where each remaining document is packed."""
    path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        result, path = stage(spark, spark.read.parquet(path), sf_dir), scratch_path(spark, name)
        result.write.parquet(path)
    return spark.read.parquet(path)
