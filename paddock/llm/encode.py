"""Token counts, and encoding of whole texts with proof that they decode to what they were."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm import pieces
from paddock.llm.texts import map_texts
from paddock.session import shared_root

VOCABULARY = "byte_bpe_50k.json"
#: Neighbouring lengths whose sums are taken together before they are added up over all lengths.
LENGTHS_PER_RANGE = 1024


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text: the key ``doc_id`` and ``ids array<int>``.

    A null or empty text has no ids. Each row is encoded by itself, so repeated rows give repeated
    results and an empty table an empty one.
    """
    def make(rows: dict) -> dict:
        encoder, _ = pieces.byte_level(vocabulary)
        return {"doc_id": rows["doc_id"], "ids": [ids for ids in encoder.encode(rows["text"])]}

    return map_texts(docs, make, f"doc_id {_type(docs, 'doc_id')}, ids array<int>", "doc_id")


def decode_ids(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The text of every row of ids (``doc_id``, ``text``); no ids give an empty text."""
    def run(batches):
        import pyarrow as pa

        _, merges = pieces.byte_level(vocabulary)
        for batch in batches:
            texts = [merges.decode(np.array(ids or [], np.int64)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {_type(tokens, 'doc_id')}, text string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the text they decode to.

    Ids are digested as little-endian unsigned 32-bit integers, the decoded text as UTF-8. The ids
    stay in the task that made them. Nulls, empty texts and repeated rows as in ``encode_texts``.
    """
    def make(rows: dict) -> dict:
        encoder, merges = pieces.byte_level(vocabulary)
        sizes, digests, decoded = [], [], []
        for ids in encoder.encode(rows["text"]):
            sizes.append(len(ids))
            digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            decoded.append(hashlib.sha256(merges.decode(ids).encode()).hexdigest())
        return {"doc_id": rows["doc_id"], "n_tokens": np.array(sizes, np.int64), "ids_sha256": digests, "decoded_sha256": decoded}

    return map_texts(docs, make, f"doc_id {_type(docs, 'doc_id')}, n_tokens long, ids_sha256 string, decoded_sha256 string", "doc_id")


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The number of tokens of every text (``doc_id``, ``n_tokens``); null and empty texts have 0."""
    def make(rows: dict) -> dict:
        encoder, _ = pieces.byte_level(vocabulary)
        return {"doc_id": rows["doc_id"], "n_tokens": np.array([len(ids) for ids in encoder.encode(rows["text"])], np.int64)}

    return map_texts(docs, make, f"doc_id {_type(docs, 'doc_id')}, n_tokens long", "doc_id")


def length_histogram(counts: DataFrame, length: str = "n_tokens") -> DataFrame:
    """What every context limit keeps and cuts, one row per length that occurs.

    For a limit of ``n_tokens``: ``documents`` and ``tokens`` of exactly that length,
    ``documents_within`` and ``documents_over`` it, ``tokens_truncated`` that remain in total when
    longer documents are cut there, and ``share_within``, by which the smallest length whose share
    reaches q is the q-quantile. A limit between two rows cuts nothing from the lower one's
    documents: ``truncated_total`` answers it. Null lengths are left out; an empty table gives no rows.
    """
    block = F.floor(F.col("n_tokens") / LENGTHS_PER_RANGE)
    lengths = (counts.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens"))
               .agg(F.count(F.lit(1)).alias("documents"))
               .withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn("block", block))
    shared_root(counts.sparkSession)
    lengths = lengths.checkpoint()  # a row per length; the texts are encoded once
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later = blocks.select("block", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_after") for c in ("d", "t")),
                          F.sum("d").over(Window.partitionBy()).alias("all_documents"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.col("d_after") + F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens_over = F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    return (lengths.join(later, "block").withColumn("documents_over", over).withColumn("tokens_over", tokens_over)
            .select("n_tokens", "documents", "tokens", (F.col("all_documents") - F.col("documents_over")).alias("documents_within"), "documents_over",
                    (F.col("all_tokens") - F.col("tokens_over") + F.col("n_tokens") * F.col("documents_over")).alias("tokens_truncated"),
                    ((F.col("all_documents") - F.col("documents_over")) / F.col("all_documents")).alias("share_within")))


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """One row: tokens that remain in total when every document is cut at ``limit`` (null for no documents)."""
    return histogram.agg(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents")).alias("tokens_truncated"))


def corpus_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``length_histogram`` of all documents under the byte-level vocabulary."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return length_histogram(token_counts(docs, pieces.read_vocabulary(VOCABULARY)))


def corpus_encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``encoding_digests`` of all documents under the byte-level vocabulary."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encoding_digests(docs, pieces.read_vocabulary(VOCABULARY))


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
