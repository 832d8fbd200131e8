"""Removes lines that many documents share, such as menus, notices and footers.

Lines travel as hashes with their place, never as text: documents are counted per hash, the places
to drop are gathered per document, and each document is put together again from the places that stay.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import scratch_path

BLANKS = " \t\n\v\f\r"
LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
#: A line that makes up this share of all lines is sent to every task; at most ``1 / FREQUENT`` lines can.
FREQUENT = 1e-4


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters keep theirs."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _hashed_lines(docs: DataFrame, least_characters: int) -> DataFrame:
    """Place and 128-bit hash of every line that is long enough to count."""
    lines = docs.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "version", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= least_characters)
    return keys.select("doc_id", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def _places_to_drop(lines: DataFrame, least_documents: int) -> DataFrame:
    """Per text, the places of lines that enough documents hold, but for the last document with each."""
    common = (lines.groupBy("high", "low").agg(F.countDistinct(F.struct("doc_id")).alias("documents"), F.count(F.lit(1)).alias("times"),
                                               F.max(F.struct("doc_id")).alias("last"))
              .where(F.col("documents") >= least_documents))
    frequent = F.col("times") >= F.lit(max(1.0, FREQUENT * lines.count()))
    hot = common.where(frequent).select("high", "low", F.col("last").alias("hot_last"))
    rest = common.where(~frequent).select("high", "low", "last")
    marked = lines.join(F.broadcast(hot), ["high", "low"], "left")
    own = F.struct("doc_id")
    dropped = (marked.where(F.col("hot_last").isNotNull() & (own != F.col("hot_last"))).select("doc_id", "version", "place")
               .unionByName(marked.where("hot_last is null").join(rest, ["high", "low"]).where(own != F.col("last")).select("doc_id", "version", "place")))
    return dropped.groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped"))


def drop_common_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Documents without the lines that others share: ``doc_id, text, n_lines, n_dropped``.

    Lines are equal if they differ only in white space at their ends and in the case of A-Z. One of at least
    ``least_characters`` that ``least_documents`` or more documents hold goes from all of them but that with the
    largest id; every other line stays as it is, in order. ``n_lines`` counts lines before dropping.

    A null or empty text is one empty line. Rows with the same id are one document, and each is returned;
    a null id is an id like others, and the smallest. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "lines")
    _hashed_lines(texts, least_characters).write.parquet(path)
    places = _places_to_drop(spark.read.parquet(path), least_documents)
    places = places.select(F.col("doc_id").alias("id"), F.col("version").alias("of"), "dropped")
    split = texts.select("doc_id", "version", F.split("text", "\n").alias("lines"))
    both = split.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(staying, lambda i: F.get("lines", i)))
    return both.select("doc_id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``drop_common_lines`` for all documents, with a SHA-256 digest in place of each text."""
    made = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return made.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
