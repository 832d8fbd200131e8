"""Keyed merge (upsert) into a stored Parquet table.

The table is stored partitioned by a hash bucket of its key. A merge rewrites only the
buckets the batch touches: their current rows minus the batch keys, plus the batch, are
materialised to the checkpoint folder and then swapped in with dynamic partition
overwrite. Other buckets' files are not touched, and applying a batch twice leaves the
table as it was after the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows per bucket and fewest buckets of a new table; a merge rewrites whole buckets.
ROWS_PER_BUCKET, LEAST_BUCKETS = 2_000_000, 16
_BUCKET = "key_bucket_of_"  # followed by the number of buckets, so the table carries it


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _clustered(df: DataFrame, bucket: str) -> DataFrame:
    """Rows of one bucket together in few files; Spark splits large buckets over several tasks."""
    return df.hint("rebalance", bucket)


def write_keyed(df: DataFrame, path: str, key: str, buckets: int | None = None) -> None:
    """Write ``df`` as a table partitioned by hash buckets of ``key``, replacing ``path``.

    Unless given, the number of buckets follows from the number of rows.
    """
    buckets = buckets or max(LEAST_BUCKETS, -(-df.count() // ROWS_PER_BUCKET))
    bucket = f"{_BUCKET}{buckets}"
    (_clustered(df.withColumn(bucket, _bucket(key, buckets)), bucket).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(bucket).parquet(path))


def merge_by_key(spark: SparkSession, path: str, batch: DataFrame, key: str) -> None:
    """Upsert ``batch`` into the keyed table at ``path``.

    A batch row replaces the stored row with the same key; other batch rows are inserted;
    stored rows without a batch row stay. Repeated keys inside the batch must be identical
    copies and yield one row.
    """
    stored = spark.read.parquet(path)
    bucket = next(c for c in stored.columns if c.startswith(_BUCKET))
    incoming = batch.dropDuplicates([key]).withColumn(bucket, _bucket(key, int(bucket.removeprefix(_BUCKET))))
    touched = incoming.select(bucket).distinct()
    kept = stored.join(touched, bucket).join(incoming.select(key), key, "left_anti")
    merged = kept.unionByName(incoming.select(*stored.columns)).checkpoint(eager=True)
    (_clustered(merged, bucket).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(bucket).parquet(path))


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A keyed table without its bucket column."""
    stored = spark.read.parquet(path)
    return stored.drop(*(c for c in stored.columns if c.startswith(_BUCKET)))
