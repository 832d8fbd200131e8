"""Writers: Parquet folders, season-partitioned folders and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _clustered(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None) -> DataFrame:
    """Range-partition rows on the folder keys (then ``cluster_by``) before a partitioned write.

    Each task then holds a contiguous key range and writes a file into one or two folders,
    instead of every task writing a small file into every folder; a large key value spreads
    over several tasks because the range also covers ``cluster_by``.
    """
    return df.repartitionByRange(*partition_by, *(cluster_by or []))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", cluster_by: list[str] | None = None) -> None:
    """Replace a Parquet folder with ``df``; a rerun adds no rows.

    With ``partition_by`` there is one folder per key value, and overwrite is static: every
    earlier partition is removed, not only those present in ``df``.
    """
    if partition_by:
        df = _clustered(df, partition_by, cluster_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str],
                       cluster_by: list[str] | None = None) -> None:
    """Overwrite only the partitions carried by ``df``; all other partition folders stay untouched."""
    (_clustered(df, partition_by, cluster_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def empty_partition(df: DataFrame, path: str, key: str, value: object) -> None:
    """Replace the rows of one partition folder by none; ``df`` gives the table's columns."""
    df.limit(0).drop(key).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{key}={value}")


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database at ``location`` if it is missing."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION " + _quoted(location), {"name": f"`{database}`"})


def _quoted(text: str) -> str:
    """A SQL string literal, also for texts with quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(spark: SparkSession, df: DataFrame, database: str, location: str, table: str) -> DataFrame:
    """Publish ``df`` as a named Parquet table ``database.table`` stored under ``location``.

    The table is written with an explicit path below the location, so publishing also works
    from a fresh catalog over a folder an earlier session wrote. Returns the table as stored.
    """
    create_database(spark, database, location)
    path = f"{location.rstrip('/')}/{table}"
    name = f"`{database}`.`{table}`"
    (df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name))
    return spark.table(name)
