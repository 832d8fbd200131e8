"""Typed readers for the raw export formats and for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.sources.schemas import raw_schema


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
             **options: str) -> DataFrame:
    """CSV file or folder with a declared schema; fields bind by position.

    Values are kept as written: surrounding spaces are not trimmed. Extra ``options`` such
    as ``mode="FAILFAST"`` pass through to the reader.
    """
    reader = (spark.read.schema(_schema(schema))
              .option("header", header)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    return reader.options(**options).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """One JSON object per line; fields bind by exact, case-sensitive name.

    A JSON Lines file splits across tasks, so large exports read in parallel.
    """
    return spark.read.schema(_schema(schema)).options(**options).json(path)


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Multi-line JSON documents, one per file; a top-level array gives one row per element.

    Each document is parsed by one task, so a large export should be many files.
    """
    return spark.read.schema(_schema(schema)).option("multiLine", True).options(**options).json(path)


# Columns that checked reads add: the text of a malformed record (NULL for readable ones), and its file.
REJECTED, SOURCE_FILE = "_rejected", "_file"


def read_csv_checked(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
                     **options: str) -> DataFrame:
    """``read_csv`` that also marks malformed records: any value not of its declared type, or a wrong number of values.

    Column pruning is off, so that a record is judged the same whichever columns are used.
    """
    marked = StructType(_schema(schema).fields).add(REJECTED, "string")
    options = {"columnPruning": "false", "columnNameOfCorruptRecord": REJECTED, **options}
    return read_csv(spark, path, marked, header, **options).withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def read_json_checked(spark: SparkSession, path: str, schema: StructType | str, documents: bool = False,
                      **options: str) -> DataFrame:
    """JSON Lines, or documents that span lines, with malformed records marked one by one.

    An element of an array document is a record of its own, so a bad one leaves its neighbours readable; a
    document that is not JSON at all is one malformed record.
    """
    marked = StructType(_schema(schema).fields).add(REJECTED, "string")
    options = {"columnNameOfCorruptRecord": REJECTED, **options}
    texts = spark.read.text(path, wholetext=documents).select("value", F.col("_metadata.file_path").alias(SOURCE_FILE))
    if documents:
        elements = F.when(~F.col("value").rlike(r"^\s*\{"), F.from_json("value", "array<string>"))
        texts = texts.select(F.explode(F.coalesce(elements, F.array("value"))).alias("value"), SOURCE_FILE)
    parsed = (texts.where(F.coalesce(F.col("value").rlike(r"\S"), F.lit(True)))
              .select(F.from_json("value", marked, options).alias("record"), "value", SOURCE_FILE))
    rejected = F.when(F.col("record").isNull(), F.coalesce("value", F.lit("null"))).otherwise(F.col(f"record.{REJECTED}"))
    return parsed.select(*[F.col("record").getField(f.name).alias(f.name) for f in marked.fields[:-1]],
                         rejected.alias(REJECTED), SOURCE_FILE)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder; partition folders such as ``race_year=2020`` come back as columns."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table kept as a Parquet snapshot ``<root>/<name>.parquet``, cast to the raw schema."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = raw_schema(name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy access to the eight raw tables kept as Parquet snapshots below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
