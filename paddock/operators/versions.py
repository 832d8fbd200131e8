"""A table that keeps every past state, built from full deliveries that arrive one after another.

The store only grows: each delivery adds one folder with the versions that began and those that ended.
A version is one row's values over consecutive deliveries. Unchanged rows cost no storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FROM, TO = "valid_from", "valid_to"


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """What deliveries added, or None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _versions(log: DataFrame, key: str) -> DataFrame:
    """All versions: the row's values, its first delivery, and its last unless it still stands."""
    began = log.where(F.col(key).isNotNull() & F.col(TO).isNull()).drop(TO, "delivery")
    ended = log.where(F.col(key).isNotNull() & F.col(TO).isNotNull()).select(key, FROM, TO)
    return began.join(ended, [key, FROM], "left")


def versions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """All versions in the store; ``valid_to`` is NULL for those of the latest delivery."""
    return _versions(spark.read.parquet(path), key)


def as_of(spark: SparkSession, path: str, key: str, delivery: int) -> DataFrame:
    """The table exactly as that delivery held it."""
    then = spark.read.parquet(path).where(F.col("delivery") <= delivery)
    return _versions(then, key).where(F.col(TO).isNull()).drop(FROM, TO)


def apply_delivery(rows: DataFrame, path: str, key: str, delivery: int) -> None:
    """Bring the store up to date with a full delivery; deliveries are numbered from 1 without gaps.

    Rows are compared with those that stood before, two NULLs being equal; rows with equal keys are copies,
    and rows without a key are left out.
    Each delivery is written in one step and depends only on those before it, so applying the latest one
    again, or after a failure, leaves the same store.
    """
    spark = rows.sparkSession
    log = _log(spark, path)
    latest = 0 if log is None else log.agg(F.max("delivery")).first()[0] or 0
    if not max(latest, 1) <= delivery <= latest + 1:
        raise ValueError(f"delivery {delivery} cannot follow delivery {latest}")
    values = [c for c in rows.columns if c != key]
    new = rows.where(F.col(key).isNotNull()).dropDuplicates([key]).select(F.col(key), F.struct(*values).alias("new"))
    if latest and delivery > 1:
        old = _versions(log.where(F.col("delivery") < delivery), key).where(F.col(TO).isNull())
        old = old.select(key, FROM, F.struct(*values).alias("old"))
    else:
        old = new.limit(0).select(key, F.lit(0).alias(FROM), F.col("new").alias("old"))
    differs = ~F.col("old").eqNullSafe(F.col("new"))
    both = old.join(new, key, "full").where(differs)
    end = F.struct(F.col(FROM), F.lit(delivery - 1).alias(TO), *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in values])
    begin = F.struct(F.lit(delivery).alias(FROM), F.lit(None).cast("int").alias(TO), *[F.col("new").getField(c).alias(c) for c in values])
    steps = F.array_compact(F.array(F.when(F.col("old").isNotNull(), end), F.when(F.col("new").isNotNull(), begin)))
    added = both.select(key, F.explode(steps).alias("step")).select(key, "step.*")
    # A row without a key shows that the delivery came, also if it changed nothing.
    mark = spark.range(1).select(F.lit(delivery).alias(FROM))
    (added.unionByName(mark, allowMissingColumns=True).write.mode("overwrite").parquet(f"{path.rstrip('/')}/delivery={delivery}"))
