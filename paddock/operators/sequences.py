"""Ordered per-key sequences (careers) without one task per key.

A driver's career can hold a large share of all rows, so a window partitioned by driver
alone would put that career in one task. Here a career is cut by the calendar year of its
order date: windows run per (key, year), and a small table of per-(key, year) totals,
accumulated over years, supplies each year's starting offset. Positions, running sums and
trailing windows built this way equal the single-window results while every task holds at
most one key's year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_year"


def _bucketed(df: DataFrame, date: str) -> DataFrame:
    return df.withColumn(_BUCKET, F.year(date))


def _offsets(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Per (key, year): the total of ``value`` over the key's earlier years."""
    totals = df.groupBy(key, _BUCKET).agg(F.sum(value).alias("_t"))
    earlier = Window.partitionBy(key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(key, _BUCKET, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias(name))


def positions(df: DataFrame, key: str, date: str, tiebreak: str, name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its key's (date, tiebreak) order."""
    b = _bucketed(df, date)
    within = F.row_number().over(Window.partitionBy(key, _BUCKET).orderBy(date, tiebreak))
    return (b.withColumn("_rn", within).join(_offsets(b, key, F.lit(1), "_off"), [key, _BUCKET])
            .withColumn(name, (F.col("_rn") + F.col("_off")).cast("long")).drop("_rn", "_off", _BUCKET))


def running_sum(df: DataFrame, key: str, date: str, tiebreak: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including each row."""
    b = _bucketed(df, date)
    upto = (Window.partitionBy(key, _BUCKET).orderBy(date, tiebreak)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (b.withColumn("_within", F.sum(value).over(upto))
            .join(_offsets(b, key, F.col(value), "_off"), [key, _BUCKET])
            .withColumn(name, F.col("_within") + F.col("_off")).drop("_within", "_off", _BUCKET))


def previous_value(df: DataFrame, key: str, seq: str, value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous position (NULL for the first)."""
    prev = df.select(key, (F.col(seq) + 1).alias(seq), F.col(value).alias(name))
    return df.join(prev, [key, seq], "left")


def trailing(df: DataFrame, key: str, seq: str, value: str, size: int) -> DataFrame:
    """Add ``_n`` and ``_mean``: count and mean of ``value`` over the key's last ``size`` positions.

    Each row is sent to the ``size`` positions whose window contains it and aggregated per
    (key, position), a shuffle on the pair rather than on the key alone.
    """
    spread = df.select(key, F.explode(F.sequence(F.col(seq), F.col(seq) + (size - 1))).alias(seq), value)
    windows = spread.groupBy(key, seq).agg(F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_mean"))
    return df.join(windows, [key, seq])
