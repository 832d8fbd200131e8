"""Per-car lap sequences.

Lap-by-lap work is keyed by car (race and driver). Hash-partitioning the laps once on that
pair lets the de-duplication, the per-car windows and the per-car aggregates that follow
run without another shuffle; a hot driver is spread over all the races they drove.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

CAR = ["raceId", "driverId"]

#: Rows per task, on average, at most.
ROWS_PER_TASK = 1_000_000


def dealt(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Rows hash-partitioned by ``keys``, over so many tasks that each can sort its share in memory.

    The rows are counted for that, which only reads the footers of Parquet files. Their number of tasks is stated,
    as Spark would otherwise merge small partitions: lap rows pack so well that millions of them pass for a small one.
    With ``like``, that table's rows count instead: two tables dealt alike by the same keys meet in a join without
    another shuffle.
    """
    tasks = math.ceil((rows if like is None else like).count() / ROWS_PER_TASK)
    if tasks <= 1:
        return rows.repartition(*keys)
    spark = rows.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(max(tasks, usual), *keys)


def laps_by_car(lap_times: DataFrame) -> DataFrame:
    """Lap rows clustered by car with re-sent laps removed (one row per car and lap)."""
    return dealt(lap_times, *CAR).dropDuplicates(CAR + ["lap"])


def stops_by_car(pit_stops: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Pit-stop rows clustered by car with re-sent stops removed (one row per car and stop); ``like`` as in ``dealt``."""
    return dealt(pit_stops, *CAR, like=like).dropDuplicates(CAR + ["stop"])
