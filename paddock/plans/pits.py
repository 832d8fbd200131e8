"""Pit-stop reports per car and per team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.laps import CAR, stops_by_car
from paddock.sources.readers import RawTables


def stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total, fastest and slowest stop, and last stop lap per car."""
    return (stops_by_car(pit_stops).groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("total_ms"),
                 F.min("milliseconds").alias("fastest_ms"), F.max("milliseconds").alias("slowest_ms"),
                 F.max("lap").alias("last_stop_lap"))
            .withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"}))


def car_teams(results: DataFrame) -> DataFrame:
    """The constructor of each car, where its result rows name exactly one."""
    return (results.dropDuplicates(["resultId"]).groupBy(*CAR)
            .agg(F.countDistinct("constructorId").alias("_teams"), F.min("constructorId").alias("constructorId"))
            .where(F.col("_teams") == 1).drop("_teams"))


def crew_performance(pit_stops: DataFrame, results: DataFrame, races: DataFrame, max_ms: int = 60_000) -> DataFrame:
    """Stops, median and best stop per team and season, without race suspensions."""
    stops = stops_by_car(pit_stops).where(F.col("milliseconds") < max_ms)
    return (stops.join(car_teams(results), CAR).join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
            .groupBy("race_year", F.col("constructorId").alias("constructor_id"))
            .agg(F.count(F.lit(1)).alias("stops"), F.median("milliseconds").cast("double").alias("median_ms"),
                 F.min("milliseconds").alias("best_ms")))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return stop_summary(RawTables(spark, root).pit_stops)


def team_pit_performance(spark: SparkSession, root: str, max_ms: int = 60_000) -> DataFrame:
    raw = RawTables(spark, root)
    return crew_performance(raw.pit_stops, raw.results, raw.races, max_ms)


PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, sum(milliseconds)::BIGINT AS total_ms,
       min(milliseconds) AS fastest_ms, max(milliseconds) AS slowest_ms, max(lap) AS last_stop_lap
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId
"""

TEAM_PIT_PERFORMANCE_SQL = """
WITH t AS (SELECT raceId, driverId, min(constructorId) AS constructorId
           FROM (SELECT DISTINCT * FROM results) GROUP BY raceId, driverId
           HAVING count(DISTINCT constructorId) = 1)
SELECT ra.year AS race_year, t.constructorId AS constructor_id, count(*) AS stops,
       quantile_cont(p.milliseconds, 0.5)::DOUBLE AS median_ms, min(p.milliseconds) AS best_ms
FROM (SELECT DISTINCT * FROM pit_stops) p JOIN t ON t.raceId = p.raceId AND t.driverId = p.driverId
JOIN races ra ON ra.raceId = p.raceId
WHERE p.milliseconds < 60000 GROUP BY ALL
"""
