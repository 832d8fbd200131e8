"""Teammate comparisons in races and qualifying sessions.

A team enters a handful of cars per race, so the pairs are formed inside each (race,
constructor) group by a self-join on that key; the group size is bounded by the cars a
team runs, never by the size of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.entries import known_results
from paddock.sources.readers import RawTables


def head_to_head(places: DataFrame, together: str) -> DataFrame:
    """Pairwise season counts from one row per (race_year, raceId, constructorId, driverId, place)."""
    a = places.select("race_year", "raceId", "constructorId", F.col("driverId").alias("driver_a"),
                      F.col("place").alias("pa"))
    b = places.select("raceId", "constructorId", F.col("driverId").alias("driver_b"), F.col("place").alias("pb"))
    pairs = a.join(b, ["raceId", "constructorId"]).where(F.col("driver_a") < F.col("driver_b"))
    return (pairs.groupBy("race_year", F.col("constructorId").alias("constructor_id"), "driver_a", "driver_b")
            .agg(F.count(F.lit(1)).alias(together), F.count_if(F.col("pa") < F.col("pb")).alias("a_ahead"),
                 F.count_if(F.col("pb") < F.col("pa")).alias("b_ahead")))


def race_places(entries: DataFrame) -> DataFrame:
    """Each driver's best finishing order per race and team."""
    return (entries.where(F.col("constructorId").isNotNull())
            .groupBy("race_year", "raceId", "constructorId", "driverId").agg(F.min("place").alias("place")))


def quali_places(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's best qualifying position per race and team."""
    q = qualifying.join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
    return (q.where(F.col("constructorId").isNotNull())
            .groupBy("race_year", "raceId", "constructorId", "driverId").agg(F.min("position").alias("place")))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return head_to_head(race_places(known_results(raw.results, raw.races)), "races_together")


def qualifying_teammate_battle(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return head_to_head(quali_places(raw.qualifying, raw.races), "sessions_together")


TEAMMATE_HEAD_TO_HEAD_SQL = """
WITH p AS (SELECT ra.year AS race_year, r.raceId, r.constructorId, r.driverId,
                  min(TRY_CAST(r.positionOrder AS INT)) AS place
           FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
           WHERE r.constructorId IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races_together, count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
       count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
"""

QUALIFYING_TEAMMATE_BATTLE_SQL = """
WITH p AS (SELECT ra.year AS race_year, q.raceId, q.constructorId, q.driverId, min(q.position) AS place
           FROM (SELECT DISTINCT * FROM qualifying) q JOIN races ra ON ra.raceId = q.raceId
           WHERE q.constructorId IS NOT NULL GROUP BY ALL)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS sessions_together, count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
       count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY ALL
"""
