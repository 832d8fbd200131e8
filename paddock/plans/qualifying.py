"""Qualifying reports: season records and qualifying against the race."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.dedupe import dedupe_raw
from paddock.operators.laps import CAR
from paddock.sources.readers import RawTables

# Qualifying lap times are m:ss.mmm.
_LAP = r"^([0-9]):([0-9]{2})\.([0-9]{3})\z"


def lap_ms(text: Column | str) -> Column:
    """A ``m:ss.mmm`` lap time in milliseconds; NULL for NULL, empty, marker or unreadable text."""
    t = F.col(text) if isinstance(text, str) else text
    val = (F.regexp_extract(t, _LAP, 1).try_cast("bigint") * 60_000 + F.regexp_extract(t, _LAP, 2).try_cast("bigint") * 1000
           + F.regexp_extract(t, _LAP, 3).try_cast("bigint"))
    return F.when(t.rlike(_LAP), val)


def _has_time(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != "\\N")


def season_records(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Sessions, poles, front-row starts and final-session runs per driver and season."""
    q = dedupe_raw(qualifying, "qualifying").join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
    return (q.groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("position") == 1).alias("poles"),
                 F.count_if(F.col("position").isin(1, 2)).alias("front_row"),
                 F.count_if(_has_time("q3")).alias("q3_runs")))


def versus_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Best qualifying position and lap against grid slot and finish, per car in both tables.

    Re-sent rows cannot change a minimum, so they stay in.
    """
    q = (qualifying.groupBy(*CAR)
         .agg(F.min("position").alias("quali_position"),
              F.least(F.min(lap_ms("q1")), F.min(lap_ms("q2")), F.min(lap_ms("q3"))).alias("best_q_ms")))
    r = (results.groupBy(*CAR)
         .agg(F.min("grid").alias("grid"), F.min("position").alias("position")))
    return q.join(r, CAR).select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                                 "quali_position", "best_q_ms", "grid", "position")


def pole_positions(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return season_records(raw.qualifying, raw.races)


def qualifying_vs_race(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return versus_race(raw.qualifying, raw.results)


POLE_POSITIONS_SQL = """
SELECT ra.year AS race_year, q.driverId AS driver_id, count(*) AS sessions,
       count(*) FILTER (WHERE q.position = 1) AS poles, count(*) FILTER (WHERE q.position IN (1, 2)) AS front_row,
       count(*) FILTER (WHERE q.q3 IS NOT NULL AND q.q3 <> '' AND q.q3 <> '\\N') AS q3_runs
FROM (SELECT DISTINCT * FROM qualifying) q JOIN races ra ON ra.raceId = q.raceId GROUP BY ALL
"""

_QMS = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{2}}\\.[0-9]{{3}}') THEN "
        "CAST(split_part({c}, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part({c}, ':', 2), '.', '') AS BIGINT) END")

QUALIFYING_VS_RACE_SQL = f"""
WITH q AS (SELECT raceId, driverId, min(position) AS quali_position,
                  least(min({_QMS.format(c='q1')}), min({_QMS.format(c='q2')}), min({_QMS.format(c='q3')})) AS best_q_ms
           FROM (SELECT DISTINCT * FROM qualifying) GROUP BY raceId, driverId),
r AS (SELECT raceId, driverId, min(grid) AS grid, min(position) AS position
      FROM (SELECT DISTINCT * FROM results) GROUP BY raceId, driverId)
SELECT q.raceId AS race_id, q.driverId AS driver_id, quali_position, best_q_ms, grid, position
FROM q JOIN r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""
