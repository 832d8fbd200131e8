"""Race strategy: the undercut (pitting before the car just ahead to gain its place), and the race around each stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.laps import CAR, dealt, laps_by_car, stops_by_car
from paddock.sources.readers import RawTables


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, window: int = 5) -> DataFrame:
    """Undercut attempts and their outcome.

    An attempt is a pit stop by a car on lap L while, at the end of lap L-1, it ran directly
    behind a rival (one place back), and the rival then pitted within ``window`` laps after
    L. The outcome compares both cars one lap after the rival's stop: ``gained`` is true when
    the car that stopped first is now ahead. Every step is an equality join on (race, lap,
    position) or (race, driver), so each stop meets only the one car ahead of it.
    """
    laps = laps_by_car(lap_times).select("raceId", "driverId", "lap", "position")
    stop_laps = stops_by_car(pit_stops, like=lap_times).select("raceId", "driverId", "lap").dropDuplicates()
    before = laps.select("raceId", "driverId", (F.col("lap") + 1).alias("stop_lap"),
                         F.col("position").alias("position_before"))
    attempts = (stop_laps.withColumnRenamed("lap", "stop_lap").join(before, ["raceId", "driverId", "stop_lap"])
                .where(F.col("position_before") > 1))
    ahead = laps.select("raceId", (F.col("lap") + 1).alias("stop_lap"), F.col("driverId").alias("rival_id"),
                        F.col("position").alias("rival_position_before"))
    attempts = attempts.join(ahead, ["raceId", "stop_lap"]).where(
        F.col("rival_position_before") == F.col("position_before") - 1)
    rival_stops = stop_laps.select("raceId", F.col("driverId").alias("rival_id"), F.col("lap").alias("rival_stop_lap"))
    answered = (attempts.join(rival_stops, ["raceId", "rival_id"])
                .where((F.col("rival_stop_lap") > F.col("stop_lap"))
                       & (F.col("rival_stop_lap") <= F.col("stop_lap") + window))
                .groupBy("raceId", "driverId", "stop_lap", "position_before", "rival_id", "rival_position_before")
                .agg(F.min("rival_stop_lap").alias("rival_stop_lap")))
    after = laps.select("raceId", "driverId", (F.col("lap") - 1).alias("rival_stop_lap"),
                        F.col("position").alias("position_after"))
    rival_after = laps.select("raceId", F.col("driverId").alias("rival_id"), (F.col("lap") - 1).alias("rival_stop_lap"),
                              F.col("position").alias("rival_position_after"))
    out = (answered.join(after, ["raceId", "driverId", "rival_stop_lap"], "left")
           .join(rival_after, ["raceId", "rival_id", "rival_stop_lap"], "left"))
    return out.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "rival_id", "stop_lap",
                      "rival_stop_lap", "position_before", "rival_position_before", "position_after",
                      "rival_position_after",
                      (F.col("position_after") < F.col("rival_position_after")).alias("gained"))


def race_states(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """For every pit stop and other car, the last lap that car had finished when the stop was made.

    All cars start their clocks together; a stop happens at the end of its lap. Each lap is current from its
    end to the end of the car's next one, so a stop meets one lap per car and no latest one has to be picked
    afterwards. Laps and stops are dealt out by race once, and every step stays within its race.
    """
    laps = dealt(lap_times, "raceId").dropDuplicates([*CAR, "lap"])
    stops = dealt(pit_stops, "raceId", like=lap_times).dropDuplicates([*CAR, "stop"]).select(*CAR, "stop", "lap")
    car = Window.partitionBy(*CAR).orderBy("lap")
    clock = laps.withColumn("at", F.sum("milliseconds").over(car)).withColumn("until", F.lead("at").over(car))
    moments = stops.join(clock.select(*CAR, "lap", F.col("at").alias("moment")), [*CAR, "lap"]).drop("lap")
    other = clock.select("raceId", F.col("driverId").alias("other_driver_id"), "lap", "position", "at", "until")
    current = (F.col("at") <= F.col("moment")) & (F.col("until").isNull() | (F.col("moment") < F.col("until")))
    return (moments.join(other, "raceId").where(current & (F.col("other_driver_id") != F.col("driverId")))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "other_driver_id", "lap", "position",
                    (F.col("moment") - F.col("at")).alias("since_ms")))


def race_state_at_stop(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return race_states(raw.lap_times, raw.pit_stops)


def undercut_analysis(spark: SparkSession, root: str, window: int = 5) -> DataFrame:
    raw = RawTables(spark, root)
    return undercuts(raw.lap_times, raw.pit_stops, window)


UNDERCUT_ANALYSIS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times),
s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
a AS (SELECT s.raceId, s.driverId, s.lap AS stop_lap, b.position AS position_before, r.driverId AS rival_id,
             r.position AS rival_position_before
      FROM s JOIN l b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
      JOIN l r ON r.raceId = s.raceId AND r.lap = s.lap - 1 AND r.position = b.position - 1
      WHERE b.position > 1),
x AS (SELECT a.*, min(rs.lap) AS rival_stop_lap FROM a
      JOIN s rs ON rs.raceId = a.raceId AND rs.driverId = a.rival_id AND rs.lap > a.stop_lap AND rs.lap <= a.stop_lap + 5
      GROUP BY ALL)
SELECT x.raceId AS race_id, x.driverId AS driver_id, x.rival_id, x.stop_lap, x.rival_stop_lap, x.position_before,
       x.rival_position_before, p.position AS position_after, q.position AS rival_position_after,
       p.position < q.position AS gained
FROM x LEFT JOIN l p ON p.raceId = x.raceId AND p.driverId = x.driverId AND p.lap = x.rival_stop_lap + 1
LEFT JOIN l q ON q.raceId = x.raceId AND q.driverId = x.rival_id AND q.lap = x.rival_stop_lap + 1
"""

RACE_STATE_AT_STOP_SQL = """
WITH l AS (SELECT *, sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap)::BIGINT AS at
           FROM (SELECT DISTINCT * FROM lap_times)),
s AS (SELECT p.raceId, p.driverId, p.stop, l.at AS moment
      FROM (SELECT DISTINCT * FROM pit_stops) p JOIN l USING (raceId, driverId, lap))
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, o.driverId AS other_driver_id, max(o.lap) AS lap,
       arg_max_null(o.position, o.lap) AS position, s.moment - arg_max(o.at, o.lap) AS since_ms
FROM s JOIN l o ON o.raceId = s.raceId AND o.driverId <> s.driverId AND o.at <= s.moment
GROUP BY s.raceId, s.driverId, s.stop, s.moment, o.driverId
"""
