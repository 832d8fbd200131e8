"""Reports that combine several tables: car reports, race documents and causes of retirement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, place_number
from paddock.operators.dedupe import dedupe_raw
from paddock.operators.entries import race_entries
from paddock.operators.laps import CAR, laps_by_car, stops_by_car
from paddock.session import scratch_path
from paddock.sources.readers import RawTables, read_parquet


def car_lines(results: DataFrame, races: DataFrame, qualifying: DataFrame, pit_stops: DataFrame,
              lap_times: DataFrame) -> DataFrame:
    """Qualifying, grid, finish, pit stops, laps led and best lap for every result row.

    Each source is first reduced to one row per car, so the final joins are one-to-one
    on (race, driver) and never multiply rows.
    """
    entries = race_entries(results, races).select("resultId", *CAR, "grid", "position")
    q = qualifying.groupBy(*CAR).agg(F.min("position").alias("quali_position"))
    p = (stops_by_car(pit_stops).groupBy(*CAR)
         .agg(F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("pit_ms")))
    lap = (laps_by_car(lap_times).groupBy(*CAR)
           .agg(F.count_if(F.col("position") == 1).alias("laps_led"), F.min("milliseconds").alias("best_lap_ms")))
    out = entries.join(q, CAR, "left").join(p, CAR, "left").join(lap, CAR, "left")
    return out.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"), "grid", "position", "quali_position",
                      F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                      F.coalesce("pit_ms", F.lit(0)).cast("bigint").alias("pit_ms"),
                      F.coalesce("laps_led", F.lit(0)).cast("bigint").alias("laps_led"), "best_lap_ms")


def documents(races: DataFrame, circuits: DataFrame, results: DataFrame, drivers: DataFrame,
              constructors: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One nested row per race: its entries in finishing order, each with its pit stops.

    Lists are collected per car and then per race, which bounds each by one race's field. Lists without
    anything to hold are empty; unknown drivers, teams and circuits have no name.
    """
    stop = F.struct(F.col("stop").cast("int").alias("number"), "stop", "lap", "milliseconds")
    stops = (stops_by_car(pit_stops).groupBy(*CAR).agg(F.array_sort(F.collect_list(stop)).alias("stops"))
             .select(*CAR, F.transform("stops", lambda s: F.struct(s.lap.alias("lap"), s.milliseconds.alias("milliseconds"))).alias("stops")))
    names = drivers.select("driverId", full_name("name.forename", "name.surname").alias("driver_name"))
    teams = constructors.select("constructorId", F.col("name").alias("team"))
    cars = (dedupe_raw(results, "results").join(names, "driverId", "left").join(teams, "constructorId", "left")
            .join(stops, CAR, "left"))
    entry = F.struct(F.col("resultId").alias("result_id"), F.col("driverId").alias("driver_id"), "driver_name", "team", "grid",
                     "position", "points", F.coalesce("stops", F.array()).alias("stops"))
    placed = F.struct(place_number("positionOrder").alias("place"), "resultId", entry.alias("entry"))
    entries = (cars.groupBy("raceId").agg(F.array_sort(F.collect_list(placed)).alias("entries"))
               .select("raceId", F.transform("entries", lambda e: e.entry).alias("entries")))
    venues = circuits.select(F.col("circuitId").alias("circuitid"), F.col("name").alias("circuit_name"))
    return (races.join(venues, "circuitid", "left").join(entries, "raceId", "left")
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("name").alias("race_name"),
                    F.col("date").alias("race_date"), "circuit_name", F.coalesce("entries", F.array()).alias("entries")))


def publish_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write race documents as JSON, one per line in one folder per season, and return them as stored."""
    docs.repartitionByRange("race_year", "race_id").write.mode("overwrite").partitionBy("race_year").json(path)
    return spark.read.schema(docs.schema).json(path).select(*docs.columns)


def race_documents(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    docs = documents(raw.races, raw.circuits, raw.results, raw.drivers, raw.constructors, raw.pit_stops)
    return publish_documents(spark, docs, scratch_path(spark, "race_documents"))


def retirements(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    """Retired cars per season, team and cause; codes whose texts differ in case or outer spaces count together.

    A retirement whose code has no text keeps a NULL cause.
    """
    retired = race_entries(results.where((F.col("positionText") == "R") & F.col("constructorId").isNotNull()), races)
    causes = status.select(F.col("statusId").cast("string").alias("statusId"), F.lower(F.trim("status")).alias("cause"))
    return (retired.join(causes, "statusId", "left").groupBy("race_year", F.col("constructorId").alias("constructor_id"), "cause")
            .agg(F.count(F.lit(1)).alias("retirements")))


def retirement_causes(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return retirements(raw.results, raw.races, read_parquet(spark, f"{root}/status.parquet"))


def car_race_report(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return car_lines(raw.results, raw.races, raw.qualifying, raw.pit_stops, raw.lap_times)


CAR_RACE_REPORT_SQL = """
WITH e AS (SELECT r.* FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId),
q AS (SELECT raceId, driverId, min(position) AS qp FROM (SELECT DISTINCT * FROM qualifying) GROUP BY ALL),
p AS (SELECT raceId, driverId, count(*) AS stops, sum(milliseconds) AS pit_ms
      FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL),
l AS (SELECT raceId, driverId, count(*) FILTER (WHERE position = 1) AS led, min(milliseconds) AS best
      FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL)
SELECT e.resultId AS result_id, e.raceId AS race_id, e.driverId AS driver_id, e.grid, e.position,
       q.qp AS quali_position, coalesce(p.stops, 0) AS stops, coalesce(p.pit_ms, 0)::BIGINT AS pit_ms,
       coalesce(l.led, 0) AS laps_led, l.best AS best_lap_ms
FROM e LEFT JOIN q ON q.raceId = e.raceId AND q.driverId = e.driverId
LEFT JOIN p ON p.raceId = e.raceId AND p.driverId = e.driverId
LEFT JOIN l ON l.raceId = e.raceId AND l.driverId = e.driverId
"""

RACE_DOCUMENTS_SQL = """
WITH s AS (SELECT raceId, driverId, list({'lap': lap, 'milliseconds': milliseconds} ORDER BY stop::INT) AS stops
           FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL),
e AS (SELECT r.raceId, list({'result_id': r.resultId, 'driver_id': r.driverId, 'driver_name': d.name.forename || ' ' || d.name.surname,
                             'team': c.name, 'grid': r.grid, 'position': r.position, 'points': r.points, 'stops': coalesce(s.stops, [])}
                            ORDER BY r.positionOrder::INT, r.resultId) AS entries
      FROM (SELECT DISTINCT * FROM results) r
      LEFT JOIN drivers d ON d.driverId = r.driverId
      LEFT JOIN constructors c ON c.constructorId = r.constructorId
      LEFT JOIN s ON s.raceId = r.raceId AND s.driverId = r.driverId GROUP BY ALL)
SELECT ra.raceId AS race_id, ra.year AS race_year, ra.name AS race_name, ra.date AS race_date, ci.name AS circuit_name,
       coalesce(e.entries, []) AS entries
FROM races ra LEFT JOIN circuits ci ON ci.circuitId = ra.circuitid LEFT JOIN e ON e.raceId = ra.raceId
"""

RETIREMENT_CAUSES_SQL = """
SELECT ra.year AS race_year, r.constructorId AS constructor_id, lower(trim(s.status)) AS cause, count(*) AS retirements
FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
LEFT JOIN status s ON s.statusId::VARCHAR = r.statusId
WHERE r.positionText = 'R' AND r.constructorId IS NOT NULL GROUP BY ALL
"""
