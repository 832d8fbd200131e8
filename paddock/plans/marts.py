"""Presentation tables: denormalised race results and the season standings.

``race_results`` joins the processed results with races, circuits, drivers and teams;
``standings`` sums points and counts wins per season and group, then ranks within the
season. Standings read the published race results, so the three tables form one pipeline.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import audit_time
from paddock.lake import Lake
from paddock.plans.ingest import to_processed
from paddock.session import scratch_path
from paddock.sources.readers import RawTables
from paddock.sources.sinks import create_database, publish_table

RACE_RESULTS_COLUMNS = ["race_year", "race_date", "race_name", "track_venue", "driver_name",
                        "driver_nationality", "driver_number", "team", "grid", "fastest_lap",
                        "race_time", "points", "position", "created_date"]

DRIVER_KEYS = ["driver_name", "driver_nationality", "team"]
TEAM_KEYS = ["team"]


def race_results_frame(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, created_at: dt.datetime | str | None = None) -> DataFrame:
    """Denormalise processed results with their race, venue, driver and team.

    Inner equality joins: a result whose race, circuit, driver or team is unknown (or NULL)
    drops out; repeated results stay repeated. Each dimension is projected to the columns
    it contributes before its join. Spark picks each join from the measured sizes, and adaptive
    execution splits a hot driver key if it skews a shuffle.
    """
    venues = circuits.select("circuit_id", F.col("location").alias("track_venue"))
    race_dim = (races.select("race_id", "race_year", "race_name", F.col("race_timestamp").alias("race_date"),
                             "circuit_id")
                .join(venues, "circuit_id")
                .drop("circuit_id"))
    driver_dim = drivers.select("driver_id", F.col("name").alias("driver_name"),
                                F.col("nationality").alias("driver_nationality"),
                                F.col("number").alias("driver_number"))
    team_dim = constructors.select("constructor_id", F.col("name").alias("team"))
    facts = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                           F.col("time").alias("race_time"), "points", "position")
    joined = (facts.join(race_dim, "race_id")
              .join(driver_dim, "driver_id")
              .join(team_dim, "constructor_id"))
    return joined.select(*RACE_RESULTS_COLUMNS[:-1], audit_time(created_at).alias("created_date"))


def standings(race_results: DataFrame, keys: list[str]) -> DataFrame:
    """Points, wins and rank per season and group.

    ``total_points`` is the sum of points (NULL when all are NULL), ``wins`` the rows with
    position 1. Rank orders by points descending with NULL last, then wins descending;
    ties share a rank and the next one skips. The aggregate is partial per task before its
    shuffle, so the season-wide window only sorts one row per group.
    """
    totals = (race_results.groupBy("race_year", *keys)
              .agg(F.sum("points").alias("total_points"),
                   F.count_if(F.col("position") == 1).alias("wins")))
    order = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last(),
                                                    F.col("wins").desc())
    return totals.withColumn("rank", F.rank().over(order))


def driver_standings_frame(race_results: DataFrame) -> DataFrame:
    return standings(race_results, DRIVER_KEYS)


def constructors_standings_frame(race_results: DataFrame) -> DataFrame:
    return standings(race_results, TEAM_KEYS)


def race_classification_frame(race_results: DataFrame, race_year: int = 2020,
                              race_name: str = "Abu Dhabi Grand Prix") -> DataFrame:
    """One race's rows, by points descending (NULL last), then grid ascending (NULL first)."""
    return (race_results.where((F.col("race_year") == race_year) & (F.col("race_name") == race_name))
            .orderBy(F.col("points").desc_nulls_last(), F.col("grid").asc_nulls_first()))


def season_frame(standings_df: DataFrame, race_year: int = 2020) -> DataFrame:
    """One season of a published standings table, ranks unchanged."""
    return standings_df.where(F.col("race_year") == race_year)


# -- publishing over a lake ---------------------------------------------------------------

def publish_race_results(spark: SparkSession, lake: Lake, processed: dict[str, DataFrame] | None = None,
                         created_at=None) -> DataFrame:
    """Build race results from the processed tables and publish them; returns the stored table."""
    p = processed or {n: spark.read.parquet(lake.processed_path(n))
                      for n in ("results", "races", "circuits", "drivers", "constructors")}
    df = race_results_frame(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"],
                            created_at)
    return publish_table(spark, df, lake.presentation_db, lake.presentation, "race_results")


STANDINGS = {"driver_standings": driver_standings_frame, "constructors_standings": constructors_standings_frame}


def publish_standings(spark: SparkSession, lake: Lake,
                      tables: tuple[str, ...] = ("driver_standings", "constructors_standings")) -> dict[str, DataFrame]:
    """Build standings tables from the published race results and publish them."""
    rr = spark.read.parquet(lake.presentation_path("race_results"))
    create_database(spark, lake.presentation_db, lake.presentation)
    frames = {name: STANDINGS[name](rr) for name in tables}
    # The tables read the same input and are independent, so their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(publish_table, spark, df, lake.presentation_db, lake.presentation, name)
                   for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def _processed_from_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, root)
    return {n: to_processed(getattr(raw, n), n) for n in
            ("results", "races", "circuits", "drivers", "constructors")}


def _race_results_view(spark: SparkSession, root: str) -> DataFrame:
    """Race results that are not written anywhere, so that a filter reaches the raw tables."""
    p = _processed_from_snapshot(spark, root)
    return race_results_frame(p["results"], p["races"], p["circuits"], p["drivers"], p["constructors"])


def _published_race_results(spark: SparkSession, root: str) -> tuple[Lake, DataFrame]:
    lake = Lake.under(scratch_path(spark, "lake"))
    return lake, publish_race_results(spark, lake, _processed_from_snapshot(spark, root))


# -- queries over raw tables kept as Parquet snapshots ------------------------------------

def race_results(spark: SparkSession, root: str) -> DataFrame:
    """Publish race results built from the raw tables below ``root``; returns the stored table."""
    return _published_race_results(spark, root)[1]


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Publish race results, then the driver standings read from them (all seasons)."""
    lake, _ = _published_race_results(spark, root)
    return publish_standings(spark, lake, ("driver_standings",))["driver_standings"]


def constructors_standings(spark: SparkSession, root: str) -> DataFrame:
    """Publish race results, then the team standings read from them (all seasons)."""
    lake, _ = _published_race_results(spark, root)
    return publish_standings(spark, lake, ("constructors_standings",))["constructors_standings"]


def season_finale(races: DataFrame, race_year: int) -> DataFrame:
    """One row: the name of the season's last race by date (then race id)."""
    return (races.where((F.col("year") == race_year) & F.col("date").isNotNull())
            .orderBy(F.col("date").desc(), F.col("raceId").desc()).limit(1)
            .select(F.col("name").alias("race_name")))


def race_classification(spark: SparkSession, root: str, race_year: int = 2020,
                        race_name: str | None = None) -> DataFrame:
    """The race preview: one race of the race results, ordered by points then grid.

    Without ``race_name`` the season's final race is shown; its name is joined in as a
    one-row table rather than fetched to the driver.
    """
    rr = _race_results_view(spark, root)
    if race_name is not None:
        return race_classification_frame(rr, race_year, race_name)
    finale = season_finale(RawTables(spark, root).races, race_year)
    return (rr.where(F.col("race_year") == race_year).join(finale, "race_name")
            .select(*RACE_RESULTS_COLUMNS)
            .orderBy(F.col("points").desc_nulls_last(), F.col("grid").asc_nulls_first()))


def driver_season_standings(spark: SparkSession, root: str, race_year: int = 2020) -> DataFrame:
    """One season of the driver standings, built from that season's races alone."""
    return season_frame(driver_standings_frame(_race_results_view(spark, root)), race_year)


def constructor_season_standings(spark: SparkSession, root: str, race_year: int = 2020) -> DataFrame:
    """One season of the team standings, built from that season's races alone."""
    return season_frame(constructors_standings_frame(_race_results_view(spark, root)), race_year)


DRIVER_STANDINGS_SQL = """
WITH rr AS (
  SELECT ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name,
         d.nationality AS driver_nationality, co.name AS team, r.points, r.position
  FROM results r
  JOIN races ra ON ra.raceId = r.raceId
  JOIN circuits ci ON ci.circuitId = ra.circuitid
  JOIN drivers d ON d.driverId = r.driverId
  JOIN constructors co ON co.constructorId = r.constructorId),
totals AS (
  SELECT race_year, driver_name, driver_nationality, team,
         sum(points)::DOUBLE AS total_points, count(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM totals
"""

CONSTRUCTORS_STANDINGS_SQL = """
WITH rr AS (
  SELECT ra.year AS race_year, co.name AS team, r.points, r.position
  FROM results r
  JOIN races ra ON ra.raceId = r.raceId
  JOIN circuits ci ON ci.circuitId = ra.circuitid
  JOIN drivers d ON d.driverId = r.driverId
  JOIN constructors co ON co.constructorId = r.constructorId),
totals AS (
  SELECT race_year, team, sum(points)::DOUBLE AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins
  FROM rr GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank
FROM totals
"""

DRIVER_SEASON_STANDINGS_SQL = f"SELECT * FROM ({DRIVER_STANDINGS_SQL}) WHERE race_year = 2020"
CONSTRUCTOR_SEASON_STANDINGS_SQL = f"SELECT * FROM ({CONSTRUCTORS_STANDINGS_SQL}) WHERE race_year = 2020"
