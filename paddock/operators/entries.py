"""Race entries: result rows with re-sent copies removed, joined to their race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import place_number


def known_results(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every result row whose race is known, with the race's season and date; re-sent rows stay in.

    Adds ``race_year``, ``race_date``, ``round``, ``circuitid``, ``race_name`` and ``place``
    (``positionOrder`` read as a number). Enough for minima, maxima and distinct values, which
    re-sent rows cannot change.
    """
    race_cols = races.select("raceId", F.col("year").alias("race_year"), F.col("date").alias("race_date"),
                             "round", "circuitid", F.col("name").alias("race_name"))
    return results.join(race_cols, "raceId").withColumn("place", place_number("positionOrder"))


def race_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """``known_results`` with one row per distinct ``resultId``.

    Copies of a result share its race, so results are partitioned once by race: the de-duplication
    on (race, result) and a shuffled join on the race both use that one shuffle.
    """
    return known_results(results.repartition("raceId").dropDuplicates(["raceId", "resultId"]), races)


def dated(entries: DataFrame) -> DataFrame:
    """Entries of races with a known date (sequence reports order races by date)."""
    return entries.where(F.col("race_date").isNotNull())


def driver_races(entries: DataFrame) -> DataFrame:
    """One row per driver and race: season, date, points (NULL as 0), won, best place, team.

    The input is first reduced to one row per driver and race, so per-driver sequences
    later sort races, not result rows.
    """
    return (entries.groupBy("driverId", "raceId", "race_year", "race_date")
            .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0))).cast("double").alias("race_points"),
                 F.max(F.col("position") == 1).alias("won"),
                 F.min("place").alias("place"),
                 F.min("constructorId").alias("constructorId")))


def ranked(df: DataFrame, season: str, points: str, wins: str) -> DataFrame:
    """Add ``rank`` within each season by points then wins, both descending; ties share a rank."""
    w = Window.partitionBy(season).orderBy(F.col(points).desc_nulls_last(), F.col(wins).desc())
    return df.withColumn("rank", F.rank().over(w))
