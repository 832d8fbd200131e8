"""Driver ratings and teammate networks: head-to-head PageRank, skill apart from the car, components, separation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.effects import two_way_effects
from paddock.operators.entries import known_results, race_entries
from paddock.operators.graph import finish_pagerank, hops_from, min_label_components
from paddock.session import shared_root
from paddock.sources.readers import RawTables


def race_places(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver's place per race: the smallest finishing order of their rows there."""
    return (known_results(results, races).groupBy("raceId", "race_date", "driverId")
            .agg(F.min("place").alias("place")))


def teammate_links(results: DataFrame, races: DataFrame) -> DataFrame:
    """Memberships (driver, constructor, season): drivers sharing one are teammates."""
    return (known_results(results, races).where(F.col("constructorId").isNotNull())
            .select("driverId", "constructorId", "race_year").distinct())


def head_to_head_pagerank(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    raw = RawTables(spark, root)
    return finish_pagerank(race_places(raw.results, raw.races))


def rivals_beaten(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driverId``, ``car`` (a team in a season) and ``share`` of the race's other entries placed behind, 0 to 1.

    Entries without a team don't count, nor do races left with one entry.
    """
    field = Window.partitionBy("raceId")
    ahead = F.count(F.lit(1)).over(field.orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    rivals = F.count(F.lit(1)).over(field) - 1
    entries = race_entries(results, races).where(F.col("constructorId").isNotNull())
    return (entries.select("driverId", F.struct("constructorId", "race_year").alias("car"), ahead.alias("_ahead"), rivals.alias("_rivals"))
            .where(F.col("_rivals") > 0)
            .select("driverId", "car", ((F.col("_rivals") + 1 - F.col("_ahead")) / F.col("_rivals")).alias("share")))


def skill_ratings(results: DataFrame, races: DataFrame, penalty: float = 5.0) -> DataFrame:
    """``driver_id``, ``entries`` and ``skill``: the share of rivals that a driver would beat in an average car.

    The share beaten in each race is split into the mean, an effect of the driver and one of the car; ``penalty``
    draws the effects of drivers and cars with few races towards nothing.
    """
    rows = rivals_beaten(results, races).checkpoint()
    mean = rows.agg(F.avg("share")).first()[0] or 0.0
    effects = two_way_effects(rows.withColumn("share", F.col("share") - mean), "driverId", "car", "share", penalty)
    return effects.select(F.col("driverId").alias("driver_id"), "entries", (F.col("effect") + mean).alias("skill"))


def driver_skill_ratings(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    raw = RawTables(spark, root)
    return skill_ratings(raw.results, raw.races)


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    raw = RawTables(spark, root)
    comp = min_label_components(teammate_links(raw.results, raw.races), "driverId", ["constructorId", "race_year"])
    return comp.select(F.col("driverId").alias("driver_id"), F.col("component").alias("component_id"))


def teammate_separation(spark: SparkSession, root: str, source: int = 1) -> DataFrame:
    shared_root(spark)
    raw = RawTables(spark, root)
    hops = hops_from(teammate_links(raw.results, raw.races), "driverId", ["constructorId", "race_year"], source)
    return hops.select(F.col("driverId").alias("driver_id"), "hops")
