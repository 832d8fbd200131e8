"""Championships by id: season tables, champions, progression, leaders and form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.entries import dated, driver_races, race_entries, ranked
from paddock.operators.sequences import positions, trailing
from paddock.sources.readers import RawTables

def _pts0():
    """Points with NULL counted as 0."""
    return F.coalesce(F.col("points"), F.lit(0.0))


def driver_table(entries: DataFrame) -> DataFrame:
    """Points, wins, podiums, starts and rank per season and driver id."""
    agg = (entries.groupBy("race_year", "driverId")
           .agg(F.sum(_pts0()).cast("double").alias("points"),
                F.count_if(F.col("position") == 1).alias("wins"),
                F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                F.countDistinct("raceId").alias("starts"))
           .withColumnRenamed("driverId", "driver_id"))
    return ranked(agg, "race_year", "points", "wins")


def champions(table: DataFrame) -> DataFrame:
    """Rank-1 drivers of each season with their margin over the best driver ranked below."""
    w = Window.partitionBy("race_year")
    runner_up = F.max(F.when(F.col("rank") > 1, F.col("points"))).over(w)
    return (table.withColumn("_next", runner_up).where(F.col("rank") == 1)
            .select("race_year", "driver_id", "points", (F.col("points") - F.col("_next")).alias("margin")))


def progression(entries: DataFrame) -> DataFrame:
    """Running season points of each driver after each of their races, in (date, race) order."""
    per_race = driver_races(dated(entries))
    w = (Window.partitionBy("race_year", "driverId").orderBy("race_date", "raceId")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_race.select("race_year", F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"),
                           "race_date", F.sum("race_points").over(w).alias("points_to_date"))


def leaders_by_date(entries: DataFrame) -> DataFrame:
    """The championship leaders after every race day of each season.

    Totals only grow, so the leading total after day D is the running maximum, over the
    season's days up to D, of the totals of drivers who raced on each day. A driver leads
    on every day from one of their race days up to (not including) their next one on which
    their unchanged total equals the leading total; that is an equality join on (season,
    total) restricted to the driver's interval, so no driver-by-day grid is built.
    """
    per_day = (driver_races(dated(entries)).groupBy("race_year", "driverId", "race_date")
               .agg(F.sum("race_points").alias("day_points")))
    by_driver = Window.partitionBy("race_year", "driverId").orderBy("race_date")
    running = (per_day.withColumn("total", F.sum("day_points").over(
        by_driver.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("until", F.lead("race_date").over(by_driver)))
    day_best = running.groupBy("race_year", "race_date").agg(F.max("total").alias("_best"))
    season = Window.partitionBy("race_year").orderBy("race_date").rowsBetween(Window.unboundedPreceding,
                                                                               Window.currentRow)
    leading = day_best.select("race_year", "race_date", F.max("_best").over(season).alias("leader_points"))
    spans = running.select("race_year", "driverId", F.col("race_date").alias("since"), "until",
                           F.col("total").alias("leader_points"))
    hit = leading.join(spans, ["race_year", "leader_points"]).where(
        (F.col("race_date") >= F.col("since")) & (F.col("until").isNull() | (F.col("race_date") < F.col("until"))))
    return hit.select("race_year", "race_date", F.col("driverId").alias("driver_id"), "leader_points")


def constructor_table(entries: DataFrame) -> DataFrame:
    """Points, wins, one-two finishes and rank per season and constructor id."""
    per_race = (entries.where(F.col("constructorId").isNotNull())
                .groupBy("race_year", "constructorId", "raceId")
                .agg(F.sum(_pts0()).alias("p"), F.count_if(F.col("position") == 1).alias("w"),
                     (F.max(F.col("position") == 1) & F.max(F.col("position") == 2)).alias("one_two")))
    agg = (per_race.groupBy("race_year", "constructorId")
           .agg(F.sum("p").cast("double").alias("points"), F.sum("w").cast("bigint").alias("wins"),
                F.count_if("one_two").alias("one_twos"))
           .withColumnRenamed("constructorId", "constructor_id"))
    return ranked(agg, "race_year", "points", "wins")


def by_nationality(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points, wins and driver counts per season and normalised driver nationality."""
    nat = drivers.select("driverId", F.lower(F.trim(F.col("nationality"))).alias("nationality"))
    return (entries.join(nat, "driverId").groupBy("race_year", "nationality")
            .agg(F.countDistinct("driverId").alias("drivers"), F.sum(_pts0()).cast("double").alias("points"),
                 F.count_if(F.col("position") == 1).alias("wins")))


def form(entries: DataFrame, races_back: int = 5) -> DataFrame:
    """Mean race points over each driver's latest ``races_back`` races up to each race.

    Careers are numbered per calendar year with year offsets, and each race is sent to the
    positions whose trailing window holds it, so the hot driver's career is spread over
    many tasks.
    """
    per_race = positions(driver_races(dated(entries)), "driverId", "race_date", "raceId")
    windows = trailing(per_race, "driverId", "seq", "race_points", races_back)
    return windows.select(F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"), "race_date",
                          F.col("_n").cast("int").alias("races_in_window"), F.col("_mean").alias("form_points"))


def title_clinches(entries: DataFrame, races: DataFrame) -> DataFrame:
    """The race after which each season's drivers' title was mathematically certain.

    The season's champion (rank 1 by points, then wins) is fixed from the final table of the dated races, the ones that are counted here.
    After race k of the season (date order) the title is certain once the champion's total
    exceeds every rival's total plus the most points still available: races left times the
    most points a single entry scored that season. Totals only grow, so the best rival
    total after k is a running maximum over race-level maxima; nothing is built per driver
    and race pair. Seasons never certain before the end (including shared titles) report
    their last race.
    """
    e = dated(entries)
    champs = (champions(driver_table(e)).groupBy("race_year")
              .agg(F.min("driver_id").alias("champion"), F.count(F.lit(1)).alias("_n_champs")))
    seq = (races.where(F.col("date").isNotNull())
           .select(F.col("year").alias("race_year"), "raceId", F.col("date").alias("race_date")))
    order = Window.partitionBy("race_year").orderBy("race_date", "raceId")
    seq = (seq.withColumn("k", F.row_number().over(order))
           .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("race_year"))))
    scale = e.groupBy("race_year").agg(F.max(_pts0()).cast("double").alias("max_entry_points"))
    run = (Window.partitionBy("race_year", "driverId").orderBy("race_date", "raceId")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = (driver_races(e).withColumn("total", F.sum("race_points").over(run))
              .join(champs, "race_year").join(seq.select("raceId", "k"), "raceId"))
    per_k = (totals.groupBy("race_year", "k")
             .agg(F.max(F.when(F.col("driverId") == F.col("champion"), F.col("total"))).alias("c"),
                  F.max(F.when(F.col("driverId") != F.col("champion"), F.col("total"))).alias("r")))
    upto = Window.partitionBy("race_year").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    status = (seq.join(per_k, ["race_year", "k"], "left").join(champs, "race_year").join(scale, "race_year")
              .withColumn("champion_points", F.coalesce(F.max("c").over(upto), F.lit(0.0)))
              .withColumn("rival_best", F.coalesce(F.max("r").over(upto), F.lit(0.0)))
              .withColumn("points_left", (F.col("n") - F.col("k")) * F.col("max_entry_points"))
              .withColumn("certain", (F.col("k") == F.col("n")) | (
                  (F.col("_n_champs") == 1)
                  & (F.col("champion_points") > F.col("rival_best") + F.col("points_left")))))
    first = status.where("certain").groupBy("race_year").agg(F.min("k").alias("k"))
    return (status.join(first, ["race_year", "k"])
            .select("race_year", F.col("champion").alias("driver_id"), F.col("raceId").alias("race_id"),
                    "race_date", (F.col("n") - F.col("k")).alias("races_left"), "champion_points",
                    "rival_best", "points_left"))


# -- queries over raw tables kept as Parquet snapshots ------------------------------------

def _entries(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return race_entries(raw.results, raw.races)


def driver_championship(spark: SparkSession, root: str) -> DataFrame:
    return driver_table(_entries(spark, root))


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    return champions(driver_table(_entries(spark, root)))


def championship_progression(spark: SparkSession, root: str) -> DataFrame:
    return progression(_entries(spark, root))


def championship_leader_by_date(spark: SparkSession, root: str) -> DataFrame:
    return leaders_by_date(_entries(spark, root))


def constructor_championship(spark: SparkSession, root: str) -> DataFrame:
    return constructor_table(_entries(spark, root))


def points_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    return by_nationality(_entries(spark, root), RawTables(spark, root).drivers)


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return form(_entries(spark, root))


def title_clinch_race(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return title_clinches(race_entries(raw.results, raw.races), raw.races)


# -- reference SQL ------------------------------------------------------------------------

_E = """(SELECT r.*, ra.year AS race_year, ra.date AS race_date
         FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId)"""

DRIVER_CHAMPIONSHIP_SQL = f"""
WITH t AS (SELECT race_year, driverId AS driver_id, coalesce(sum(points), 0)::DOUBLE AS points,
                  count(*) FILTER (WHERE position = 1) AS wins,
                  count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
                  count(DISTINCT raceId) AS starts
           FROM {_E} GROUP BY race_year, driverId)
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC)::INT AS rank FROM t
"""

SEASON_CHAMPIONS_SQL = f"""
WITH c AS ({DRIVER_CHAMPIONSHIP_SQL})
SELECT race_year, driver_id, points,
       points - (SELECT max(points) FROM c d WHERE d.race_year = c.race_year AND d.rank > 1) AS margin
FROM c WHERE rank = 1
"""

CHAMPIONSHIP_PROGRESSION_SQL = f"""
WITH d AS (SELECT race_year, driverId, raceId, race_date, sum(coalesce(points, 0))::DOUBLE AS p
           FROM {_E} WHERE race_date IS NOT NULL GROUP BY ALL)
SELECT race_year, driverId AS driver_id, raceId AS race_id, race_date,
       sum(p) OVER (PARTITION BY race_year, driverId ORDER BY race_date, raceId
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date
FROM d
"""

CHAMPIONSHIP_LEADER_BY_DATE_SQL = f"""
WITH d AS (SELECT race_year, driverId, race_date, sum(coalesce(points, 0))::DOUBLE AS p
           FROM {_E} WHERE race_date IS NOT NULL GROUP BY ALL),
days AS (SELECT DISTINCT race_year, race_date FROM d),
tot AS (SELECT days.race_year, days.race_date, d.driverId, sum(d.p) AS total
        FROM days JOIN d ON d.race_year = days.race_year AND d.race_date <= days.race_date
        GROUP BY ALL)
SELECT race_year, race_date, driverId AS driver_id, total AS leader_points FROM tot
WHERE total = (SELECT max(total) FROM tot t WHERE t.race_year = tot.race_year AND t.race_date = tot.race_date)
"""

CONSTRUCTOR_CHAMPIONSHIP_SQL = f"""
WITH e AS (SELECT * FROM {_E} WHERE constructorId IS NOT NULL),
t AS (SELECT race_year, constructorId AS constructor_id, coalesce(sum(points), 0)::DOUBLE AS points,
             count(*) FILTER (WHERE position = 1) AS wins,
             (SELECT count(*) FROM (SELECT raceId FROM e e2 WHERE e2.race_year = e.race_year
                AND e2.constructorId = e.constructorId GROUP BY raceId
                HAVING bool_or(position = 1) AND bool_or(position = 2))) AS one_twos
      FROM e GROUP BY race_year, constructorId)
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC)::INT AS rank FROM t
"""

POINTS_BY_NATIONALITY_SQL = f"""
SELECT e.race_year, lower(trim(d.nationality)) AS nationality, count(DISTINCT e.driverId) AS drivers,
       coalesce(sum(e.points), 0)::DOUBLE AS points, count(*) FILTER (WHERE e.position = 1) AS wins
FROM {_E} e JOIN drivers d ON d.driverId = e.driverId GROUP BY ALL
"""

ROLLING_FORM_SQL = f"""
WITH d AS (SELECT driverId, raceId, race_date, sum(coalesce(points, 0))::DOUBLE AS p
           FROM {_E} WHERE race_date IS NOT NULL GROUP BY ALL)
SELECT driverId AS driver_id, raceId AS race_id, race_date,
       count(*) OVER w::INT AS races_in_window, avg(p) OVER w AS form_points
FROM d WINDOW w AS (PARTITION BY driverId ORDER BY race_date, raceId ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
