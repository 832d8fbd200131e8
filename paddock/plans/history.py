"""Career and race history: careers, winners, gains, reliability, streaks, spells and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import full_name
from paddock.operators.entries import dated, driver_races, race_entries
from paddock.operators.sequences import positions, previous_value, running_sum
from paddock.sources.readers import RawTables

def _pts0():
    """Points with NULL counted as 0."""
    return F.coalesce(F.col("points"), F.lit(0.0))


def driver_careers(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points, retirements and first and last season per driver."""
    names = drivers.select("driverId", full_name("name.forename", "name.surname").alias("driver_name"))
    agg = (entries.groupBy("driverId")
           .agg(F.countDistinct("raceId").alias("starts"), F.count_if(F.col("position") == 1).alias("wins"),
                F.count_if(F.col("position").between(1, 3)).alias("podiums"),
                F.sum(_pts0()).cast("double").alias("points"),
                F.count_if(F.col("position").isNull()).alias("retirements"),
                F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season")))
    return (agg.join(names, "driverId", "left")
            .select(F.col("driverId").alias("driver_id"), "driver_name", "starts", "wins", "podiums", "points",
                    "retirements", "first_season", "last_season"))


def team_careers(entries: DataFrame, constructors: DataFrame) -> DataFrame:
    """Races, entries, drivers used, wins, points and active seasons per constructor id."""
    names = constructors.select("constructorId", F.col("name").alias("team"))
    agg = (entries.where(F.col("constructorId").isNotNull()).groupBy("constructorId")
           .agg(F.countDistinct("raceId").alias("races"), F.count(F.lit(1)).alias("entries"),
                F.countDistinct("driverId").alias("drivers"), F.count_if(F.col("position") == 1).alias("wins"),
                F.sum(_pts0()).cast("double").alias("points"), F.min("race_year").alias("first_season"),
                F.max("race_year").alias("last_season")))
    return (agg.join(names, "constructorId", "left")
            .select(F.col("constructorId").alias("constructor_id"), "team", "races", "entries", "drivers", "wins",
                    "points", "first_season", "last_season"))


def winners(entries: DataFrame) -> DataFrame:
    """Every result with position 1, with its race."""
    return entries.where(F.col("position") == 1).select(
        F.col("raceId").alias("race_id"), "race_year", "race_name", "race_date", F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), F.col("time").alias("race_time"), "milliseconds")


def grid_gains(entries: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season (classified, non-pit-lane starts)."""
    gain = F.col("grid") - F.col("position")
    return (entries.where(F.col("position").isNotNull() & (F.col("grid") > 0))
            .groupBy("race_year", F.col("driverId").alias("driver_id"))
            .agg(F.count(F.lit(1)).alias("finishes"), F.avg(gain).alias("avg_gain"),
                 F.max(gain).alias("best_gain"), F.min(gain).alias("worst_gain")))


def reliability(entries: DataFrame) -> DataFrame:
    """Share of entries not classified, per team and season."""
    return (entries.where(F.col("constructorId").isNotNull())
            .groupBy("race_year", F.col("constructorId").alias("constructor_id"))
            .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("not_classified"))
            .withColumn("dnf_rate", F.col("not_classified") / F.col("entries")))


def streaks(entries: DataFrame) -> DataFrame:
    """Longest run of consecutive race wins per driver, with its first and last race.

    Gaps and islands over each career in (date, race) order: the running count of races not
    won labels each run of wins; runs are summarised with ordinary aggregates and the
    earliest longest run is the smallest (-length, start) pair. Careers are numbered per
    calendar year with year offsets, so no career is processed in a single task.
    """
    races = driver_races(dated(entries)).withColumn("_lost", F.when(F.col("won"), 0).otherwise(1))
    labelled = running_sum(positions(races, "driverId", "race_date", "raceId"),
                           "driverId", "race_date", "raceId", "_lost", "_run")
    runs = (labelled.where("won").groupBy("driverId", "_run")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "raceId")).alias("s"),
                 F.max(F.struct("seq", "raceId")).alias("e")))
    best = (runs.groupBy("driverId")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("s.seq").alias("seq"),
                                F.col("s.raceId").alias("start"), F.col("e.raceId").alias("end"))).alias("b")))
    return best.select(F.col("driverId").alias("driver_id"), (-F.col("b.neg")).cast("int").alias("longest_streak"),
                       F.col("b.start").alias("start_race_id"), F.col("b.end").alias("end_race_id"))


def spells(entries: DataFrame) -> DataFrame:
    """Each driver's career as runs of consecutive races for the same constructor.

    A race starts a new spell when its team differs from the previous race's (an equality
    join on the career position); spells are numbered by a running sum of those starts.
    """
    races = positions(driver_races(dated(entries.where(F.col("constructorId").isNotNull()))),
                      "driverId", "race_date", "raceId")
    flagged = previous_value(races, "driverId", "seq", "constructorId", "_prev").withColumn(
        "_new", F.coalesce((F.col("_prev") != F.col("constructorId")).cast("int"), F.lit(1)))
    labelled = running_sum(flagged, "driverId", "race_date", "raceId", "_new", "spell")
    return (labelled.groupBy("driverId", "spell")
            .agg(F.first("constructorId").alias("constructor_id"),
                 F.min(F.struct("seq", "raceId")).raceId.alias("first_race_id"),
                 F.max(F.struct("seq", "raceId")).raceId.alias("last_race_id"),
                 F.count(F.lit(1)).alias("races"))
            .select(F.col("driverId").alias("driver_id"), F.col("spell").cast("int").alias("spell"), "constructor_id",
                    "first_race_id", "last_race_id", "races"))


def venues(races: DataFrame, circuits: DataFrame, results: DataFrame) -> DataFrame:
    """Races held, seasons and distinct winners per circuit id (unknown circuits included)."""
    held = (races.groupBy(F.col("circuitid").alias("circuit_id"))
            .agg(F.count(F.lit(1)).alias("races"), F.min("year").alias("first_season"),
                 F.max("year").alias("last_season")))
    wins = (results.where(F.col("position") == 1).dropDuplicates(["resultId"])
            .join(races.select("raceId", F.col("circuitid").alias("circuit_id")), "raceId")
            .groupBy("circuit_id").agg(F.countDistinct("driverId").alias("distinct_winners")))
    names = circuits.select(F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"))
    return (held.join(names, "circuit_id", "left").join(wins, "circuit_id", "left")
            .select("circuit_id", "circuit_name", "races", "first_season", "last_season",
                    F.coalesce(F.col("distinct_winners"), F.lit(0)).cast("bigint").alias("distinct_winners")))


def race_lines(entries: DataFrame) -> DataFrame:
    """Field size, classified and retired cars, and winning margin per race."""
    return (entries.groupBy(F.col("raceId").alias("race_id"), "race_year")
            .agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNotNull()).alias("classified"),
                 F.count_if(F.col("position").isNull()).alias("not_classified"),
                 (F.min(F.when(F.col("position") == 2, F.col("milliseconds")))
                  - F.min(F.when(F.col("position") == 1, F.col("milliseconds")))).cast("bigint").alias("margin_ms")))


def debut_ages(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Age in days at the first race and at the first win, per driver with a known birth date.

    Firsts are minima over (date, race id) structs, a partial aggregate per driver, so no
    per-driver ordering of the whole career is needed.
    """
    e = dated(entries).join(drivers.where(F.col("dob").isNotNull()).select("driverId", "dob"), "driverId")
    firsts = (e.groupBy("driverId", "dob")
              .agg(F.min(F.struct("race_date", "raceId")).alias("debut"),
                   F.min(F.when(F.col("position") == 1, F.struct("race_date", "raceId"))).alias("win")))
    return firsts.select(F.col("driverId").alias("driver_id"), F.col("debut.raceId").alias("debut_race_id"),
                         F.col("debut.race_date").alias("debut_date"),
                         F.datediff("debut.race_date", "dob").alias("debut_age_days"),
                         F.col("win.race_date").alias("first_win_date"),
                         F.datediff("win.race_date", "dob").alias("win_age_days"))


# -- queries over raw tables kept as Parquet snapshots ------------------------------------

def _entries(raw: RawTables) -> DataFrame:
    return race_entries(raw.results, raw.races)


def driver_career_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return driver_careers(_entries(raw), raw.drivers)


def constructor_career_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return team_careers(_entries(raw), raw.constructors)


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return winners(race_entries(raw.results.where(F.col("position") == 1), raw.races))


def grid_to_finish_gain(spark: SparkSession, root: str) -> DataFrame:
    return grid_gains(_entries(RawTables(spark, root)))


def dnf_rates(spark: SparkSession, root: str) -> DataFrame:
    return reliability(_entries(RawTables(spark, root)))


def win_streaks(spark: SparkSession, root: str) -> DataFrame:
    return streaks(_entries(RawTables(spark, root)))


def team_spells(spark: SparkSession, root: str) -> DataFrame:
    return spells(_entries(RawTables(spark, root)))


def circuit_history(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return venues(raw.races, raw.circuits, raw.results)


def race_summary(spark: SparkSession, root: str) -> DataFrame:
    return race_lines(_entries(RawTables(spark, root)))


def driver_debut_ages(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return debut_ages(_entries(raw), raw.drivers)


# -- reference SQL ------------------------------------------------------------------------

_E = """(SELECT r.*, ra.year AS race_year, ra.date AS race_date, ra.name AS race_name
         FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId)"""

DRIVER_CAREER_STATS_SQL = f"""
SELECT e.driverId AS driver_id, any_value(d.name.forename || ' ' || d.name.surname) AS driver_name,
       count(DISTINCT e.raceId) AS starts, count(*) FILTER (WHERE e.position = 1) AS wins,
       count(*) FILTER (WHERE e.position BETWEEN 1 AND 3) AS podiums,
       sum(coalesce(e.points, 0))::DOUBLE AS points, count(*) FILTER (WHERE e.position IS NULL) AS retirements,
       min(e.race_year) AS first_season, max(e.race_year) AS last_season
FROM {_E} e LEFT JOIN drivers d ON d.driverId = e.driverId GROUP BY e.driverId
"""

CONSTRUCTOR_CAREER_STATS_SQL = f"""
SELECT e.constructorId AS constructor_id, any_value(c.name) AS team, count(DISTINCT e.raceId) AS races,
       count(*) AS entries, count(DISTINCT e.driverId) AS drivers, count(*) FILTER (WHERE e.position = 1) AS wins,
       sum(coalesce(e.points, 0))::DOUBLE AS points, min(e.race_year) AS first_season,
       max(e.race_year) AS last_season
FROM {_E} e LEFT JOIN constructors c ON c.constructorId = e.constructorId
WHERE e.constructorId IS NOT NULL GROUP BY e.constructorId
"""

RACE_WINNERS_SQL = f"""
SELECT raceId AS race_id, race_year, race_name, race_date, driverId AS driver_id, constructorId AS constructor_id,
       time AS race_time, milliseconds
FROM {_E} WHERE position = 1
"""

GRID_TO_FINISH_GAIN_SQL = f"""
SELECT race_year, driverId AS driver_id, count(*) AS finishes, avg(grid - position)::DOUBLE AS avg_gain,
       max(grid - position)::INT AS best_gain, min(grid - position)::INT AS worst_gain
FROM {_E} WHERE position IS NOT NULL AND grid > 0 GROUP BY race_year, driverId
"""

DNF_RATES_SQL = f"""
SELECT race_year, constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       (count(*) FILTER (WHERE position IS NULL))::DOUBLE / count(*) AS dnf_rate
FROM {_E} WHERE constructorId IS NOT NULL GROUP BY race_year, constructorId
"""

WIN_STREAKS_SQL = f"""
WITH d AS (SELECT driverId, raceId, race_date, bool_or(position = 1) AS won
           FROM {_E} WHERE race_date IS NOT NULL GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY race_date, raceId) AS seq,
             sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (PARTITION BY driverId ORDER BY race_date, raceId
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM d),
runs AS (SELECT driverId, grp, count(*) AS n, arg_min(raceId, seq) AS s, arg_max(raceId, seq) AS e,
                min(seq) AS first_seq
         FROM s WHERE won GROUP BY driverId, grp),
best AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY n DESC, first_seq) AS k FROM runs)
SELECT driverId AS driver_id, n::INT AS longest_streak, s AS start_race_id, e AS end_race_id FROM best WHERE k = 1
"""

TEAM_SPELLS_SQL = f"""
WITH d AS (SELECT driverId, raceId, race_date, min(constructorId) AS team
           FROM {_E} WHERE race_date IS NOT NULL AND constructorId IS NOT NULL GROUP BY ALL),
s AS (SELECT *, row_number() OVER w AS seq,
             CASE WHEN lag(team) OVER w = team THEN 0 ELSE 1 END AS new FROM d
      WINDOW w AS (PARTITION BY driverId ORDER BY race_date, raceId)),
t AS (SELECT *, sum(new) OVER (PARTITION BY driverId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS spell FROM s)
SELECT driverId AS driver_id, spell::INT AS spell, any_value(team) AS constructor_id,
       arg_min(raceId, seq) AS first_race_id, arg_max(raceId, seq) AS last_race_id, count(*) AS races
FROM t GROUP BY driverId, spell
"""

CIRCUIT_HISTORY_SQL = """
WITH h AS (SELECT circuitid, count(*) AS races, min(year) AS first_season, max(year) AS last_season
           FROM races GROUP BY circuitid),
w AS (SELECT ra.circuitid, count(DISTINCT r.driverId) AS n
      FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId
      WHERE r.position = 1 GROUP BY ra.circuitid)
SELECT h.circuitid AS circuit_id, c.name AS circuit_name, h.races, h.first_season, h.last_season,
       coalesce(w.n, 0) AS distinct_winners
FROM h LEFT JOIN circuits c ON c.circuitId = h.circuitid LEFT JOIN w ON w.circuitid = h.circuitid
"""

RACE_SUMMARY_SQL = f"""
SELECT raceId AS race_id, race_year, count(*) AS entries, count(position) AS classified,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       (min(milliseconds) FILTER (WHERE position = 2) - min(milliseconds) FILTER (WHERE position = 1))::BIGINT
         AS margin_ms
FROM {_E} GROUP BY raceId, race_year
"""

DRIVER_DEBUT_AGES_SQL = f"""
WITH e AS (SELECT e.*, d.dob FROM {_E} e JOIN drivers d ON d.driverId = e.driverId
           WHERE e.race_date IS NOT NULL AND d.dob IS NOT NULL),
f AS (SELECT driverId, any_value(dob) AS dob, arg_min(raceId, (race_date, raceId)) AS debut_race_id,
             min(race_date) AS debut_date,
             min(race_date) FILTER (WHERE position = 1) AS first_win_date
      FROM e GROUP BY driverId)
SELECT driverId AS driver_id, debut_race_id, debut_date, (debut_date - dob)::INT AS debut_age_days,
       first_win_date, (first_win_date - dob)::INT AS win_age_days
FROM f
"""
