"""Lap-time analytics: race pace, fastest laps, running order, gaps, stints and percentiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.laps import CAR, dealt, laps_by_car, stops_by_car
from paddock.session import scratch_path
from paddock.sources.readers import RawTables, read_parquet
from paddock.sources.sinks import replace_partitions, write_parquet

def _lap_columns() -> list:
    return [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "time",
            "milliseconds"]


def _car_window() -> Window:
    return Window.partitionBy(*CAR)


# -- frames -------------------------------------------------------------------------------

def fastest_laps(lap_times: DataFrame) -> DataFrame:
    """Every lap equal to its race's smallest lap time (ties give several rows).

    The race minimum is a window over each race (one race is a bounded group); only the
    matching laps are de-duplicated, so the full table is shuffled once.
    """
    best = F.min("milliseconds").over(Window.partitionBy("raceId"))
    return (lap_times.withColumn("_best", best).where(F.col("milliseconds") == F.col("_best"))
            .dropDuplicates(CAR + ["lap"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                    "milliseconds"))


def race_pace(lap_times: DataFrame) -> DataFrame:
    """Per car: laps timed, best, mean, median and total lap time."""
    return (laps_by_car(lap_times).groupBy(*CAR)
            .agg(F.count(F.lit(1)).alias("laps"), F.min("milliseconds").alias("best_ms"),
                 F.avg("milliseconds").alias("mean_ms"),
                 F.median("milliseconds").cast("double").alias("median_ms"),
                 F.sum("milliseconds").cast("bigint").alias("total_ms"))
            .withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"}))


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost from each lap to the next one, per car."""
    w = _car_window().orderBy("lap")
    laps = laps_by_car(lap_times)
    change = (F.when((F.lag("lap").over(w) == F.col("lap") - 1) & F.col("position").isNotNull(),
                     F.lag("position").over(w) - F.col("position")))
    return (laps.withColumn("_change", change).groupBy(*CAR)
            .agg(F.coalesce(F.sum(F.when(F.col("_change") > 0, F.col("_change"))), F.lit(0))
                 .cast("bigint").alias("gained"),
                 F.coalesce(F.sum(F.when(F.col("_change") < 0, -F.col("_change"))), F.lit(0))
                 .cast("bigint").alias("lost"))
            .withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"}))


def laps_led_frame(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps and races led per driver and season (laps at position 1)."""
    led = lap_times.where(F.col("position") == 1).dropDuplicates(CAR + ["lap"])
    return (led.join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
            .groupBy("race_year", "driverId")
            .agg(F.count(F.lit(1)).alias("laps_led"), F.countDistinct("raceId").alias("races_led"))
            .withColumnRenamed("driverId", "driver_id"))


def gaps(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time after every lap and its gap to the quickest car over as many laps.

    Laps are partitioned once by race: the de-duplication and both windows use that one shuffle.
    """
    run = _car_window().orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laps = (dealt(lap_times, "raceId").dropDuplicates(CAR + ["lap"])
            .withColumn("cumulative_ms", F.sum("milliseconds").over(run).cast("bigint")))
    lead = F.min("cumulative_ms").over(Window.partitionBy("raceId", "lap"))
    return laps.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                       "cumulative_ms", (F.col("cumulative_ms") - lead).alias("gap_ms"))


def stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each car's laps into stints at its pit-stop laps and summarise each stint.

    Laps and distinct pit laps of a car are merged into one ordered sequence; a running
    count of pit rows strictly before each lap numbers its stint. No lap-to-stop pairs are
    formed, so a car with many stops costs no more than its rows.
    """
    laps = laps_by_car(lap_times).select(*CAR, "lap", "milliseconds", F.lit(0).alias("_pit"))
    pits = (stops_by_car(pit_stops, like=lap_times).select(*CAR, "lap").dropDuplicates(CAR + ["lap"])
            .select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"), F.lit(1).alias("_pit")))
    order = (_car_window().orderBy("lap", "_pit")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seq = laps.unionByName(pits).withColumn("stint", (F.sum("_pit").over(order) + 1).cast("int"))
    return (seq.where(F.col("_pit") == 0).groupBy(*CAR, "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"))
            .withColumnsRenamed({"raceId": "race_id", "driverId": "driver_id"}))


def slow_laps(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the car's median lap in that race."""
    laps = laps_by_car(lap_times).withColumn(
        "median_ms", F.median("milliseconds").over(_car_window()).cast("double"))
    return (laps.where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                    "milliseconds", "median_ms"))


def lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The fastest lap ever timed at each circuit (ties give several rows).

    The per-circuit minimum is a partial aggregate; the list of circuits is small and
    fixed, so it is broadcast back to pick the matching laps without a second shuffle of
    all laps.
    """
    laps = lap_times.join(races.select("raceId", "circuitid", F.col("year").alias("race_year")), "raceId")
    best = laps.groupBy("circuitid").agg(F.min("milliseconds").alias("milliseconds"))
    return (laps.join(best, ["circuitid", "milliseconds"])
            .dropDuplicates(CAR + ["lap"])
            .select(F.col("circuitid").alias("circuit_id"), "milliseconds",
                    F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"),
                    "race_year", "lap"))


def leaderboards(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Every lap equal to its season's best at its circuit, with the gap to the circuit's record.

    Season bests are partial aggregates, one row per circuit and season; records are taken from those,
    and only the matching laps are de-duplicated.
    """
    laps = lap_times.join(races.select("raceId", "circuitid", F.col("year").alias("race_year")), "raceId")
    best = laps.groupBy("circuitid", "race_year").agg(F.min("milliseconds").alias("milliseconds"))
    record = F.min("milliseconds").over(Window.partitionBy("circuitid"))
    return (laps.join(best.withColumn("gap_ms", F.col("milliseconds") - record), ["circuitid", "race_year", "milliseconds"])
            .dropDuplicates(CAR + ["lap"])
            .select(F.col("circuitid").alias("circuit_id"), "race_year", F.col("driverId").alias("driver_id"),
                    F.col("raceId").alias("race_id"), "lap", "milliseconds", "gap_ms"))


def neutralisations(lap_times: DataFrame, factor: float = 1.2) -> DataFrame:
    """Phases in which a race's whole field lapped more than ``factor`` times slower than normal.

    The field's pace on a lap is its cars' median time; the normal pace is the median of those. Laps are
    partitioned by race once, and every later step works on that partitioning.
    """
    race = Window.partitionBy("raceId")
    pace = (dealt(lap_times, "raceId").dropDuplicates(CAR + ["lap"]).groupBy("raceId", "lap")
            .agg(F.median("milliseconds").alias("pace")).withColumn("normal", F.median("pace").over(race)))
    slow = pace.where(F.col("pace") > F.lit(factor) * F.col("normal"))
    phase = F.col("lap") - F.row_number().over(race.orderBy("lap"))  # the same for laps without a gap between them
    return (slow.withColumn("phase", phase).groupBy("raceId", "phase")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.max(F.col("pace") / F.col("normal")).alias("slowdown"))
            .select(F.col("raceId").alias("race_id"), "first_lap", "last_lap", "slowdown"))


def exact_percentiles(lap_times: DataFrame, races: DataFrame, fractions=(0.5, 0.9, 0.99)) -> DataFrame:
    """Nearest-rank percentiles of lap time per circuit, exactly.

    Laps are first counted per (circuit, lap time); the cumulative count over distinct lap
    times then finds, for each fraction q, the smallest time with at least ceil(q x laps)
    laps at or below it. A circuit's work is bounded by its number of distinct lap times,
    not its number of laps, so a busy circuit never gathers its laps in one task. Laps are
    partitioned once by race, where they also meet a table of races too large to broadcast.
    """
    laps = dealt(lap_times, "raceId").dropDuplicates(CAR + ["lap"]).join(races.select("raceId", "circuitid"), "raceId")
    hist = laps.groupBy("circuitid", "milliseconds").agg(F.count(F.lit(1)).alias("n"))
    per = Window.partitionBy("circuitid")
    cum = per.orderBy("milliseconds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("laps", F.sum("n").over(per)).withColumn("cum", F.sum("n").over(cum))
    names = [f"p{int(round(q * 100))}" for q in fractions]
    picks = []
    for q, n in zip(fractions, names):
        # ceil(q x laps) in exact integer arithmetic, q taken as a fraction num/den.
        frac = Fraction(q).limit_denominator(1_000_000)
        rank = (F.col("laps") * frac.numerator + (frac.denominator - 1)).cast("long") / frac.denominator
        picks.append(F.min(F.when(F.col("cum") >= F.floor(rank), F.col("milliseconds"))).alias(n))
    return (hist.groupBy("circuitid").agg(F.first("laps").cast("bigint").alias("laps"), *picks)
            .withColumnRenamed("circuitid", "circuit_id"))


# -- queries over raw tables kept as Parquet snapshots ------------------------------------

def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    return fastest_laps(RawTables(spark, root).lap_times)


def driver_race_pace(spark: SparkSession, root: str) -> DataFrame:
    return race_pace(RawTables(spark, root).lap_times)


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    return position_changes(RawTables(spark, root).lap_times)


def laps_led(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return laps_led_frame(raw.lap_times, raw.races)


def gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    return gaps(RawTables(spark, root).lap_times)


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return stints(raw.lap_times, raw.pit_stops)


def slow_lap_flags(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    return slow_laps(RawTables(spark, root).lap_times, factor)


def lap_time_leaderboards(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return leaderboards(raw.lap_times, raw.races)


def race_neutralisations(spark: SparkSession, root: str) -> DataFrame:
    return neutralisations(RawTables(spark, root).lap_times)


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return lap_records(raw.lap_times, raw.races)


def lap_time_percentiles_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return exact_percentiles(raw.lap_times, raw.races)


def dedupe_lap_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the processed lap times with each car's lap once; returns the written table."""
    path = out or scratch_path(spark, "lap_times_unique")
    write_parquet(laps_by_car(RawTables(spark, root).lap_times).select(*_lap_columns()), path)
    return read_parquet(spark, path)


def write_laps_by_season(lap_times: DataFrame, races: DataFrame, path: str,
                         seasons: list[int] | None = None) -> None:
    """Store laps with their season, one folder per ``race_year``.

    Without ``seasons`` every season is written and the folder replaced. With ``seasons``
    only those seasons' folders are replaced; the other seasons' files stay untouched.
    """
    years = races.select("raceId", F.col("year").alias("race_year"))
    if seasons is not None:
        years = years.where(F.col("race_year").isin(list(seasons)))
    df = lap_times.join(years, "raceId").select("race_year", *_lap_columns())
    if seasons is None:
        write_parquet(df, path, ["race_year"], cluster_by=["race_id", "driver_id"])
    else:
        replace_partitions(df, path, ["race_year"], cluster_by=["race_id", "driver_id"])


def lap_times_by_season(spark: SparkSession, root: str, reload_season: int = 2020,
                        out: str | None = None) -> DataFrame:
    """Write all seasons of laps, reload one season in place, and read the table back."""
    raw = RawTables(spark, root)
    path = out or scratch_path(spark, "lap_times_by_season")
    write_laps_by_season(raw.lap_times, raw.races, path)
    write_laps_by_season(raw.lap_times, raw.races, path, [reload_season])
    return read_parquet(spark, path).select("race_year", "race_id", "driver_id", "lap", "position", "time",
                                            "milliseconds")


# -- reference SQL ------------------------------------------------------------------------

_LAPS = "(SELECT DISTINCT * FROM lap_times)"

FASTEST_LAP_PER_RACE_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM {_LAPS} l
WHERE milliseconds = (SELECT min(milliseconds) FROM lap_times m WHERE m.raceId = l.raceId)
"""

DRIVER_RACE_PACE_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds)::DOUBLE AS mean_ms, quantile_cont(milliseconds, 0.5)::DOUBLE AS median_ms,
       sum(milliseconds)::BIGINT AS total_ms
FROM {_LAPS} GROUP BY raceId, driverId
"""

LAP_POSITION_CHANGES_SQL = f"""
WITH l AS (SELECT * FROM {_LAPS}),
ch AS (SELECT a.raceId, a.driverId, b.position - a.position AS c
       FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1
       WHERE a.position IS NOT NULL AND b.position IS NOT NULL)
SELECT c.raceId AS race_id, c.driverId AS driver_id,
       coalesce(sum(CASE WHEN ch.c > 0 THEN ch.c END), 0)::BIGINT AS gained,
       coalesce(sum(CASE WHEN ch.c < 0 THEN -ch.c END), 0)::BIGINT AS lost
FROM (SELECT DISTINCT raceId, driverId FROM lap_times) c
LEFT JOIN ch ON ch.raceId = c.raceId AND ch.driverId = c.driverId
GROUP BY c.raceId, c.driverId
"""

LAPS_LED_SQL = f"""
SELECT r.year AS race_year, l.driverId AS driver_id, count(*) AS laps_led, count(DISTINCT l.raceId) AS races_led
FROM {_LAPS} l JOIN races r ON r.raceId = l.raceId
WHERE l.position = 1 GROUP BY r.year, l.driverId
"""

GAP_TO_LEADER_SQL = f"""
WITH c AS (SELECT raceId, driverId, lap,
                  sum(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap)::BIGINT AS cumulative_ms
           FROM {_LAPS})
SELECT raceId AS race_id, driverId AS driver_id, lap, cumulative_ms,
       (cumulative_ms - min(cumulative_ms) OVER (PARTITION BY raceId, lap))::BIGINT AS gap_ms
FROM c
"""

STINT_SUMMARY_SQL = f"""
WITH l AS (SELECT * FROM {_LAPS}),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
s AS (SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
             (1 + (SELECT count(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId
                   AND p.lap < l.lap))::INT AS stint
      FROM l)
SELECT raceId AS race_id, driverId AS driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, avg(milliseconds)::DOUBLE AS mean_ms
FROM s GROUP BY raceId, driverId, stint
"""

SLOW_LAP_FLAGS_SQL = f"""
WITH l AS (SELECT *, quantile_cont(milliseconds, 0.5) OVER (PARTITION BY raceId, driverId)::DOUBLE AS median_ms
           FROM {_LAPS})
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, median_ms FROM l
WHERE milliseconds > 1.5 * median_ms
"""

CIRCUIT_LAP_RECORDS_SQL = f"""
WITH l AS (SELECT l.*, r.circuitid, r.year FROM {_LAPS} l JOIN races r ON r.raceId = l.raceId)
SELECT circuitid AS circuit_id, milliseconds, driverId AS driver_id, raceId AS race_id, year AS race_year, lap
FROM l WHERE milliseconds = (SELECT min(milliseconds) FROM l m WHERE m.circuitid = l.circuitid)
"""

LAP_TIME_PERCENTILES_BY_CIRCUIT_SQL = f"""
WITH l AS (SELECT r.circuitid, l.milliseconds FROM {_LAPS} l JOIN races r ON r.raceId = l.raceId),
o AS (SELECT circuitid, milliseconds, row_number() OVER (PARTITION BY circuitid ORDER BY milliseconds) AS rn,
             count(*) OVER (PARTITION BY circuitid) AS n FROM l)
SELECT circuitid AS circuit_id, max(n) AS laps,
       min(milliseconds) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(milliseconds) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(milliseconds) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM o GROUP BY circuitid
"""

DEDUPE_LAP_TIMES_SQL = f"""
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds FROM {_LAPS}
"""

LAP_TIMES_BY_SEASON_SQL = """
SELECT r.year AS race_year, l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.position, l.time, l.milliseconds
FROM lap_times l JOIN races r ON r.raceId = l.raceId
"""

LAP_TIME_LEADERBOARDS_SQL = f"""
WITH l AS (SELECT l.*, r.circuitid, r.year FROM {_LAPS} l JOIN races r ON r.raceId = l.raceId),
b AS (SELECT *, min(milliseconds) OVER (PARTITION BY circuitid, year) AS best,
             min(milliseconds) OVER (PARTITION BY circuitid) AS record FROM l)
SELECT circuitid AS circuit_id, year AS race_year, driverId AS driver_id, raceId AS race_id, lap, milliseconds,
       milliseconds - record AS gap_ms
FROM b WHERE milliseconds = best
"""

RACE_NEUTRALISATIONS_SQL = f"""
WITH p AS (SELECT raceId, lap, median(milliseconds) AS pace FROM {_LAPS} GROUP BY ALL),
n AS (SELECT raceId, median(pace) AS normal FROM p GROUP BY ALL),
s AS (SELECT p.*, n.normal, lag(lap) OVER (PARTITION BY p.raceId ORDER BY lap) AS before
      FROM p JOIN n ON n.raceId = p.raceId WHERE pace > 1.2 * normal),
g AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR before < lap - 1) OVER (PARTITION BY raceId ORDER BY lap) AS phase FROM s)
SELECT raceId AS race_id, min(lap) AS first_lap, max(lap) AS last_lap, max(pace / normal) AS slowdown
FROM g GROUP BY raceId, phase
"""
