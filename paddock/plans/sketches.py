"""Approximate and sampled statistics with stated error bounds.

Each estimate is a mergeable partial aggregate (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), so the work per group never needs the group's
rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.laps import CAR, dealt
from paddock.sources.readers import RawTables


def distinct_drivers(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per season (HyperLogLog++ with relative deviation ``rsd``).

    Repeated rows cannot change a distinct-count sketch, so no de-duplication pass is needed.
    """
    return (results.join(races.select("raceId", F.col("year").alias("race_year")), "raceId")
            .groupBy("race_year").agg(F.approx_count_distinct("driverId", rsd).alias("drivers")))


def lap_quantiles(lap_times: DataFrame, races: DataFrame, fractions=(0.5, 0.9, 0.99),
                  accuracy: int = 1000) -> DataFrame:
    """Approximate lap-time quantiles per circuit; rank error at most 1/``accuracy`` of the laps.

    Laps are partitioned once by race, where they also meet a table of races too large to broadcast.
    """
    laps = dealt(lap_times, "raceId").dropDuplicates(CAR + ["lap"]).join(races.select("raceId", "circuitid"), "raceId")
    q = F.percentile_approx("milliseconds", list(fractions), accuracy)
    out = laps.groupBy(F.col("circuitid").alias("circuit_id")).agg(F.count(F.lit(1)).alias("laps"), q.alias("_q"))
    return out.select("circuit_id", "laps",
                      *[F.col("_q")[i].alias(f"p{int(round(f * 100))}") for i, f in enumerate(fractions)])


def heavy_hitters(lap_times: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all lap rows, with their row counts.

    Counts per driver are a partial aggregate (map-side combined), so a driver holding a
    third of the rows costs one counter per task; the counts are exact, which meets any
    error bound. The total is a one-row aggregate joined back on a constant key.
    """
    counts = lap_times.groupBy(F.col("driverId").alias("driver_id")).agg(F.count(F.lit(1)).alias("lap_rows"))
    total = lap_times.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    return (counts.withColumn("_k", F.lit(1)).join(total, "_k")
            .where(F.col("lap_rows") >= F.lit(share) * F.col("_n")).select("driver_id", "lap_rows"))


def stratified_lap_means(lap_times: DataFrame, races: DataFrame, per_stratum: int = 200, seed: int = 7) -> DataFrame:
    """Mean lap time per (circuit, season) estimated from a stratified random sample.

    Each stratum keeps each lap with probability min(1, per_stratum / stratum size), so
    small strata are read whole and large ones contribute about ``per_stratum`` laps. The
    stratum sizes are a small aggregate (circuits x seasons) broadcast back to the laps.
    Reports the population size, sample size, estimated mean and its standard error
    (with the finite-population correction).
    """
    laps = lap_times.join(races.select("raceId", "circuitid", F.col("year").alias("race_year")), "raceId")
    strata = laps.groupBy("circuitid", "race_year").agg(F.count(F.lit(1)).alias("population"))
    frac = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("population"))
    sample = (laps.join(strata, ["circuitid", "race_year"])
              .where(F.rand(seed) < frac))
    est = (sample.groupBy("circuitid", "race_year")
           .agg(F.first("population").alias("population"), F.count(F.lit(1)).alias("sampled"),
                F.avg("milliseconds").alias("mean_ms"), F.stddev_samp("milliseconds").alias("_sd")))
    fpc = F.sqrt(F.greatest(F.lit(0.0), 1 - F.col("sampled") / F.col("population")))
    return est.select(F.col("circuitid").alias("circuit_id"), "race_year", "population", "sampled", "mean_ms",
                      F.coalesce(F.col("_sd") / F.sqrt("sampled") * fpc, F.lit(0.0)).alias("std_error_ms"))


def approx_distinct_drivers_per_season(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return distinct_drivers(raw.results, raw.races)


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return lap_quantiles(raw.lap_times, raw.races)


def heavy_hitter_drivers(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitters(RawTables(spark, root).lap_times)


def sampled_lap_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return stratified_lap_means(raw.lap_times, raw.races)


HEAVY_HITTER_DRIVERS_SQL = """
SELECT driverId AS driver_id, count(*) AS lap_rows FROM lap_times GROUP BY driverId
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lap_times)
"""

# Exact counts to measure the estimates against (not the estimates themselves).
EXACT_DISTINCT_DRIVERS_SQL = """
SELECT ra.year AS race_year, count(DISTINCT r.driverId) AS drivers
FROM results r JOIN races ra ON ra.raceId = r.raceId GROUP BY ra.year
"""

EXACT_LAP_MEANS_SQL = """
SELECT ra.circuitid AS circuit_id, ra.year AS race_year, count(*) AS population, avg(l.milliseconds) AS mean_ms
FROM lap_times l JOIN races ra ON ra.raceId = l.raceId GROUP BY ALL
"""
