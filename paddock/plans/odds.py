"""Title odds at mid-season, by playing out the races still to come many times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.entries import race_entries
from paddock.sources.readers import RawTables

#: Seasons played out in one go, with random numbers of their own.
SEASONS_AT_ONCE = 5000
#: Results of drivers looked up at the same time, over all seasons played out together.
RESULTS_AT_ONCE = 2_000_000


def _shares(points: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Each driver's titles, one simulated season per row; drivers level on points and wins share one."""
    first = points == points.max(1, keepdims=True)
    most = np.where(first, wins, -1)
    first &= most == most.max(1, keepdims=True)
    return (first / first.sum(1, keepdims=True)).sum(0)


def _totals(times: np.ndarray, race: np.ndarray, driver: np.ndarray, value: np.ndarray, drivers: int) -> np.ndarray:
    """Each driver's sum of ``value`` over the races, each as often as ``times`` says, one simulated season per row.

    Only results that count for something are gone through; they come in order of drivers.
    """
    some = np.flatnonzero(value)
    race, driver, value = race[some], driver[some], value[some]
    first, out = np.flatnonzero(np.diff(driver, prepend=-1)), np.zeros((len(times), drivers))
    if len(first):
        out[:, driver[first]] = np.add.reduceat(times[:, race] * value, first, axis=1)
    return out


def mid_season_odds(results: DataFrame, races: DataFrame, run_share: float = 0.5, seasons: int = 20_000, seed: int = 1) -> DataFrame:
    """Every driver's odds of the title after the first ``run_share`` of a season's races.

    Each race to come repeats one of the races run, drawn with equal chances. A season is played out
    ``seasons`` times, in groups that are tasks of their own; a group's random numbers depend only on the seed, the
    season and the group, so the odds are the same however the data are dealt out. With 20,000 seasons an odds is off by
    0.0035 at most in two of three cases.
    """
    entries = race_entries(results, races).select("raceId", "race_year", "round", "driverId", "position", "points")
    order = Window.partitionBy("race_year").orderBy("round", "raceId")
    numbered = entries.withColumn("race", F.dense_rank().over(order))
    numbered = numbered.withColumn("races", F.max("race").over(Window.partitionBy("race_year")))
    numbered = numbered.withColumn("run", F.ceil(F.col("races") * F.lit(run_share)))
    run = (numbered.where(F.col("race") <= F.col("run")).groupBy("race_year", "race", "races", "run", "driverId")
           .agg(F.sum(F.coalesce("points", F.lit(0.0))).cast("double").alias("points"), F.count_if(F.col("position") == 1).alias("wins")))
    groups = -(-seasons // SEASONS_AT_ONCE)
    dealt = run.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def play(rows: pd.DataFrame) -> pd.DataFrame:
        year, group = int(rows["race_year"].iloc[0]), int(rows["group"].iloc[0])
        rows = rows.sort_values(["driverId", "race"])
        drivers, driver = np.unique(rows["driverId"], return_inverse=True)
        ran, left = int(rows["run"].iloc[0]), int(rows["races"].iloc[0] - rows["run"].iloc[0])
        race, points, wins = rows["race"].to_numpy() - 1, rows["points"].to_numpy(), rows["wins"].to_numpy()
        size = min(SEASONS_AT_ONCE, seasons - group * SEASONS_AT_ONCE)
        random, titles = np.random.default_rng([seed, year, group]), np.zeros(len(drivers))
        together = max(1, RESULTS_AT_ONCE // len(rows))
        for done in range(0, size, together):
            times = 1 + random.multinomial(left, np.full(ran, 1 / ran), min(together, size - done))
            titles += _shares(*(_totals(times, race, driver, x, len(drivers)) for x in (points, wins)))
        return pd.DataFrame({"race_year": year, "driver_id": drivers, "titles": titles})

    played = dealt.groupBy("race_year", "group").applyInPandas(play, "race_year int, driver_id long, titles double")
    return played.groupBy("race_year", "driver_id").agg(F.round(F.sum("titles") / seasons, 12).alias("odds"))


def title_odds(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return mid_season_odds(raw.results, raw.races)
