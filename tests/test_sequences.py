"""Year-split career sequences equal single-window results (made-up careers across years)."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.sequences import positions, previous_value, running_sum, trailing


def _careers(spark):
    rnd = random.Random(3)
    rows = []
    for driver in (1, 2, 3):
        day = dt.date(2018, 11, 20)
        for race in range(40 if driver == 1 else 7):
            day += dt.timedelta(days=rnd.randint(3, 20))
            rows.append((driver, driver * 1000 + race, day, float(rnd.choice([0, 1, 2, 4, 10])), rnd.randint(1, 3)))
    return spark.createDataFrame(rows, "driverId BIGINT, raceId BIGINT, race_date DATE, pts DOUBLE, team INT")


def test_positions_running_sums_and_windows(spark):
    df = _careers(spark)
    w = Window.partitionBy("driverId").orderBy("race_date", "raceId")
    want = {(r.raceId): r for r in df.select(
        "raceId", F.row_number().over(w).alias("seq"),
        F.sum("pts").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.count(F.lit(1)).over(w.rowsBetween(-4, 0)).alias("n"),
        F.avg("pts").over(w.rowsBetween(-4, 0)).alias("mean"),
        F.lag("team").over(w).alias("prev")).collect()}
    seq = positions(df, "driverId", "race_date", "raceId")
    got = running_sum(seq, "driverId", "race_date", "raceId", "pts", "run")
    got = previous_value(got, "driverId", "seq", "team", "prev")
    got = {r.raceId: r for r in trailing(got, "driverId", "seq", "pts", 5).collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        g = got[k]
        assert (g.seq, g.run, g._n, g.prev) == (r.seq, r.run, r.n, r.prev)
        assert abs(g._mean - r.mean) < 1e-12
