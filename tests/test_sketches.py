"""Estimates against exact answers computed by DuckDB and pandas."""


import duckdb
import numpy as np
from pyspark.sql import functions as F

from paddock.plans import championship, sketches


def _con(folder):
    con = duckdb.connect()
    for t in ("results", "races", "lap_times"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_distinct_drivers_within_five_percent(spark, sf):
    exact = dict(_con(sf).execute(sketches.EXACT_DISTINCT_DRIVERS_SQL).fetchall())
    est = {r.race_year: r.drivers for r in sketches.approx_distinct_drivers_per_season(spark, sf).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[y] - n) <= 0.05 * n for y, n in exact.items())


def test_quantiles_within_rank_error(spark, sf):
    con = _con(sf)
    con.execute("CREATE VIEW l AS SELECT DISTINCT l.*, r.circuitid FROM lap_times l JOIN races r USING (raceId)")
    for row in sketches.approx_lap_time_quantiles(spark, sf).collect():
        ms = np.sort(np.array([v for (v,) in con.execute(
            f"SELECT milliseconds FROM l WHERE circuitid = {row.circuit_id}").fetchall()]))
        n = len(ms)
        assert row.laps == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below, at_or_below = np.searchsorted(ms, v, "left"), np.searchsorted(ms, v, "right")
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_stratified_sample_estimates(spark, sf):
    exact = {(c, y): (p, m) for c, y, p, m in _con(sf).execute(sketches.EXACT_LAP_MEANS_SQL).fetchall()}
    rows = sketches.sampled_lap_stats(spark, sf).collect()
    assert {(r.circuit_id, r.race_year) for r in rows} <= set(exact)
    assert all(r.population == exact[(r.circuit_id, r.race_year)][0] and 0 < r.sampled <= r.population for r in rows)
    z = [abs(r.mean_ms - exact[(r.circuit_id, r.race_year)][1]) / r.std_error_ms for r in rows if r.std_error_ms > 0]
    assert np.mean(np.array(z) < 3) > 0.95
    full = [r for r in rows if r.sampled == r.population]
    assert all(abs(r.mean_ms - exact[(r.circuit_id, r.race_year)][1]) < 1e-6 for r in full)


def test_title_clinch_follows_its_definition(spark, sf):
    con = _con(sf)
    e = con.execute("""SELECT ra.year, r.driverId, r.raceId, ra.date, coalesce(r.points, 0) AS p,
                              r.position = 1 AS won
                       FROM (SELECT DISTINCT * FROM results) r JOIN races ra ON ra.raceId = r.raceId""").df()
    races = con.execute("SELECT year, raceId, date FROM races WHERE date IS NOT NULL").df()
    got = {r.race_year: r for r in championship.title_clinch_race(spark, sf).collect()}
    for year, season in e.groupby("year"):
        totals = season[season.date.notna()].groupby("driverId").agg(p=("p", "sum"), w=("won", "sum"))
        best = totals[(totals.p == totals.p.max())]
        best = best[best.w == best.w.max()]
        dated = season[season.date.notna()]
        order = races[races.year == year].sort_values(["date", "raceId"])
        if order.empty:
            assert year not in got
            continue
        champ, n = best.index.min(), len(order)
        max_pts = dated.p.max() if len(dated) else 0.0
        running = {}
        clinch = None
        for k, race in enumerate(order.raceId, start=1):
            for d, p in dated[dated.raceId == race].groupby("driverId").p.sum().items():
                running[d] = running.get(d, 0.0) + p
            mine = running.get(champ, 0.0)
            rival = max([v for d, v in running.items() if d != champ], default=0.0)
            if k == n or (len(best) == 1 and mine > rival + (n - k) * max_pts):
                clinch = race
                break
        assert got[year].race_id == clinch and got[year].driver_id == champ


def test_title_is_open_while_only_undated_points_separate_two_drivers(spark):
    """A made-up season: the race without a date cannot settle what the dated ones leave tied."""
    entries = spark.createDataFrame(
        [(1, 10, 1, 2000, "2000-05-01", 16.0, 2), (2, 11, 1, 2000, "2000-05-01", 16.0, 1), (3, 10, 2, 2000, None, 9.0, 1)],
        "resultId long, driverId long, raceId long, race_year int, race_date string, points double, position int")
    entries = entries.selectExpr("*", "position AS place", "1L AS constructorId").withColumn("race_date", F.to_date("race_date"))
    races = spark.createDataFrame([(1, 2000, "2000-05-01"), (2, 2000, None)], "raceId long, year int, date string").withColumn("date", F.to_date("date"))
    row = championship.title_clinches(entries, races).first()
    assert (row.driver_id, row.champion_points, row.rival_best) == (11, 16.0, 16.0)
