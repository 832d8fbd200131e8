"""Graph and rating queries against brute-force Python versions on the small tables."""

import os
from collections import defaultdict, deque

import duckdb
import numpy as np
import pytest

from paddock.operators import graph
from paddock.operators.graph import hops_from, min_label_components
from paddock.plans import ratings


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _places(folder):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT r.raceId, ra.date, r.driverId, min(TRY_CAST(r.positionOrder AS INT)) AS place
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/results.parquet')) r
        JOIN read_parquet('{folder}/races.parquet') ra ON ra.raceId = r.raceId
        GROUP BY ALL""").fetchall()


def _links(folder):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT DISTINCT r.driverId, r.constructorId, ra.year
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/results.parquet')) r
        JOIN read_parquet('{folder}/races.parquet') ra ON ra.raceId = r.raceId
        WHERE r.constructorId IS NOT NULL""").fetchall()


def test_pagerank_needs_few_steps_on_rivals_who_seldom_meet(spark, monkeypatch):
    """Two made-up fields that share two races mix slowly: plain steps from the last scores take 127."""
    rows = [(race, 10 * (race % 2) + (k + race // 4) % 10, k) for race in range(12) for k in range(10)]
    rows += [(99, 3, 1), (99, 13, 2), (98, 14, 1), (98, 4, 2)]
    jobs = []
    kept = graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: jobs.append(1) or kept(df))
    places = spark.createDataFrame(rows, "raceId long, driverId long, place int")
    got = {r.driver_id: r.score for r in graph.finish_pagerank(places).collect()}
    w = np.zeros((20, 20))
    for race, d, p in rows:
        for other, e, q in rows:
            w[d, e] += race == other and p > q
    out = w.sum(1)
    s, steps, change = np.full(20, 1 / 20), 0, 1.0
    while change >= 1e-12:
        new = 0.15 / 20 + 0.85 * (np.where(out > 0, s / np.maximum(out, 1), 0) @ w + s[out == 0].sum() / 20)
        s, steps, change = new, steps + 1, np.abs(new - s).sum()
    assert got.keys() == set(range(20)) and all(abs(got[d] - s[d]) < 1e-11 for d in got)
    assert len(jobs) < steps * 0.6


def test_pagerank_matches_dense_power_iteration(spark, small):
    rows = _places(small)
    ids = sorted({d for _, _, d, _ in rows})
    ix = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    by_race = defaultdict(list)
    for race, _, d, p in rows:
        by_race[race].append((d, p))
    for field in by_race.values():
        for d, p in field:
            for e, q in field:
                if p is not None and q is not None and p > q:
                    w[ix[d], ix[e]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    while True:
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += s[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        change = np.abs(new - s).sum()
        s = new
        if change < 1e-12:
            break
    got = {r.driver_id: r.score for r in ratings.head_to_head_pagerank(spark, small).collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for d in ids:
        assert got[d] == pytest.approx(s[ix[d]], abs=1e-9)


def _teammate_graph(links):
    groups = defaultdict(set)
    for d, c, y in links:
        groups[(c, y)].add(d)
    adj = defaultdict(set)
    for members in groups.values():
        for d in members:
            adj[d] |= members - {d}
    return {d for d, _, _ in links}, adj


def test_components_match_union_find(spark, small):
    nodes, adj = _teammate_graph(_links(small))
    want = {}
    for d in nodes:
        seen, todo = {d}, [d]
        while todo:
            for e in adj[todo.pop()]:
                if e not in seen:
                    seen.add(e)
                    todo.append(e)
        want[d] = min(seen)
    got = {r.driver_id: r.component_id for r in ratings.teammate_components(spark, small).collect()}
    assert got == want


def test_separation_matches_bfs(spark, small):
    nodes, adj = _teammate_graph(_links(small))
    want = {1: 0} if 1 in nodes else {}
    todo = deque(want)
    while todo:
        d = todo.popleft()
        for e in adj[d]:
            if e not in want:
                want[e] = want[d] + 1
                todo.append(e)
    got = {r.driver_id: r.hops for r in ratings.teammate_separation(spark, small).collect()}
    assert got == want


def test_separation_from_unknown_driver_is_empty(spark, small):
    assert ratings.teammate_separation(spark, small, source=-42).count() == 0


def test_long_chains_are_followed_to_their_end(spark):
    members = spark.createDataFrame([(i, g) for g in range(40) for i in (g, g + 1)], "node long, team long")
    assert {r.component for r in min_label_components(members, "node", ["team"]).collect()} == {0}
    assert {r.node: r.hops for r in hops_from(members, "node", ["team"], 0).collect()} == {i: i for i in range(41)}


def _shares(folder):
    """Driver, car and share of rivals beaten per entry, in plain Python."""
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT r.raceId, r.driverId, r.constructorId, ra.year, r.positionOrder::INT
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/results.parquet')) r
        JOIN read_parquet('{folder}/races.parquet') ra ON ra.raceId = r.raceId WHERE r.constructorId IS NOT NULL""").fetchall()
    by_race = defaultdict(list)
    for race, driver, team, year, place in rows:
        by_race[race].append((driver, (team, year), place))
    return [(d, c, sum(q > p for _, _, q in field) / (len(field) - 1)) for field in by_race.values() if len(field) > 1 for d, c, p in field]


def test_skill_matches_a_dense_solution(spark, small):
    rows = _shares(small)
    drivers, cars = ({x: i for i, x in enumerate(sorted({r[k] for r in rows}))} for k in (0, 1))
    mean, size = np.mean([r[2] for r in rows]), len(drivers) + len(cars)
    a = np.zeros((len(rows) + size, size))
    for i, (d, c, _) in enumerate(rows):
        a[i, drivers[d]] = a[i, len(drivers) + cars[c]] = 1
    a[len(rows):] = np.sqrt(5) * np.eye(size)
    best = np.linalg.lstsq(a, np.array([r[2] - mean for r in rows] + [0] * size), rcond=None)[0]
    got = {r.driver_id: r for r in ratings.driver_skill_ratings(spark, small).collect()}
    assert got.keys() == drivers.keys() and sum(r.entries for r in got.values()) == len(rows)
    for d, i in drivers.items():
        assert got[d].skill == pytest.approx(mean + best[i], abs=1e-9)


def test_skill_tells_the_driver_from_the_car(spark):
    """Made up: driver 1 wins in the fast car; in the same car driver 2 is beaten, but beats the slow one."""
    places = {2000: [(1, 7), (2, 7), (3, 8), (4, 8)], 2001: [(1, 8), (3, 7), (2, 8), (4, 7)]}
    results, races = [], []
    for race in range(60):
        year = 2000 + race % 2
        races.append((race, year, None, 1, 1, "r"))
        results += [(race * 10 + i, race, d, c, str(i)) for i, (d, c) in enumerate(places[year])]
    results = spark.createDataFrame([*results, *results[:50]], "resultId long, raceId long, driverId long, constructorId long, positionOrder string")
    races = spark.createDataFrame(races, "raceId long, year int, date date, round int, circuitid long, name string")
    skill = {r.driver_id: r.skill for r in ratings.skill_ratings(results, races).collect()}
    assert skill[1] > skill[2] > skill[4] and skill[1] > skill[3] > skill[4]
    assert ratings.skill_ratings(results.limit(0), races).count() == 0
