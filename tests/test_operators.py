"""Cuts, versions, similar texts and title odds against plain versions, on rows made up for the tests."""

import itertools
import random
import tempfile

import numpy as np
import pytest

from paddock.operators import versions
from paddock.operators.segments import cheapest_cuts
from paddock.operators.similar import similar_texts
from paddock.plans import odds, pace
from paddock.plans.odds import mid_season_odds


# -- pace ----------------------------------------------------------------------------------

def all_cuts(values, penalty):
    """The cheapest cuts by trying all of them; of equally cheap ones that with longer first segments."""
    best = None
    for cuts in itertools.product([False, True], repeat=len(values) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(values)]
        parts = [values[a:b] for a, b in zip([0, *ends], ends)]
        cost = sum(sum((x - np.mean(p)) ** 2 for x in p) + penalty for p in parts)
        key = round(cost, 3), [-len(p) for p in parts]
        best = min(best or key, key)
    return [-n for n in best[1]]


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(4)
    rows = [[90_000 + rng.choice([0, 0, 700, 2500, 5000]) * rng.randrange(3) for _ in range(rng.randint(1, 9))] for _ in range(60)]
    rows += [[5, 5, 5, 5], [0, 10, 0, 10], [90_000, 4_900_000, 90_000]]
    for penalty in (1, 50, 3_000_000):
        width = max(map(len, rows))
        end = cheapest_cuts(np.array([r + [7] * (width - len(r)) for r in rows]), np.array([len(r) for r in rows]), penalty)
        for row, ends in zip(rows, end):
            at, found = 0, []
            while at < len(row):
                found.append(ends[at] - at)
                at = ends[at]
            assert found == all_cuts(row, penalty)


def test_pace_segments_cover_every_lap_once(spark):
    laps = [(1, 7, lap, lap, 90_000 + (9_000 if lap > 12 else 0)) for lap in range(1, 31) if lap != 5] + [(1, 8, 4, 1, 95_000)]
    table = spark.createDataFrame([(*r[:4], "", r[4]) for r in [*laps, *laps[:9]]], "raceId long, driverId long, lap int, position int, time string, milliseconds int")
    found = sorted(tuple(r) for r in pace.pace_changes(table).collect())
    assert found == [(1, 7, 1, 1, 12, 11, 90_000.0), (1, 7, 2, 13, 30, 18, 99_000.0), (1, 8, 1, 4, 4, 1, 95_000.0)]
    assert pace.pace_changes(table.limit(0)).count() == 0


# -- versions ------------------------------------------------------------------------------

def test_every_past_delivery_can_be_read_back(spark):
    path = tempfile.mkdtemp(prefix="paddock-versions-") + "/store"
    schema = "id long, points float, note string"
    deliveries = [
        [(1, 1.0, "a"), (2, None, None), (3, 3.0, "c")],
        [(1, 1.0, "a"), (2, None, None), (3, 3.0, "c")],  # nothing changed
        [(1, 1.5, "a"), (2, None, None), (4, 4.0, None), (4, 4.0, None)],
        [],
        [(1, 1.0, "a"), (3, 3.0, "c")],
    ]
    for number, rows in enumerate(deliveries, 1):
        for _ in range(2):  # again, as after a failure
            versions.apply_delivery(spark.createDataFrame(rows, schema), path, "id", number)
        for past in range(1, number + 1):
            found = versions.as_of(spark, path, "id", past)
            assert sorted(map(tuple, found.select("id", "points", "note").collect())) == sorted(set(deliveries[past - 1]))
    spans = sorted((r.id, r.valid_from, r.valid_to) for r in versions.versions(spark, path, "id").collect() if r.id == 1)
    assert spans == [(1, 1, 2), (1, 3, 3), (1, 5, None)]
    for wrong in (3, 7):
        with pytest.raises(ValueError):
            versions.apply_delivery(spark.createDataFrame([], schema), path, "id", wrong)


# -- similar texts --------------------------------------------------------------------------

def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_similar_texts_are_those_of_all_pairs(spark, edits):
    rng = random.Random(edits)
    left, right = ({"".join(rng.choice("abé ") for _ in range(rng.randint(0, 8))) for _ in range(60)} for _ in "ab")
    tables = [spark.createDataFrame([(t,) for t in [*texts, *list(texts)[:5], None]], "text string") for texts in (left, right)]
    found = sorted(tuple(r) for r in similar_texts(*tables, edits).collect())
    assert found == sorted((a, b, d) for a in left for b in right if (d := distance(a, b)) <= edits)


def test_shortened_forms_are_not_sent_to_every_task(spark, capsys):
    names = spark.createDataFrame([("ann lee",), ("bo lee",)], "text string")
    similar_texts(names, names).explain()
    assert "Broadcast" not in capsys.readouterr().out


# -- title odds -----------------------------------------------------------------------------

def season(points):
    """Results and races of one season from each race's points per driver; a driver with 10 points wins."""
    results = [(i * 100 + d, i, d, 1, 1 if p == 10 else 2, "1", float(p)) for i, race in enumerate(points) for d, p in race.items()]
    return results, [(i, 2000, None, i, 1, "r") for i in range(len(points))]


def exact_odds(points):
    """Odds by playing out every possible rest of the season."""
    ran = points[: -(-len(points) // 2)]
    drivers = sorted({d for race in ran for d in race})
    chances, ways = dict.fromkeys(drivers, 0.0), list(itertools.product(ran, repeat=len(points) - len(ran)))
    for rest in ways:
        total = {d: (sum(r.get(d, 0) for r in [*ran, *rest]), sum(r.get(d) == 10 for r in [*ran, *rest])) for d in drivers}
        first = [d for d in drivers if total[d] == max(total.values())]
        for d in first:
            chances[d] += 1 / len(first) / len(ways)
    return chances


def test_odds_match_all_ways_to_end_the_season(spark):
    points = [{1: 10, 2: 6, 3: 4}, {2: 10, 1: 6, 4: 0}, {3: 10, 1: 5, 2: 5}, {1: 4, 2: 10}, *[{1: 0, 5: 10}] * 3]
    results, races = season(points)
    results = spark.createDataFrame([*results, *results[:4]], "resultId long, raceId long, driverId long, constructorId long, position int, positionOrder string, points float")
    races = spark.createDataFrame(races, "raceId long, year int, date date, round int, circuitid long, name string")
    found = {r.driver_id: r.odds for r in mid_season_odds(results, races).collect()}
    want = exact_odds(points)
    assert found.keys() == want.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[d] == pytest.approx(want[d], abs=0.02) for d in want)
    assert found == {r.driver_id: r.odds for r in mid_season_odds(results.repartition(5), races.repartition(3)).collect()}
    assert mid_season_odds(results.limit(0), races).count() == 0


def test_a_season_of_one_race_is_decided(spark):
    results, races = season([{1: 10, 2: 10, 3: 4}])
    results = spark.createDataFrame(results, "resultId long, raceId long, driverId long, constructorId long, position int, positionOrder string, points float")
    races = spark.createDataFrame(races, "raceId long, year int, date date, round int, circuitid long, name string")
    assert {r.driver_id: r.odds for r in mid_season_odds(results, races, seasons=7).collect()} == {1: 0.5, 2: 0.5, 3: 0.0}


def test_odds_do_not_depend_on_how_many_seasons_are_held_at_once(spark, monkeypatch):
    results, races = season([{1: 10, 2: 6, 3: 4}, {2: 10, 1: 6}, {3: 10, 1: 5}, {1: 4, 2: 10}])
    results = spark.createDataFrame(results, "resultId long, raceId long, driverId long, constructorId long, position int, positionOrder string, points float")
    races = spark.createDataFrame(races, "raceId long, year int, date date, round int, circuitid long, name string")
    at_once = {r.driver_id: r.odds for r in mid_season_odds(results, races, seasons=500).collect()}
    monkeypatch.setattr(odds, "RESULTS_AT_ONCE", 50)
    assert {r.driver_id: r.odds for r in mid_season_odds(results, races, seasons=500).collect()} == pytest.approx(at_once)
