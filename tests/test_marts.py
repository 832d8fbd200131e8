import datetime as dt

from pyspark.sql import functions as F

from paddock.plans import marts
from tests.oracle import assert_same


def _golden(spark):
    """A small invented season: ties, a team change, orphans and NULLs."""
    circuits = spark.createDataFrame([(1, "Northport"), (2, "Southbay")], "circuit_id bigint, location string")
    constructors = spark.createDataFrame([(1, "Red"), (2, "Blue"), (3, "Green")], "constructor_id bigint, name string")
    drivers = spark.createDataFrame(
        [(1, "Ann Ace", "X", 1), (2, "Bo Best", "X", 2), (3, "Cy Cole", "X", 3), (4, "Di Dean", "X", 4),
         (5, None, "X", 5)], "driver_id bigint, name string, nationality string, number int")
    races = spark.createDataFrame(
        [(10, 2020, "Opening GP", 1, dt.datetime(2020, 3, 1, 13, 10)),
         (11, 2020, "Closing GP", 2, None),
         (12, 2019, "Opening GP", 1, dt.datetime(2019, 3, 3, 14)),
         (13, 2020, "Orphan GP", 99, dt.datetime(2020, 6, 7, 12))],
        "race_id bigint, race_year int, race_name string, circuit_id bigint, race_timestamp timestamp")
    results = spark.createDataFrame(
        [(10, 1, 1, 1, 1, 10.0), (10, 2, 2, 2, 2, 6.0), (10, 3, 2, 4, 3, 4.0), (10, 4, 3, 3, 4, 4.0),
         (11, 1, 1, 1, None, 0.0), (11, 2, 2, 2, 2, 4.0), (11, 3, 1, 3, 3, 0.5), (11, 5, 3, 4, None, None),
         (12, 2, 2, 1, 1, 10.0), (13, 1, 1, 1, 1, 10.0), (10, 99, 1, 5, 5, 2.0)],
        "race_id bigint, driver_id bigint, constructor_id bigint, grid int, position int, points float")
    results = results.withColumn("fastest_lap", F.lit(None).cast("int")).withColumn("time", F.lit(None).cast("string"))
    return marts.race_results_frame(results, races, circuits, drivers, constructors, "2024-01-01 00:00:00")


def test_golden_season(spark):
    rr = _golden(spark)
    assert rr.count() == 9
    assert rr.where("race_date IS NULL").count() == 4
    order = [r.driver_name for r in marts.race_classification_frame(rr, 2020, "Opening GP").collect()]
    assert order == ["Ann Ace", "Bo Best", "Di Dean", "Cy Cole"]
    ds = {(r.race_year, r.driver_name, r.team): (r.total_points, r.wins, r.rank)
          for r in marts.driver_standings_frame(rr).collect()}
    assert ds == {
        (2019, "Bo Best", "Blue"): (10.0, 1, 1), (2020, "Ann Ace", "Red"): (10.0, 1, 1),
        (2020, "Bo Best", "Blue"): (10.0, 0, 2), (2020, "Cy Cole", "Blue"): (4.0, 0, 3),
        (2020, "Di Dean", "Green"): (4.0, 0, 3), (2020, "Cy Cole", "Red"): (0.5, 0, 5),
        (2020, None, "Green"): (None, 0, 6)}
    cs = {(r.race_year, r.team): (r.total_points, r.wins, r.rank)
          for r in marts.constructors_standings_frame(rr).collect()}
    assert cs == {(2019, "Blue"): (10.0, 1, 1), (2020, "Blue"): (14.0, 0, 1), (2020, "Red"): (10.5, 1, 2),
                  (2020, "Green"): (4.0, 0, 3)}


def test_driver_standings_matches_sql(spark, sf):
    assert_same(marts.driver_standings(spark, sf), marts.DRIVER_STANDINGS_SQL, sf)


def test_constructors_standings_matches_sql(spark, sf):
    assert_same(marts.constructors_standings(spark, sf), marts.CONSTRUCTORS_STANDINGS_SQL, sf)


def test_published_tables_live_under_the_lake(spark, sf):
    rr = marts.race_results(spark, sf)
    assert rr.columns == marts.RACE_RESULTS_COLUMNS
    loc = spark.sql("DESCRIBE DATABASE EXTENDED f1_presentation").collect()
    assert any(r[0] == "Location" for r in loc)


def test_classification_order(spark, sf):
    rows = marts.race_classification(spark, sf, 2020).collect()
    assert rows and len({r.race_name for r in rows}) == 1
    keys = [(-(r.points if r.points is not None else float("-inf")),
             r.grid if r.grid is not None else -10**9) for r in rows]
    assert keys == sorted(keys)


def test_race_results_columns(spark):
    """Every column comes from the right table; a driver's own number differs from the one in the result."""
    circuits = spark.createDataFrame([(7, "Northport")], "circuit_id bigint, location string")
    teams = spark.createDataFrame([(3, "Red")], "constructor_id bigint, name string")
    drivers = spark.createDataFrame([(5, "Ann Ace", "Danish", 44)], "driver_id bigint, name string, nationality string, number int")
    races = spark.createDataFrame([(9, 2021, "Opening GP", 7, dt.datetime(2021, 3, 1, 13, 10))],
                                  "race_id bigint, race_year int, race_name string, circuit_id bigint, race_timestamp timestamp")
    results = spark.createDataFrame([(9, 5, 3, 99, 2, 31, "1:30:00.123", 18.0, 2)],
                                    "race_id bigint, driver_id bigint, constructor_id bigint, number int, grid int, fastest_lap int, time string, points float, position int")
    row = marts.race_results_frame(results, races, circuits, drivers, teams, "2024-01-01 00:00:00").first().asDict()
    assert row.pop("created_date") == dt.datetime(2024, 1, 1)
    assert row == {"race_year": 2021, "race_name": "Opening GP", "race_date": dt.datetime(2021, 3, 1, 13, 10), "track_venue": "Northport",
                   "driver_name": "Ann Ace", "driver_number": 44, "driver_nationality": "Danish", "team": "Red", "grid": 2,
                   "fastest_lap": 31, "race_time": "1:30:00.123", "points": 18.0, "position": 2}


def test_previews_read_one_season(spark, sf):
    for df in (marts.race_classification(spark, sf, 2019, "France Grand Prix"), marts.driver_season_standings(spark, sf, 2019),
               marts.constructor_season_standings(spark, sf, 2019)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EqualTo(year,2019)" in plan
