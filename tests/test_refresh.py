"""Comparing deliveries, and refreshing stored reports season by season."""

import pytest
from pyspark.sql import functions as F

from paddock.lake import Lake
from paddock.operators.changes import row_changes
from paddock.plans import refresh
from paddock.plans.ingest import to_processed
from paddock.plans.marts import driver_standings_frame, race_results_frame
from paddock.plans.refresh import refresh_reports, store_reports
from paddock.session import scratch_path
from paddock.sources.readers import RawTables


def test_changes_between_deliveries(spark):
    columns = "id long, b string, A int"
    old = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (2, None, None), (3, "x", 1), (4, "x", None)], columns)
    new = spark.createDataFrame([(1, "x", 1), (2, None, None), (4, "X", 2), (5, None, None), (5, None, None)], columns)
    found = {r.id: (r.change, r.fields) for r in row_changes(old, new, "id").collect()}
    assert found == {3: ("removed", []), 4: ("changed", ["A", "b"]), 5: ("added", [])}


def test_refreshed_reports_equal_new_ones_and_spare_other_seasons(spark, sf):
    raw, lake = RawTables(spark, sf), Lake.under(scratch_path(spark, "refresh-test"))
    dims = {n: to_processed(getattr(raw, n), n) for n in ("races", "circuits", "drivers", "constructors")}
    results = to_processed(raw.results, "results").join(dims["races"].select("race_id", "race_year"), "race_id")
    early = results.where("race_year between 2017 and 2019")
    store_reports(spark, lake, early.withColumn("points", F.when(F.col("race_year") != 2019, F.col("points"))).drop("race_year"), dims, 4)
    stored = lake.presentation_path("driver_standings")
    files = lambda: {r.f: r.race_year for r in spark.read.parquet(stored).select(F.input_file_name().alias("f"), "race_year").distinct().collect()}
    before = files()
    batch = results.where("race_year in (2019, 2020)").drop("race_year")
    for _ in range(2):
        refresh_reports(spark, lake, batch, dims)
        expected = driver_standings_frame(race_results_frame(
            results.where("race_year between 2017 and 2020").dropDuplicates(["result_id"]), dims["races"], dims["circuits"], dims["drivers"], dims["constructors"]))
        found = spark.read.parquet(stored).select(*expected.columns)
        assert found.count() == expected.count() and not found.exceptAll(expected).count()
    kept = {f for f, year in before.items() if year < 2019}
    assert kept and kept <= set(files())


def _check(spark, lake, results, dims):
    """The stored standings equal those built anew from the results."""
    want = driver_standings_frame(race_results_frame(results, *(dims[n] for n in ("races", "circuits", "drivers", "constructors"))))
    found = spark.read.parquet(lake.presentation_path("driver_standings")).select(*want.columns)
    assert found.count() == want.count() and not found.exceptAll(want).count()


def test_a_stopped_refresh_is_finished_by_the_next_and_empty_seasons_go(spark, sf, monkeypatch):
    raw, lake = RawTables(spark, sf), Lake.under(scratch_path(spark, "stopped"))
    dims = {n: to_processed(getattr(raw, n), n) for n in ("races", "circuits", "drivers", "constructors")}
    years = dims["races"].select("race_id", "race_year")
    results = to_processed(raw.results, "results").dropDuplicates(["result_id"]).drop("ingestion_date").checkpoint()
    stored = results.join(years.where("race_year in (2017, 2018)"), "race_id", "left_semi")
    store_reports(spark, lake, stored, dims)
    # Every result of 2018 turns out to belong to a race of 2019.
    race = years.where("race_year = 2019").first().race_id
    moved = stored.join(years.where("race_year = 2018"), "race_id", "left_semi").withColumn("race_id", F.lit(race))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_rebuild", stop)
        with pytest.raises(RuntimeError):
            refresh_reports(spark, lake, moved, dims)
    refresh_reports(spark, lake, moved, dims)
    now = stored.join(moved, "result_id", "left_anti").unionByName(moved)
    _check(spark, lake, now, dims)
    refresh_reports(spark, lake, moved, dims)
    _check(spark, lake, now, dims)
