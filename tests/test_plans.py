"""Physical-plan checks and order/partitioning properties of the reports."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.lake import Lake
from paddock.plans import championship, laps, marts, quality
from paddock.plans.ingest import to_processed
from paddock.sources.readers import RawTables
from paddock.sources.sinks import write_parquet


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_lap_reports_shuffle_laps_once(spark, sf):
    raw = RawTables(spark, sf)
    plan = _plan(laps.race_pace(raw.lap_times))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_gaps_shuffle_laps_once(spark, sf):
    assert _plan(laps.gaps(RawTables(spark, sf).lap_times)).count("Exchange hashpartitioning") == 1


def test_orphan_report_scans_each_table_once_per_side(spark, sf):
    plan = _plan(quality.orphan_report(spark, sf))
    assert plan.count("FileScan parquet") == len({r[0] for r in quality.REFERENCES}) + len({r[2] for r in quality.REFERENCES})


def test_classification_filter_reaches_the_scan(spark, sf):
    rr = marts.race_results(spark, sf)
    plan = _plan(marts.race_classification_frame(rr, 2020, "Abu Dhabi Grand Prix"))
    assert "EqualTo(race_year,2020)" in plan and "EqualTo(race_name,Abu Dhabi Grand Prix)" in plan


def test_season_filter_prunes_race_folders(spark, sf):
    path = os.path.join(tempfile.mkdtemp(prefix="paddock-plan-"), "races")
    write_parquet(to_processed(RawTables(spark, sf).races, "races"), path, ["race_year"])
    plan = _plan(spark.read.parquet(path).where(F.col("race_year") == 2020))
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year#" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(laps.laps_led_frame(RawTables(spark, sf).lap_times, RawTables(spark, sf).races))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,position:int>" in plan


def test_no_python_evaluation_in_the_marts(spark, sf):
    assert "Python" not in _plan(marts.driver_standings(spark, sf))


def test_results_do_not_depend_on_partitioning(spark, sf):
    raw = RawTables(spark, sf)
    from paddock.operators.entries import race_entries
    a = championship.driver_table(race_entries(raw.results, raw.races)).collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = championship.driver_table(race_entries(raw.results.repartition(7), raw.races.repartition(2))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_driver_and_team_totals_agree_per_season(spark, sf):
    lake = Lake.under(tempfile.mkdtemp(prefix="paddock-plan-"))
    raw = RawTables(spark, sf)
    processed = {n: to_processed(getattr(raw, n), n) for n in ("results", "races", "circuits", "drivers", "constructors")}
    marts.publish_race_results(spark, lake, processed)
    tables = marts.publish_standings(spark, lake)
    d = {r.race_year: r.s for r in tables["driver_standings"].groupBy("race_year").agg(F.sum("total_points").alias("s")).collect()}
    c = {r.race_year: r.s for r in tables["constructors_standings"].groupBy("race_year").agg(F.sum("total_points").alias("s")).collect()}
    assert d.keys() == c.keys()
    assert all(abs((d[y] or 0) - (c[y] or 0)) < 1e-6 for y in d)
