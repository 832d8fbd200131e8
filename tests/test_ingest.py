"""Loads from small raw export files written by the test (made-up rows, with repeats and markers)."""

import datetime as dt
import os
import tempfile
import time

import pytest

from paddock.lake import Lake
from paddock.plans import ingest, pipeline

AT = "2024-05-01 10:00:00"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


@pytest.fixture()
def lake():
    root = tempfile.mkdtemp(prefix="paddock-lake-")
    raw = os.path.join(root, "raw")
    _write(f"{raw}/circuits.csv/part-0.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           "1,north,North Ring, Northport ,Land,1.5,2.5,10,u1\n2,south,South Ring,Southbay,Land,,,,u2\n"
           "2,south,South Ring,Southbay,Land,,,,u2\n")
    _write(f"{raw}/races.csv/part-0.csv",
           "raceId,year,round,circuitId,name,date,time,url\n"
           "10,2020,1,1,Opening GP,2020-03-01,13:10:00,r\n11,2020,2,2,Closing GP,2020-12-06,\\N,r\n"
           "12,2019,1,1,Opening GP,2019-03-03,14:10,r\n13,2021,1,9,Orphan GP,,12:00:00,r\n")
    _write(f"{raw}/constructors.json/part-0.json",
           '{"constructorId": 1, "constructorRef": "red", "name": "Red", "nationality": "X", "url": "u"}\n'
           '{"constructorId": 2, "constructorRef": "blue", "name": "Blue", "url": "u"}\n')
    _write(f"{raw}/drivers.json/part-0.json",
           '{"driverId": 1, "driverRef": "ace", "name": {"forename": "Ann", "surname": "Ace"}, "dob": "1990-01-02"}\n'
           '{"driverId": 2, "driverRef": "ed", "name": {"forename": "Ed"}, "nationality": "Y "}\n')
    _write(f"{raw}/results.json/part-0.json",
           '{"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "grid": 1, "position": 1, '
           '"positionText": "1", "positionOrder": "1", "points": 10.0, "laps": 50, "time": "1:30:00.000", '
           '"statusId": "1"}\n'
           '{"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "grid": 1, "position": 1, '
           '"positionText": "1", "positionOrder": "1", "points": 10.0, "laps": 50, "time": "1:30:00.000", '
           '"statusId": "1"}\n'
           '{"resultId": 2, "raceId": 11, "driverId": 2, "constructorId": 2, "grid": 2, "positionText": "R", '
           '"positionOrder": "2", "points": 0.0, "laps": 3, "time": "\\\\N", "statusId": "5"}\n')
    _write(f"{raw}/pit_stops.json/doc-0.json",
           '[\n {"raceId": 10, "driverId": 1, "stop": "1", "lap": 20, "time": "13:50:00", "duration": "21.250",'
           ' "milliseconds": 21250},\n {"raceId": 10, "driverId": 1, "stop": "1", "lap": 20, "time": "13:50:00",'
           ' "duration": "21.250", "milliseconds": 21250}\n]\n')
    _write(f"{raw}/lap_times/a.csv", "10,1,1,1,1:30.000,90000\n10,1,2,1,1:29.000,89000\n")
    _write(f"{raw}/lap_times/b.csv", "10,2,1,2,1:31.000,91000\n10,2,1,2,1:31.000,91000\n")
    _write(f"{raw}/qualifying/q0.json",
           '[\n {"qualifyId": 5, "raceId": 10, "driverId": 1, "constructorId": 1, "position": 1, "q1": ""}\n]\n')
    _write(f"{raw}/qualifying/q1.json",
           '[\n {"qualifyId": 6, "raceId": 10, "driverId": 2, "constructorId": 2, "position": 2, "q1": "\\\\N"}\n]\n')
    return Lake.under(root)


def test_each_load_keeps_every_row_and_value(spark, lake):
    circuits = ingest.ingest_circuits(spark, lake, "made up", AT)
    assert circuits.columns == ["circuit_id", "circuit_ref", "name", "location", "race_country", "latitude",
                                "longitude", "altitude", "data_source", "ingestion_date"]
    assert circuits.count() == 3
    assert {r.location for r in circuits.collect()} == {" Northport ", "Southbay"}
    assert {r.data_source for r in circuits.collect()} == {"made up"}
    races = {r.race_id: r for r in ingest.ingest_races(spark, lake, AT).collect()}
    assert races[10].race_timestamp == dt.datetime(2020, 3, 1, 13, 10)
    assert races[11].race_timestamp is None and races[12].race_timestamp is None and races[13].race_timestamp is None
    drivers = {r.driver_id: r.name for r in ingest.ingest_drivers(spark, lake, AT).collect()}
    assert drivers == {1: "Ann Ace", 2: None}
    results = ingest.ingest_results(spark, lake, AT)
    assert results.count() == 3 and "statusId" not in results.columns and "status_id" not in results.columns
    assert {r.time for r in results.collect()} == {"1:30:00.000", "\\N"}
    assert ingest.ingest_pit_stops(spark, lake, AT).count() == 2
    assert ingest.ingest_lap_times(spark, lake, AT).count() == 4
    q = ingest.ingest_qualifying(spark, lake, AT)
    assert sorted(r.q1 for r in q.collect()) == ["", "\\N"]
    assert ingest.ingest_constructors(spark, lake, AT).count() == 2


def test_races_are_written_one_folder_per_season(spark, lake):
    ingest.ingest_races(spark, lake, AT)
    folders = sorted(f for f in os.listdir(lake.processed_path("races")) if f.startswith("race_year="))
    assert folders == ["race_year=2019", "race_year=2020", "race_year=2021"]
    audit = {r.race_year: r.row_count for r in ingest.load_audit(spark, lake.processed_path("races")).collect()}
    assert audit == {2019: 1, 2020: 2, 2021: 1}


def test_ingest_all_reports_counts_and_reruns_the_same(spark, lake):
    first = {r.dataset: r.row_count for r in ingest.ingest_all(spark, lake, "", AT).collect()}
    again = {r.dataset: r.row_count for r in ingest.ingest_all(spark, lake, "", AT).collect()}
    assert first == again == {"circuits": 3, "races": 4, "constructors": 2, "drivers": 2, "results": 3,
                              "pit_stops": 2, "lap_times": 4, "qualifying": 2}


def test_raw_to_standings_chain(spark, lake):
    counts = {r.dataset: r.row_count for r in pipeline.raw_to_standings(spark, lake, "", AT).collect()}
    # Two copies of result 1; result 2 meets the repeated circuit row twice (inner joins multiply).
    assert counts["race_results"] == 4
    assert counts["driver_standings"] == 2 and counts["constructors_standings"] == 2
    rerun = {r.dataset: r.row_count for r in pipeline.raw_to_standings(spark, lake, "", AT).collect()}
    assert rerun == counts


def test_load_time_is_right_outside_utc(spark, lake, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        ingest.ingest_all(spark, lake)
    finally:
        monkeypatch.undo()
        time.tzset()
    seconds = spark.read.parquet(lake.processed_path("circuits")).selectExpr("unix_timestamp(ingestion_date)").first()[0]
    assert abs(seconds - time.time()) < 60


def test_a_malformed_record_fails_the_load_of_all_if_asked(spark, lake):
    assert ingest.ingest_all(spark, lake).count() == 8
    _write(f"{lake.raw}/circuits.csv/part-1.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\nx3,bad,Bad Ring,,,,,,u\n")
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.ingest_all(spark, lake, strict=True)
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.ingest_circuits(spark, lake, strict=True)


BAD = {  # made up: one field of each record can't be read as declared
    "circuits": ("circuits.csv/part-1.csv", "circuitId,circuitRef,name,location,country,lat,lng,alt,url\nx3,bad,Bad Ring,,,,,,u\n", "x3,bad,Bad Ring,,,,,,u"),
    "lap_times": ("lap_times/part-9.csv", "10,1,one,1,1:30.000,90000\n10,2,9,,1:31.000,91000\n", "10,1,one,1,1:30.000,90000"),
    "results": ("results.json/part-9.json", '{"resultId":90,"raceId":10,"points":"many"}\n\n{"resultId":91,"raceId":10}\n', '{"resultId":90,"raceId":10,"points":"many"}'),
    "qualifying": ("qualifying/part-9.json", '[{"qualifyId":90,\n"number":"x7"}, {"qualifyId":91}]', '{"qualifyId":90,"number":"x7"}'),
    "pit_stops": ("pit_stops.json/part-9.json", '[{"raceId":90, "lap"', '[{"raceId":90, "lap"'),
}


@pytest.mark.parametrize("dataset", BAD)
def test_a_malformed_record_is_set_aside_whole(spark, lake, dataset):
    clean = ingest.ingest(spark, lake, dataset).count()
    file, text, record = BAD[dataset]
    _write(f"{lake.raw}/{file}", text)
    good = {"circuits": 0, "pit_stops": 0}.get(dataset, 1)
    assert ingest.ingest(spark, lake, dataset).count() == clean + good
    found = spark.read.parquet(lake.quarantine_path(dataset)).collect()
    assert [(r.dataset, r.record) for r in found] == [(dataset, record)] and found[0].source_file.endswith(file.split("/")[-1])
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.ingest(spark, lake, dataset, strict=True)
    os.remove(f"{lake.raw}/{file}")
    assert ingest.ingest(spark, lake, dataset).count() == clean
    assert spark.read.parquet(lake.quarantine_path(dataset)).count() == 0


def test_the_report_counts_rows_loaded_and_set_aside(spark, lake):
    _write(f"{lake.raw}/{BAD['results'][0]}", BAD["results"][1] * 2)
    report = {r.dataset: (r.loaded_rows, r.rejected_rows) for r in ingest.ingest_report(spark, lake).collect()}
    assert len(report) == 8 and report["results"] == (5, 2) and report["drivers"] == (2, 0)
