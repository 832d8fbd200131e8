"""Readers and writers on small files written by the tests (made-up rows)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.sources import readers
from paddock.sources.schemas import raw_schema
from paddock.sources.sinks import publish_table, replace_partitions, write_parquet


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="paddock-io-")


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_binds_by_position_and_keeps_spaces(spark, folder):
    p = _write(os.path.join(folder, "c.csv"), "a,b\n1, spaced \n2,x,extra\n3\n")
    rows = readers.read_csv(spark, p, "id BIGINT, s STRING", header=True).collect()
    assert [(r.id, r.s) for r in rows] == [(1, " spaced "), (2, "x"), (3, None)]


def test_csv_marker_stays_text_and_bad_number_is_null(spark, folder):
    p = _write(os.path.join(folder, "c.csv"), "\\N,\\N\n5,ok\n")
    rows = readers.read_csv(spark, p, "n INT, s STRING", header=False).collect()
    assert [(r.n, r.s) for r in rows] == [(None, "\\N"), (5, "ok")]


def test_json_lines_exact_names_and_bad_lines(spark, folder):
    p = _write(os.path.join(folder, "j.json"),
               '{"constructorId": 1, "name": "Red"}\n{"ConstructorId": 2, "name": "Blue"}\n{broken\n'
               '{"constructorId": "7", "name": 5}\n')
    rows = readers.read_json_lines(spark, p, raw_schema("constructors")).collect()
    assert [(r.constructorId, r.name) for r in rows] == [(1, "Red"), (None, "Blue"), (None, None), (None, "5")]


def test_nested_name_struct(spark, folder):
    p = _write(os.path.join(folder, "d.json"), '{"driverId": 1, "name": {"forename": "Ann", "surname": "Ace"}}\n')
    row = readers.read_json_lines(spark, p, raw_schema("drivers")).first()
    assert (row.name.forename, row.name.surname) == ("Ann", "Ace")


def test_json_documents_give_one_row_per_element(spark, folder):
    d = os.path.join(folder, "docs")
    os.makedirs(d)
    _write(os.path.join(d, "a.json"), '[\n {"raceId": 1, "driverId": 2, "stop": "1"},\n {"raceId": 1, "driverId": 2, '
                                      '"stop": "1"}\n]\n')
    _write(os.path.join(d, "b.json"), '[\n {"raceId": 3, "driverId": 4, "stop": "10"}\n]\n')
    rows = readers.read_json_documents(spark, d, raw_schema("pit_stops")).collect()
    assert sorted((r.raceId, r.stop) for r in rows) == [(1, "1"), (1, "1"), (3, "10")]


def test_overwrite_twice_adds_no_rows(spark, folder):
    df = spark.range(5)
    path = os.path.join(folder, "t")
    write_parquet(df, path)
    write_parquet(df, path)
    assert spark.read.parquet(path).count() == 5


def test_static_overwrite_replaces_every_partition(spark, folder):
    path = os.path.join(folder, "p")
    write_parquet(spark.createDataFrame([(1, 2019), (2, 2020)], "id INT, race_year INT"), path, ["race_year"])
    write_parquet(spark.createDataFrame([(3, 2021)], "id INT, race_year INT"), path, ["race_year"])
    assert sorted(f for f in os.listdir(path) if f.startswith("race_year=")) == ["race_year=2021"]


def test_replace_partitions_touches_only_carried_seasons(spark, folder):
    path = os.path.join(folder, "p")
    write_parquet(spark.createDataFrame([(1, 2019), (2, 2020)], "id INT, race_year INT"), path, ["race_year"])
    kept = sorted(os.listdir(os.path.join(path, "race_year=2019")))
    stamp = {f: os.stat(os.path.join(path, "race_year=2019", f)).st_mtime_ns for f in kept}
    replace_partitions(spark.createDataFrame([(5, 2020)], "id INT, race_year INT"), path, ["race_year"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 5]
    assert {f: os.stat(os.path.join(path, "race_year=2019", f)).st_mtime_ns for f in kept} == stamp


def test_partition_column_comes_back_from_folders(spark, folder):
    path = os.path.join(folder, "p")
    write_parquet(spark.createDataFrame([(1, 2019)], "id INT, race_year INT"), path, ["race_year"])
    df = readers.read_parquet(spark, path)
    assert df.columns == ["id", "race_year"] and df.first().race_year == 2019


def test_publish_over_an_existing_folder_from_a_fresh_catalog(spark, folder):
    df = spark.range(3).withColumn("x", F.lit("a"))
    publish_table(spark, df, "paddock_test_db", folder, "t")
    spark.sql("DROP TABLE paddock_test_db.t")
    spark.sql("DROP DATABASE paddock_test_db")
    out = publish_table(spark, df, "paddock_test_db", folder, "t")
    assert out.count() == 3
    assert os.path.isdir(os.path.join(folder, "t"))


def test_a_location_may_hold_quotes(spark, folder):
    publish_table(spark, spark.range(3), "paddock_quoted_db", f"{folder}/driver's", "t")
    assert spark.table("paddock_quoted_db.t").count() == 3
    spark.sql("DROP DATABASE paddock_quoted_db CASCADE")
