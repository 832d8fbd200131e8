"""Validation with quarantine on made-up rows covering every rule, repeats included."""

import os
import tempfile

from paddock.plans import quality
from paddock.sources.schemas import raw_schema


def test_validation_splits_every_row_once(spark):
    races = spark.createDataFrame([(10, 2020)], "raceId BIGINT, year INT")
    drivers = spark.createDataFrame([(1,)], "driverId BIGINT")
    constructors = spark.createDataFrame([(1,)], "constructorId BIGINT")
    cols = [f.name for f in raw_schema("results").fields]
    rows = [(1, 10, 1, 1), (1, 10, 1, 1), (2, None, 1, 1), (3, 99, 7, 1), (4, 10, 7, 9), (5, 10, 1, 9), (5, 10, 1, 9)]
    results = spark.createDataFrame(
        [(a, b, c, d) + (None,) * (len(cols) - 4) for a, b, c, d in rows], raw_schema("results"))
    root = tempfile.mkdtemp(prefix="paddock-validate-")
    bad = quality.validate(spark, results, races, drivers, constructors, os.path.join(root, "ok"),
                           os.path.join(root, "quarantine"))
    got = sorted((r.result_id, r.reason) for r in bad.collect())
    assert got == [(2, "null_key"), (3, "unknown_race"), (4, "unknown_driver"), (5, "unknown_constructor"),
                   (5, "unknown_constructor")]
    passed = spark.read.parquet(os.path.join(root, "ok"))
    assert passed.count() + bad.count() == len(rows)
    assert "result_id" in passed.columns and "ingestion_date" in passed.columns


def test_duplicates_of_an_empty_table_are_zero(spark):
    empty = spark.createDataFrame([], "resultId long, points double")
    assert tuple(quality.duplicates(empty, "results").first())[1:] == (0, 0, 0, 0)
