"""Keeps race results and both standings up to date as batches of results arrive.

The results are a keyed table; the three reports are Parquet folders partitioned by season. A batch
rewrites only the result buckets and the seasons that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.lake import Lake
from paddock.operators.merge import merge_by_key, read_keyed, write_keyed
from paddock.plans.marts import RACE_RESULTS_COLUMNS, STANDINGS, race_results_frame
from paddock.session import shared_root
from paddock.sources.readers import read_parquet
from paddock.sources.sinks import empty_partition, replace_partitions, write_parquet


def _rebuild(spark: SparkSession, lake: Lake, dimensions: dict[str, DataFrame], seasons: DataFrame) -> None:
    """Replace the given seasons (one column, ``race_year``) of the three reports; a season without results gets none."""
    races = dimensions["races"].join(seasons, "race_year", "left_semi")
    facts = race_results_frame(read_keyed(spark, lake.processed_path("results")), races, dimensions["circuits"],
                               dimensions["drivers"], dimensions["constructors"])
    stored = lake.presentation_path("race_results")
    replace_partitions(facts, stored, ["race_year"], ["race_name"])
    # Only seasons that have results were replaced; there are as many seasons as years.
    left = seasons.join(facts.select("race_year").distinct(), "race_year", "left_anti")
    emptied = [r.race_year for r in read_parquet(spark, stored).select("race_year").distinct().join(left, "race_year").collect()]
    for year in emptied:
        empty_partition(facts, stored, "race_year", year)
    current = read_parquet(spark, stored).select(*RACE_RESULTS_COLUMNS).join(seasons, "race_year", "left_semi")
    for name, frame in STANDINGS.items():
        report = frame(current)
        replace_partitions(report, lake.presentation_path(name), ["race_year"])
        for year in emptied:
            empty_partition(report, lake.presentation_path(name), "race_year", year)


def store_reports(spark: SparkSession, lake: Lake, results: DataFrame, dimensions: dict[str, DataFrame], buckets: int | None = None) -> None:
    """Store processed results, one row per ``result_id``, and build the three reports for all seasons.

    ``dimensions`` holds the processed races, circuits, drivers and constructors.
    """
    write_keyed(results.dropDuplicates(["result_id"]), lake.processed_path("results"), "result_id", buckets)
    seasons = dimensions["races"].select("race_year").distinct()
    _rebuild(spark, lake, dimensions, seasons)
    write_parquet(seasons.limit(0), _pending(lake))


def _pending(lake: Lake) -> str:
    """Where the seasons wait whose results were merged, but whose reports are not rebuilt yet."""
    return f"{lake.processed_path('results')}_to_report"


def refresh_reports(spark: SparkSession, lake: Lake, batch: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Merge a batch of new and corrected results and rebuild the seasons it touches.

    These are the seasons of the batch's races and, where a correction moves a result to another race, the
    season it leaves. They are written down before anything is merged and crossed off once their reports are
    rebuilt, so a refresh that stopped half-way is finished by the next one. Applying a batch again changes nothing.
    """
    shared_root(spark)
    path, pending = lake.processed_path("results"), _pending(lake)
    replaced = read_keyed(spark, path).join(batch.select("result_id"), "result_id", "left_semi")
    touched = batch.select("race_id").union(replaced.select("race_id")).distinct()
    seasons = dimensions["races"].join(touched, "race_id", "left_semi").select("race_year")
    seasons = seasons.union(read_parquet(spark, pending)).distinct().checkpoint()
    write_parquet(seasons, pending)
    merge_by_key(spark, path, batch, "result_id")
    _rebuild(spark, lake, dimensions, seasons)
    write_parquet(seasons.limit(0), pending)
