"""The end-to-end batch job: raw exports to processed tables to published standings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paddock.lake import Lake
from paddock.plans.ingest import ingest_all, row_counts
from paddock.plans.marts import publish_race_results, publish_standings
from paddock.sources.schemas import RAW_TABLES
from paddock.sources.sinks import create_database

PRESENTATION_TABLES = ("race_results", "driver_standings", "constructors_standings")


def raw_to_standings(spark: SparkSession, lake: Lake, data_source: str | None = "",
                     at: dt.datetime | str | None = None) -> DataFrame:
    """Load all raw exports, publish race results and both standings, report row counts.

    Each stage reads what the previous one wrote: race results read the processed folders,
    standings read the published race results. Returns ``(dataset, row_count)`` for the
    eleven written tables. A rerun replaces every output.
    """
    create_database(spark, lake.processed_db, lake.processed)
    create_database(spark, lake.presentation_db, lake.presentation)
    ingest_all(spark, lake, data_source, at)
    publish_race_results(spark, lake, created_at=at)
    publish_standings(spark, lake)
    paths = {n: lake.processed_path(n) for n in RAW_TABLES}
    paths.update({n: lake.presentation_path(n) for n in PRESENTATION_TABLES})
    return row_counts(spark, paths)
