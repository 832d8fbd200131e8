"""De-duplication of re-sent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Identifying columns of the raw tables; rows agreeing on them are exact copies.
RAW_KEYS: dict[str, list[str]] = {
    "circuits": ["circuitId"],
    "constructors": ["constructorId"],
    "drivers": ["driverId"],
    "races": ["raceId"],
    "results": ["resultId"],
    "qualifying": ["qualifyId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
}


def dedupe(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key.

    Valid when rows sharing a key are identical, as re-sent rows are. The shuffle is on the
    whole key, so no single value of a part of it (a hot driver) lands in one task.
    """
    return df.dropDuplicates(keys)


def dedupe_raw(df: DataFrame, table: str) -> DataFrame:
    """Remove re-sent rows of a raw table by its identifying columns."""
    return dedupe(df, RAW_KEYS[table])
