"""Raw-to-processed loads of the eight archive exports.

One generic loader, driven by a spec per dataset, replaces a hand-written job per file:
read the export with its declared schema, rename to snake case, derive and stamp columns,
and replace the processed Parquet folder. Every readable record becomes one output row; nothing
is trimmed, re-cased, de-duplicated or turned from marker to NULL. A record with a value that is not
of its declared type is never loaded with that value emptied: it is set aside whole, with its text, in
the quarantine folder of its dataset, or fails the load if asked.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.functions.columns import audit_time, full_name, race_start
from paddock.lake import Lake
from paddock.sources import readers
from paddock.sources.schemas import RAW_TABLES, raw_schema
from paddock.sources.sinks import write_parquet


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw export is read and reshaped into its processed table."""

    name: str
    file: str  # file or folder below the raw root
    fmt: str  # "csv_header", "csv", "json_lines" or "json_documents"
    columns: Callable[[str | None, Column], list[Column]]  # output columns, given label and load time
    partition_by: list[str] = field(default_factory=list)


def _c(name: str, alias: str | None = None) -> Column:
    return F.col(name).alias(alias or name)


SPECS: dict[str, DatasetSpec] = {s.name: s for s in [
    DatasetSpec("circuits", "circuits.csv", "csv_header", lambda label, stamp: [
        _c("circuitId", "circuit_id"), _c("circuitRef", "circuit_ref"), _c("name"), _c("location"),
        _c("country", "race_country"), _c("lat", "latitude"), _c("lng", "longitude"),
        _c("alt", "altitude"), F.lit(label or "").alias("data_source"), stamp]),
    DatasetSpec("races", "races.csv", "csv_header", lambda label, stamp: [
        _c("raceId", "race_id"), _c("year", "race_year"), _c("round"), _c("circuitid", "circuit_id"),
        _c("name", "race_name"),
        stamp, race_start("date", "time").alias("race_timestamp")], ["race_year"]),
    DatasetSpec("constructors", "constructors.json", "json_lines", lambda label, stamp: [
        _c("constructorId", "constructor_id"), _c("constructorRef", "constructor_ref"), _c("name"),
        _c("nationality"), stamp]),
    DatasetSpec("drivers", "drivers.json", "json_lines", lambda label, stamp: [
        _c("driverId", "driver_id"), _c("driverRef", "driver_ref"), _c("number"), _c("code"),
        full_name("name.forename", "name.surname").alias("name"), _c("dob"), _c("nationality"), stamp]),
    DatasetSpec("results", "results.json", "json_lines", lambda label, stamp: [
        _c("resultId", "result_id"), _c("raceId", "race_id"), _c("driverId", "driver_id"),
        _c("constructorId", "constructor_id"), _c("number"), _c("grid"), _c("position"),
        _c("positionText", "position_text"), _c("positionOrder", "position_order"), _c("points"),
        _c("laps"), _c("time"), _c("milliseconds"), _c("fastestLap", "fastest_lap"), _c("rank"),
        _c("fastestLapTime", "fastest_lap_time"), _c("fastestLapSpeed", "fastest_lap_speed"), stamp]),
    DatasetSpec("pit_stops", "pit_stops.json", "json_documents", lambda label, stamp: [
        _c("raceId", "race_id"), _c("driverId", "driver_id"), _c("stop"), _c("lap"), _c("time"),
        _c("duration"), _c("milliseconds"), stamp]),
    DatasetSpec("lap_times", "lap_times", "csv", lambda label, stamp: [
        _c("raceId", "race_id"), _c("driverId", "driver_id"), _c("lap"), _c("position"), _c("time"),
        _c("milliseconds"), stamp]),
    DatasetSpec("qualifying", "qualifying", "json_documents", lambda label, stamp: [
        _c("qualifyId", "qualify_id"), _c("raceId", "race_id"), _c("driverId", "driver_id"),
        _c("constructorId", "constructor_id"), _c("number"), _c("position"), _c("q1"), _c("q2"),
        _c("q3"), stamp]),
]}

# Tables whose processed rows carry the source label of the run.
LABELLED = {"circuits"}


def read_raw(spark: SparkSession, path: str, dataset: str, **options: str) -> DataFrame:
    """Read one raw export in its own format with its declared schema."""
    spec, schema = SPECS[dataset], raw_schema(dataset)
    if spec.fmt == "csv_header":
        return readers.read_csv(spark, path, schema, header=True, **options)
    if spec.fmt == "csv":
        return readers.read_csv(spark, path, schema, header=False, **options)
    if spec.fmt == "json_lines":
        return readers.read_json_lines(spark, path, schema, **options)
    return readers.read_json_documents(spark, path, schema, **options)


def read_checked(spark: SparkSession, path: str, dataset: str, **options: str) -> DataFrame:
    """One raw export with the text of malformed records in ``_rejected`` and each record's ``_file``."""
    spec, schema = SPECS[dataset], raw_schema(dataset)
    if spec.fmt.startswith("csv"):
        return readers.read_csv_checked(spark, path, schema, header=spec.fmt == "csv_header", **options)
    return readers.read_json_checked(spark, path, schema, documents=spec.fmt == "json_documents", **options)


def quarantined(checked: DataFrame, dataset: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Malformed records: dataset, original text, the fields that could be read (as JSON), file and load time."""
    fields = [c for c in checked.columns if c not in (readers.REJECTED, readers.SOURCE_FILE)]
    return checked.where(F.col(readers.REJECTED).isNotNull()).select(
        F.lit(dataset).alias("dataset"), F.col(readers.REJECTED).alias("record"), F.to_json(F.struct(*fields)).alias("readable_fields"),
        F.col(readers.SOURCE_FILE).alias("source_file"), audit_time(at).alias("ingestion_date"))


def to_processed(raw: DataFrame, dataset: str, data_source: str | None = "",
                 at: dt.datetime | str | None = None) -> DataFrame:
    """Reshape a raw table into its processed form (pure; no I/O).

    ``ingestion_date`` is one load time for the whole query, or ``at`` when given.
    """
    return raw.select(*SPECS[dataset].columns(data_source, audit_time(at).alias("ingestion_date")))


def ingest(spark: SparkSession, lake: Lake, dataset: str, data_source: str | None = "",
           at: dt.datetime | str | None = None, strict: bool = False, **reader_options: str) -> DataFrame:
    """Load one raw export into its processed Parquet folder and return the folder as written.

    Reads ``<lake.raw>/<file>`` with the declared schema, reshapes it and replaces
    ``<lake.processed>/<dataset>``; races get one folder per ``race_year``. The returned frame
    rereads the folder, with columns in the declared order.

    Malformed records replace what the dataset's quarantine folder held. With ``strict`` the first one
    fails the load instead. A reader ``mode`` of the caller's own is followed and sets nothing aside.
    """
    spec, path = SPECS[dataset], lake.processed_path(dataset)
    if strict:
        reader_options["mode"] = "FAILFAST"
    source, bad = f"{lake.raw.rstrip('/')}/{spec.file}", None
    if "mode" in reader_options:
        raw = read_raw(spark, source, dataset, **reader_options)
    else:
        checked, bad = read_checked(spark, source, dataset, **reader_options), Observation()
        rejected = F.col(readers.REJECTED)
        raw = checked.observe(bad, F.count_if(rejected.isNotNull()).alias("rows")).where(rejected.isNull())
    out = to_processed(raw, dataset, data_source, at)
    write_parquet(out, path, spec.partition_by or None, cluster_by=["race_id"] if spec.partition_by else None)
    if bad:
        # Exports are mostly clean: they are read again only if the load met malformed records.
        rejects = quarantined(checked, dataset, at)
        write_parquet(rejects if bad.get["rows"] else spark.createDataFrame([], rejects.schema), lake.quarantine_path(dataset))
    return readers.read_parquet(spark, path).select(*out.columns)


def ingest_circuits(spark: SparkSession, lake: Lake, data_source: str | None = "", at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "circuits", data_source, at, **reader_options)


def ingest_races(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "races", at=at, **reader_options)


def ingest_constructors(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "constructors", at=at, **reader_options)


def ingest_drivers(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "drivers", at=at, **reader_options)


def ingest_results(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "results", at=at, **reader_options)


def ingest_pit_stops(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "pit_stops", at=at, **reader_options)


def ingest_lap_times(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "lap_times", at=at, **reader_options)


def ingest_qualifying(spark: SparkSession, lake: Lake, at=None, **reader_options: str) -> DataFrame:
    return ingest(spark, lake, "qualifying", at=at, **reader_options)


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``(dataset, row_count)`` of written Parquet folders, computed in one job."""
    parts = [readers.read_parquet(spark, p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("dataset"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_all(spark: SparkSession, lake: Lake, data_source: str | None = "",
               at: dt.datetime | str | None = None, **reader_options: str) -> DataFrame:
    """Load all eight raw exports and report ``(dataset, row_count)`` per processed table.

    All loads share one load time. A failing load raises, failing the whole job; a rerun
    replaces every table. ``strict=True``, which fails the job on a malformed record, and
    ``reader_options`` apply to every export.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    # The loads are independent; submitting them from threads runs their Spark jobs side by
    # side, so small tables do not leave the cluster idle. Any failure is raised here.
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        loads = [pool.submit(ingest, spark, lake, name, data_source if name in LABELLED else None, at, **reader_options)
                 for name in RAW_TABLES]
        for load in loads:
            load.result()
    return row_counts(spark, {n: lake.processed_path(n) for n in RAW_TABLES})


def ingest_report(spark: SparkSession, lake: Lake, data_source: str | None = "",
                  at: dt.datetime | str | None = None) -> DataFrame:
    """Load all eight raw exports and report rows loaded and records set aside, per dataset."""
    loaded = ingest_all(spark, lake, data_source, at).withColumnRenamed("row_count", "loaded_rows")
    rejected = row_counts(spark, {n: lake.quarantine_path(n) for n in RAW_TABLES}).withColumnRenamed("row_count", "rejected_rows")
    return loaded.join(rejected, "dataset")


def load_audit(spark: SparkSession, path: str, partition_keys: list[str] | None = None) -> DataFrame:
    """Reread a written Parquet folder and count rows per partition value.

    Reads the stored files, not an in-memory frame, so it confirms what the load wrote.
    """
    keys = partition_keys or ["race_year"]
    return readers.read_parquet(spark, path).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
