"""Data-quality checks on the raw tables before they are loaded.

Each check is one distributed pass (or a union of passes) over the tables it inspects and
returns its findings as a table; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock.functions.columns import MISSING_MARKER, duration_ms, full_name, race_start
from paddock.operators.dedupe import RAW_KEYS
from paddock.operators.laps import CAR, laps_by_car
from paddock.operators.similar import similar_texts
from paddock.plans.ingest import to_processed
from paddock.session import scratch_path
from paddock.sources.readers import RawTables, read_parquet
from paddock.sources.schemas import RAW_SCHEMAS, RAW_TABLES, leaf_fields
from paddock.sources.sinks import write_parquet

# Every foreign key among the raw tables: (child table, child column, parent table, parent column).
REFERENCES = [
    ("races", "circuitid", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _known(parent: DataFrame, column: str) -> DataFrame:
    return parent.select(F.col(column).alias("_id")).distinct().withColumn("_known", F.lit(True))


# -- validate_results ---------------------------------------------------------------------

def classify_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Each results row with ``reason``: the first failing key rule, NULL when all pass."""
    r = (results
         .join(_known(races, "raceId").withColumnsRenamed({"_id": "raceId", "_known": "_race"}), "raceId", "left")
         .join(_known(drivers, "driverId").withColumnsRenamed({"_id": "driverId", "_known": "_driver"}),
               "driverId", "left")
         .join(_known(constructors, "constructorId")
                           .withColumnsRenamed({"_id": "constructorId", "_known": "_team"}), "constructorId", "left"))
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in
                                           ("resultId", "raceId", "driverId", "constructorId")])
    reason = (F.when(null_key, "null_key").when(F.col("_race").isNull(), "unknown_race")
              .when(F.col("_driver").isNull(), "unknown_driver").when(F.col("_team").isNull(), "unknown_constructor"))
    return r.withColumn("reason", reason).select(*results.columns, "reason")


def validate(spark: SparkSession, results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame,
             processed_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows as processed results and failing rows with their reason to quarantine.

    The classified rows are written once to a staging folder, so both outputs come from
    one evaluation of the joins. Returns the quarantined rows as stored.
    """
    staged = quarantine_path.rstrip("/") + "_classified"
    write_parquet(classify_results(results, races, drivers, constructors), staged)
    classified = read_parquet(spark, staged)
    write_parquet(to_processed(classified.where(F.col("reason").isNull()).drop("reason"), "results"), processed_path)
    bad = classified.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "reason")
    write_parquet(bad, quarantine_path)
    return read_parquet(spark, quarantine_path)


# -- orphan_report ------------------------------------------------------------------------

def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct values and NULLs of each reference that point at no parent row.

    Every table is scanned once for all its references. Rows are counted per id first, so only
    distinct ids meet the parents' keys, however many rows one driver has.
    """
    def ids(table: str, column: int) -> DataFrame:
        """The ids of a table under the number of each reference they take part in."""
        own = [F.struct(F.lit(i).alias("_ref"), F.col(r[column + 1]).cast("bigint").alias("_id"))
               for i, r in enumerate(REFERENCES) if r[column] == table]
        return tables[table].select(F.inline(F.array(*own)))

    children, parents = ([ids(t, column) for t in dict.fromkeys(r[column] for r in REFERENCES)] for column in (0, 2))
    counts = _union(children).groupBy("_ref", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = _union(parents).distinct().withColumn("_known", F.lit(True))
    orphan = F.col("_id").isNotNull() & F.col("_known").isNull()
    found = (counts.join(known, ["_ref", "_id"], "left").groupBy("_ref")
             .agg(F.sum(F.when(orphan, F.col("_rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"),
                  F.sum(F.when(F.col("_id").isNull(), F.col("_rows"))).alias("null_rows")))
    names = F.array(*[F.struct(F.lit(i).alias("_ref"), F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"))
                      for i, (child, ccol, parent, pcol) in enumerate(REFERENCES)])
    every = tables["races"].sparkSession.range(1).select(F.inline(names))
    return every.join(found, "_ref", "left").select(
        "child", "parent", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orphan_rows", "orphan_values", "null_rows")))


# -- duplicate_report ---------------------------------------------------------------------

def duplicates(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows, keys held by several rows and keys whose rows differ, for one table.

    Rows are partitioned by key once; both groupings use that partitioning.
    """
    keys = RAW_KEYS[table]
    variants = df.repartition(*keys).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
                       F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                       F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
                       F.count_if(F.col("_variants") > 1).alias("conflicting_keys")).select(
        F.lit(table).alias("table_name"), "row_count", "distinct_rows", "repeated_keys", "conflicting_keys")


# -- null_profile -------------------------------------------------------------------------

def _leaf_columns(schema: StructType, prefix: str = "") -> list[tuple[str, object]]:
    out = []
    for f in schema.fields:
        name = f"{prefix}{f.name}"
        out.append((name, f.dataType))
        if isinstance(f.dataType, StructType):
            out.extend(_leaf_columns(f.dataType, name + "."))
    return out


def missing_values(df: DataFrame, table: str) -> DataFrame:
    """NULLs and missing-value markers per column (nested fields included), in one pass."""
    cols = _leaf_columns(df.schema)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, dtype) in enumerate(cols):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        marker = F.count_if((c == MISSING_MARKER) | (c == "")) if isinstance(dtype, StringType) else F.lit(0)
        aggs.append(marker.cast("bigint").alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                                 F.col(f"_m{i}").alias("markers")) for i, (name, _) in enumerate(cols)])
    return (wide.select(F.col("_rows").alias("row_count"), F.inline(entries))
            .select(F.lit(table).alias("table_name"), "column_name", "row_count", "nulls", "markers"))


# -- time_text_check ----------------------------------------------------------------------

def time_mismatches(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Lap and pit-stop rows whose time text does not match their milliseconds."""
    def check(df: DataFrame, source: str, text: str) -> DataFrame:
        parsed = duration_ms(text)
        bad = parsed.isNull() | F.col("milliseconds").isNull() | (parsed != F.col("milliseconds"))
        return df.where(bad).select(F.lit(source).alias("source"), F.col("raceId").alias("race_id"),
                                    F.col("driverId").alias("driver_id"), "lap", F.col(text).alias("text"),
                                    "milliseconds", parsed.alias("parsed_ms"))
    return check(lap_times, "lap_times", "time").unionByName(check(pit_stops, "pit_stops", "duration"))


# -- race_time_failures -------------------------------------------------------------------

def start_time_failures(races: DataFrame) -> DataFrame:
    """Races whose start timestamp cannot be built, with the cause."""
    reason = (F.when(F.col("date").isNull(), "no_date")
              .when(F.col("time").isNull() | (F.col("time") == MISSING_MARKER), "no_time").otherwise("bad_time"))
    return (races.where(race_start("date", "time").isNull())
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "time",
                    reason.alias("reason")))


# -- results_lap_consistency --------------------------------------------------------------

def lap_consistency(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Each car's result (laps, race time) against its lap-by-lap record."""
    r = (results.groupBy(*CAR)
         .agg(F.max("laps").alias("result_laps"), F.max("milliseconds").alias("result_ms")))
    t = (laps_by_car(lap_times).groupBy(*CAR)
         .agg(F.count(F.lit(1)).alias("timed_laps"), F.max("lap").alias("max_lap"),
              F.sum("milliseconds").cast("bigint").alias("timed_ms")))
    ok = ((F.col("result_laps") == F.col("timed_laps")) & (F.col("timed_laps") == F.col("max_lap"))
          & (F.col("result_ms").isNull() | (F.col("result_ms") == F.col("timed_ms"))))
    return r.join(t, CAR).select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                                 "result_laps", "timed_laps", "max_lap", "result_ms", "timed_ms",
                                 ok.alias("consistent"))


# -- namesake_report ----------------------------------------------------------------------

def namesakes(drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Display names held by two or more distinct driver or team ids."""
    def shared(df: DataFrame, entity: str, name: Column, id_col: str) -> DataFrame:
        return (df.select(name.alias("name"), F.col(id_col).alias("id")).where(F.col("name").isNotNull())
                .groupBy("name").agg(F.sort_array(F.collect_set("id")).alias("ids"))
                .where(F.size("ids") >= 2)
                .select(F.lit(entity).alias("entity"), "name", "ids", F.size("ids").cast("bigint").alias("id_count")))
    return shared(drivers, "driver", full_name("name.forename", "name.surname"), "driverId").unionByName(
        shared(constructors, "constructor", F.col("name"), "constructorId"))


def match_names(listed: DataFrame, drivers: DataFrame, edits: int = 2) -> DataFrame:
    """Drivers whose name is at most ``edits`` characters away from a listed one (``listed_id``, ``name``).

    Case does not matter; spaces and accents do. Every match counts, not only the nearest. Each distinct name is
    compared once, however many drivers share it.
    """
    names = drivers.select(F.col("driverId").alias("driver_id"), F.lower(full_name("name.forename", "name.surname")).alias("right"))
    listed = listed.select("listed_id", F.lower("name").alias("left"))
    pairs = similar_texts(listed.select(F.col("left").alias("text")), names.select(F.col("right").alias("text")), edits)
    return listed.join(pairs, "left").join(names, "right").select("listed_id", "driver_id", "edits")


# -- queries over raw tables kept as Parquet snapshots ------------------------------------

def validate_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    raw = RawTables(spark, root)
    base = out or scratch_path(spark, "validated")
    return validate(spark, raw.results, raw.races, raw.drivers, raw.constructors, f"{base}/processed/results",
                    f"{base}/quarantine/results")


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return orphans({t: getattr(raw, t) for t in RAW_TABLES})


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _union([duplicates(getattr(raw, t), t) for t in RAW_TABLES])


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _union([missing_values(getattr(raw, t), t) for t in RAW_TABLES])


def time_text_check(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return time_mismatches(raw.lap_times, raw.pit_stops)


def race_time_failures(spark: SparkSession, root: str) -> DataFrame:
    return start_time_failures(RawTables(spark, root).races)


def results_lap_consistency(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return lap_consistency(raw.results, raw.lap_times)


def namesake_report(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return namesakes(raw.drivers, raw.constructors)


# -- reference SQL ------------------------------------------------------------------------

VALIDATE_RESULTS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       CASE WHEN resultId IS NULL OR raceId IS NULL OR driverId IS NULL OR constructorId IS NULL THEN 'null_key'
            WHEN raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) THEN 'unknown_race'
            WHEN driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) THEN 'unknown_driver'
            WHEN constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
              THEN 'unknown_constructor' END AS reason
FROM results WHERE reason IS NOT NULL
"""

ORPHAN_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {cc}) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))
         AS orphan_values,
       count(*) FILTER (WHERE {cc} IS NULL) AS null_rows FROM {c}"""
    for c, cc, p, pc in REFERENCES)

DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT {', '.join(k)} FROM {t} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT {', '.join(k)} FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL
                              HAVING count(*) > 1)) AS conflicting_keys"""
    for t, k in RAW_KEYS.items())

TIME_TEXT_CHECK_SQL = """
WITH p AS (
  SELECT 'lap_times' AS source, raceId, driverId, lap, time AS text, milliseconds FROM lap_times UNION ALL
  SELECT 'pit_stops', raceId, driverId, lap, duration, milliseconds FROM pit_stops),
q AS (SELECT *, CASE
   WHEN regexp_full_match(text, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}') THEN
     CAST(split_part(text, ':', 1) AS BIGINT) * 3600000 + CAST(split_part(text, ':', 2) AS BIGINT) * 60000
     + CAST(replace(split_part(text, ':', 3), '.', '') AS BIGINT)
   WHEN regexp_full_match(text, '[0-9]{1,2}:[0-9]{2}\\.[0-9]{3}') THEN
     CAST(split_part(text, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(text, ':', 2), '.', '') AS BIGINT)
   WHEN regexp_full_match(text, '[0-9]{1,2}\\.[0-9]{3}') THEN CAST(replace(text, '.', '') AS BIGINT)
   END AS parsed_ms FROM p)
SELECT source, raceId AS race_id, driverId AS driver_id, lap, text, milliseconds, parsed_ms FROM q
WHERE parsed_ms IS NULL OR milliseconds IS NULL OR parsed_ms <> milliseconds
"""

RACE_TIME_FAILURES_SQL = """
SELECT raceId AS race_id, year AS race_year, time,
       CASE WHEN date IS NULL THEN 'no_date' WHEN time IS NULL OR time = '\\N' THEN 'no_time' ELSE 'bad_time' END
         AS reason
FROM races
WHERE date IS NULL OR time IS NULL OR NOT regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
   OR try_strptime(time, '%H:%M:%S') IS NULL
"""

RESULTS_LAP_CONSISTENCY_SQL = """
WITH r AS (SELECT raceId, driverId, max(laps) AS result_laps, max(milliseconds) AS result_ms
           FROM (SELECT DISTINCT * FROM results) GROUP BY ALL),
t AS (SELECT raceId, driverId, count(*) AS timed_laps, max(lap) AS max_lap, sum(milliseconds)::BIGINT AS timed_ms
      FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL)
SELECT r.raceId AS race_id, r.driverId AS driver_id, result_laps, timed_laps, max_lap, result_ms, timed_ms,
       (result_laps = timed_laps AND timed_laps = max_lap AND (result_ms IS NULL OR result_ms = timed_ms)) AS consistent
FROM r JOIN t ON r.raceId = t.raceId AND r.driverId = t.driverId
"""

NAMESAKE_REPORT_SQL = """
SELECT 'driver' AS entity, name.forename || ' ' || name.surname AS name, list_sort(list(DISTINCT driverId)) AS ids,
       count(DISTINCT driverId) AS id_count
FROM drivers WHERE name.forename IS NOT NULL AND name.surname IS NOT NULL GROUP BY 2 HAVING count(DISTINCT driverId) >= 2
UNION ALL
SELECT 'constructor', name, list_sort(list(DISTINCT constructorId)), count(DISTINCT constructorId)
FROM constructors WHERE name IS NOT NULL GROUP BY 2 HAVING count(DISTINCT constructorId) >= 2
"""


def _null_profile_sql() -> str:
    parts = []
    for t in RAW_TABLES:
        for name, dtype in leaf_fields(RAW_SCHEMAS[t]):
            marker = (f"count(*) FILTER (WHERE {name} = '\\N' OR {name} = '')" if dtype.upper() == "STRING"
                      else "0::BIGINT")
            parts.append(f"SELECT '{t}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, {marker} AS markers FROM {t}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
