"""Declared schemas of the raw archive exports.

Raw files are always read with these schemas, never inferred: CSV binds fields by
position, JSON by exact name. Ids are 64-bit because large archives hold sparse ids beyond
the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "circuits": "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    "races": "raceId BIGINT, year INT, round INT, circuitid BIGINT, name STRING, date DATE, "
             "time STRING, url STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    "drivers": "driverId BIGINT, driverRef STRING, number INT, code STRING, "
               "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    "results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
               "grid INT, position INT, positionText STRING, positionOrder STRING, points FLOAT, "
               "laps INT, time STRING, milliseconds INT, fastestLap INT, rank INT, "
               "fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING",
    "pit_stops": "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
                 "duration STRING, milliseconds INT",
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING",
}

RAW_TABLES: tuple[str, ...] = ("circuits", "races", "constructors", "drivers", "results",
                               "pit_stops", "lap_times", "qualifying")


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a DDL field list, split at top-level commas (no session needed)."""
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            name, _, dtype = ddl[start:i].strip().partition(" ")
            fields.append((name.rstrip(":"), dtype.strip()))
            start = i + 1
    return fields


def leaf_fields(ddl: str, prefix: str = "") -> list[tuple[str, str]]:
    """All fields of a DDL field list, nested struct fields included as ``parent.child``."""
    out = []
    for name, dtype in ddl_fields(ddl):
        out.append((prefix + name, dtype))
        if dtype.upper().startswith("STRUCT<"):
            out.extend(leaf_fields(dtype[7:-1], prefix + name + "."))
    return out
