"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from paddock.functions.columns import (audit_time, duration_ms, full_name, is_marker,
                                       place_number, race_start, strip_missing)

__all__ = ["audit_time", "duration_ms", "full_name", "is_marker", "place_number", "race_start",
           "strip_missing"]
