"""Column expressions shared by the jobs.

Every function returns a built-in Spark ``Column`` so that expressions stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive writes a missing text value as this two-character marker.
MISSING_MARKER = "\\N"

# Race start times are exactly two-digit hours, minutes and seconds.
_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Duration texts accepted by duration_ms: h:mm:ss.mmm (one hour digit), m:ss.mmm or mm:ss.mmm, ss.mmm or s.mmm.
_HMS = r"^([0-9]):([0-9]{2}):([0-9]{2})\.([0-9]{3})\z"
_MS = r"^([0-9]{1,2}):([0-9]{2})\.([0-9]{3})\z"
_S = r"^([0-9]{1,2})\.([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname as stored; NULL when either part is NULL."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def race_start(date: Column | str, time: Column | str) -> Column:
    """Race start instant from a date and a ``HH:mm:ss`` text, read in UTC.

    NULL when the date or time is NULL, when the time is the missing marker, or when it is
    not exactly two-digit hours, minutes and seconds. A bad time never fails the job and
    never defaults to midnight.
    """
    text = F.concat(_col(date).cast("string"), F.lit(" "), _col(time), F.lit(" +00:00"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(_col(time).rlike(_CLOCK), parsed)


def duration_ms(text: Column | str) -> Column:
    """Milliseconds of a duration text, as BIGINT; NULL when the text has no accepted form."""
    t = _col(text)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).try_cast("bigint")

    hms = part(_HMS, 1) * 3_600_000 + part(_HMS, 2) * 60_000 + part(_HMS, 3) * 1000 + part(_HMS, 4)
    ms = part(_MS, 1) * 60_000 + part(_MS, 2) * 1000 + part(_MS, 3)
    s = part(_S, 1) * 1000 + part(_S, 2)
    return (F.when(t.rlike(_HMS), hms).when(t.rlike(_MS), ms).when(t.rlike(_S), s)
            .otherwise(F.lit(None).cast("bigint")))


def is_marker(text: Column | str) -> Column:
    """True when a text is the missing-value marker or the empty string."""
    t = _col(text)
    return (t == F.lit(MISSING_MARKER)) | (t == F.lit(""))


def strip_missing(text: Column | str) -> Column:
    """The text, or NULL when it is NULL, empty or the missing marker."""
    t = _col(text)
    return F.when(~is_marker(t), t)


def place_number(text: Column | str) -> Column:
    """A finishing order kept as text (``positionOrder``) read as a number, NULL if it is not one."""
    return _col(text).try_cast("int")


def audit_time(at: dt.datetime | str | None = None) -> Column:
    """The load or build time stamped on every row: one value per query, or the given time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")
