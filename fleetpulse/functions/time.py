"""Parsing of the time text written in trip logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,3})?$"
_EPOCH = r"^[0-9]+$"
_LAST_SECOND = 253_402_300_799  # of the year 9999


def parse_logged_time(c: Column | str) -> Column:
    """Trimmed text to a UTC instant.

    ``yyyy-MM-dd HH:mm:ss`` with an optional ``.`` and 1-3 fraction digits is
    read as UTC whatever the session zone; a string of ASCII digits is epoch
    seconds; anything else (empty, ``ERR``, impossible dates, numbers beyond the
    year 9999, null) is null.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)

    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(t, start, length).try_cast(kind)

    # the pattern fixes where each part stands
    clock = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                 part(18, 6, "decimal(16,6)"), F.lit("UTC"))
    seconds = t.try_cast("bigint")
    epoch = F.when(seconds <= _LAST_SECOND, F.timestamp_seconds(F.least(seconds, F.lit(_LAST_SECOND))))
    return (F.when(t.rlike(_CLOCK), clock)
            .when(t.rlike(_EPOCH), epoch)
            .otherwise(F.lit(None).cast("timestamp")))


def utc_date(c: Column | str) -> Column:
    """The day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86_400).cast("int"))


def epoch_millis(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_millis(c)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)
