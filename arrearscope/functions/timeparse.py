"""Parsing the contact log's date, time and promise-date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day written H:mm:ss or HH:mm:ss, hours 0-23.
TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# Promise-date formats, tried in this order; month-first before day-first, so
# a/b/yyyy is month a whenever a <= 12.
PTP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "d-MMM-yyyy")


def time_of_day_seconds(text: Column) -> Column:
    """Seconds since midnight of a readable time text, else null."""
    parts = F.split(text, ":")
    return F.when(text.rlike(TIME_OF_DAY),
                  parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int"))


def activity_timestamp(call_date: Column, call_time: Column) -> Column:
    """The contact's wall-clock timestamp (no time zone).

    A null or unreadable time means midnight; a null date gives null.
    """
    seconds = F.coalesce(time_of_day_seconds(call_time), F.lit(0))
    return F.timestamp_add("SECOND", seconds, call_date.cast("timestamp_ntz"))


def parse_mixed_timestamp(text: Column, formats: tuple[str, ...] = PTP_FORMATS) -> Column:
    """First format that reads the whole text wins; anything else is null.

    Only explicit formats are used: without one Spark would read `45321` as a
    year. The parsed wall clock is returned as `timestamp_ntz`.
    """
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats])
