"""Event-time text: ``YYYY-MM-DDTHH:MM:SSZ`` readings timestamps.

The firmware writes whole-second UTC times.  Fields other than the year may
come unpadded (``2024-3-4T5:7:9Z``); fractions, offsets and impossible
dates are rejected, like Python's ``strptime('%Y-%m-%dT%H:%M:%SZ')``.
Every helper here is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted form: 4-digit year, then 1- or 2-digit month, day, hour, minute
# and second, a literal T and a trailing Z.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z\z"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of an event-time string, or null when not accepted."""
    def stamp(fields: Column) -> Column:
        year, month, day, hour, minute, second = [F.get(fields, F.lit(i)).cast("int") for i in range(6)]
        ok = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
        return F.when(ok, F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC")))

    # the text is matched and split once, however often its fields are used
    accepted = F.when(F.regexp_like(text, F.lit(EVENT_TIME_PATTERN)), text)
    return F.get(F.transform(F.array(F.split(accepted, "[-T:Z]")), stamp), F.lit(0))


def event_second(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(ts)


def epoch_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def ntz_epoch_seconds(ts_ntz: Column) -> Column:
    """Epoch seconds (floored) of a zone-less timestamp read as UTC."""
    micros = F.timestamp_diff("MICROSECOND",
                             F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             ts_ntz)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def format_epoch_seconds(secs: Column) -> Column:
    """Write epoch seconds as UTC text ``YYYY-MM-DDTHH:MM:SSZ``."""
    days = F.floor(secs / F.lit(86400))
    sod = secs - days * F.lit(86400)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("bigint").cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        F.lit("T"), two(F.floor(sod / F.lit(3600))), F.lit(":"),
        two(F.floor((sod % F.lit(3600)) / F.lit(60))), F.lit(":"),
        two(sod % F.lit(60)), F.lit("Z"))


def format_event_time(ts: Column) -> Column:
    """Write a timestamp as whole-second UTC text."""
    return format_epoch_seconds(F.unix_seconds(ts))
