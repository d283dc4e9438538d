"""Date and wall-clock timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxsettle.functions.text import is_full_match

BUSINESS_ZONE = "America/New_York"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_YEAR = "(?!0000)[0-9]{4}"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def utc_to_business_time(timestamp: Column | str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_ZONE), timestamp)


def business_time_to_instant(timestamp: Column) -> Column:
    """Convert a New York wall-clock timestamp to an instant."""
    utc = F.convert_timezone(F.lit(BUSINESS_ZONE), F.lit("UTC"), timestamp)
    return F.timestamp_micros(to_microseconds(utc))


def hyphenate_date(text: Column | str) -> Column:
    """Reformat a ``yyyyMMdd`` string as ``yyyy-MM-dd`` without validating it."""
    hyphen = F.lit("-")
    return F.overlay(F.overlay(text, hyphen, 7, 0), hyphen, 5, 0)


def parse_compact_date(text: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` date of exactly eight digits, returning null if invalid."""
    return F.when(
        is_full_match(text, _YEAR + "[0-9]{4}"), hyphenate_date(text)
    ).try_cast("date")


def parse_us_date(text: Column | str) -> Column:
    """Parse an ``M/d/yyyy`` date, returning null if invalid."""
    pattern = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
    reordered = F.regexp_replace(text, pattern, "$3-$1-$2")
    return F.when(is_full_match(text, pattern), reordered).try_cast("date")


def parse_compact_timestamp(date: Column | str, time: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` date and an ``HHmmss`` time into a ``timestamp_ntz``."""
    pattern = "([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])"
    time_part = F.when(
        is_full_match(time, pattern), F.regexp_replace(time, pattern, " $1:$2:$3")
    )
    return F.concat(parse_compact_date(date).cast("string"), time_part).try_cast(
        "timestamp_ntz"
    )


def to_microseconds(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01, treating every day as 24 hours."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_literal(_EPOCH), F.expr(_MICROSECOND)
    )


def from_microseconds(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of ``to_microseconds``."""
    seconds = micros.cast("decimal(19,0)") * F.expr("0.000001BD")
    return timestamp_ntz_literal(_EPOCH) + seconds.cast("interval second")


def time_bucket(time: str, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` that contains ``time``."""
    return F.expr(
        f"({time} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {minutes} MINUTES"
    )


def hour_start(timestamp: Column | str) -> Column:
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
