"""Column expressions shared by the jobs: dates, hours, lenient numbers, display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Leading decimal number of a text value, as a lenient numeric parse reads it:
# optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.  "1.5h" -> "1.5", "2,5" -> "2", "abc" -> no match.
NUMBER_PREFIX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: str | Column, to: str) -> Column:
    """Cast that gives NULL instead of failing the batch on a bad value."""
    return col(c).try_cast(to)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: str | Column) -> Column:
    """Start instant (UTC midnight) of a date."""
    return F.timestamp_micros(F.unix_date(col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def utc_time_of_day(ts: str | Column) -> Column:
    """UTC time of day as ``HH:mm:ss``."""
    secs = F.floor(F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY)) / 1_000_000).cast("long")
    return hms(secs, hour_digits_min=2)


def hms(seconds: str | Column, hour_digits_min: int = 2) -> Column:
    """Whole seconds as ``HH:MM:SS``, two digits each, hours unbounded."""
    s = col(seconds).cast("long")
    text = F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(F.pmod(s, F.lit(3600)) / 60),
                           F.pmod(s, F.lit(60)))
    return F.when(s.isNotNull(), text)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (NULL if either is NULL)."""
    return F.floor((F.unix_micros(col(end)) - F.unix_micros(col(start))) / 1_000_000).cast("long")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds (microsecond precision) from ``start`` to ``end`` as double."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / 1e6


def blank(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def number_prefix_text(text: str | Column) -> Column:
    """Longest leading decimal-number prefix of a text, NULL when there is none."""
    m = F.regexp_extract(col(text), NUMBER_PREFIX, 0)
    return F.when(m != F.lit(""), m)


def lenient_decimal(text: str | Column) -> Column:
    """Numeric value of a text's leading number as an exact decimal, 0 when none.

    This is the lenient reading terminals' hours get: "1.5h" is 1.5 and
    "abc" is 0.  A number too large for the type becomes its largest value.
    """
    prefix = number_prefix_text(text)
    return F.coalesce(saturated_decimal(prefix), F.lit(0).cast("decimal(38,18)"))


def saturated_decimal(number: str | Column) -> Column:
    """A number or its text as DECIMAL(38,18); beyond that range, the range's end of its sign."""
    number = col(number)
    end = F.lit("99999999999999999999").cast("decimal(38,18)")
    return F.coalesce(try_cast(number, "decimal(38,18)"),
                      F.when(try_cast(number, "double") > 0, end).when(try_cast(number, "double") < 0, -end))


def hours_from_seconds(seconds: str | Column) -> Column:
    """Seconds to hours as DECIMAL(10,4), rounded half up, in exact integer steps.

    hours * 10000 = seconds * 25 / 9, so half-up rounding is
    floor((50 * seconds + 9) / 18).
    """
    s = col(seconds).cast("long")
    tenk = F.floor((s * 50 + 9) / 18).cast("decimal(20,0)")
    return try_cast(tenk / F.lit(10000), "decimal(10,4)")


def hours_from_millis(ms: str | Column) -> Column:
    """Milliseconds to hours as DECIMAL(10,4), rounded half up (ms / 360 steps)."""
    m = col(ms).cast("long")
    tenk = F.floor((m + 180) / 360).cast("decimal(20,0)")
    return try_cast(tenk / F.lit(10000), "decimal(10,4)")
