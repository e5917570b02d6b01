"""Timestamp arithmetic in UTC, regardless of session time zone. Durations are in microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    rpad,
    rtrim,
    substring,
    timestamp_add,
    unix_date,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Epoch seconds for 0001-01-01T00:00:00Z (the sentinel for an unset timestamp) and the end of 9999.
UNSET_SECONDS = -62_135_596_800
MAX_SECONDS = 253_402_300_799
MAX_NANOS = 999_999_999

# SQL literal used as the sentinel end of an open-ended interval.
END_OF_TIME = "TIMESTAMP '99999-01-01 00:00:00Z'"

# An RFC 3339 timestamp with a time zone and a valid calendar date.
_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)"
_MONTH_AND_31ST = r"(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_DATE = rf"(?:\d{{4}}-(?:{_MONTH_AND_DAY}|{_MONTH_AND_31ST})|{_LEAP_YEAR}-02-29)"
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
RFC3339 = rf"{_DATE}T{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_AND_MINUTE})"


def _floor_sql(time_col: str, period_micros: int) -> str:
    return f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {period_micros}))"


def period(time_col: str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period that contains ``time_col``."""
    return expr(f"{_floor_sql(time_col, period_micros)} div {period_micros}")


def period_start(time_col: str, period_micros: int) -> Column:
    """Return the start of the epoch-aligned period that contains ``time_col``."""
    return expr(f"timestamp_micros({_floor_sql(time_col, period_micros)})")


def utc_date(time_col: str) -> Column:
    """Return the UTC date of ``time_col``."""
    return expr(f"date_from_unix_date(int({_floor_sql(time_col, DAY)} div {DAY}))")


def day_slot(date: Column) -> Column:
    """Map ``date`` to one of 512 partitions, bounding their count regardless of device clock skew."""
    return pmod(unix_date(date), lit(512))


def utc_hour(time_col: str) -> Column:
    """Return the UTC hour of day (0 to 23) of ``time_col``."""
    return expr(f"int(pmod(unix_micros({time_col}), {DAY}) div {HOUR})")


def shift_timestamp(time_col: str, offset_micros: int) -> Column:
    """Shift ``time_col`` by ``offset_micros``."""
    return expr(f"timestamp_micros(unix_micros({time_col}) + {offset_micros})")


def elapsed_micros(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def is_rfc3339(text: Column) -> Column:
    """Check whether ``text`` fully matches ``RFC3339``."""
    return text.rlike(rf"\A{RFC3339}\z")


def rfc3339_seconds(text: Column) -> Column:
    """Parse a string matching ``RFC3339`` into epoch seconds, rounded down.

    Casting to timestamp would not work, because it rejects offsets beyond 18 hours.
    """

    def parse_two_digits(position: int) -> Column:
        return text.substr(position, 2).try_cast("int")

    days = unix_date(text.substr(1, 10).try_cast("date")).cast("long")
    local_seconds = (
        days * 86400
        + parse_two_digits(12) * 3600
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    sign = when(text.substr(-6, 1) == "-", -1).otherwise(1)
    offset_seconds = sign * (parse_two_digits(-5) * 3600 + parse_two_digits(-2) * 60)
    return local_seconds - when(text.endswith("Z"), 0).otherwise(offset_seconds)


def rfc3339_nanos(text: Column) -> Column:
    """Parse the first nine fractional digits of a string matching ``RFC3339`` as nanoseconds."""
    zone_length = when(text.endswith("Z"), 1).otherwise(6)
    digits = substring(text, 21, octet_length(text) - 20 - zone_length)
    return rpad(digits, 9, "0").try_cast("int")


def rfc3339_text(seconds: Column, nanos: Column) -> Column:
    """Format a timestamp as RFC 3339 in UTC, omitting trailing zeros in the fractional seconds."""
    days = floor(seconds / 86400).cast("int")
    midnight = date_from_unix_date(days).cast("timestamp_ntz")
    wall_clock = timestamp_add("SECOND", pmod(seconds, lit(86400)), midnight).cast(
        "string"
    )
    fraction = concat(lit("."), rtrim(lpad(nanos.cast("string"), 9, "0"), lit("0")))
    return concat(
        replace(wall_clock, lit(" "), lit("T")),
        when(nanos == 0, "").otherwise(fraction),
        lit("Z"),
    )
