"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from riskloom.functions.numbers import floor_div, saturating_subtract

LAST_MS_OF_YEAR_9999 = 253_402_300_799_999

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def utc_date(epoch_ms: Column) -> Column:
    """Return the UTC date, or null for 64-bit values outside the supported date range."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).try_cast("int"))


def utc_week_start(epoch_ms: Column) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    day = utc_date(epoch_ms)
    return F.date_sub(day, F.weekday(day))


def window_start(epoch_ms: Column, width_ms: int) -> Column:
    """Return the tumbling window start: ``epoch_ms`` rounded down to a multiple of ``width_ms``."""
    return saturating_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(width_ms)))


def current_time_ms() -> Column:
    """Return the current time in epoch milliseconds, evaluated once per query or micro-batch."""
    return F.unix_millis(F.current_timestamp())


def iso_time(epoch_ms: Column) -> Column:
    """Text like ``2025-03-01T08:05:09.120000+00:00``, with no fraction on a whole second.

    Null before 1970 and after the year 9999.
    """
    millis = epoch_ms % SECOND_MS
    formatted = F.format_string(
        "%sT%02d:%02d:%02d%s+00:00",
        utc_date(epoch_ms).cast("string"),
        F.floor(epoch_ms % DAY_MS / HOUR_MS),
        F.floor(epoch_ms % HOUR_MS / MINUTE_MS),
        F.floor(epoch_ms % MINUTE_MS / SECOND_MS),
        F.when(millis == 0, "").otherwise(F.format_string(".%03d000", millis)),
    )
    return F.when(epoch_ms.between(0, LAST_MS_OF_YEAR_9999), formatted)


def iso_time_micros(text: Column) -> Column:
    """Parse a strict ISO-8601 timestamp with an offset into epoch microseconds; null for any other input."""

    def parse_two_digits(position: int) -> Column:
        return F.substring(text, position, 2).try_cast("long")

    days = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long")
    local_seconds = (
        (days * 24 + parse_two_digits(12)) * 60 + parse_two_digits(15)
    ) * 60 + parse_two_digits(18)
    micros = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0").try_cast("long")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_minutes = F.when(text.endswith("Z"), 0).otherwise(
        sign * (parse_two_digits(-5) * 60 + parse_two_digits(-2))
    )
    epoch_micros = (local_seconds - offset_minutes * 60) * 1_000_000 + micros
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), epoch_micros)
