"""Date and timestamp helpers: strict parsing, date partitions and tumbling windows. All times are UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_add,
    date_format,
    floor,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    rpad,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    weekofyear,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Spark's cast also accepts "2025", "2025-01" and "06:00:00", so each format is validated by regex first.
_YEAR = r"(?!0000)\d{4}"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
ISO_INSTANT = rf"\A{_YEAR}-\d\d-\d\d(?:{_TIME}(?:{_ZONE})?)?\z"
UNPADDED_DATE = rf"\A{_YEAR}([-/])\d\d?\1\d\d?\z"
COMPACT_DATE = rf"\A({_YEAR})(\d\d)(\d\d)\z"
WEEK_DATE = rf"\A{_YEAR}-W\d\d-[1-7]\z"

# Epoch seconds at the start of the years 1 and 10000.
_MIN_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date with optional time and offset as a timestamp. Returns null for any other input."""
    return when(
        text.rlike(ISO_INSTANT),
        coalesce(text.try_cast("timestamp"), _parse_offset_timestamp(text)),
    )


def _parse_offset_timestamp(text: Column) -> Column:
    """Parse timestamps that Spark's cast rejects: a zone directly after the minutes, or an offset over 18 hours."""
    local_time_pattern = r"^.{16}[\d:.]*"
    hhmm = rpad(
        regexp_replace(text, f"{local_time_pattern}|[:Z]", ""), 5, "0"
    ).try_cast("int")
    offset = make_dt_interval(hours=(hhmm / 100).cast("int"), mins=hhmm % 100)
    return regexp_extract(text, local_time_pattern, 0).try_cast("timestamp") - offset


def board_instant(text: Column) -> Column:
    """Parse any supported job board date format as a timestamp. Returns null for any other input."""
    return (
        when(text.rlike(UNPADDED_DATE), translate(text, "/", "-").try_cast("timestamp"))
        .when(
            text.rlike(COMPACT_DATE),
            regexp_replace(text, COMPACT_DATE, "$1-$2-$3").try_cast("timestamp"),
        )
        .when(text.rlike(WEEK_DATE), _parse_week_date(text).cast("timestamp"))
        .otherwise(parse_iso_timestamp(text))
    )


def _parse_week_date(text: Column) -> Column:
    """Parse ``YYYY-Www-D`` as a date. Week 1 contains 4 January. Returns null if the year has no such week."""
    year, week, weekday = (
        text.substr(*span).try_cast("int") for span in ((1, 4), (7, 2), (10, 1))
    )
    first_monday = trunc(make_date(year, lit(1), lit(4)), "week")
    date = date_add(first_monday, (week - 1) * 7 + weekday - 1)
    return when((weekofyear(date) == week) & (F.year(date) <= 9999), date)


def epoch_instant(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, to the nearest microsecond. Returns null outside years 1 to 9999."""
    whole_seconds = floor(seconds)
    micros = whole_seconds * MICROS_PER_SECOND + rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("bigint")
    return when(
        (seconds >= _MIN_EPOCH_SECOND) & (seconds < _END_EPOCH_SECOND),
        timestamp_micros(micros),
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as the ISO-8601 string stored in the curated zones, omitting fractional seconds if zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"), lit(".000000")
    )


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed 24-hour days, rounded down, so a ``start`` just after ``end`` gives -1."""
    elapsed = unix_micros(end) - unix_micros(start)
    return ((elapsed - pmod(elapsed, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def date_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns for a timestamp."""
    formats = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {name: date_format(timestamp, pattern) for name, pattern in formats.items()}


def parse_partition_date() -> Column:
    """Parse the ``year``, ``month`` and ``day`` columns as a date. Returns null unless zero-padded and valid."""
    text = concat_ws("-", "year", "month", "day")
    return when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_object_key_date(object_key: Column) -> Column:
    """Parse the date from a key like ``zone/year=YYYY/month=MM/day=DD/name``. Returns null if missing or invalid."""
    pattern = rf"(?s)\A[^/]+/year=({_YEAR})/month=(\d\d)/day=(\d\d)/.*"
    return when(
        object_key.rlike(pattern),
        regexp_replace(object_key, pattern, "$1-$2-$3").try_cast("date"),
    )
