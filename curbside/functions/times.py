"""Column expressions for timestamps without a time zone (`timestamp_ntz`).

Several built-ins (`date_format`, `timestampdiff`, `unix_micros`) convert these timestamps using the
session time zone, which shifts values that fall in a daylight-saving gap. These helpers avoid that
conversion, so results don't depend on the session time zone.
"""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    make_date,
    substring_index,
    timestamp_add,
)

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)
MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{duration_to_micros(duration)} microseconds"


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return whole_units_between(
        timestamp_literal(EPOCH), time, timedelta(microseconds=1)
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of `to_micros`."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def to_epoch_minutes(time: Column) -> Column:
    """Convert a minute-aligned timestamp to minutes since the Unix epoch."""
    return whole_units_between(timestamp_literal(EPOCH), time, MINUTE)


def from_epoch_minutes(minutes: Column) -> Column:
    """Convert epoch minutes to a timestamp. Inverse of `to_epoch_minutes`."""
    return timestamp_add("MINUTE", minutes, timestamp_literal(EPOCH))


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the whole `unit` intervals between `start` and `end`. A day is 24 elapsed hours, not a calendar day."""
    return call_function("div", end - start, lit(unit))


def format_timestamp(time: Column) -> Column:
    """Format a timestamp like 2023-03-07 16:05:09, truncating fractional seconds."""
    return substring_index(time.cast("string"), ".", 1)


def year_start_date(year: Column) -> Column:
    """Return January 1 of the given year as a date."""
    return make_date(year, lit(1), lit(1))


def year_window(year: Column) -> dict[str, Column]:
    """Return a year as the half-open date range [`window_start`, `window_end`) used in the logs."""
    return {
        "window_start": year_start_date(year),
        "window_end": year_start_date(year + 1),
    }


def in_years(time: Column, years: Collection[int]) -> Column:
    """Check whether a timestamp falls in any of the given calendar years. False for null timestamps.

    The redundant half-open range filter is included because it is the only part that can be pushed down to the scan.
    """
    if not years:
        return lit(False)
    start, end = (
        year_start_date(lit(year)).cast("timestamp_ntz")
        for year in (min(years), max(years) + 1)
    )
    return time.isNotNull() & (time >= start) & (time < end) & F.year(time).isin(*years)
