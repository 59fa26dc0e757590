"""Date parsing and calendar columns. Always UTC regardless of the session time zone; invalid input returns null."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
EPOCH_RANGE = (-62135596800, 253402300799)


def parse_date(text: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse the entire string as a date using ``pattern``. Return null if it does not match or is not a valid date."""
    parsed = F.try_to_date(text, pattern)
    return F.when(F.year(parsed).between(1, 9999), parsed)


def date_from_yyyymmdd(column: str) -> Column:
    """Convert a yyyyMMdd integer to a date arithmetically, avoiding string formatting. Invalid dates return null."""
    year = f"{column} div 10000"
    month = f"{column} div 100 % 100"
    day = f"{column} % 100"
    return F.expr(
        f"""CASE WHEN {year} BETWEEN 1000 AND 9999 AND {month} BETWEEN 1 AND 12 THEN
                CASE WHEN {day} BETWEEN 1 AND day(last_day(make_date({year}, {month}, 1)))
                     THEN make_date({year}, {month}, {day}) END
            END"""
    )


def date_to_yyyymmdd(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return F.date_format(day, "yyyyMMdd").cast("bigint")


def start_of_day_stamp(day: Column | str) -> Column:
    """Return the start of the day as a yyyyMMddHHmmss integer."""
    return date_to_yyyymmdd(day) * 1_000_000


def stamp_range(start_date: date, end_date: date) -> tuple[int, int]:
    """Return inclusive bounds for 14-digit timestamps whose date prefix is in the range."""
    return int(f"{start_date:%Y%m%d}000000"), int(f"{end_date:%Y%m%d}999999")


def epoch_seconds(day: Column | str, hour: int = 0) -> Column:
    """Convert a date and hour to epoch seconds."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*EPOCH_RANGE), seconds))


def utc_timestamp(day: Column | str, time_of_day: Column | None = None) -> Column:
    """Build a timestamp from a date and an ``HH:mm`` string (default midnight). Return null if the time is invalid."""
    seconds = epoch_seconds(day)
    if time_of_day is not None:
        valid_time = F.when(
            time_of_day.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"), time_of_day
        )
        seconds += (
            valid_time.substr(1, 2).cast("int") * SECONDS_PER_HOUR
            + valid_time.substr(4, 2).cast("int") * 60
        )
    return F.timestamp_seconds(seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_date_in(column: str, days: Collection[date]) -> Column:
    """Check whether the date is in ``days``. The list is sent to Spark as one SQL expression, not value by value."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({literals})") if days else F.lit(False)


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return weekday (Monday is 0), month and day-of-year expressions, keyed by column name."""
    return {
        "dia_semana": F.weekday(day),
        "mes": F.month(day),
        "dia_del_anio": F.dayofyear(day),
    }
