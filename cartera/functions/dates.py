"""Calendar arithmetic on timestamps without a zone.

Nothing here depends on the time zone of the machine or of the session.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat_ws,
    expr,
    floor,
    lit,
    lpad,
    substring_index,
    to_date,
    trim,
    trunc,
    when,
)

from cartera.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
_CLOCK_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def now() -> datetime:
    """Return the local time truncated to seconds. Call once per run and pass it to every step."""
    return datetime.now().replace(microsecond=0)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would apply the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value.isoformat()}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def in_year(timestamp: str, year: int) -> Column:
    """Match a calendar year with a range predicate, which pushes down to Parquet unlike ``year()``."""
    return expr(in_year_sql(timestamp, year))


def in_year_sql(timestamp: str, year: int) -> str:
    """Build the SQL for :func:`in_year`, for use in view definitions."""
    start, end = (f"TIMESTAMP_NTZ '{y:04d}-01-01'" for y in (year, year + 1))
    return f"({timestamp} >= {start} AND {timestamp} < {end})"


def is_before(timestamp: ColumnOrName, cutoff: datetime) -> Column:
    """Test ``timestamp < cutoff``, with false for null so that it and its negation cover all rows."""
    timestamp = as_column(timestamp)
    return timestamp.isNotNull() & (timestamp < timestamp_ntz_literal(cutoff))


def year_of(timestamp: ColumnOrName) -> Column:
    return F.year(timestamp).cast("long")


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(timestamp, "month")


def epoch_month(timestamp: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so month ranges become integer ranges."""
    return (F.year(timestamp) - 1970) * 12 + F.month(timestamp) - 1


def epoch_month_to_date(month_index: ColumnOrName) -> Column:
    """Convert an :func:`epoch_month` value to the first day of that month."""
    return add_months(lit(date(1970, 1, 1)), as_column(month_index))


def seconds_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the wall-clock difference in seconds, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the difference in fractional days. Unlike ``datediff``, this includes time of day."""
    return seconds_between(end, start) / SECONDS_PER_DAY


def periods_between(
    end: ColumnOrName, start: ColumnOrName, period: timedelta
) -> Column:
    """Return the number of complete periods between two timestamps."""
    return call_function("div", as_column(end) - as_column(start), lit(period))


def whole_days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    return periods_between(end, start, timedelta(days=1))


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return periods_between(timestamp, timestamp_ntz_literal(datetime.min), width)


def months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the difference in calendar months, with the remainder as a fraction of 31 days.

    The result is a whole number when the days of the month match or both are month ends. Only
    dates are passed to Spark's built-in, because it would shift a timestamp that falls in a DST
    gap of the session time zone.
    """
    months = F.months_between(to_date(end), to_date(start), roundOff=False)
    time_of_day_diff = _day_fraction(end) - _day_fraction(start)
    return when(months == floor(months), months).otherwise(
        months + time_of_day_diff / 31
    )


def calendar_years_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return fractional years between two dates, treating month ends as the same day of month."""
    return F.months_between(to_date(end), to_date(start), roundOff=False) / 12


def age_years(born_at: ColumnOrName, as_of: datetime) -> Column:
    """Return age in years, truncated toward zero. A 29 February birthday counts on 28 February."""
    return calendar_years_between(timestamp_ntz_literal(as_of), born_at).cast("long")


def parse_day_month_year(text: ColumnOrName) -> Column:
    """Parse ``7-10-2025`` or ``07-10-2025``. Return null for other formats and invalid dates."""
    trimmed = trim(text)
    day = substring_index(trimmed, "-", 1)
    year = substring_index(trimmed, "-", -1)
    month = substring_index(substring_index(trimmed, "-", 2), "-", -1)
    parsed = concat_ws("-", year, month, day).try_cast("date")
    return when(trimmed.rlike(_DAY_MONTH_YEAR_PATTERN), parsed)


def parse_clock_time(text: ColumnOrName) -> Column:
    """Normalize ``9:05`` or ``09:05`` to a sortable ``HH:mm`` string, or null if invalid."""
    trimmed = trim(text)
    return when(trimmed.rlike(_CLOCK_TIME_PATTERN), lpad(trimmed, 5, "0"))


def _day_fraction(timestamp: ColumnOrName) -> Column:
    return days_between(timestamp, to_date(timestamp).cast("timestamp_ntz"))
