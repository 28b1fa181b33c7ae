"""Default as-of date and thresholds for the queries.

The date is fixed rather than read from the system clock so that query results are reproducible.
"""

from datetime import datetime

AS_OF = datetime(2026, 10, 7, 15)
LAST_YEAR = AS_OF.year - 1

MAX_RENT = 600_000
MIN_DAYS = 365
MIN_AVG_RENT = 550_000


def start_of_year(as_of: datetime) -> datetime:
    """Return the start of the year containing ``as_of``."""
    return datetime(as_of.year, 1, 1)


def one_year_before(as_of: datetime) -> datetime:
    """Return the same date and time one year earlier, mapping 29 February to the 28th."""
    day = 28 if (as_of.month, as_of.day) == (2, 29) else as_of.day
    return as_of.replace(year=as_of.year - 1, day=day)
