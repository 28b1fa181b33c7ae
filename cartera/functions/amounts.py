"""Exact arithmetic on integer monetary amounts.

Rates are always decimals: 50 plus 15% rounds to 58, whereas binary floating point gives 57.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from cartera.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Band:
    """An uplift ``rate`` for amounts in ``[low, high]``. ``high=None`` means no upper bound."""

    low: int
    high: int | None
    rate: Decimal


def total(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Aggregate: sum ``amount`` over rows matching ``condition``, or 0 if there are no values."""
    filtered_amount = (
        amount if condition is None else when(condition, as_column(amount))
    )
    return or_zero(F.sum(filtered_amount))


def or_zero(amount: ColumnOrName) -> Column:
    return coalesce(amount, lit(0))


def exact_mean(amount: str) -> Column:
    """Aggregate: compute the mean to 18 decimal places, enough to always round correctly."""
    return expr(exact_mean_sql(f"sum({amount})", f"count({amount})"))


def apply_uplift(amount: str, rate: Decimal) -> Column:
    """Multiply the named column by ``1 + rate``, rounding half away from zero."""
    return expr(apply_uplift_sql(amount, rate))


def band_rate(amount: str, bands: Sequence[Band]) -> Column:
    """Return the rate of the first band containing the named column's value, or 0 if none does."""
    return expr(_band_rate_sql(amount, bands))


def apply_tiered_uplift(amount: str, bands: Sequence[Band]) -> Column:
    """Increase the named column by the rate of its matching band."""
    return expr(apply_tiered_uplift_sql(amount, bands))


def exact_mean_sql(sum_sql: str, count_sql: str) -> str:
    """Build the SQL for :func:`exact_mean` from a sum and a count, for use in view definitions."""
    return f"try_divide(CAST({sum_sql} AS DECIMAL(20, 0)), {count_sql})"


def apply_uplift_sql(amount: str, rate: Decimal) -> str:
    """Build the SQL for :func:`apply_uplift`, for use in view definitions."""
    return _uplift_sql(amount, _decimal_literal_sql(rate))


def apply_tiered_uplift_sql(amount: str, bands: Sequence[Band]) -> str:
    """Build the SQL for :func:`apply_tiered_uplift`, for use in view definitions."""
    return _uplift_sql(amount, _band_rate_sql(amount, bands))


def _uplift_sql(amount: str, rate_sql: str) -> str:
    return f"CAST(round({amount} * (1 + {rate_sql})) AS BIGINT)"


def _band_rate_sql(amount: str, bands: Sequence[Band]) -> str:
    when_clauses = []
    for band in bands:
        upper_bound = "" if band.high is None else f" AND {amount} <= {band.high:d}"
        when_clauses.append(
            f"WHEN {amount} >= {band.low:d}{upper_bound} THEN {_decimal_literal_sql(band.rate)}"
        )
    return f"CASE {' '.join(when_clauses)} ELSE 0BD END" if when_clauses else "0BD"


def _decimal_literal_sql(rate: Decimal) -> str:
    return f"{Decimal(str(rate)):f}BD"
