"""Fixed-width report formatting for numbers, currency, national IDs and dates.

Spark's ``to_char`` is unsuitable: it renders zero as blanks, drops the minus sign and does not
round. The number formats are built as SQL expressions so that DataFrame jobs and catalog views
share one definition; they take a column name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, element_at, expr, lit, lpad, month

from cartera.functions.columns import ColumnOrName, sql_string

# Spanish month abbreviations, January to December.
MONTH_NAMES = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)

DAY_MONTH_YEAR_FORMAT = "dd-MM-yyyy"
DEFAULT_SEPARATOR = "."


@dataclass(frozen=True)
class NumberMask:
    """A right-aligned format for integers of up to ``digits`` digits, with thousands separators.

    One extra character is reserved for a minus sign. Fractions are rounded half away from zero,
    values that overflow fill the field with ``#``, and nulls are preserved.
    """

    digits: int
    currency: bool = False
    zero_padded: bool = False
    separator: str = DEFAULT_SEPARATOR

    @property
    def width(self) -> int:
        separator_count = (self.digits - 1) // 3
        return 1 + self.currency + self.digits + separator_count

    def format(self, number: str) -> Column:
        return expr(self.sql(number))

    def sql(self, number: str) -> str:
        max_value = 10**self.digits - 1
        digit_pattern = (
            f"{max_value:,}".replace("9", "0") if self.zero_padded else "#,##0"
        )
        pattern = f"${digit_pattern}" if self.currency else digit_pattern
        rounded = f"round({number})"
        text = f"replace(format_number({rounded}, '{pattern}'), ',', {sql_string(self.separator)})"
        overflows = f"{rounded} > {max_value} OR {rounded} < -{max_value}"
        return f"if({overflows}, '{'#' * self.width}', lpad({text}, {self.width}, ' '))"


def thousands_separator(text: str) -> str:
    """Validate a separator: it must not change the field width or look like part of the number."""
    if len(text) != 1 or text.isalnum() or text in "#$-":
        raise ValueError(f"separator must be one sign such as '.' or ',', got {text!r}")
    return text


def format_thousands(
    number: str, digits: int, separator: str = DEFAULT_SEPARATOR
) -> Column:
    """Format a number right-aligned with thousands separators, e.g. ``  4.321``."""
    return NumberMask(digits, separator=separator).format(number)


def format_money(
    amount: str, digits: int, separator: str = DEFAULT_SEPARATOR
) -> Column:
    """Format an amount with the currency symbol next to the first digit, e.g. ``  $4.321``."""
    return NumberMask(digits, currency=True, separator=separator).format(amount)


def format_prefixed_money(
    amount: str, digits: int, separator: str = DEFAULT_SEPARATOR
) -> Column:
    """Format an amount as ``$  4.321``, with the symbol before the padding. Null yields ``$``."""
    return expr(format_prefixed_money_sql(amount, digits, separator))


def format_prefixed_money_sql(
    amount: str, digits: int, separator: str = DEFAULT_SEPARATOR
) -> str:
    return f"concat_ws('', '$', {NumberMask(digits, separator=separator).sql(amount)})"


def national_id(
    number: str,
    separator: str = DEFAULT_SEPARATOR,
    *,
    zero_padded: bool = False,
    trimmed: bool = False,
) -> Column:
    """Format a national ID from ``number`` and the ``check_digit`` column: ``  7.654.321-K``."""
    return expr(
        format_national_id_sql(
            number, separator, zero_padded=zero_padded, trimmed=trimmed
        )
    )


def format_national_id_sql(
    number: str,
    separator: str = DEFAULT_SEPARATOR,
    *,
    zero_padded: bool = False,
    trimmed: bool = False,
) -> str:
    padded = NumberMask(8, zero_padded=zero_padded, separator=separator).sql(number)
    digits = f"trim({padded})" if trimmed else padded
    return f"concat_ws('', {digits}, '-', check_digit)"


def format_numeric_date(timestamp: str, pattern: str = DAY_MONTH_YEAR_FORMAT) -> Column:
    """Format a date using ``pattern``, e.g. ``05-08-2024`` by default."""
    return expr(format_numeric_date_sql(timestamp, pattern))


def format_numeric_date_sql(
    timestamp: str, pattern: str = DAY_MONTH_YEAR_FORMAT
) -> str:
    return f"date_format(to_date({timestamp}), {sql_string(pattern)})"


def format_named_month_date(
    timestamp: ColumnOrName, separator: str, month_names: Sequence[str] = MONTH_NAMES
) -> Column:
    """Format a date as ``05.ago.2024`` using the given separator. Nulls are preserved."""
    month_lookup = expr(f"array({', '.join(map(sql_string, month_names))})")
    day = lpad(F.day(timestamp).cast("string"), 2, "0")
    year = lpad(F.year(timestamp).cast("string"), 4, "0")
    sep = lit(separator)
    return concat(day, sep, element_at(month_lookup, month(timestamp)), sep, year)
