"""Parse and validate the free-text date and time fields of payments and vouchers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from cartera.clinic.terms import AFTER_HOURS_CUTOFF
from cartera.functions.amounts import total
from cartera.functions.dates import parse_clock_time, parse_day_month_year, year_of
from cartera.functions.text import empty_to_null
from cartera.storage.tables import Table
from cartera.storage.warehouse import Warehouse


def parse_bank_dates(payments: DataFrame) -> DataFrame:
    """Add ``booked_on``, parsed from ``bank_date``, and a ``status`` of ok, missing or invalid."""
    status = (
        when(_is_blank("bank_date"), "missing")
        .when(col("booked_on").isNull(), "invalid")
        .otherwise("ok")
    )
    parsed = payments.withColumn("booked_on", parse_day_month_year("bank_date"))
    return parsed.withColumn("status", status)


def load_payments(warehouse: Warehouse, payments: DataFrame) -> tuple[Table, Table]:
    """Overwrite the typed payment table and the quarantine table for unparseable dates."""
    parsed = parse_bank_dates(payments)
    is_invalid = col("status") == "invalid"
    return (
        warehouse.table("booked_payment").replace(parsed.filter(~is_invalid)),
        warehouse.table("payment_quarantine").replace(parsed.filter(is_invalid)),
    )


def visit_time_audit(
    vouchers: DataFrame, *, after: str = AFTER_HOURS_CUTOFF
) -> DataFrame:
    """Aggregate vouchers by year, parsed visit time class and raw string comparison result.

    Repricing compares times lexicographically, so it treats ``9:00`` as late and `` 19:00`` as
    early. Vouchers are pre-aggregated so each distinct string is classified only once per year.
    """
    time_totals = vouchers.groupBy(
        year_of("issued_at").alias("issue_year"), "visit_time"
    ).agg(count("*").alias("vouchers"), F.sum("cost").alias("cost"))
    parsed_time = parse_clock_time("visit_time")
    time_class = (
        when(_is_blank("visit_time"), "missing")
        .when(parsed_time.isNull(), "invalid")
        .when(parsed_time > after, "late")
        .otherwise("regular")
    )
    is_late_as_string = coalesce(col("visit_time") > after, lit(False))
    return time_totals.groupBy(
        "issue_year",
        time_class.alias("clock_class"),
        is_late_as_string.alias("passes_text"),
    ).agg(F.sum("vouchers").alias("voucher_rows"), total("cost").alias("total_cost"))


def _is_blank(column: str) -> Column:
    return empty_to_null(trim(column)).isNull()
