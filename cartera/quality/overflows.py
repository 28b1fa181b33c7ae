"""Audit values that overflow their fixed-width report field and are rendered as ``#``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

# The fixed-width numeric columns of each report.
FORMATTED_NUMBER_COLUMNS = {
    "property_listing": ("rent", "common_fee", "adjusted_fee"),
    "lease_tenure": ("days",),
    "lease_tenure_at_cutoff": ("days",),
    "property_type_summary": ("avg_common_fee", "avg_rent"),
    "doctor_revenue": ("national_id", "revenue"),
    "specialty_losses": ("loss",),
    "doctor_raise": ("national_id", "salary", "raised_salary"),
    "after_hours_repricing": ("national_id", "cost", "adjusted_cost"),
    "debtor_exposure": ("national_id",),
}


def report_overflow_audit(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count overflowing rows per ``report`` and ``printed_column``.

    The audit runs on the report output, so it uses exactly the same rows, computed values and
    field widths. Spark optimizes away the reports' sorts beneath the aggregation.
    """
    return reduce(
        DataFrame.union, (_count_overflows(name, df) for name, df in reports.items())
    )


def _count_overflows(name: str, report: DataFrame) -> DataFrame:
    columns = FORMATTED_NUMBER_COLUMNS[name]
    count_exprs = (
        count_if(col(column).contains("#")).alias(column) for column in columns
    )
    wide_counts = report.agg(lit(name).alias("report"), *count_exprs)
    return wide_counts.unpivot(
        "report", list(columns), "printed_column", "overflowing_rows"
    )
