"""The three reports of the annual billing close.

Each report pre-aggregates vouchers before its dimension joins, so a heavily skewed doctor or
patient key contributes only one row to those joins.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    lit,
    upper,
    when,
    year,
)

from cartera.clinic.terms import (
    EXCLUDED_POSITIONS,
    filter_billing_doctors,
    find_unpaid_vouchers,
    usage_threshold,
    aggregate_voucher_usage,
)
from cartera.functions.amounts import or_zero
from cartera.functions.dates import age_years, in_year
from cartera.functions.formats import (
    DEFAULT_SEPARATOR,
    format_money,
    national_id,
    format_numeric_date,
)
from cartera.functions.text import empty_to_null, full_name, title_case
from cartera.sources.inputs import codes
from cartera.storage.tables import Table
from cartera.storage.warehouse import Warehouse

LOW_USAGE_COLUMNS = {
    "calculation_year": "BIGINT",
    "patient_id": "BIGINT",
    "check_digit": "STRING",
    "age": "BIGINT",
    "voucher_count": "BIGINT",
    "total_cost": "BIGINT",
    "health_system": "STRING",
}


def doctor_revenue(
    doctors: DataFrame,
    vouchers: DataFrame,
    code_list: DataFrame,
    *,
    as_of: datetime,
    excluded_positions: Sequence[int] = EXCLUDED_POSITIONS,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Return revenue per doctor for the calendar year before ``as_of``, in ascending order.

    Doctors with no vouchers in that year or no matching unit are excluded.
    """
    prior_year_vouchers = vouchers.filter(in_year("issued_at", as_of.year - 1))
    revenue = prior_year_vouchers.groupBy("doctor_id").agg(
        F.sum("cost").alias("billed")
    )
    units = codes(code_list, "unit", "unit_id").select(
        "unit_id", title_case(empty_to_null("description")).alias("unit_name")
    )
    staff = filter_billing_doctors(doctors, excluded_positions).join(units, "unit_id")
    ordered = revenue.join(staff, "doctor_id").orderBy(
        asc_nulls_last("billed"), "doctor_id"
    )
    return ordered.select(
        national_id("doctor_id", separator, zero_padded=True).alias("national_id"),
        upper(full_name()).alias("doctor_name"),
        format_money("billed", 8, separator).alias("revenue"),
        "unit_name",
    )


def specialty_losses(
    vouchers: DataFrame,
    payments: DataFrame,
    doctor_specialties: DataFrame,
    code_list: DataFrame,
    *,
    as_of: datetime,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Aggregate unpaid vouchers by specialty name, sorted by count, then by descending loss.

    A voucher counts in full under each of its doctor's specialties, so the rows can sum to more
    than the actual loss. A specialty is collectable if its oldest unpaid voucher was issued no
    earlier than the year before ``as_of``.
    """
    unpaid = find_unpaid_vouchers(vouchers, payments, "doctor_id", "cost", "issued_at")
    per_doctor = unpaid.groupBy("doctor_id").agg(
        count("*").alias("voucher_count"),
        F.sum("cost").alias("lost"),
        F.min("issued_at").alias("oldest"),
    )
    specialties = codes(code_list, "specialty", "specialty_id")
    per_specialty = (
        per_doctor.join(doctor_specialties, "doctor_id")
        .join(specialties, "specialty_id")
        .groupBy(empty_to_null("description").alias("name"))
        .agg(
            F.sum("voucher_count").alias("voucher_count"),
            F.sum("lost").alias("lost"),
            F.min("oldest").alias("oldest"),
        )
    )
    is_collectable = year("oldest") >= as_of.year - 1
    return per_specialty.orderBy("voucher_count", desc_nulls_first("lost")).select(
        upper("name").alias("specialty"),
        "voucher_count",
        format_money("lost", 9, separator).alias("loss"),
        format_numeric_date("oldest").alias("oldest_date"),
        when(is_collectable, "COBRABLE").otherwise("INCOBRABLE").alias("status"),
    )


def low_usage_patients(
    patients: DataFrame, vouchers: DataFrame, code_list: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Return insured patients whose prior-year voucher count is at most the rounded average.

    Patients without vouchers are included but do not contribute to the average. A year without
    vouchers has no average and yields no rows. Results are sorted by cost, then by descending age.
    """
    usage = aggregate_voucher_usage(
        vouchers.filter(in_year("issued_at", as_of.year - 1)), "patient_id"
    )
    insured = _with_health_system(patients, code_list)
    insured_usage = insured.join(usage, "patient_id", "left").select(
        lit(as_of.year).cast("long").alias("calculation_year"),
        "patient_id",
        "check_digit",
        age_years("born_at", as_of).alias("age"),
        (or_zero("voucher_count") * col("entries")).alias("voucher_count"),
        (or_zero("total_cost") * col("entries")).alias("total_cost"),
        "health_system",
    )
    low_usage = insured_usage.filter(
        col("voucher_count") <= usage.agg(usage_threshold()).scalar()
    )
    return low_usage.orderBy("total_cost", desc_nulls_first("age"), "patient_id")


def store_doctor_revenue(warehouse: Warehouse, report: DataFrame) -> Table:
    """Create or replace the revenue table using the report's schema."""
    return warehouse.table("doctor_revenue").replace(report)


def store_low_usage_patients(warehouse: Warehouse, report: DataFrame) -> Table:
    """Truncate and reload the low-usage table, preserving its declared schema."""
    schema_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in LOW_USAGE_COLUMNS.items()
    )
    table = warehouse.table("low_usage_patients").create(schema_ddl)
    table.reload(report, list(LOW_USAGE_COLUMNS))
    return table


def _with_health_system(patients: DataFrame, code_list: DataFrame) -> DataFrame:
    """Add the health system name and ``entries``, its code list row count and usage multiplier."""
    plans = codes(code_list, "health_plan", "plan_id").select("plan_id", "system_code")
    systems = (
        codes(code_list, "health_system", "system_id")
        .filter(col("system_code") != "")
        .groupBy("system_code", empty_to_null("description").alias("health_system"))
        .agg(count("*").alias("entries"))
    )
    return patients.join(plans, "plan_id").join(systems, "system_code")
