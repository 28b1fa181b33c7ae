"""Extracts that sort rows. As in all reports, nulls sort as the highest value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, desc_nulls_first

from cartera.functions.formats import format_money
from cartera.operators.ordering import number_rows, sort_rows
from cartera.sources.inputs import read_table


def staff_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Sort doctors by unit, then by salary descending."""
    doctors = read_table(spark, folder, "doctor").select(
        "unit_id", "base_salary", "doctor_id"
    )
    return sort_rows(doctors, "unit_id", desc_nulls_first("base_salary"), "doctor_id")


def properties_by_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Sort properties by common fee ascending, with nulls last."""
    fees = read_table(spark, folder, "rental_property").select(
        "property_id", "common_fee"
    )
    return fees.orderBy(asc_nulls_last("common_fee"), "property_id")


def printed_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Sort properties by their formatted rent string, descending."""
    properties = read_table(spark, folder, "rental_property")
    formatted = properties.select(
        "property_id", format_money("rent", 9).alias("printed_rent")
    )
    return formatted.orderBy(desc_nulls_first("printed_rent"), "property_id")


def patients_by_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """Sort patients oldest first, omitting the birth date from the output."""
    patients = read_table(spark, folder, "patient")
    return sort_rows(patients, "born_at", "patient_id").select("patient_id", "surname")


def busiest_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Sort branches by transaction count descending, referencing columns by ordinal."""
    by_branch = read_table(spark, folder, "card_transaction").groupBy("branch_id")
    return sort_rows(by_branch.agg(count("*").alias("transactions")), -2, 1)


def receipt_numbers(
    spark: SparkSession, folder: str, start: int = 1, step: int = 1
) -> DataFrame:
    """Assign sequential receipt numbers to payments, ordered by payment time."""
    payments = read_table(spark, folder, "payment")
    sort_keys = ["paid_at", "voucher_id", "amount", "bank_date"]
    return number_rows(payments, sort_keys, "receipt_no", start=start, step=step)
