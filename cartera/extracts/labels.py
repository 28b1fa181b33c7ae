"""Extracts that format names, IDs, amounts and dates for reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, lpad, trim, upper

from cartera.functions.formats import (
    NumberMask,
    format_thousands,
    format_money,
    format_named_month_date,
    national_id,
    format_numeric_date,
    format_prefixed_money,
)
from cartera.functions.text import (
    empty_to_null,
    full_name,
    concat_ignore_nulls,
    title_case,
)
from cartera.sources.inputs import read_table


def debtor_account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each debtor's ID and check digit, treating a null digit as empty."""
    account_key = concat_ignore_nulls("debtor_id", lit("-"), "check_digit")
    return read_table(spark, folder, "debtor").select(
        "debtor_id", account_key.alias("account_key")
    )


def upper_case_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Convert property addresses to uppercase for signage."""
    address = upper(empty_to_null("address")).alias("address")
    return read_table(spark, folder, "rental_property").select("property_id", address)


def lower_case_surnames(spark: SparkSession, folder: str) -> DataFrame:
    """Convert patient surnames to lowercase for use as search keys."""
    surname = lower(empty_to_null("surname")).alias("surname")
    return read_table(spark, folder, "patient").select("patient_id", surname)


def title_case_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Convert property addresses to title case for mailings."""
    address = title_case(empty_to_null("address")).alias("address")
    return read_table(spark, folder, "rental_property").select("property_id", address)


def aligned_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Right-align card numbers in a 20-character field."""
    padded_id = lpad(col("card_id").cast("string"), 20, " ")
    return read_table(spark, folder, "card").select(
        "card_id", padded_id.alias("card_field")
    )


def trimmed_given_names(spark: SparkSession, folder: str) -> DataFrame:
    """Trim patients' given names, converting empty results to null."""
    given_name = empty_to_null(trim("given_name")).alias("given_name")
    return read_table(spark, folder, "patient").select("patient_id", given_name)


def debtor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each debtor's full name."""
    return read_table(spark, folder, "debtor").select(
        "debtor_id", full_name().alias("debtor_name")
    )


def printed_credit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Format credit limits with thousands separators."""
    credit_limit = format_thousands("credit_limit", 8).alias("credit_limit")
    return read_table(spark, folder, "card").select("card_id", credit_limit)


def patient_file_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-pad patient IDs so that file numbers sort in numeric order."""
    padded_id = NumberMask(8, zero_padded=True).format("patient_id")
    return read_table(spark, folder, "patient").select(
        "patient_id", padded_id.alias("file_number")
    )


def printed_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Format transaction amounts as currency."""
    transactions = read_table(spark, folder, "card_transaction")
    return transactions.select(
        "transaction_id", format_money("amount", 9).alias("amount")
    )


def printed_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Format salaries with the currency symbol before the padding."""
    salary = format_prefixed_money("base_salary", 8).alias("salary")
    return read_table(spark, folder, "doctor").select("doctor_id", salary)


def printed_patient_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each patient's national ID in the three report formats."""
    return read_table(spark, folder, "patient").select(
        "patient_id",
        national_id("patient_id", zero_padded=True).alias("zero_padded"),
        national_id("patient_id").alias("space_padded"),
        national_id("patient_id", trimmed=True).alias("trimmed"),
    )


def printed_lease_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lease's start date in the four report formats."""
    return read_table(spark, folder, "lease").select(
        "property_id",
        format_named_month_date("started_at", ". ").alias("spaced"),
        format_named_month_date("started_at", ".").alias("dotted"),
        format_numeric_date("started_at").alias("dashed"),
        format_numeric_date("started_at", "MM-yyyy").alias("month_only"),
    )
