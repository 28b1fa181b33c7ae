"""Extracts that filter and project a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower, upper, when

from cartera.cards.adjustment import MIN_AMOUNT
from cartera.cards.views import MISSING_PHONE_LABEL
from cartera.clinic.terms import (
    AFTER_HOURS_CUTOFF,
    AFTER_HOURS_BANDS,
    filter_billing_doctors,
)
from cartera.functions.amounts import or_zero
from cartera.functions.dates import in_year, timestamp_ntz_literal
from cartera.rentals.terms import type_description
from cartera.sources.inputs import read_table
from cartera.standing import AS_OF, LAST_YEAR

# Maximum number of installments offered, and the residential property type codes.
MAX_INSTALLMENTS = 36
DWELLING_TYPES = ("A", "B", "E")


def monthly_outlay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each property's monthly cost to the tenant, with and without the common fee."""
    return read_table(spark, folder, "rental_property").select(
        "property_id",
        col("rent").alias("bare_rent"),
        (col("rent") + or_zero("common_fee")).alias("outlay"),
    )


def all_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows and columns of the card table."""
    return read_table(spark, folder, "card")


def debtor_call_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return debtors with a placeholder in the phone column."""
    debtors = read_table(spark, folder, "debtor")
    return debtors.select(
        "debtor_id", "surname", lit(MISSING_PHONE_LABEL).alias("phone")
    )


def reversed_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Return leases that end at or before their start time."""
    return read_table(spark, folder, "lease").filter(
        col("ended_at") <= col("started_at")
    )


def impossible_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return refunds with installments and transactions exceeding ``MAX_INSTALLMENTS``."""
    amount = col("amount")
    installments = col("installment_count")
    transactions = read_table(spark, folder, "card_transaction")
    return transactions.filter(
        ((amount < 0) & (installments > 0)) | (installments > MAX_INSTALLMENTS)
    )


def dwellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return residential properties."""
    properties = read_table(spark, folder, "rental_property")
    return properties.filter(col("type_code").isin(*DWELLING_TYPES))


def billing_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Return doctors in non-management positions."""
    return filter_billing_doctors(read_table(spark, folder, "doctor"))


def properties_with_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Return properties with a non-null common fee."""
    return read_table(spark, folder, "rental_property").filter(
        col("common_fee").isNotNull()
    )


def lower_band_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Return vouchers whose cost falls in the lower repricing band."""
    band = AFTER_HOURS_BANDS[0]
    return read_table(spark, folder, "voucher").filter(
        col("cost").between(band.low, band.high)
    )


def flat_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return properties whose address contains "depto" (apartment), ignoring case."""
    return read_table(spark, folder, "rental_property").filter(
        lower("address").like("%depto%")
    )


def street_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return properties with a non-empty address that does not contain "depto", ignoring case."""
    with_address = read_table(spark, folder, "rental_property").filter(
        col("address") != ""
    )
    return with_address.filter(~upper("address").like("%DEPTO%"))


def late_vouchers(spark: SparkSession, folder: str) -> DataFrame:
    """Return vouchers whose visit time is past the after-hours cutoff, compared as strings."""
    return read_table(spark, folder, "voucher").filter(
        col("visit_time") > AFTER_HOURS_CUTOFF
    )


def vouchers_of_year(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return vouchers issued in the given calendar year."""
    return read_table(spark, folder, "voucher").filter(in_year("issued_at", year))


def large_purchases(
    spark: SparkSession, folder: str, min_amount: int = MIN_AMOUNT
) -> DataFrame:
    """Return transactions with an amount of at least ``min_amount``."""
    return read_table(spark, folder, "card_transaction").filter(
        col("amount") >= min_amount
    )


def transaction_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each transaction as a refund, a large or ordinary purchase, or void."""
    amount = col("amount")
    kind = (
        when(amount < 0, "refund")
        .when(amount >= MIN_AMOUNT, "large")
        .when(amount > 0, "ordinary")
        .otherwise("void")
    )
    transactions = read_table(spark, folder, "card_transaction")
    return transactions.select("transaction_id", "amount", kind.alias("kind"))


def property_type_names(spark: SparkSession, folder: str) -> DataFrame:
    """Map each property's type code to its description, or null for an unknown code."""
    properties = read_table(spark, folder, "rental_property")
    return properties.select(
        "property_id", "type_code", type_description().alias("description")
    )


def lease_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Add each lease's effective end: ``ended_at``, or the reporting date if that is null."""
    leases = read_table(spark, folder, "lease")
    return leases.withColumn(
        "measured_to", coalesce("ended_at", timestamp_ntz_literal(AS_OF))
    )
