"""Extracts that aggregate a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from cartera.clinic.terms import usage_threshold, aggregate_voucher_usage
from cartera.functions.amounts import exact_mean, total
from cartera.functions.dates import in_year
from cartera.functions.text import empty_to_null
from cartera.sources.inputs import read_table
from cartera.standing import LAST_YEAR


def property_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Count properties by district, type and number of bedrooms."""
    properties = read_table(spark, folder, "rental_property")
    type_code = empty_to_null("type_code").alias("type_code")
    grouped = properties.groupBy("district_id", type_code, "bedrooms")
    return grouped.agg(count("*").alias("properties"))


def finished_leases(spark: SparkSession, folder: str) -> DataFrame:
    """Count total leases and leases with an end date for each property."""
    by_property = read_table(spark, folder, "lease").groupBy("property_id")
    return by_property.agg(
        count("*").alias("leases"), count("ended_at").alias("finished")
    )


def card_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Sum spending per card, net of refunds. The sum is null if all amounts are null."""
    by_card = read_table(spark, folder, "card_transaction").groupBy("card_id")
    return by_card.agg(F.sum("amount").alias("spent"))


def average_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each card's mean installment amount, rounded using decimal arithmetic."""
    by_card = read_table(spark, folder, "installment").groupBy("card_id")
    return by_card.agg(
        F.round(exact_mean("amount")).cast("long").alias("avg_installment")
    )


def first_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp of each patient's first visit."""
    by_patient = read_table(spark, folder, "voucher").groupBy("patient_id")
    return by_patient.agg(F.min("issued_at").alias("first_visit_at"))


def frequent_tenants(
    spark: SparkSession, folder: str, min_leases: int = 3
) -> DataFrame:
    """Return tenants with at least ``min_leases`` leases."""
    by_tenant = (
        read_table(spark, folder, "lease")
        .dropna(subset="tenant_id")
        .groupBy("tenant_id")
    )
    return by_tenant.agg(count("*").alias("leases")).filter(col("leases") >= min_leases)


def low_usage_threshold(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Compute the rounded mean voucher count among patients with vouchers in ``year``."""
    vouchers = read_table(spark, folder, "voucher").filter(in_year("issued_at", year))
    return aggregate_voucher_usage(vouchers, "patient_id").agg(
        usage_threshold().alias("threshold")
    )


def branch_refund_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of refunded amount to purchased amount for each branch."""
    amount = col("amount")
    refund_share = try_divide(-total(amount, amount < 0), total(amount, amount > 0))
    by_branch = read_table(spark, folder, "card_transaction").groupBy("branch_id")
    return by_branch.agg(refund_share.alias("refund_share"))


def cards_per_debtor(spark: SparkSession, folder: str) -> DataFrame:
    """Count debtors by the number of cards they hold."""
    cards = read_table(spark, folder, "card").dropna(subset="debtor_id")
    card_counts = cards.groupBy("debtor_id").agg(count("*").alias("cards"))
    return card_counts.groupBy("cards").agg(count("*").alias("debtors"))
