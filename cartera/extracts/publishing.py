"""Extracts that publish catalog tables and views to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, upper

from cartera.clinic.views import publish_monthly_billing
from cartera.functions.amounts import total
from cartera.functions.dates import is_before
from cartera.functions.text import empty_to_null
from cartera.operators.constraints import (
    Unique,
    count_violations,
    max_digits,
    max_length,
    not_null,
)
from cartera.sources.inputs import read_table
from cartera.sources.schemas import SCHEMAS
from cartera.standing import AS_OF, start_of_year
from cartera.storage.layout import store_clustered
from cartera.storage.warehouse import Warehouse

VOUCHER_RULES = (
    not_null("id_null", "voucher_id"),
    Unique("id_repeated", "voucher_id"),
    max_digits("patient_digits", "patient_id", 8),
    max_length("visit_time_length", "visit_time", 5),
)


def vouchers_by_catalog_name(spark: SparkSession, folder: str) -> DataFrame:
    """Read vouchers by their qualified table name in the warehouse."""
    (voucher_table,) = Warehouse.temporary(spark).attach_inputs(folder, "voucher")
    return spark.table(voucher_table)


def payments_through_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Read payments through a shared alias."""
    warehouse = Warehouse.temporary(spark)
    (payment_table,) = warehouse.attach_inputs(folder, "payment")
    return spark.table(warehouse.publish_alias("payment", payment_table))


def cards_through_private_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Read cards through a session-scoped view over their shared alias."""
    warehouse = Warehouse.temporary(spark)
    shared_alias = warehouse.publish_alias(
        "card", *warehouse.attach_inputs(folder, "card")
    )
    return spark.table(
        warehouse.publish_private("card", f"SELECT * FROM {shared_alias}")
    )


def monthly_billing_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a monthly billing view over the voucher table."""
    warehouse = Warehouse.temporary(spark)
    (voucher_table,) = warehouse.attach_inputs(folder, "voucher")
    return spark.table(publish_monthly_billing(warehouse, voucher_table))


def cards_by_limit_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of cards sorted by credit limit descending."""
    warehouse = Warehouse.temporary(spark)
    (card_table,) = warehouse.attach_inputs(folder, "card")
    query = (
        f"SELECT * FROM {card_table} ORDER BY credit_limit DESC NULLS FIRST, card_id"
    )
    return spark.table(warehouse.publish_view("cards_by_limit", query))


def branch_turnover_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write branch turnover as of the start of the year, then overwrite it with current totals."""
    transactions = read_table(spark, folder, "card_transaction")
    table = Warehouse.temporary(spark).table("branch_turnover")
    agg_exprs = count("*").alias("transactions"), total("amount").alias("turnover")
    for snapshot in (
        transactions.filter(is_before("transacted_at", start_of_year(AS_OF))),
        transactions,
    ):
        table.replace(snapshot.groupBy("branch_id").agg(*agg_exprs))
    return table.read()


def payroll_table(spark: SparkSession, folder: str) -> DataFrame:
    """Drop a payroll table lacking ``unit_id``, recreate it with an explicit schema and load it."""
    doctors = read_table(spark, folder, "doctor")
    table = Warehouse.temporary(spark).table("payroll")
    table.replace(doctors.select("doctor_id", "base_salary"))
    table.recreate(
        "doctor_id BIGINT NOT NULL, unit_id BIGINT, base_salary BIGINT"
    ).append(doctors)
    return table.read()


def refund_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append refunds to a log table whose column names and order differ from the source."""
    refunds = read_table(spark, folder, "card_transaction").filter("amount < 0")
    table = Warehouse.temporary(spark).table("refund_log")
    table.create("refunded_at TIMESTAMP_NTZ, card_id BIGINT, refund BIGINT")
    log_rows = refunds.select("card_id", -col("amount"), "transacted_at")
    table.append(log_rows, ["card_id", "refund", "refunded_at"])
    return table.read()


def open_lease_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load open leases started before this year, then truncate and reload with all open leases."""
    open_leases = read_table(spark, folder, "lease").filter("ended_at IS NULL")
    table = Warehouse.temporary(spark).table("open_lease").create(SCHEMAS["lease"])
    table.append(open_leases.filter(is_before("started_at", start_of_year(AS_OF))))
    table.reload(open_leases)
    return table.read()


def voucher_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count voucher constraint violations: null IDs, duplicate IDs and over-length values."""
    return count_violations(read_table(spark, folder, "voucher"), VOUCHER_RULES)


def vouchers_by_doctor_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write vouchers clustered by ``doctor_id`` for lookups by doctor."""
    table = Warehouse.temporary(spark).table("voucher_by_doctor")
    return store_clustered(
        table, read_table(spark, folder, "voucher"), "doctor_id"
    ).read()


def patients_by_surname_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write patients clustered by uppercase surname for case-insensitive lookups."""
    surname = upper(empty_to_null("surname"))
    patients = read_table(spark, folder, "patient").withColumn("surname_upper", surname)
    table = Warehouse.temporary(spark).table("patient_by_surname")
    return store_clustered(table, patients, "surname_upper").read()
