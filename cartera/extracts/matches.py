"""Extracts that use joins, subqueries and set operations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartera.clinic.terms import find_unpaid_vouchers
from cartera.functions.amounts import exact_mean
from cartera.functions.dates import in_year
from cartera.operators.skew import salted_join
from cartera.sources.inputs import codes, read_table, read_tables
from cartera.standing import LAST_YEAR


def doctor_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Join doctors to their position names, dropping those with no match in the code list."""
    doctors, code_list = read_tables(spark, folder, "doctor", "code_list")
    joined = doctors.join(
        codes(code_list, "job_position", "position_id"), "position_id"
    )
    return joined.select("doctor_id", col("description").alias("position_name"))


def patient_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Return insured patients with their health plan and health system names."""
    patients, code_list = read_tables(spark, folder, "patient", "code_list")
    plans = codes(code_list, "health_plan", "plan_id").withColumnRenamed(
        "description", "plan_name"
    )
    systems = codes(code_list, "health_system", "system_id").filter(
        col("system_code") != ""
    )
    insured = patients.join(plans, "plan_id").join(systems, "system_code")
    return insured.select(
        "patient_id", "plan_name", col("description").alias("system_name")
    )


def vouchers_by_specialty(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per voucher and doctor specialty, for specialties in the code list."""
    vouchers, doctor_specialties, code_list = read_tables(
        spark, folder, "voucher", "doctor_specialty", "code_list"
    )
    joined = doctor_specialties.join(
        codes(code_list, "specialty", "specialty_id"), "specialty_id"
    )
    lookup = joined.select("doctor_id", col("description").alias("specialty"))
    return salted_join(
        vouchers.select("doctor_id", "voucher_id", "cost"), lookup, ["doctor_id"]
    )


def last_visit_of_year(
    spark: SparkSession, folder: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return each patient's latest voucher timestamp in ``year``, or null if there is none."""
    patients, vouchers = read_tables(spark, folder, "patient", "voucher")
    year_vouchers = vouchers.filter(in_year("issued_at", year))
    latest = year_vouchers.groupBy("patient_id").agg(
        F.max("issued_at").alias("last_visit_at")
    )
    return patients.select("patient_id").join(latest, "patient_id", "left")


def used_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards with at least one transaction."""
    cards, transactions = read_tables(spark, folder, "card", "card_transaction")
    return cards.join(transactions.select("card_id").distinct(), "card_id", "left_semi")


def unpaid_voucher_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return voucher rows with no matching payment."""
    tables = read_tables(spark, folder, "voucher", "payment")
    return find_unpaid_vouchers(*tables, "patient_id", "cost", "issued_at")


def above_average_rents(spark: SparkSession, folder: str) -> DataFrame:
    """Return properties whose rent exceeds the overall mean."""
    rents = read_table(spark, folder, "rental_property").select("property_id", "rent")
    return rents.filter(col("rent") > rents.agg(exact_mean("rent")).scalar())


def never_let_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of properties with no matching lease."""
    properties, leases = read_tables(spark, folder, "rental_property", "lease")
    return properties.select("property_id").subtract(
        leases.select("property_id").distinct()
    )
