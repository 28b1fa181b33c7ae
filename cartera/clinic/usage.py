"""Patient usage metrics for budget planning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    to_date,
    when,
)

from cartera.clinic.patients import cluster_duplicate_patients
from cartera.clinic.terms import usage_threshold, aggregate_voucher_usage
from cartera.functions.amounts import or_zero, total
from cartera.functions.dates import age_years, in_year, year_of
from cartera.functions.text import empty_to_null
from cartera.operators.sketches import distinct_estimate, distinct_sketch
from cartera.operators.skew import salted_join
from cartera.sources.inputs import codes
from cartera.sources.literals import literal_rows
from cartera.storage.scratch import Scratch
from cartera.storage.warehouse import Warehouse


def usage_by_age_band(
    patients: DataFrame, vouchers: DataFrame, code_list: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Aggregate last year's consultations and cost by health system and ten-year age band.

    All patients are included. Unknown systems and missing or future birth dates group under null.
    """
    usage = (
        vouchers.filter(in_year("issued_at", as_of.year - 1))
        .groupBy("patient_id")
        .agg(count("*").alias("visits"), F.sum("cost").alias("cost"))
    )
    plans = codes(code_list, "health_plan", "plan_id")
    has_valid_birth_date = to_date("born_at") <= as_of.date()
    age_band = when(has_valid_birth_date, floor(age_years("born_at", as_of) / 10) * 10)
    band_totals = (
        patients.join(plans, "plan_id", "left")
        .join(usage, "patient_id", "left")
        .groupBy(
            empty_to_null("system_code").alias("system_code"),
            age_band.alias("age_from"),
        )
        .agg(
            count("*").alias("patient_count"),
            count("visits").alias("patients_seen"),
            total("visits").alias("voucher_rows"),
            total("cost").alias("total_cost"),
        )
    )
    return band_totals.withColumn(
        "cost_per_patient", col("total_cost") / col("patient_count")
    )


def backfill_low_usage(
    warehouse: Warehouse, patients: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Backfill the low-usage patients for every year in ``vouchers`` and return a yearly summary.

    Only those years' partitions of ``low_usage_history`` are overwritten. The vouchers are scanned
    once for all years, and one threshold per year is collected to the driver.
    """
    history_table = warehouse.table("low_usage_history", "data_year").create(
        "patient_id BIGINT, voucher_count BIGINT, total_cost BIGINT"
    )
    dated_vouchers = vouchers.dropna(subset="issued_at").withColumn(
        "data_year", year_of("issued_at")
    )
    with Scratch(warehouse.spark) as scratch:
        usage = scratch.stage(
            aggregate_voucher_usage(dated_vouchers, "data_year", "patient_id")
        )
        thresholds = dict(usage.groupBy("data_year").agg(usage_threshold()).collect())
        if thresholds:
            history_table.replace_partitions(
                _find_low_usage_by_year(patients, usage, thresholds), thresholds
            )

    yearly_counts = (
        history_table.read_partitions(thresholds)
        .groupBy("data_year")
        .agg(
            count("*").alias("low_patients"),
            count_if(col("voucher_count") == 0).alias("unused_patients"),
            F.sum("total_cost").alias("low_cost"),
        )
    )
    thresholds_df = literal_rows(
        warehouse.spark, list(thresholds.items()), "data_year BIGINT, threshold BIGINT"
    )
    return thresholds_df.join(yearly_counts, "data_year", "left").fillna(0)


def split_usage_people(
    patients: DataFrame, vouchers: DataFrame, *, year: int
) -> DataFrame:
    """Find people misclassified as low-usage because they have duplicate patient records.

    Their combined usage exceeds the threshold, but at least one of their records does not.
    """
    usage = aggregate_voucher_usage(
        vouchers.filter(in_year("issued_at", year)), "patient_id"
    )
    cluster_usage = (
        cluster_duplicate_patients(patients)
        .filter("cluster_size > 1")
        .join(usage, "patient_id", "left")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            F.min(or_zero("voucher_count")).alias("fewest_vouchers"),
            total("voucher_count").alias("voucher_count"),
            total("total_cost").alias("total_cost"),
        )
        .withColumn("threshold", usage.agg(usage_threshold()).scalar())
    )
    return cluster_usage.filter(
        "fewest_vouchers <= threshold AND voucher_count > threshold"
    )


def estimate_patients_per_unit(vouchers: DataFrame, doctors: DataFrame) -> DataFrame:
    """Estimate distinct patients per unit and year, with an all-years total under a null year.

    The total is computed by merging the yearly sketches, so the vouchers are scanned once.
    """
    visits = vouchers.select(
        "doctor_id", "patient_id", year_of("issued_at").alias("year")
    ).dropna()
    doctor_units = doctors.select("doctor_id", "unit_id").dropna()
    yearly_sketches = (
        salted_join(visits, doctor_units, ["doctor_id"])
        .groupBy("unit_id", "year")
        .agg(
            count("*").alias("visits"), distinct_sketch("patient_id").alias("patients")
        )
    )
    return (
        yearly_sketches.withColumn("issue_year", explode(array("year", lit(None))))
        .groupBy("unit_id", "issue_year")
        .agg(
            F.sum("visits").alias("voucher_rows"),
            distinct_estimate("patients").alias("approx_patients"),
        )
    )


def _find_low_usage_by_year(
    patients: DataFrame, usage: DataFrame, thresholds: dict[int, int]
) -> DataFrame:
    threshold_map = create_map(
        *(lit(value) for entry in thresholds.items() for value in entry)
    )
    patient_years = patients.select(
        "patient_id",
        explode(threshold_map.cast("map<bigint, bigint>")).alias(
            "data_year", "threshold"
        ),
    )
    patient_usage = patient_years.join(
        usage, ["data_year", "patient_id"], "left"
    ).fillna(0)
    return patient_usage.filter("voucher_count <= threshold")
