"""Pipeline for the clinic's year-end billing close."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cartera.clinic import billing
from cartera.plans.readback import report_counts
from cartera.plans.steps import run_concurrently
from cartera.sources.inputs import read_tables
from cartera.storage.delivery import deliver_parquet
from cartera.storage.warehouse import Warehouse


def run_clinic_billing(
    input_folder: str, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Run the billing close for the calendar year before ``as_of``; return row counts per output.

    The revenue table is replaced, the loss report is written to a folder alongside the tables, and
    the low-usage table is truncated and reloaded. All output from earlier runs is overwritten.
    """
    spark = warehouse.spark
    vouchers, payments, code_list = read_tables(
        spark, input_folder, "voucher", "payment", "code_list"
    )
    doctors, specialties, patients = read_tables(
        spark, input_folder, "doctor", "doctor_specialty", "patient"
    )

    def doctor_revenue() -> DataFrame:
        report = billing.doctor_revenue(doctors, vouchers, code_list, as_of=as_of)
        return billing.store_doctor_revenue(warehouse, report).read()

    def specialty_losses() -> DataFrame:
        report = billing.specialty_losses(
            vouchers, payments, specialties, code_list, as_of=as_of
        )
        return deliver_parquet(report, warehouse.folder, "specialty_losses")

    def low_usage_patients() -> DataFrame:
        report = billing.low_usage_patients(patients, vouchers, code_list, as_of=as_of)
        return billing.store_low_usage_patients(warehouse, report).read()

    steps = doctor_revenue, specialty_losses, low_usage_patients
    outputs = {
        step.__name__: df for step, df in zip(steps, run_concurrently(spark, *steps))
    }
    data_year = lit(as_of.year - 1).cast("long").alias("data_year")
    return report_counts(spark, outputs).select(data_year, "*")
