"""Pipeline that sets up the clinic's reporting layer."""

from pyspark.sql import DataFrame

from cartera.clinic import layouts, views
from cartera.plans.readback import object_counts
from cartera.plans.steps import run_concurrently
from cartera.storage.warehouse import Warehouse


def run_clinic_views(
    input_folder: str, warehouse: Warehouse, *, year: int = views.REPRICED_YEAR
) -> DataFrame:
    """Refresh the lookup layouts, then publish the aliases and views and return their row counts.

    The layouts are snapshots as of this run. Aliases and views read the source tables directly,
    so they include rows that arrive later.
    """
    spark = warehouse.spark
    doctors, patients, vouchers, code_list = warehouse.attach_inputs(
        input_folder, "doctor", "patient", "voucher", "code_list"
    )
    run_concurrently(spark, *layouts.refresh_steps(warehouse, input_folder))

    aliases = views.publish_aliases(warehouse, patients, vouchers, code_list)
    published_views = {
        "doctor_raise": views.publish_doctor_raise(warehouse, doctors, code_list),
        "after_hours_repricing": views.publish_after_hours_repricing(
            warehouse, aliases, year=year
        ),
    }
    return object_counts(spark, alias=aliases, view=published_views)
