"""Serve the three view reports from layouts: table snapshots organized by join key.

The snapshots are as of their last refresh. The published views are unaffected and continue to
read the source tables directly.
"""

from functools import partial

from pyspark.sql import DataFrame

from cartera.cards import layouts as card_layouts
from cartera.cards.views import debtor_exposure_query
from cartera.clinic import layouts as clinic_layouts
from cartera.clinic.views import after_hours_repricing_query, doctor_raise_query
from cartera.plans.steps import run_concurrently
from cartera.storage.delivery import deliver_parquet
from cartera.storage.warehouse import Warehouse

_QUERIES = {
    "doctor_raise": doctor_raise_query,
    "after_hours_repricing": after_hours_repricing_query,
    "debtor_exposure": debtor_exposure_query,
}
_TABLES_WITHOUT_LAYOUT = ("voucher", "debtor", "health_plan", "health_system")


def refresh_layouts(input_folder: str, warehouse: Warehouse) -> None:
    """Overwrite the six snapshots with the current source data."""
    run_concurrently(
        warehouse.spark,
        *clinic_layouts.refresh_steps(warehouse, input_folder),
        *card_layouts.build_refresh_steps(warehouse, input_folder),
    )


def reports_from_layouts(
    input_folder: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return the reports keyed by name, reading from snapshots where available."""
    sources = {
        **warehouse.attach_sources(input_folder, *_TABLES_WITHOUT_LAYOUT),
        **clinic_layouts.stored_sources(warehouse),
        **card_layouts.get_source_relations(warehouse),
    }
    return {
        name: warehouse.spark.sql(build_query(sources))
        for name, build_query in _QUERIES.items()
    }


def export_reports_from_layouts(
    input_folder: str, warehouse: Warehouse, output_folder: str
) -> dict[str, DataFrame]:
    """Write each report in sort order to a folder named after it; return the outputs read back."""
    reports = reports_from_layouts(input_folder, warehouse)
    write_steps = (
        partial(deliver_parquet, reports[name], output_folder, name) for name in reports
    )
    return dict(zip(reports, run_concurrently(warehouse.spark, *write_steps)))
