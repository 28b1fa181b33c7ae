"""Copies of the clinic tables, clustered by the join keys used in the clinic views."""

from collections.abc import Callable
from functools import partial

from cartera.sources.inputs import codes, read_tables
from cartera.storage.layout import store_clustered
from cartera.storage.warehouse import Warehouse


def refresh_steps(warehouse: Warehouse, input_dir: str) -> list[Callable[[], object]]:
    """Return an independent refresh step for each clustered table."""
    doctors, patients, code_list = read_tables(
        warehouse.spark, input_dir, "doctor", "patient", "code_list"
    )
    positions = codes(code_list, "job_position", "position_id").drop("system_code")
    return [
        partial(
            store_clustered,
            warehouse.table("doctor_by_position"),
            doctors,
            "position_id",
        ),
        partial(
            store_clustered, warehouse.table("patient_by_plan"), patients, "plan_id"
        ),
        partial(
            store_clustered,
            warehouse.table("position_by_name"),
            positions,
            "description",
        ),
    ]


def stored_sources(warehouse: Warehouse) -> dict[str, str]:
    """Map each source table to the ``FROM`` clause relation that reads its clustered copy."""
    positions_table = warehouse.table("position_by_name").open().name
    return {
        "doctor": warehouse.table("doctor_by_position").open().name,
        "patient": warehouse.table("patient_by_plan").open().name,
        "job_position": f"(SELECT position_id AS code_id, description FROM {positions_table})",
    }
