"""Copies of the card tables, clustered by their lookup keys."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from cartera.functions.text import empty_to_null
from cartera.sources.inputs import codes, read_tables
from cartera.storage.layout import store_clustered
from cartera.storage.tables import Table
from cartera.storage.warehouse import Warehouse


def build_refresh_steps(
    warehouse: Warehouse, input_folder: str
) -> list[Callable[[], object]]:
    """Return an independent refresh step for each clustered table used by the exposure report."""
    cards, installments, code_list = read_tables(
        warehouse.spark, input_folder, "card", "installment", "code_list"
    )
    return [
        partial(store_cards_by_debtor, warehouse, cards),
        partial(store_installments_by_card, warehouse, installments),
        partial(store_occupations_by_name, warehouse, code_list),
    ]


def get_source_relations(warehouse: Warehouse) -> dict[str, str]:
    """Map each clustered source of the exposure report to its ``FROM`` clause relation."""
    occupation_table_name = warehouse.table("occupation_by_name").open().name
    return {
        "card": warehouse.table("card_by_debtor").open().name,
        "installment": warehouse.table("installment_by_card").open().name,
        "occupation": f"(SELECT occupation_id AS code_id, description FROM {occupation_table_name})",
    }


def store_cards_by_debtor(warehouse: Warehouse, cards: DataFrame) -> Table:
    return store_clustered(warehouse.table("card_by_debtor"), cards, "debtor_id")


def store_installments_by_card(warehouse: Warehouse, installments: DataFrame) -> Table:
    return store_clustered(
        warehouse.table("installment_by_card"), installments, "card_id"
    )


def store_occupations_by_name(warehouse: Warehouse, code_list: DataFrame) -> Table:
    table = warehouse.table("occupation_by_name")
    return store_clustered(table, _get_occupations(code_list), "occupation_upper")


def store_debtors_by_occupation(
    warehouse: Warehouse, debtors: DataFrame, code_list: DataFrame
) -> Table:
    """Write all debtors with their uppercase occupation name, clustered by that name.

    The name is materialized because a filter on ``upper(...)`` cannot use file statistics for
    data skipping.
    """
    enriched = debtors.join(
        _get_occupations(code_list).drop("description"), "occupation_id", "left"
    )
    return store_clustered(
        warehouse.table("debtor_by_occupation"), enriched, "occupation_upper"
    )


def find_debtors_by_occupation(table: Table, prefix: str) -> DataFrame:
    """Return the stored debtors whose occupation starts with ``prefix`` (case-insensitive)."""
    matches = table.read().filter(col("occupation_upper").startswith(prefix.upper()))
    return matches.select("debtor_id", "occupation_id", "occupation_upper")


def _get_occupations(code_list: DataFrame) -> DataFrame:
    upper_name = upper(empty_to_null("description")).alias("occupation_upper")
    occupations = codes(code_list, "occupation", "occupation_id")
    return occupations.select("occupation_id", "description", upper_name)
