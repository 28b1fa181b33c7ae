"""Pipeline that publishes the card analysis."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartera.cards import layouts, views
from cartera.cards.adjustment import adjusted_transactions
from cartera.cards.analysis import rebuild_analysis
from cartera.operators.constraints import ValidationResult
from cartera.plans.readback import object_counts
from cartera.plans.steps import run_concurrently
from cartera.sources.inputs import read_tables
from cartera.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ReleaseResult:
    """Row counts of the published objects and the validation result of the analysis table load."""

    objects: DataFrame
    load: ValidationResult


def run_card_analysis(input_folder: str, warehouse: Warehouse) -> ReleaseResult:
    """Publish the exposure view, rebuild the analysis table and refresh the lookup layouts.

    The private aliases and the view over them are session-scoped, so the same view is also
    published in the warehouse, where other sessions can read it.
    """
    spark = warehouse.spark
    transactions, code_list = read_tables(
        spark, input_folder, "card_transaction", "code_list"
    )
    sources = warehouse.attach_sources(input_folder, *views.EXPOSURE_SOURCES)
    aliases = views.publish_session_aliases(warehouse, sources)
    exposure_view = warehouse.publish_private(
        "debtor_exposure", views.debtor_exposure_query(aliases)
    )
    warehouse.publish_view("debtor_exposure", views.debtor_exposure_query(sources))

    (analysis_table, validation_result), *_ = run_concurrently(
        spark,
        lambda: rebuild_analysis(
            warehouse, adjusted_transactions(transactions, code_list)
        ),
        *layouts.build_refresh_steps(warehouse, input_folder),
    )

    row_counts = object_counts(
        spark,
        alias=aliases,
        view={"debtor_exposure": exposure_view},
        table={"transaction_adjustment": analysis_table},
    )
    return ReleaseResult(row_counts, validation_result)
