"""Card job entry points that read input tables from a folder and apply default parameters.

Jobs that publish tables or views use a temporary warehouse and return the published data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cartera.cards import (
    activity,
    adjustment,
    analysis,
    credit,
    duplicates,
    installments,
    layouts,
    segments,
    unusual,
    views,
)
from cartera.functions.amounts import total
from cartera.functions.dates import is_before
from cartera.sources.inputs import read_table, read_tables
from cartera.sources.literals import literal_rows
from cartera.standing import AS_OF, start_of_year
from cartera.storage.warehouse import Warehouse


def debtor_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view of each debtor's installments and available credit."""
    warehouse = Warehouse.temporary(spark)
    sources = warehouse.attach_sources(folder, *views.EXPOSURE_SOURCES)
    aliases = views.publish_session_aliases(warehouse, sources)
    view = warehouse.publish_private(
        "debtor_exposure", views.debtor_exposure_query(aliases)
    )
    return spark.table(view)


def transaction_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the analysis table of large transactions and read it through its alias."""
    tables = read_tables(spark, folder, "card_transaction", "code_list")
    candidates = adjustment.adjusted_transactions(*tables)
    alias, _ = analysis.rebuild_analysis(Warehouse.temporary(spark), candidates)
    return spark.table(alias).orderBy("analysis_id")


def analysis_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw transactions that violate each analysis table constraint."""
    tables = read_tables(spark, folder, "card_transaction", "code_list")
    return analysis.count_transaction_violations(*tables)


def analysis_guarded_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the analysis table for three address prefixes in turn and return each outcome."""
    tables = read_tables(spark, folder, "card_transaction", "code_list")
    table = analysis.AnalysisTable(Warehouse.temporary(spark))
    load_log = []
    for attempt, prefix in enumerate(("A", "P", "C"), start=1):
        result = table.reload(adjustment.adjusted_transactions(*tables, prefix=prefix))
        table_stats = table.read().agg(count("*"), total("amount")).first()
        load_log.append(
            (
                attempt,
                prefix,
                result.rows,
                result.bad_rows,
                result.accepted,
                *table_stats,
            )
        )
    return literal_rows(
        spark,
        load_log,
        "attempt BIGINT, prefix STRING, candidate_rows BIGINT, bad_rows BIGINT, accepted BOOLEAN, "
        "table_rows BIGINT, table_amount BIGINT",
    )


def analysis_table_append(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append prior years and the current year to the analysis table, then retry the last batch."""
    tables = read_tables(spark, folder, "card_transaction", "code_list")
    candidates = adjustment.adjusted_transactions(*tables)
    is_prior_year = is_before("transacted_at", start_of_year(as_of))
    batches = {
        1: candidates.filter(is_prior_year),
        2: candidates.filter(~is_prior_year),
    }
    table = analysis.AnalysisTable(Warehouse.temporary(spark))
    for batch_id in (1, 2, 2):
        table.append(batches[batch_id], batch_id)
    return table.read().drop("address")


def branch_adjustment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize projected adjustments by branch and amount band."""
    return adjustment.branch_adjustment_summary(
        read_table(spark, folder, "card_transaction")
    )


def card_key_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards and installments by their join keys and compute card totals from the copies."""
    cards_df, installments_df = read_tables(spark, folder, "card", "installment")
    warehouse = Warehouse.temporary(spark)
    return installments.compute_card_totals(
        layouts.store_cards_by_debtor(warehouse, cards_df).read(),
        layouts.store_installments_by_card(warehouse, installments_df).read(),
    )


def occupation_name_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster debtors by occupation name and look up the engineers."""
    tables = read_tables(spark, folder, "debtor", "code_list")
    debtor_table = layouts.store_debtors_by_occupation(
        Warehouse.temporary(spark), *tables
    )
    return layouts.find_debtors_by_occupation(debtor_table, prefix="INGENIERO")


def installment_numbering(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive sequence numbers to all installments, ordered by card."""
    return installments.number_installments(read_table(spark, folder, "installment"))


def installment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between transactions and their installments."""
    tables = read_tables(spark, folder, "card_transaction", "installment")
    return installments.installment_reconciliation(*tables)


def installment_due_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return installment amounts by purchase month and due month."""
    tables = read_tables(spark, folder, "card_transaction", "installment")
    return installments.installment_due_calendar(*tables)


def card_available_credit(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the available credit for each card."""
    tables = read_tables(spark, folder, "card", "installment")
    return credit.card_available_credit(*tables, as_of=as_of)


def occupation_exposure(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate credit limits and outstanding debt by occupation."""
    tables = read_tables(spark, folder, "debtor", "card", "installment")
    return credit.occupation_exposure(*tables, as_of=as_of)


def merged_limit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find exposure view rows that understate credit by merging cards with equal limits."""
    tables = read_tables(spark, folder, "debtor", "card", "installment", "code_list")
    return credit.merged_limit_audit(*tables)


def card_monthly_statements(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each card's statement for every completed month."""
    tables = read_tables(spark, folder, "card_transaction", "installment")
    return credit.card_monthly_statements(*tables, as_of=as_of)


def credit_limit_breaches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find each card's credit limit breaches, with their start and recovery timestamps."""
    tables = read_tables(spark, folder, "card", "card_transaction", "installment")
    return credit.find_credit_limit_breaches(*tables, as_of=as_of)


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find purchases charged again within two minutes under a new transaction ID."""
    return duplicates.find_duplicate_charges(
        read_table(spark, folder, "card_transaction")
    )


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect purchases that are anomalous for their card, ordered by descending score."""
    return unusual.detect_unusual_transactions(
        *read_tables(spark, folder, "card_transaction", "card")
    )


def debtor_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster debtors into four segments by purchase behavior."""
    return segments.segment_debtors(
        *read_tables(spark, folder, "card", "card_transaction")
    )


def approx_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly card sketches per branch and use them to estimate active card counts."""
    sketches = activity.build_monthly_card_sketches(
        read_table(spark, folder, "card_transaction")
    )
    sketch_table = (
        Warehouse.temporary(spark).table("monthly_card_sketch").replace(sketches)
    )
    return activity.estimate_active_cards(sketch_table.read())


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate purchase amount percentiles for each branch."""
    return activity.estimate_amount_percentiles(
        read_table(spark, folder, "card_transaction")
    )


def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which cards account for at least 0.1% of all installments."""
    return activity.estimate_heavy_hitter_cards(
        read_table(spark, folder, "installment")
    )
