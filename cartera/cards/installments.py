"""Installment numbering, aggregation and reconciliation against transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when

from cartera.functions.amounts import or_zero, total
from cartera.functions.dates import month_start
from cartera.operators.ordering import number_rows
from cartera.operators.skew import distinct_by, salted_join

CARD_SORT_COLUMNS = ("card_id", "due_at", "transaction_id", "installment_no", "amount")


def number_installments(
    installments: DataFrame,
    *,
    order: Sequence[str] = CARD_SORT_COLUMNS,
    start: int = 1,
    step: int = 1
) -> DataFrame:
    """Assign each installment a consecutive ``sequence_no``, independent of input row order."""
    return number_rows(installments, order, "sequence_no", start=start, step=step)


def compute_card_totals(cards: DataFrame, installments: DataFrame) -> DataFrame:
    """Return the installment row count, total amount and oldest due date for every card."""
    per_card = installments.groupBy("card_id").agg(
        count("*").alias("installment_rows"),
        F.sum("amount").alias("total_amount"),
        F.min("due_at").alias("oldest_due_at"),
    )
    cardholders = cards.select("card_id", "debtor_id")
    return cardholders.join(per_card, "card_id", "left").fillna(0, "installment_rows")


def installment_reconciliation(
    transactions: DataFrame, installments: DataFrame
) -> DataFrame:
    """Find transaction IDs whose deduplicated installments are orphaned, missing or mismatched."""
    expected = (
        transactions.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.max("installment_count").alias("expected_count"),
            F.max("amount").alias("expected_amount"),
            lit(True).alias("is_known"),
        )
    )
    actual = (
        distinct_by(installments.dropna(subset="transaction_id"), ["transaction_id"])
        .groupBy("transaction_id")
        .agg(count("*").alias("found_count"), F.sum("amount").alias("found_amount"))
    )
    has_installments = col("found_count") > 0
    mismatch_type = (
        when(col("is_known").isNull(), "orphan")
        .when(~has_installments & (col("expected_count") > 0), "missing")
        .when(col("found_count") != col("expected_count"), "count")
        .when(
            has_installments & (col("found_amount") != col("expected_amount")), "amount"
        )
    )
    joined = expected.join(actual, "transaction_id", "full")
    compared = joined.fillna(0, ["found_count", "found_amount"]).select(
        "transaction_id",
        "expected_count",
        "found_count",
        "expected_amount",
        "found_amount",
        mismatch_type.alias("problem"),
    )
    return compared.dropna(subset="problem")


def installment_due_calendar(
    transactions: DataFrame, installments: DataFrame
) -> DataFrame:
    """Return the amount due and the remaining balance by purchase month and due month.

    Deduplication runs after the join, where rows are already partitioned by transaction.
    """
    purchases = (
        transactions.dropna(subset="transacted_at")
        .groupBy("transaction_id")
        .agg(month_start(F.min("transacted_at")).alias("purchase_month"))
    )
    calendar = (
        salted_join(installments.dropna(subset="due_at"), purchases, ["transaction_id"])
        .distinct()
        .groupBy("purchase_month", month_start("due_at").alias("due_month"))
        .agg(count("*").alias("installment_rows"), total("amount").alias("due_amount"))
    )
    later_months_window = (
        Window.partitionBy("purchase_month")
        .orderBy(desc("due_month"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return calendar.withColumn(
        "remaining_amount", or_zero(F.sum("due_amount").over(later_months_window))
    )
