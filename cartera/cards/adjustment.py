"""Adjust large card transactions by amount band."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide, upper

from cartera.functions.amounts import Band, band_rate, apply_tiered_uplift
from cartera.functions.text import title_case
from cartera.sources.inputs import codes

# Default eligibility filters (minimum amount, branch address prefix) and adjustment rates.
MIN_AMOUNT = 200_000
ADDRESS_PREFIX = "A"
ADJUSTMENT_BANDS = (
    Band(200_000, 300_000, Decimal("0.05")),
    Band(300_001, 500_000, Decimal("0.07")),
)


def adjusted_transactions(
    transactions: DataFrame,
    code_list: DataFrame,
    *,
    min_amount: int = MIN_AMOUNT,
    prefix: str | None = ADDRESS_PREFIX,
    bands: Sequence[Band] = ADJUSTMENT_BANDS,
) -> DataFrame:
    """Return large transactions with their branch ``address`` and ``adjusted_amount``.

    The address is the branch ``description`` in title case; the original column is also kept.
    Only branches whose address starts with ``prefix`` (case-insensitive) are included; ``None``
    includes every branch in the code list. Amounts outside the bands are unchanged.
    """
    branches = codes(code_list, "branch", "branch_id")
    if prefix is not None:
        branches = branches.filter(upper("description").startswith(prefix.upper()))
    addresses = branches.drop("system_code").withColumn(
        "address", title_case("description")
    )
    eligible = transactions.filter(col("amount") >= min_amount).join(
        addresses, "branch_id"
    )
    return eligible.withColumn("adjusted_amount", apply_tiered_uplift("amount", bands))


def branch_adjustment_summary(
    transactions: DataFrame,
    *,
    min_amount: int = MIN_AMOUNT,
    bands: Sequence[Band] = ADJUSTMENT_BANDS,
) -> DataFrame:
    """Aggregate projected adjustments by branch and rate, with each group's share of the total."""
    eligible = transactions.filter(col("amount") >= min_amount).withColumns(
        {
            "rate_percent": F.round(band_rate("amount", bands) * 100).cast("long"),
            "adjustment": apply_tiered_uplift("amount", bands) - col("amount"),
        }
    )
    summary = eligible.groupBy("branch_id", "rate_percent").agg(
        count("*").alias("transaction_rows"),
        count_distinct("card_id").alias("card_count"),
        F.sum("amount").alias("total_amount"),
        F.sum("adjustment").alias("total_adjustment"),
    )
    grand_total = eligible.agg(F.sum("adjustment")).scalar()
    return summary.withColumn(
        "adjustment_share", try_divide("total_adjustment", grand_total)
    )
