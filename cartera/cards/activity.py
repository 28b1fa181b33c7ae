"""Approximate card activity metrics computed in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    when,
)

from cartera.functions.dates import month_start
from cartera.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The percentile rank error is at most a branch's row count divided by this value.
_PERCENTILE_ACCURACY = 2_000


def build_monthly_card_sketches(transactions: DataFrame) -> DataFrame:
    """Build a bounded-size distinct-count sketch of card IDs for each branch and month."""
    card_usage = transactions.select(
        "branch_id", month_start("transacted_at").alias("month_start"), "card_id"
    )
    by_branch_month = card_usage.dropna().groupBy("branch_id", "month_start")
    return by_branch_month.agg(distinct_sketch("card_id").alias("cards"))


def estimate_active_cards(sketches: DataFrame, *, months: int = 12) -> DataFrame:
    """Estimate monthly and trailing-year active cards per branch from the monthly sketches."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
    is_report_month = col("age") == 0
    estimates = exploded.groupBy(
        "branch_id", add_months("month_start", "age").alias("month_start")
    ).agg(
        distinct_estimate(when(is_report_month, col("cards"))).alias(
            "approx_month_cards"
        ),
        distinct_estimate("cards").alias("approx_year_cards"),
    )
    return estimates.filter("approx_month_cards > 0")


def estimate_amount_percentiles(transactions: DataFrame) -> DataFrame:
    """Return the purchase count and approximate p50, p90 and p99 amounts for each branch."""
    branch_stats = (
        transactions.filter("amount > 0")
        .groupBy("branch_id")
        .agg(
            count("*").alias("purchase_rows"),
            percentile_approx(
                "amount", list(QUANTILES.values()), _PERCENTILE_ACCURACY
            ).alias("marks"),
        )
    )
    percentile_cols = (
        col("marks")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return branch_stats.select("branch_id", "purchase_rows", *percentile_cols)


def estimate_heavy_hitter_cards(
    installments: DataFrame, *, share: float = 0.001
) -> DataFrame:
    """Return cards with at least ``share`` of all installments and their estimated row counts."""
    return frequent_values(installments, "card_id", share)
