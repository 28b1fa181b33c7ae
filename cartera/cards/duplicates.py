"""Detect duplicate card charges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cartera.functions.dates import seconds_between
from cartera.operators.timeline import with_previous


def find_duplicate_charges(
    transactions: DataFrame, *, within: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find charges repeated under a new ID with the same card, branch and amount in ``within``."""
    match_keys = ["card_id", "branch_id", "amount"]
    columns = ["transaction_id", *match_keys, "transacted_at"]
    charges = transactions.filter("amount > 0").select(*columns).dropna()
    lagged = with_previous(
        charges, match_keys, ["transacted_at", "transaction_id"], "previous"
    )
    duplicates = lagged.filter(
        (col("transaction_id") != col("previous.transaction_id"))
        & (col("transacted_at") - col("previous.transacted_at") <= lit(within))
    )
    return duplicates.select(
        *columns,
        col("previous.transaction_id").alias("previous_id"),
        seconds_between("transacted_at", "previous.transacted_at").alias("gap_seconds"),
    )
