"""Credit limit and utilization reports. Duplicate input rows are counted once throughout."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lit, rank, row_number

from cartera.cards.views import EXCLUDED_KEYWORD, is_included_occupation_sql
from cartera.functions.amounts import total
from cartera.functions.dates import timestamp_ntz_literal, month_start
from cartera.operators.skew import HotKeys, salted_join
from cartera.operators.timeline import threshold_crossings, with_next
from cartera.sources.inputs import codes
from cartera.storage.scratch import stage


def card_available_credit(
    cards: DataFrame, installments: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Return each card's available credit and its debtor's outstanding balance across all cards."""
    balances = stage(_with_outstanding_balance(cards, installments, as_of)).withColumn(
        "available_credit", col("credit_limit") - col("outstanding")
    )
    per_debtor = balances.groupBy("debtor_id").agg(
        F.sum("outstanding").alias("debtor_outstanding")
    )
    joined = salted_join(balances, per_debtor, ["debtor_id"], "left")
    return joined.select(*balances.columns, "debtor_outstanding")


def occupation_exposure(
    debtors: DataFrame, cards: DataFrame, installments: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Aggregate credit limits, outstanding debt and over-limit debtor counts by occupation."""
    per_debtor = (
        _with_outstanding_balance(cards, installments, as_of)
        .groupBy("debtor_id")
        .agg(
            count("*").alias("cards"),
            total("credit_limit").alias("granted"),
            F.sum("outstanding").alias("owed"),
        )
    )
    return (
        debtors.join(per_debtor, "debtor_id", "left")
        .groupBy("occupation_id")
        .agg(
            count("*").alias("debtor_count"),
            total("cards").alias("card_count"),
            total("granted").alias("total_limit"),
            total("owed").alias("total_debt"),
            count_if(col("owed") > col("granted")).alias("over_limit_debtors"),
        )
    )


def merged_limit_audit(
    debtors: DataFrame,
    cards: DataFrame,
    installments: DataFrame,
    code_list: DataFrame,
    *,
    excluded_keyword: str = EXCLUDED_KEYWORD,
) -> DataFrame:
    """Find exposure view rows that understate credit by counting equal card limits only once."""
    occupations = codes(code_list, "occupation", "occupation_id")
    included_occupations = occupations.filter(
        is_included_occupation_sql(excluded_keyword)
    )
    included_debtors = debtors.join(included_occupations, "occupation_id", "left_semi")
    used_cards = cards.join(
        installments.select("card_id").distinct(), "card_id", "left_semi"
    )
    per_limit = used_cards.dropna().groupBy("debtor_id", "credit_limit")
    merged = per_limit.agg(count("*").alias("merged_cards")).filter("merged_cards > 1")
    audited = merged.join(included_debtors, "debtor_id", "left_semi")
    return audited.withColumn(
        "uncounted_credit", expr("credit_limit * (merged_cards - 1)")
    )


def card_monthly_statements(
    transactions: DataFrame, installments: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Return purchases, billed installments and unbilled balance per card and completed month.

    Rows are normally shuffled once, by card. Hot keys (cards with too many rows for one task)
    are first pre-aggregated to monthly totals across all tasks to mitigate skew.
    """
    current_month = timestamp_ntz_literal(datetime(as_of.year, as_of.month, 1))
    movements = _union_balance_movements(transactions, installments).filter(
        col("at") < current_month
    )
    card_ids = transactions.select("card_id").union(installments.select("card_id"))
    if hot_cards := HotKeys.of(card_ids.dropna(), ["card_id"]):
        regular_df, hot_df = hot_cards.split(movements)
        hot_monthly_totals = (
            hot_df.distinct()
            .groupBy("card_id", month_start("at").alias("at"))
            .agg(F.sum("purchased").alias("purchased"), F.sum("billed").alias("billed"))
        )
        movements = regular_df.unionByName(hot_monthly_totals, allowMissingColumns=True)
    cumulative_window = Window.partitionBy("card_id").orderBy("month_start")
    unbilled = F.sum(col("purchased") - col("billed")).over(cumulative_window)
    return _aggregate_monthly_totals(movements).withColumn("closing_balance", unbilled)


def find_credit_limit_breaches(
    cards: DataFrame,
    transactions: DataFrame,
    installments: DataFrame,
    *,
    as_of: datetime,
) -> DataFrame:
    """Find each credit limit breach up to ``as_of``, with its start and recovery timestamps.

    Purchases increase the balance and installments reduce it as they fall due. Changes with the
    same timestamp are applied together. Cards that stay within their limit even without any
    repayments are filtered out first, so most rows skip deduplication.
    """

    def get_balance_changes(
        transactions_df: DataFrame, installments_df: DataFrame
    ) -> DataFrame:
        movements = _union_balance_movements(transactions_df, installments_df).filter(
            col("at") <= timestamp_ntz_literal(as_of)
        )
        return movements.withColumn("change", col("purchased") - col("billed"))

    increases = get_balance_changes(transactions, installments).filter("change > 0")
    limits = stage(
        increases.groupBy("card_id")
        .agg(F.sum("change").alias("ceiling"))
        .join(cards, "card_id")
        .filter("ceiling > credit_limit")
        .select("card_id", col("credit_limit").alias("threshold"))
    )
    at_risk_dfs = (
        salted_join(df, limits, ["card_id"], "left_semi").distinct()
        for df in (transactions, installments)
    )
    crossings = stage(
        threshold_crossings(get_balance_changes(*at_risk_dfs), limits, ["card_id"])
    )
    breaches = with_next(crossings, ["card_id"], ["at"], "recovery").filter("is_above")
    return breaches.select(
        "card_id",
        col("at").alias("breached_at"),
        "balance",
        col("recovery.at").alias("recovered_at"),
    )


def _with_outstanding_balance(
    cards: DataFrame, installments: DataFrame, as_of: datetime
) -> DataFrame:
    """Add each card's total and next due date of installments due after ``as_of``."""
    future_installments = installments.filter(
        col("due_at") > timestamp_ntz_literal(as_of)
    ).distinct()
    per_card = future_installments.groupBy("card_id").agg(
        F.sum("amount").alias("outstanding"), F.min("due_at").alias("next_due_at")
    )
    return cards.join(per_card, "card_id", "left").fillna(0, "outstanding")


def _union_balance_movements(
    transactions: DataFrame, installments: DataFrame
) -> DataFrame:
    """Union both tables with non-null ``card_id``, ``at``, ``purchased`` and ``billed`` columns.

    The other columns are kept because they distinguish true duplicates from similar rows.
    """
    purchases = transactions.withColumnsRenamed(
        {
            "transacted_at": "at",
            "amount": "purchased",
            "installment_count": "installment",
        }
    ).withColumn("billed", lit(0))
    billings = installments.withColumnsRenamed(
        {"due_at": "at", "amount": "billed", "installment_no": "installment"}
    ).withColumn("purchased", lit(0))
    movements = purchases.unionByName(billings, allowMissingColumns=True)
    return movements.dropna(subset=["card_id", "at", "purchased", "billed"])


def _aggregate_monthly_totals(movements: DataFrame) -> DataFrame:
    """Deduplicate and sum movements by card and month, partitioned by card and sorted by month.

    The window functions share one sort, whereas each ``groupBy`` would hold its own hash table
    in the same task.
    """
    card_window = Window.partitionBy("card_id").orderBy("month_start")
    dedup_window = card_window.orderBy(
        "month_start", *movements.drop("card_id").columns
    )
    month_window = card_window.rangeBetween(Window.currentRow, Window.currentRow)
    deduplicated = (
        movements.repartition("card_id")
        .withColumn("month_start", month_start("at"))
        .withColumn(
            "is_repeat", row_number().over(dedup_window) > rank().over(dedup_window)
        )
        .filter("NOT is_repeat")
    )
    monthly_totals = deduplicated.select(
        "card_id",
        "month_start",
        F.sum("purchased").over(month_window).alias("purchased"),
        F.sum("billed").over(month_window).alias("billed"),
        lag("month_start").over(card_window).alias("previous"),
    )
    return monthly_totals.filter("month_start IS DISTINCT FROM previous").drop(
        "previous"
    )
