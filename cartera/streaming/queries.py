"""Entry points that run each feed over all available input files, using a temporary warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartera.standing import AS_OF
from cartera.storage.warehouse import Warehouse
from cartera.streaming.cards import AdjustmentFeed, BranchTotalsFeed, CardBurstFeed
from cartera.streaming.clinic import (
    AfterHoursFeed,
    DoctorRevenueFeed,
    OverdueVoucherFeed,
)


def stream_doctor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate yearly revenue per doctor from the voucher stream."""
    return DoctorRevenueFeed(folder, Warehouse.temporary(spark)).catch_up()


def stream_after_hours_repricing(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice after-hours visits from the voucher stream."""
    return AfterHoursFeed(folder, Warehouse.temporary(spark)).catch_up()


def stream_overdue_vouchers(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find vouchers not paid within thirty days from the voucher and payment streams."""
    feed = OverdueVoucherFeed(folder, Warehouse.temporary(spark))
    feed.start().awaitTermination()
    return feed.read(as_of)


def stream_transaction_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust large transactions and assign them sequential ids as they arrive."""
    return AdjustmentFeed(folder, Warehouse.temporary(spark)).catch_up()


def stream_branch_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily totals per branch from the transaction stream."""
    return BranchTotalsFeed(folder, Warehouse.temporary(spark)).catch_up()


def stream_card_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of rapid purchases per card from the transaction stream."""
    return CardBurstFeed(folder, Warehouse.temporary(spark)).catch_up()
