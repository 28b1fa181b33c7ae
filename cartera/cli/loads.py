"""Commands that update warehouse tables through batch loads or streaming feeds."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from cartera.cards.adjustment import ADDRESS_PREFIX, MIN_AMOUNT, adjusted_transactions
from cartera.cards.analysis import AnalysisTable
from cartera.cli.options import EXIT_LOAD_REJECTED, CommandRegistry, show, warehouse
from cartera.clinic.history import store_voucher_versions
from cartera.clinic.intake import load_payments
from cartera.clinic.loads import VoucherLoads
from cartera.clinic.stores import CurrentVouchers, VoucherArchive, YearlyRevenue
from cartera.clinic.usage import backfill_low_usage
from cartera.sources.inputs import read_table, read_tables
from cartera.streaming.cards import AdjustmentFeed, BranchTotalsFeed, CardBurstFeed
from cartera.streaming.clinic import (
    AfterHoursFeed,
    DoctorRevenueFeed,
    OverdueVoucherFeed,
)

FEEDS = {
    "doctor-revenue": DoctorRevenueFeed,
    "after-hours": AfterHoursFeed,
    "overdue-vouchers": OverdueVoucherFeed,
    "adjustment": AdjustmentFeed,
    "branch-totals": BranchTotalsFeed,
    "card-bursts": CardBurstFeed,
}
COMPACTABLE_TABLES = {
    "voucher-loads": VoucherLoads,
    "current-vouchers": CurrentVouchers,
    "yearly-revenue": YearlyRevenue,
    "card-analysis": AnalysisTable,
}


def register_commands(commands: CommandRegistry) -> None:
    archive = commands.add("archive-vouchers", _archive_vouchers, "clinic")
    archive.add_argument(
        "--years", type=int, nargs="+", help="the years to reload (default: all)"
    )

    merge = commands.add("merge-vouchers", _merge_vouchers, "clinic")
    merge.add_argument(
        "--batch-id", type=int, required=True, help="the same number on a retry"
    )

    load = commands.add("add-vouchers", _add_vouchers, "clinic")
    load.add_argument(
        "--load-id", type=int, required=True, help="the same number on a retry"
    )

    compact = commands.add("compact", _compact, "clinic", reads_input=False)
    compact.add_argument("name", choices=COMPACTABLE_TABLES)

    commands.add("voucher-history", _voucher_history, "clinic")
    commands.add("refresh-revenue", _refresh_revenue, "clinic")
    commands.add("load-payments", _load_payments, "clinic")
    commands.add("backfill-low-usage", _backfill_low_usage, "clinic")

    analysis = commands.add("load-analysis", _load_analysis, "cards")
    analysis.add_argument(
        "--batch-id", type=int, help="append as this batch instead of reloading"
    )
    analysis.add_argument(
        "--prefix", default=ADDRESS_PREFIX, help="how branch addresses start"
    )
    analysis.add_argument("--min-amount", type=int, default=MIN_AMOUNT)

    feed = commands.add("feed", _feed, "feeds")
    feed.add_argument("name", choices=FEEDS)
    feed.add_argument("--every", help="keep running at an interval such as '5 minutes'")


def _archive_vouchers(spark: SparkSession, options: Namespace) -> None:
    """Reload the voucher archive, either in full or for selected issue years."""
    vouchers = read_table(spark, options.input, "voucher")
    archive = VoucherArchive(warehouse(spark, options))
    if options.years:
        archive.reload_years(vouchers, options.years)
    else:
        archive.load(vouchers)
    show(archive.summary().orderBy("issue_year"))


def _merge_vouchers(spark: SparkSession, options: Namespace) -> None:
    """Upsert the input vouchers into the current-state table (one row per voucher)."""
    batch = read_table(spark, options.input, "voucher")
    CurrentVouchers(warehouse(spark, options)).merge(batch, options.batch_id)


def _add_vouchers(spark: SparkSession, options: Namespace) -> None:
    """Append the input vouchers to the load table, unless the load ID is already committed."""
    df = read_table(spark, options.input, "voucher").withColumn(
        "load_id", lit(options.load_id)
    )
    VoucherLoads(warehouse(spark, options)).add(df)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small batches into a few large files."""
    COMPACTABLE_TABLES[options.name](warehouse(spark, options)).compact()


def _voucher_history(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the voucher version history table."""
    store_voucher_versions(
        warehouse(spark, options), read_table(spark, options.input, "voucher")
    )


def _refresh_revenue(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update revenue per doctor and year from the input vouchers."""
    batch = read_table(spark, options.input, "voucher")
    show(
        YearlyRevenue(warehouse(spark, options))
        .apply(batch)
        .groupBy("change_kind")
        .count()
    )


def _load_payments(spark: SparkSession, options: Namespace) -> None:
    """Load payments with parsed bank dates and preview the quarantined rows."""
    payments = read_table(spark, options.input, "payment")
    _, quarantine = load_payments(warehouse(spark, options), payments)
    show(quarantine.read())


def _backfill_low_usage(spark: SparkSession, options: Namespace) -> None:
    """Backfill low-usage patients for every year covered by the input vouchers."""
    tables = read_tables(spark, options.input, "patient", "voucher")
    show(backfill_low_usage(warehouse(spark, options), *tables).orderBy("data_year"))


def _load_analysis(spark: SparkSession, options: Namespace) -> int | None:
    """Reload or append to the analysis table. A rejected load leaves the table unchanged."""
    tables = read_tables(spark, options.input, "card_transaction", "code_list")
    df = adjusted_transactions(
        *tables, min_amount=options.min_amount, prefix=options.prefix
    )
    table = AnalysisTable(warehouse(spark, options))
    result = (
        table.reload(df)
        if options.batch_id is None
        else table.append(df, options.batch_id)
    )
    print(result or f"Batch {options.batch_id} is already stored.")
    return EXIT_LOAD_REJECTED if result and not result.accepted else None


def _feed(spark: SparkSession, options: Namespace) -> None:
    """Ingest new input files into a streaming feed's tables."""
    feed = FEEDS[options.name](options.input, warehouse(spark, options))
    feed.start(options.every).awaitTermination()
    show(feed.read())
