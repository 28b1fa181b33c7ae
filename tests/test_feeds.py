"""Test that streaming feeds match the batch result regardless of arrival order or interruptions."""

from datetime import timedelta

import pytest

from cartera.plain_sql import load_plain_sql
from cartera.standing import AS_OF
from cartera.storage.journal import BATCHES_PER_COMPACTION
from cartera.streaming import queries
from cartera.streaming.cards import AdjustmentFeed, BranchTotalsFeed, CardBurstFeed
from cartera.streaming.clinic import (
    AfterHoursFeed,
    DoctorRevenueFeed,
    OverdueVoucherFeed,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_rows,
    settings,
    stopped_after_write,
    unreadable,
    collect_values,
    write_inputs,
    written_under,
)

STREAMED_TABLES = ("voucher", "payment", "card_transaction")
MAY_2024 = (2024 - 1970) * 12 + 4


@pytest.fixture
def inputs(tmp_path):
    return tmp_path / "inputs"


@pytest.fixture
def interrupted(inputs, open_warehouse):
    """Return a function that streams the edge-case rows in batches with injected failures.

    The first batch runs normally. Each later batch is interrupted after a different write and
    then retried, except the last, which is interrupted during the compaction that precedes it.
    """

    def run(feed_type, writes_per_batch):
        tables = generate_edge_case_tables()
        num_batches = writes_per_batch + 2
        write_inputs(
            inputs,
            **{name: tables[name] for name in tables if name not in STREAMED_TABLES},
        )
        for batch in range(num_batches):
            write_inputs(
                inputs,
                **{name: tables[name][batch::num_batches] for name in STREAMED_TABLES},
            )
            if batch > writes_per_batch:
                with stopped_after_write(1):
                    failing_feed = feed_type(str(inputs), open_warehouse())
                    failing_feed.start(compact_every=1).awaitTermination()
            elif batch:
                with stopped_after_write(batch):
                    feed_type(str(inputs), open_warehouse()).catch_up()
            feed = feed_type(str(inputs), open_warehouse())
            feed.catch_up()
        return feed

    return run


@pytest.mark.parametrize(
    ("feed_type", "writes_per_batch", "query"),
    [
        (DoctorRevenueFeed, 1, queries.stream_doctor_revenue),
        (AfterHoursFeed, 1, queries.stream_after_hours_repricing),
        (BranchTotalsFeed, 2, queries.stream_branch_daily_totals),
        (CardBurstFeed, 2, queries.stream_card_bursts),
    ],
)
def test_interrupted_feed_matches_batch_result(
    interrupted, inputs, feed_type, writes_per_batch, query
):
    feed = interrupted(feed_type, writes_per_batch)
    assert_matches_sql(feed.read(), str(inputs), load_plain_sql(query))


def test_interrupted_overdue_feed_matches_batch_result(interrupted, inputs):
    overdue = interrupted(OverdueVoucherFeed, 2).read(AS_OF)
    assert_matches_sql(
        overdue, str(inputs), load_plain_sql(queries.stream_overdue_vouchers)
    )


def test_interrupted_adjustment_feed_assigns_gapless_ids_in_batch_order(
    interrupted, inputs
):
    feed = interrupted(AdjustmentFeed, 2)
    expected_sql = load_plain_sql(queries.stream_transaction_adjustment)
    sql_without_ids = f"SELECT * EXCLUDE (analysis_id) FROM ({expected_sql})"
    assert_matches_sql(feed.read().drop("analysis_id"), str(inputs), sql_without_ids)

    compacted = feed.accepted.base.read()
    last_batch = feed.accepted.recent.read()
    ids = [
        n
        for df in (compacted, last_batch)
        for n in sorted(collect_values(df, "analysis_id"))
    ]
    assert ids == list(range(1, len(ids) + 1))
    violations = collect_values(feed.quarantine.read(), "broken_rules")
    assert {
        "card_null",
        "card_digits",
        "amount_digits",
        "card_null,address_length",
    } <= set(violations)
    tables = generate_edge_case_tables()
    branch_ids = {
        row["code_id"] for row in tables["code_list"] if row["list_name"] == "branch"
    }
    assert len(ids) + len(violations) == sum(
        (row.get("amount") or 0) >= 200_000 and row["branch_id"] in branch_ids
        for row in tables["card_transaction"]
    )


def test_late_purchase_merges_bursts_across_month_boundary(inputs, warehouse):
    def write_purchases(*timestamps):
        rows = [
            {"card_id": 1, "amount": 100_000, "transacted_at": at(ts)}
            for ts in timestamps
        ]
        return write_inputs(inputs, card_transaction=rows)

    write_purchases("2024-05-01 10:00", "2024-05-01 10:01")
    folder = write_purchases(
        "2025-01-31 23:45", "2025-01-31 23:55", "2025-02-01 00:15", "2025-02-01 00:16"
    )
    feed = CardBurstFeed(folder, warehouse)
    assert collect_values(feed.catch_up(), "purchase_count") == [2, 2, 2]
    for journal in feed.journals:
        journal.compact()

    write_purchases("2025-02-01 00:05", "2025-02-01 00:16")
    with unreadable(f"{warehouse.folder}/purchase_ledger_base/segment={MAY_2024}"):
        with unreadable(f"{feed.bursts.base.location}/segment={MAY_2024}"):
            feed.catch_up()
    assert sorted(collect_rows(feed.read()))[1:] == [
        (1, at("2025-01-31 23:45"), at("2025-02-01 00:16"), 5, 500_000)
    ]


def test_burst_lookback_covers_every_month_spanned(inputs, warehouse):
    timestamps = [
        at("2025-01-31 23:00") + timedelta(minutes=10 * n) for n in range(4_100)
    ]
    rows = [{"card_id": 1, "amount": 100, "transacted_at": ts} for ts in timestamps]
    feed = CardBurstFeed(write_inputs(inputs, card_transaction=rows[:-1]), warehouse)
    feed.catch_up()
    write_inputs(inputs, card_transaction=rows[-1:])
    assert collect_rows(feed.catch_up()) == [
        (1, timestamps[0], timestamps[-1], 4_100, 410_000)
    ]


@pytest.mark.parametrize(
    ("feed_type", "rows_written"),
    [
        (DoctorRevenueFeed, 1),
        (OverdueVoucherFeed, 2),
        (BranchTotalsFeed, 2),
        (CardBurstFeed, 1),
    ],
)
def test_one_new_row_writes_one_row_per_affected_table(
    inputs, warehouse, feed_type, rows_written
):
    feed = feed_type(write_inputs(inputs, **generate_edge_case_tables()), warehouse)
    feed.catch_up()
    write_inputs(
        inputs,
        doctor=[{"doctor_id": -77, "position_id": 1}],
        voucher=[{"voucher_id": -77, "doctor_id": -77, "issued_at": at("2025-06-01")}],
        card_transaction=[
            {"card_id": -77, "amount": 5, "transacted_at": at("2025-06-01")}
        ],
    )
    with written_under(warehouse.folder) as row_counts:
        feed.catch_up()
    assert sum(row_counts) == rows_written


def test_compaction_bounds_partition_count_and_preserves_late_rows(inputs, warehouse):
    write_inputs(inputs, doctor=[{"doctor_id": 1, "position_id": 1}])
    feed = DoctorRevenueFeed(str(inputs), warehouse)
    with settings(warehouse.spark, {"spark.sql.shuffle.partitions": "1"}):
        streaming_query = feed.start("1 millisecond")
    try:
        for batch in range(50):
            late_row = {
                "doctor_id": 1,
                "issued_at": at(f"{2025 - batch % 2}-01-01"),
                "cost": 1,
            }
            write_inputs(inputs, voucher=[late_row])
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert sorted(collect_rows(feed.catch_up())) == [
        (1, 2024, 25, 25),
        (1, 2025, 25, 25),
    ]
    assert feed.totals.base.partitions() == {2024, 2025}
    assert len(feed.totals.batches()) <= 50 - BATCHES_PER_COMPACTION


def test_feed_with_trigger_interval_ingests_new_files_while_running(inputs, warehouse):
    def make_transaction(amount):
        return {"amount": amount, "transacted_at": at("2025-01-01")}

    feed = BranchTotalsFeed(
        write_inputs(inputs, card_transaction=[make_transaction(5)]), warehouse
    )
    streaming_query = feed.start("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        write_inputs(
            inputs, card_transaction=[make_transaction(5), make_transaction(-2)]
        )
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    totals = collect_rows(
        feed.read(), "transaction_count", "purchase_amount", "refund_amount"
    )
    assert totals == [(2, 5, -2)]


def test_voucher_becomes_overdue_and_late_arriving_payment_clears_it(inputs, warehouse):
    folder = write_inputs(
        inputs, voucher=[{"voucher_id": 1, "issued_at": at("2025-01-01")}]
    )
    feed = OverdueVoucherFeed(folder, warehouse)
    feed.catch_up()
    assert collect_rows(feed.read(at("2025-01-30 23:59:59"))) == []
    assert collect_rows(feed.read(at("2025-01-31"))) == [
        (1, at("2025-01-01"), at("2025-01-31"))
    ]

    write_inputs(inputs, payment=[{"voucher_id": 1, "paid_at": at("2025-01-31")}])
    assert collect_rows(feed.catch_up()) == []
