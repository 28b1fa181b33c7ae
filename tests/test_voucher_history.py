"""Tests for voucher loads, version history and revenue-to-cash reconciliation.

All vouchers are synthetic test data, and expected results are computed by hand.
"""

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from cartera.clinic import history
from cartera.clinic.loads import VoucherLoads
from cartera.storage.tables import Table
from tests.support import (
    at,
    data_files,
    collect_rows,
    stopped_after_write,
    unreadable,
    collect_values,
)


@pytest.fixture
def load(table):
    def make_load(load_id, *years):
        rows = (
            {"issued_at": year and at(f"{year}-01-01"), "cost": 1} for year in years
        )
        return table("voucher", *rows).withColumn("load_id", lit(load_id))

    return make_load


def get_piece_and_row_counts_by_year(loads):
    return {
        year: (piece_count, row_count)
        for year, piece_count, row_count, _ in collect_rows(loads.summary())
    }


def test_compaction_merges_only_fragmented_years_and_still_skips_seen_load_ids(
    warehouse, load
):
    loads = VoucherLoads(warehouse)
    loads.add(load(1, 2024, 2025, None).union(load(2, 2025, 2025, None)))
    untouched_files = data_files(f"{loads.table.location}/issue_year=2024")
    loads.compact()
    assert get_piece_and_row_counts_by_year(loads) == {
        2024: (1, 1),
        2025: (1, 3),
        None: (1, 2),
    }
    assert data_files(f"{loads.table.location}/issue_year=2024") == untouched_files
    assert len(data_files(f"{loads.table.location}/issue_year=2025")) == 1

    with unreadable(loads.table.location):
        assert loads.add(load(2, 2025).union(load(3, 2025))) == {3}
    assert get_piece_and_row_counts_by_year(loads)[2025] == (2, 4)


def test_interrupted_load_and_compaction_recover_without_data_loss_or_duplicates(
    open_warehouse, load
):
    loads = VoucherLoads(open_warehouse())
    loads.add(load(1, 2025).union(load(2, 2025)))
    with stopped_after_write(1):
        loads.add(load(3, 2024, 2025))
    with mock.patch.object(Table, "replace_subtree", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            loads.compact()
    for file in data_files(f"{loads.table.location}/issue_year=2025"):
        file.unlink()

    restarted = VoucherLoads(open_warehouse())
    restarted.add(load(3, 2024, 2025))
    assert get_piece_and_row_counts_by_year(restarted) == {2024: (1, 1), 2025: (2, 3)}


def test_each_change_creates_a_version_even_when_reverting_to_earlier_values(table):
    def make_voucher(day, cost, visit_time=None):
        recorded_at = day and at(f"2025-01-0{day}")
        return {
            "voucher_id": 1,
            "recorded_at": recorded_at,
            "cost": cost,
            "visit_time": visit_time,
        }

    rows = [
        make_voucher(*row)
        for row in ((1, None), (2, None, ""), (3, 5), (3, 9), (4, None))
    ]
    versions = history.build_voucher_versions(
        table("voucher", *rows, *rows, make_voucher(None, 7))
    )
    assert sorted(
        collect_rows(versions, "version_no", "cost", "valid_from", "valid_to")
    ) == [
        (1, None, at("2025-01-01"), at("2025-01-03")),
        (2, 9, at("2025-01-03"), at("2025-01-04")),
        (3, None, at("2025-01-04"), None),
    ]
    assert collect_values(
        history.get_versions_as_of(versions, at("2025-01-03")), "cost"
    ) == [9]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_placeholder_ids_with_long_histories_are_versioned_consistently(table):
    timestamps = [at("2025-01-01") + timedelta(seconds=n) for n in range(100)]
    rows = (
        {"voucher_id": voucher_id, "recorded_at": recorded_at, "cost": n // 2}
        for voucher_id in (0, 1)
        for n, recorded_at in enumerate(timestamps)
    )
    versions = history.build_voucher_versions(table("voucher", *rows))
    expected = list(zip(range(1, 51), timestamps[::2], [*timestamps[2::2], None]))
    assert sorted(
        collect_rows(versions, "version_no", "valid_from", "valid_to")
    ) == sorted(expected * 2)


def test_reconciliation_reports_each_discrepancy_cause_on_its_own_line(table):
    def make_voucher(
        voucher_id, cost, doctor_id=1, year=2025, recorded_at="2025-01-01"
    ):
        timestamps = {"issued_at": at(f"{year}-06-01"), "recorded_at": at(recorded_at)}
        return {
            "voucher_id": voucher_id,
            "cost": cost,
            "doctor_id": doctor_id,
        } | timestamps

    vouchers = table(
        "voucher",
        *[make_voucher(1, 1)] * 2,
        make_voucher(2, 10, doctor_id=2),
        make_voucher(None, 100),
        make_voucher(3, 1_000),
        make_voucher(3, 1_000, year=2026, recorded_at="2026-06-01"),
        make_voucher(4, 10_000),
    )
    payment_rows = [(1, 3), (1, 3), (3, 1_000), (4, None), (None, 9)]
    payments = table(
        "payment", *({"voucher_id": n, "amount": amount} for n, amount in payment_rows)
    )
    doctor_rows = (
        {"doctor_id": n, "unit_id": 1, "position_id": p}
        for n, p in ((1, 200), (2, 100))
    )
    units = table("code_list", {"list_name": "unit", "code_id": 1})
    doctors = table("doctor", *doctor_rows)
    reconciliation = history.reconcile_revenue_to_cash(
        vouchers, payments, doctors, units, year=2025
    )
    assert collect_rows(reconciliation) == [
        (1, "reported", 11_102),
        (2, "left_out", 10),
        (3, "no_id", -100),
        (4, "superseded", -1_001),
        (5, "billed", 10_011),
        (6, "unpaid", -10),
        (7, "payment_gap", -9_998),
        (8, "received", 3),
    ]
