"""Tests for the clinic reports, views and tables, with hand-computed expected results.

All people and their IDs are fictitious.
"""

import csv
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from cartera.clinic import billing, intake, patients, receivables, stores, usage, views
from cartera.functions.amounts import Band
from cartera.sources.inputs import read_table
from cartera.standing import AS_OF
from cartera.storage.delivery import deliver_delimited
from cartera.storage.journal import IdBlockPartitioner
from tests.support import (
    at,
    row_multiset,
    data_files,
    explain_plan,
    collect_rows,
    stopped_after_write,
    unreadable,
    collect_values,
    write_inputs,
    written_under,
)

CODES = [
    {"list_name": "unit", "code_id": 1, "description": "pabellón o'dalvo"},
    {"list_name": "specialty", "code_id": 1, "description": "Cirugía"},
    {"list_name": "specialty", "code_id": 2, "description": "CIRUGÍA"},
    {"list_name": "job_position", "code_id": 1, "description": "De ATENCIÓN"},
    {"list_name": "job_position", "code_id": 2, "description": "D'atencion"},
    {
        "list_name": "health_plan",
        "code_id": 1,
        "description": "Plan",
        "system_code": "F",
    },
    {
        "list_name": "health_system",
        "code_id": 1,
        "description": "Fondo",
        "system_code": "F",
    },
]
SMALL_BLOCKS = IdBlockPartitioner(run_length=10)


def voucher(voucher_id, issued="2025-06-01", recorded="2025-06-01", **overrides):
    timestamps = {
        "issued_at": issued and at(issued),
        "recorded_at": recorded and at(recorded),
    }
    return (
        {"voucher_id": voucher_id, "doctor_id": 1, "patient_id": 1, "cost": 100}
        | timestamps
        | overrides
    )


def test_doctor_revenue_includes_last_second_of_previous_year(table):
    doctor = {"given_name": "Ana", "surname": "Peña", "unit_id": 1, "check_digit": "k"}
    doctors = table(
        "doctor", doctor | {"doctor_id": 1, "position_id": 2}, doctor | {"doctor_id": 2}
    )
    vouchers = table(
        "voucher",
        voucher(1, "2025-12-31 23:59:59"),
        voucher(2, "2026-01-01"),
        voucher(3, doctor_id=2),
    )
    report = billing.doctor_revenue(
        doctors, vouchers, table("code_list", *CODES), as_of=AS_OF
    )
    assert collect_rows(report) == [
        (" 00.000.001-k", "ANA PEÑA ", "        $100", "Pabellón O'Dalvo")
    ]


def test_unpaid_voucher_counts_in_full_under_each_specialty(table):
    report = billing.specialty_losses(
        table(
            "voucher", voucher(1), voucher(2, "2024-12-31"), voucher(3), voucher(None)
        ),
        table("payment", {"voucher_id": 3}, {"voucher_id": None}),
        table(
            "doctor_specialty",
            *({"doctor_id": 1, "specialty_id": code} for code in (1, 2)),
        ),
        table("code_list", *CODES),
        as_of=AS_OF,
    )
    assert (
        collect_rows(report)
        == [("CIRUGÍA", 2, "         $200", "31-12-2024", "INCOBRABLE")] * 2
    )


def test_unpaid_voucher_ids_use_null_safe_set_difference(table):
    vouchers = table("voucher", voucher(1), voucher(1), voucher(None))
    for paid_id, expected in [(None, [1]), (1, [None])]:
        unpaid_df = receivables.find_unpaid_voucher_ids(
            vouchers, table("payment", {"voucher_id": paid_id})
        )
        assert collect_values(unpaid_df, "voucher_id") == expected


def test_low_usage_threshold_is_based_on_patients_with_visits(table):
    counts = [0, 2, 3, 9]
    patients_df = table(
        "patient", *({"patient_id": count, "plan_id": 1} for count in counts)
    )
    vouchers = table(
        "voucher",
        *(voucher(n, patient_id=count) for count in counts for n in range(count)),
    )
    inputs = patients_df, vouchers, table("code_list", *CODES)

    report = billing.low_usage_patients(*inputs, as_of=AS_OF)
    assert collect_rows(
        report, "calculation_year", "voucher_count", "total_cost", "health_system"
    ) == [(2026, count, 100 * count, "Fondo") for count in (0, 2, 3)]
    assert (
        collect_rows(billing.low_usage_patients(*inputs, as_of=at("2030-01-01"))) == []
    )


def test_doctor_raise_view_is_parameterized_and_evaluated_on_each_read(
    spark, warehouse, table
):
    def create_doctor_df(position_id):
        return table(
            "doctor", {"doctor_id": 1, "position_id": position_id, "base_salary": 50}
        )

    doctors = warehouse.table("doctors").replace(create_doctor_df(2))
    code_list = warehouse.table("codes").replace(table("code_list", *CODES))
    view = views.publish_doctor_raise(warehouse, doctors.name, code_list.name)
    assert collect_rows(spark.table(view)) == []

    doctors.append(create_doctor_df(1))
    assert collect_values(spark.table(view), "raised_salary") == ["$         58"]

    views.publish_doctor_raise(
        warehouse, doctors.name, code_list.name, keyword="D'A", rate=Decimal(1)
    )
    assert collect_values(spark.table(view), "raised_salary") == ["$        100"]


def test_repricing_view_compares_times_as_strings_and_is_read_only(
    spark, warehouse, tmp_path
):
    folder = write_inputs(
        tmp_path / "inputs",
        code_list=CODES,
        patient=[{"patient_id": 1, "plan_id": 1}],
        voucher=[
            voucher(1, "2020-03-01", visit_time=time)
            for time in ("18:15", "18:16", "9:00")
        ],
    )
    inputs = warehouse.attach_inputs(folder, "patient", "voucher", "code_list")
    view = views.publish_after_hours_repricing(
        warehouse,
        views.publish_aliases(warehouse, *inputs),
        year=2020,
        after="18:15",
        bands=[Band(0, None, Decimal("0.5"))],
    )
    actual = collect_rows(
        spark.table(view), "visit_time", "health_system", "adjusted_cost"
    )
    assert sorted(actual) == [
        (time, "Plan", "$        150") for time in ("18:16", "9:00")
    ]
    assert "GreaterThanOrEqual(issued_at,2020-01-01T00:00)" in explain_plan(
        spark.table(view)
    )
    with pytest.raises(AnalysisException):
        spark.table(view).write.insertInto(view)


def test_every_payment_is_loaded_or_quarantined(warehouse, table):
    payments = table(
        "payment", *({"bank_date": text} for text in ("7-1-2025", " ", None, "ayer "))
    )
    intake.load_payments(warehouse, payments)
    payments_table, quarantine_table = intake.load_payments(warehouse, payments)
    assert sorted(collect_values(payments_table.read(), "status")) == [
        "missing",
        "missing",
        "ok",
    ]
    assert collect_values(quarantine_table.read(), "bank_date") == ["ayer "]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_roster_export_is_sorted_across_files_and_valid_csv(
    spark, awkward_folder, tmp_path
):
    roster = patients.patient_roster(
        read_table(spark, awkward_folder, "patient"), as_of=AS_OF
    )
    deliver_delimited(roster, str(tmp_path), "roster")
    files = data_files(str(tmp_path))
    exported_rows = []
    for file in files:
        with file.open(encoding="utf-8", newline="") as csv_file:
            for row in csv.DictReader(csv_file, delimiter=";"):
                exported_rows.append((int(row["patient_id"]), row["patient_name"]))
    assert len(files) > 1
    assert exported_rows == sorted(collect_rows(roster, "patient_id", "patient_name"))


def test_duplicate_patients_are_clustered_transitively_on_either_surname(table):
    def make_patient(patient_id, *surnames, born="1980-05-05"):
        surname_fields = dict(zip(("surname", "second_surname"), surnames))
        return {
            "patient_id": patient_id,
            "given_name": "Ana",
            "born_at": at(born),
            **surname_fields,
        }

    patients_df = table(
        "patient",
        make_patient(4, "Soto", "Peña"),
        make_patient(3, "Rojas", " peña "),
        make_patient(5, "ROJAS", born="1980-05-05 10:00"),
        make_patient(2, "Pena", ""),
        make_patient(1, "", None),
    )
    clusters = sorted(collect_rows(patients.cluster_duplicate_patients(patients_df)))
    assert clusters == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3)]


def test_backfill_overwrites_only_years_in_input(warehouse, table):
    patients_df = table("patient", {"patient_id": 1})
    initial_df = table("voucher", voucher(1, "2024-01-01"), voucher(2, "2025-01-01"))
    usage.backfill_low_usage(warehouse, patients_df, initial_df)
    high_usage_df = table("voucher", *[voucher(2)] * 5, voucher(3, patient_id=None))
    assert collect_rows(
        usage.backfill_low_usage(warehouse, patients_df, high_usage_df)
    ) == [(2025, 3, 0, 0, 0)]
    assert collect_values(warehouse.table("low_usage_history").read(), "data_year") == [
        2024
    ]


def test_reloading_open_years_leaves_closed_partitions_untouched(warehouse, table):
    archive = stores.VoucherArchive(warehouse)
    issue_dates = "2024-01-01", "2025-01-01", "2026-01-01", None
    archive.load(table("voucher", *(voucher(1, day) for day in issue_dates)))
    closed_year_files = data_files(f"{archive.table.location}/issue_year=2024")

    late_df = table("voucher", voucher(2, "2024-01-01"), voucher(3), voucher(4))
    for _ in range(2):
        archive.reload_years(late_df, [2025, 2026])
    counts_by_year = dict(collect_rows(archive.summary(), "issue_year", "voucher_rows"))
    assert counts_by_year == {2024: 1, 2025: 2, None: 1}
    assert data_files(f"{archive.table.location}/issue_year=2024") == closed_year_files
    partition_df = archive.table.read_partitions([2025])
    assert "PartitionFilters: [isnotnull(issue_year" in explain_plan(partition_df)


def test_full_load_also_overwrites_null_year_partition(warehouse, table):
    archive = stores.VoucherArchive(warehouse)
    archive.load(table("voucher", voucher(1, None), voucher(2, "2024-01-01")))
    archive.load(table("voucher", voucher(3)))
    assert collect_values(archive.table.read(), "voucher_id") == [3]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_merge_keeps_latest_record_regardless_of_batch_order(warehouse, table, order):
    batches = [
        table("voucher", voucher(1, cost=9), voucher(2, cost=5), voucher(None)),
        table(
            "voucher",
            voucher(1, recorded="2025-07-01", cost=None),
            voucher(2, recorded=None),
        ),
    ]
    current = stores.CurrentVouchers(warehouse)
    for batch_id in order:
        current.merge(batches[batch_id], batch_id)
    assert sorted(collect_rows(current.read(), "voucher_id", "cost")) == [
        (1, None),
        (2, 5),
    ]
    assert current.quarantine.read().count() == 1


def test_merge_scans_input_batch_once(spark, warehouse, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    current = stores.CurrentVouchers(warehouse)
    current.merge(table("voucher", voucher(1)), 1)
    batch_df = table("voucher", voucher(1, cost=200), voucher(2), voucher(None))
    current.merge(batch_df.mapInArrow(count_rows, batch_df.schema), 2)
    assert sorted(collect_rows(current.read(), "voucher_id", "cost")) == [
        (1, 200),
        (2, 100),
    ]
    assert rows_read.value == 3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_stale_invalid_and_empty_batches_change_only_quarantine(warehouse, table):
    ids = -25, 1, 15, 99
    initial_df = table("voucher", *(voucher(n) for n in ids))
    stale_df = table("voucher", *[{"voucher_id": n} for n in ids] * 2)
    null_id_df = table("voucher", voucher(None, visit_time=""), {}, {})
    current = stores.CurrentVouchers(warehouse, SMALL_BLOCKS)
    for batch_id, batch_df in enumerate(
        [initial_df, stale_df, null_id_df, table("voucher")]
    ):
        current.merge(batch_df, batch_id)
    assert row_multiset(current.quarantine.read().drop("batch_id")) == row_multiset(
        null_id_df
    )

    current.merge(null_id_df.limit(0), 2)
    assert collect_rows(current.quarantine.read()) == []
    assert row_multiset(current.read()) == row_multiset(initial_df)


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_interrupted_merge_completes_on_retry(
    open_warehouse, table, writes_before_stop
):
    current = stores.CurrentVouchers(open_warehouse(), SMALL_BLOCKS)
    current.merge(table("voucher", voucher(1), voucher(2), voucher(15)), 1)
    correction_df = table("voucher", voucher(2, cost=200), voucher(None))
    with stopped_after_write(writes_before_stop):
        current.merge(correction_df, 2)

    restarted = stores.CurrentVouchers(open_warehouse(), SMALL_BLOCKS)
    restarted.merge(correction_df, 2)
    actual = collect_rows(restarted.read(), "voucher_id", "cost")
    assert sorted(actual) == [(1, 100), (2, 200), (15, 100)]
    assert restarted.quarantine.read().count() == 1


def test_single_row_batch_writes_few_rows_and_reads_only_its_partition(
    warehouse, table
):
    initial_df = table("voucher", *(voucher(n, doctor_id=n % 5) for n in range(20)))
    correction_df = table("voucher", voucher(2, recorded="2025-07-01", doctor_id=3))
    current = stores.CurrentVouchers(warehouse, SMALL_BLOCKS)
    yearly_revenue = stores.YearlyRevenue(warehouse, SMALL_BLOCKS)
    current.merge(initial_df, 1)
    current.compact()
    yearly_revenue.apply(initial_df)
    yearly_revenue.compact()

    with unreadable(f"{current.rows.base.location}/segment=1"):
        with written_under(warehouse.folder) as merge_row_counts:
            current.merge(correction_df, 2)
    with unreadable(f"{yearly_revenue.counted.base.location}/segment=1"):
        with written_under(warehouse.folder) as refresh_row_counts:
            changes = yearly_revenue.apply(correction_df)
    assert (sum(merge_row_counts), sum(refresh_row_counts)) == (1, 3)
    assert set(collect_rows(changes)) == {
        (2, 2025, 400, 300, "update"),
        (3, 2025, 400, 500, "update"),
    }
    assert row_multiset(current.read(), "doctor_id") == {
        (0,): 4,
        (1,): 4,
        (2,): 3,
        (3,): 5,
        (4,): 4,
    }


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_revenue_corrections_are_applied_exactly_once(
    open_warehouse, table, writes_before_stop
):
    yearly_revenue = stores.YearlyRevenue(open_warehouse(), SMALL_BLOCKS)
    yearly_revenue.apply(
        table("voucher", voucher(1), voucher(2, doctor_id=2), voucher(15, doctor_id=2))
    )
    updates_df = table(
        "voucher",
        voucher(1, recorded="2025-07-01", doctor_id=2),
        voucher(2, recorded="2025-05-01", cost=999),
        voucher(3, "2024-01-01", cost=None),
    )
    with stopped_after_write(writes_before_stop):
        yearly_revenue.apply(updates_df)

    restarted = stores.YearlyRevenue(open_warehouse(), SMALL_BLOCKS)
    assert sorted(collect_rows(restarted.apply(updates_df))) == [
        (1, 2024, None, 0, "insert"),
        (1, 2025, 100, None, "delete"),
        (2, 2025, 200, 300, "update"),
    ]
    assert collect_rows(restarted.apply(updates_df)) == []
    actual = row_multiset(restarted.totals.read(), "doctor_id", "issue_year", "revenue")
    assert actual == {(1, 2024, 0): 1, (2, 2025, 300): 1}
