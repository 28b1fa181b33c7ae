"""Tests for the pipelines and their command-line interface."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest

from cartera import cli
from cartera.catalog import discover_queries
from cartera.cli.options import EXIT_LOAD_REJECTED
from cartera.plain_sql import load_plain_sql
from cartera.plans.clinic_billing import run_clinic_billing
from cartera.plans.layout_reports import refresh_layouts, reports_from_layouts
from cartera.plans.rental_reports import RentalParameters
from cartera.plans.single_report import ReportRequest
from cartera.quality.overflows import FORMATTED_NUMBER_COLUMNS
from cartera.standing import AS_OF
from tests.support import (
    assert_matches_sql,
    at,
    row_multiset,
    data_files,
    collect_rows,
    stopped_after_write,
    read_stored_rows,
    write_inputs,
)

THRESHOLD_ARGS = ["--max-rent", "600000", "--min-days", "365", "--min-avg-rent", "0"]


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    def run_cli(*arguments, folder=awkward_folder):
        return cli.main(
            [*arguments, "--input", folder, "--output", str(tmp_path / "out")]
        )

    return run_cli


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rental_reports_are_written_sorted_and_overwritten_on_rerun(run, tmp_path):
    report_path = str(tmp_path / "out" / "lease_tenure_at_cutoff")
    assert run("rental-reports", *THRESHOLD_ARGS) == 0
    days = read_stored_rows(report_path, "days")
    assert len(data_files(report_path)) > 1
    assert days == sorted(days, reverse=True)

    run(
        "rental-reports",
        *THRESHOLD_ARGS,
        "--min-days",
        "10000",
        "--as-of",
        "2026-01-15 09:30",
    )
    assert set(read_stored_rows(report_path, "days")) == {("######",)}
    assert len(list((tmp_path / "out").iterdir())) == 4


@pytest.mark.parametrize(
    "arguments",
    [
        THRESHOLD_ARGS[2:],
        [*THRESHOLD_ARGS, "--max-rent", "cheap"],
        [*THRESHOLD_ARGS, "--cutoff", "31-02-2026"],
        [*THRESHOLD_ARGS, "--as-of", "2026-01-15T09:30+01:00"],
    ],
)
def test_invalid_arguments_are_rejected_before_writing_output(run, tmp_path, arguments):
    with pytest.raises(SystemExit, match="2"):
        run("rental-reports", *arguments)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "fault",
    [
        {"max_rent": None},
        {"min_days": "9"},
        {"as_of": "today"},
        {"cutoff": "7/10/2026"},
    ],
)
def test_rental_parameters_are_validated_on_creation(fault):
    with pytest.raises(ValueError, match=next(iter(fault))):
        RentalParameters(**{"max_rent": 1, "min_days": 1, "min_avg_rent": 1} | fault)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_restarted_clinic_billing_replaces_stale_rows_and_writes_sorted(
    sample_folder, open_warehouse
):
    with stopped_after_write(1):
        run_clinic_billing(sample_folder, open_warehouse(), at("2025-03-01"))
    warehouse = open_warehouse()
    summary = run_clinic_billing(sample_folder, warehouse, AS_OF)
    row_counts = dict(collect_rows(summary, "report", "row_count"))

    columns = "calculation_year", "total_cost", "age"
    low_usage = read_stored_rows(f"{warehouse.folder}/low_usage_patients", *columns)
    assert len(low_usage) == row_counts["low_usage_patients"]
    assert {year for year, _, _ in low_usage} == {2026}
    sort_keys = [(cost, age is not None, -(age or 0)) for _, cost, age in low_usage]
    assert sort_keys == sorted(sort_keys)

    formatted_rows = read_stored_rows(f"{warehouse.folder}/doctor_revenue", "revenue")
    revenues = [
        int(text.replace("$", "").replace(".", ""))
        for (text,) in formatted_rows
        if text
    ]
    assert len(formatted_rows) == row_counts["doctor_revenue"]
    assert revenues == sorted(revenues)


def test_clinic_command_outputs_are_visible_to_other_sessions(spark, run):
    assert (
        run("clinic-billing", "--namespace", "clinic_run", "--as-of", "2026-03-01") == 0
    )
    assert run("clinic-views", "--namespace", "clinic_run", "--year", "2026") == 0
    other_session = spark.newSession()
    months = collect_rows(
        other_session.table("clinic_run.after_hours_repricing"), "visit_month"
    )
    assert {month[-4:] for (month,) in months} == {"2026"}
    for name in (
        "doctor_revenue",
        "doctor_by_position",
        "patient_by_plan",
        "position_by_name",
    ):
        assert not other_session.table(f"clinic_run.{name}").isEmpty()


def test_card_analysis_reports_rejected_load_in_exit_code(spark, run, tmp_path):
    assert run("card-analysis", "--namespace", "card_run") == 0
    assert not spark.newSession().table("card_run.debtor_exposure").isEmpty()

    no_card_folder = write_inputs(
        tmp_path / "inputs",
        code_list=[{"list_name": "branch", "code_id": 1, "description": "A"}],
        card_transaction=[{"branch_id": 1, "amount": 200_000}],
    )
    assert (
        run("card-analysis", "--namespace", "card_run", folder=no_card_folder)
        == EXIT_LOAD_REJECTED
    )
    assert spark.table("card_run.transaction_adjustment").isEmpty()


def test_feed_and_query_commands_write_output(run, tmp_path, capsys):
    assert run("feed", "doctor-revenue", "--namespace", "feed_run") == 0
    assert run("query", "property_type_summary", "--format", "csv") == 0
    assert data_files(str(tmp_path / "out" / "live_doctor_revenue_recent"))
    assert (
        data_files(str(tmp_path / "out" / "property_type_summary"))[0].suffix == ".csv"
    )
    assert "Parcela con casa" in capsys.readouterr().out


def test_as_of_option_is_accepted_only_by_queries_that_support_it(run, tmp_path):
    assert run("query", "low_usage_patients", "--as-of", "2025-03-01") == 0
    years = read_stored_rows(
        str(tmp_path / "out" / "low_usage_patients"), "calculation_year"
    )
    assert set(years) == {(2025,)}
    with pytest.raises(SystemExit, match="2"):
        run("query", "lease_overlaps", "--as-of", "2025-03-01")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("archive-vouchers", "voucher_archive"),
        ("archive-vouchers --years 2025 2026", "voucher_archive"),
        ("merge-vouchers --batch-id 1", "current_voucher_recent"),
        ("add-vouchers --load-id 1", "loaded_voucher"),
        ("voucher-history", "voucher_version"),
        ("refresh-revenue", "yearly_revenue_recent"),
        ("load-payments", "booked_payment"),
        ("backfill-low-usage", "low_usage_history"),
        ("load-analysis", "card_analysis"),
        ("load-analysis --batch-id 1", "card_analysis"),
    ],
)
def test_load_commands_are_idempotent(run, tmp_path, command, table):
    snapshots = []
    for _ in range(2):
        assert run(*command.split(), "--namespace", f"test_{uuid4().hex}") == 0
        snapshots.append(Counter(read_stored_rows(str(tmp_path / "out" / table))))
    assert snapshots[0]
    assert snapshots[0] == snapshots[1]


def test_rejected_load_returns_dedicated_exit_code(run):
    assert (
        run("load-analysis", "--namespace", "refused_run", "--prefix", "C")
        == EXIT_LOAD_REJECTED
    )


def test_single_report_needs_only_its_input_table_and_applies_parameters(run, tmp_path):
    properties = [{"district_id": 82, "bedrooms": 1, "rent": n} for n in (1_000, 2_000)]
    all_tables_dir = Path(write_inputs(tmp_path / "all", rental_property=properties))
    (tmp_path / "rental_property.parquet").symlink_to(
        all_tables_dir / "rental_property.parquet"
    )
    report_path = str(tmp_path / "out" / "property_listing")

    run(
        "report",
        "property_listing",
        "--max-rent=2000",
        "--separator=,",
        folder=str(tmp_path),
    )
    run("report", "property_type_summary", folder=str(tmp_path))
    assert read_stored_rows(report_path, "rent") == [("       $1,000",)]
    run("query", "property_listing", "--max-rent", "2001", folder=str(tmp_path))
    assert read_stored_rows(report_path, "rent") == [
        ("       $2.000",),
        ("       $1.000",),
    ]


@pytest.mark.parametrize(
    "request_",
    ["lease_overlaps", "doctor_raise --max-rent 5", "doctor_raise --separator 1"],
)
def test_invalid_report_request_is_rejected_before_writing_output(
    run, tmp_path, request_
):
    with pytest.raises(SystemExit, match="2"):
        run("report", *request_.split())
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", FORMATTED_NUMBER_COLUMNS)
def test_separator_affects_only_formatted_number_columns(spark, awkward_folder, name):
    default_report = ReportRequest(name).rows(spark, awkward_folder)
    expected = Counter(
        tuple(
            (
                value.replace(".", "'")
                if value and column in FORMATTED_NUMBER_COLUMNS[name]
                else value
            )
            for column, value in zip(default_report.columns, row)
        )
        for row in collect_rows(default_report)
    )
    assert (
        row_multiset(
            ReportRequest(name, {"separator": "'"}).rows(spark, awkward_folder)
        )
        == expected
    )


def test_reopened_warehouse_serves_reports_from_refreshed_layouts(
    awkward_folder, open_warehouse, tmp_path
):
    refresh_layouts(
        write_inputs(tmp_path / "old", doctor=[{"doctor_id": 1}]), open_warehouse()
    )
    refresh_layouts(awkward_folder, open_warehouse())
    scanned_tables = set()
    for name, report in reports_from_layouts(awkward_folder, open_warehouse()).items():
        assert_matches_sql(
            report, awkward_folder, load_plain_sql(discover_queries()[name])
        )
        scanned_tables |= {Path(file).parent.name for file in report.inputFiles()}
    assert scanned_tables == {
        *("doctor_by_position", "patient_by_plan", "position_by_name"),
        *("card_by_debtor", "installment_by_card", "occupation_by_name"),
        *("voucher.parquet", "debtor.parquet", "code_list.parquet"),
    }


def test_compaction_and_layout_reports_run_from_cli(run, tmp_path):
    output_dir = tmp_path / "out"
    namespace_arg = "--namespace=upkeep_run"
    for load_id in "12":
        run("add-vouchers", namespace_arg, "--load-id", load_id)
    assert (
        cli.main(
            ["compact", "voucher-loads", namespace_arg, "--output", str(output_dir)]
        )
        == 0
    )
    assert {
        file.parent.name for file in data_files(f"{output_dir}/loaded_voucher")
    } == {"load_id=-1"}

    assert (
        run(
            "layout-reports",
            namespace_arg,
            "--refresh",
            "--reports",
            f"{tmp_path}/reports",
        )
        == 0
    )
    assert len(list((tmp_path / "reports").iterdir())) == 3
