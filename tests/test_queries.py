"""Test catalog queries against their reference SQL on sample, edge-case and empty tables."""

import pytest

from cartera.catalog import discover_queries
from cartera.plain_sql import load_plain_sql
from cartera.plans.single_report import REPORTS, ReportRequest
from cartera.quality.relationships import FOREIGN_KEYS
from tests.support import (
    assert_matches_sql,
    explain_plan,
    collect_rows,
    run_sql,
    write_inputs,
)

QUERIES = discover_queries()
PLAIN_SQL_QUERY_NAMES = [
    name for name, query in QUERIES.items() if load_plain_sql(query)
]
JOB_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.__module__.endswith(".queries")
]

# Sort columns of each ordered query. Rows that tie on these columns may appear in any order.
SORT_COLUMNS_BY_QUERY = {
    "property_listing": ["common_fee", "rent"],
    "lease_tenure": ["days", "status"],
    "lease_tenure_at_cutoff": ["days"],
    "property_type_summary": ["type_code"],
    "specialty_losses": ["voucher_count", "loss"],
    "doctor_raise": ["raised_salary"],
    "debtor_exposure": ["available_credit"],
    "transaction_adjustment": ["analysis_id"],
    "staff_by_unit": ["doctor_id"],
    "properties_by_fee": ["property_id"],
    "printed_rents": ["property_id"],
    "patients_by_seniority": ["patient_id"],
    "busiest_branches": ["branch_id"],
    "cards_by_limit_view": ["card_id"],
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", PLAIN_SQL_QUERY_NAMES)
def test_query_matches_sql_on_sample_tables(spark, sample_folder, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, sample_folder), sample_folder, load_plain_sql(query)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", PLAIN_SQL_QUERY_NAMES)
def test_query_matches_sql_with_scalable_plan_on_edge_case_tables(
    spark, awkward_folder, name
):
    query = QUERIES[name]
    result = query(spark, awkward_folder)
    assert_matches_sql(result, awkward_folder, load_plain_sql(query))
    plan = explain_plan(result)
    assert [
        operator
        for operator in (*UNSCALABLE_OPERATORS, "BroadcastExchange")
        if operator in plan
    ] == []


@pytest.mark.parametrize("name", JOB_QUERY_NAMES)
def test_query_handles_empty_tables(spark, empty_folder, name):
    result = QUERIES[name](spark, empty_folder)
    if name == "relationship_audit":
        assert sorted(collect_rows(result)) == sorted(
            (key.name, 0, 0, 0, 0) for key in FOREIGN_KEYS
        )
    elif name == "report_overflow_audit":
        assert set(collect_rows(result, "overflowing_rows")) == {(0,)}
    elif name in PLAIN_SQL_QUERY_NAMES:
        assert_matches_sql(result, empty_folder, load_plain_sql(QUERIES[name]))
    else:
        assert collect_rows(result) == []


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("name", "columns"), SORT_COLUMNS_BY_QUERY.items())
def test_sort_order_matches_sql(spark, awkward_folder, name, columns):
    expected = collect_rows(
        run_sql(awkward_folder, load_plain_sql(QUERIES[name])), *columns
    )
    assert len(set(expected)) > 2
    assert collect_rows(QUERIES[name](spark, awkward_folder), *columns) == expected


@pytest.mark.parametrize("name", REPORTS)
def test_request_without_parameters_returns_default_report(spark, awkward_folder, name):
    report_df = ReportRequest(name).rows(spark, awkward_folder)
    assert_matches_sql(report_df, awkward_folder, load_plain_sql(QUERIES[name]))


def test_overflow_audit_counts_every_cell_formatted_as_hashes(spark, awkward_folder):
    expected = {}
    for name in REPORTS:
        for column, cells in (
            run_sql(awkward_folder, load_plain_sql(QUERIES[name])).to_pydict().items()
        ):
            if count := sum("######" in str(cell) for cell in cells):
                expected[name, column] = count
    audit = collect_rows(QUERIES["report_overflow_audit"](spark, awkward_folder))
    assert {(name, column): count for name, column, count in audit if count} == expected
    assert {"adjusted_fee", "days"} <= {column for _, column in expected}
