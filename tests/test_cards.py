"""Tests for the card jobs and the analysis table, with hand-computed expected results.

All card numbers, people and addresses are fictitious.
"""

import pytest

from cartera.cards import credit, duplicates, layouts, queries
from cartera.cards.adjustment import adjusted_transactions
from cartera.cards.analysis import (
    AnalysisTable,
    rebuild_analysis,
    count_transaction_violations,
)
from cartera.operators.constraints import max_digits
from cartera.sources.inputs import read_tables
from cartera.standing import AS_OF
from cartera.streaming.queries import stream_transaction_adjustment
from tests.support import (
    at,
    explain_plan,
    collect_rows,
    stopped_after_write,
    unreadable,
    collect_values,
    write_inputs,
)

BRANCHES = [
    {"list_name": "branch", "code_id": 1, "description": "av. o'dalvo"},
    {"list_name": "branch", "code_id": 2, "description": "A" * 201},
]


def make_purchase(card_id, amount=200_000, **overrides):
    return {"card_id": card_id, "amount": amount, "branch_id": 1} | overrides


@pytest.fixture
def candidates(table):
    return lambda *rows: adjusted_transactions(
        table("card_transaction", *rows), table("code_list", *BRANCHES)
    )


def read_analysis_card_ids(analysis):
    return sorted(collect_rows(analysis.read(), "analysis_id", "card_id"))


def test_debtor_exposure_groups_cards_with_equal_limits(spark, tmp_path):
    occupations = ["Ingeniera", "bioingeniero"]
    folder = write_inputs(
        tmp_path,
        code_list=[
            {"list_name": "occupation", "code_id": code, "description": name}
            for code, name in enumerate(occupations)
        ],
        debtor=[{"debtor_id": code, "occupation_id": code} for code in (0, 1)],
        card=[
            {"card_id": n, "debtor_id": n // 2, "credit_limit": 1_000} for n in range(3)
        ],
        installment=[
            {"card_id": n, "installment_no": 1, "amount": 600 + n} for n in range(3)
        ],
    )
    exposure_df = queries.debtor_exposure(spark, folder)
    columns = "occupation", "installment_count", "avg_installment", "available_credit"
    assert collect_rows(exposure_df, *columns) == [("INGENIERA", 2, 601, -201)]


def test_rebuild_restarts_ids_at_one(spark, warehouse, candidates):
    rebuild_analysis(
        warehouse, candidates(make_purchase(1), make_purchase(2), make_purchase(3))
    )
    replacement_df = candidates(make_purchase(9, 300_001), make_purchase(8, 199_999))
    alias, result = rebuild_analysis(warehouse, replacement_df)
    assert result.accepted
    assert collect_rows(spark.table(alias)) == [
        (1, 9, None, 300_001, None, "Av. O'Dalvo", 321_001)
    ]


def test_rejected_rebuild_leaves_table_empty(spark, warehouse, candidates):
    rebuild_analysis(warehouse, candidates(make_purchase(1)))
    alias, result = rebuild_analysis(
        warehouse, candidates(make_purchase(1), make_purchase(None))
    )
    assert not result.accepted
    assert collect_rows(spark.table(alias)) == []


def test_rejected_reload_reports_all_violations_and_keeps_existing_rows(
    warehouse, candidates, caplog
):
    analysis = AnalysisTable(warehouse)
    analysis.reload(candidates(make_purchase(5)))
    invalid_rows = (
        make_purchase(None, installment_count=1_000),
        make_purchase(10**15),
        make_purchase(1, branch_id=2),
    )
    result = analysis.reload(candidates(make_purchase(6), *invalid_rows))

    violated_rules = [
        "card_null",
        "card_digits",
        "installment_digits",
        "address_length",
    ]
    assert (result.rows, result.bad_rows, result.violations) == (
        4,
        3,
        dict.fromkeys(violated_rules, 1),
    )
    assert all(rule in caplog.text for rule in violated_rules)
    assert read_analysis_card_ids(analysis) == [(1, 5)]


def test_empty_reload_is_accepted_and_truncates_table(warehouse, candidates):
    analysis = AnalysisTable(warehouse)
    analysis.reload(candidates(make_purchase(5)))
    analysis.append(candidates(make_purchase(6)), 1)
    schema = analysis.read().schema
    assert analysis.reload(candidates()).accepted
    assert (read_analysis_card_ids(analysis), analysis.read().schema) == ([], schema)


def test_batch_removed_by_reload_can_be_appended_again(warehouse, candidates):
    analysis = AnalysisTable(warehouse)
    analysis.append(candidates(make_purchase(6)), 1)
    analysis.reload(candidates(make_purchase(5)))
    analysis.append(candidates(make_purchase(6)), 1)
    assert read_analysis_card_ids(analysis) == [(1, 5), (2, 6)]


def test_append_continues_id_sequence_and_is_idempotent(open_warehouse, candidates):
    analysis = AnalysisTable(open_warehouse())
    analysis.append(candidates(make_purchase(9), make_purchase(7)), 1)
    assert not analysis.append(
        candidates(make_purchase(8), make_purchase(None)), 2
    ).accepted
    with stopped_after_write(1):
        analysis.append(candidates(make_purchase(1)), 3)

    restarted = AnalysisTable(open_warehouse())
    assert restarted.append(candidates(make_purchase(1)), 3) is None
    assert restarted.append(candidates(make_purchase(8)), 2).accepted
    assert read_analysis_card_ids(restarted) == [(1, 7), (2, 9), (3, 1), (4, 8)]


def test_append_reads_only_latest_two_batches(warehouse, candidates):
    analysis = AnalysisTable(warehouse)
    for batch_id in (7, 2, 5):
        analysis.append(candidates(make_purchase(batch_id)), batch_id)
    with unreadable(f"{analysis.table.location}/batch_id=7"):
        analysis.append(candidates(), 4)
        analysis.append(candidates(make_purchase(3)), 3)
    assert read_analysis_card_ids(analysis) == [(1, 7), (2, 2), (3, 5), (4, 3)]


def test_compaction_leaves_one_partition_and_retains_batch_history(
    open_warehouse, candidates
):
    analysis = AnalysisTable(open_warehouse())
    for batch_id in (7, 2):
        analysis.append(candidates(make_purchase(batch_id)), batch_id)
    with stopped_after_write(1):
        analysis.compact()

    restarted = AnalysisTable(open_warehouse())
    assert restarted.table.partitions() == {2}
    assert restarted.append(candidates(make_purchase(7)), 7) is None
    restarted.append(candidates(make_purchase(1)), 1)
    assert read_analysis_card_ids(restarted) == [(1, 7), (2, 2), (3, 1)]


def test_loads_check_raw_description_length_and_release_checks_title_cased_length(
    spark, tmp_path
):
    longer_in_title_case = "A" * 198 + " ß"
    folder = write_inputs(
        tmp_path,
        code_list=[BRANCHES[0] | {"description": longer_in_title_case}],
        card_transaction=[make_purchase(1)],
    )
    assert collect_values(
        queries.analysis_guarded_reload(spark, folder), "table_rows"
    ) == [1, 0, 0]
    assert queries.analysis_table_append(spark, folder).count() == 1
    assert stream_transaction_adjustment(spark, folder).count() == 1
    assert queries.transaction_adjustment(spark, folder).count() == 0


def test_count_transaction_violations_accepts_custom_rules(table):
    transactions = table(
        "card_transaction",
        make_purchase(1, -99),
        make_purchase(1, -100),
        make_purchase(1, None),
    )
    rules = [max_digits("two_digits", "amount", 2)]
    violations = count_transaction_violations(transactions, table("code_list"), rules)
    assert collect_rows(violations) == [("two_digits", 1)]


def test_balance_changes_with_same_timestamp_are_netted(table):
    purchases = {"2025-01-01": 100, "2025-02-01": 50, "2025-03-01": 1, "2026-06-01": 9}
    installments = {"2025-02-01": 50, "2026-01-01": 1, "2027-01-01": 500}
    breaches = credit.find_credit_limit_breaches(
        table("card", {"card_id": 1, "credit_limit": 100}),
        table(
            "card_transaction",
            *(
                make_purchase(1, amount, transacted_at=at(day))
                for day, amount in purchases.items()
            ),
        ),
        table(
            "installment",
            *(
                {"card_id": 1, "amount": amount, "due_at": at(day)}
                for day, amount in installments.items()
            ),
        ),
        as_of=AS_OF,
    )
    assert sorted(collect_rows(breaches)) == [
        (1, at("2025-03-01"), 101, at("2026-01-01")),
        (1, at("2026-06-01"), 109, None),
    ]


def test_detects_duplicate_charge_across_midnight_and_ignores_redelivered_rows(table):
    events = [
        (1, "01 23:59:00"),
        (1, "01 23:59:00"),
        (2, "02 00:01:00"),
        (3, "02 00:03:01"),
    ]
    charges = (
        make_purchase(1, transaction_id=id_, transacted_at=at(f"2025-01-{time}"))
        for id_, time in events
    )
    duplicates_df = duplicates.find_duplicate_charges(
        table("card_transaction", *charges)
    )
    assert collect_rows(
        duplicates_df, "transaction_id", "previous_id", "gap_seconds"
    ) == [(2, 1, 120)]


def test_occupation_filter_is_pushed_down_to_file_scan(
    spark, warehouse, awkward_folder
):
    debtors, code_list = read_tables(spark, awkward_folder, "debtor", "code_list")
    layouts.store_debtors_by_occupation(warehouse, debtors, code_list)
    debtor_table = layouts.store_debtors_by_occupation(warehouse, debtors, code_list)
    technicians = layouts.find_debtors_by_occupation(debtor_table, "téc")
    assert debtor_table.read().count() == debtors.count()
    assert set(collect_values(technicians, "occupation_upper")) == {"TÉCNICO"}
    assert "StringStartsWith(occupation_upper,TÉC)" in explain_plan(technicians)
