"""Tests for monthly card statements: duplicates, nulls, data skew and shuffle count.

All cards and amounts are synthetic test data.
"""

from datetime import date

import pytest

from cartera.cards.queries import card_monthly_statements
from cartera.operators.skew import HOT_KEY_ROWS
from cartera.plain_sql import load_plain_sql
from tests.support import (
    assert_matches_sql,
    at,
    explain_plan,
    collect_rows,
    settings,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

COMMON_FIELDS = {"card_id": 1, "amount": 10, "transaction_id": 1}
PURCHASE_ROW = {
    **COMMON_FIELDS,
    "transacted_at": at("2025-01-01"),
    "installment_count": 1,
    "branch_id": 1,
}
INSTALLMENT_ROW = {**COMMON_FIELDS, "due_at": at("2025-01-01"), "installment_no": 1}


def make_row_variants(row):
    """Return the row plus variants that each differ from it in one column."""
    timestamps = [at("2025-01-31 23:59:59"), at("2025-03-01"), at("2026-10-01"), None]
    alternatives = {
        name: timestamps if name.endswith("_at") else [0, -3, None] for name in row
    }
    return [
        row,
        *({**row, name: value} for name in row for value in alternatives[name]),
    ]


def test_unskewed_input_is_shuffled_and_sorted_once(spark, tmp_path):
    folder = write_inputs(
        tmp_path, card_transaction=[PURCHASE_ROW] * 2, installment=[INSTALLMENT_ROW] * 2
    )
    statements = card_monthly_statements(spark, folder)
    plan = explain_plan(statements)
    assert (plan.count(") Exchange\n"), plan.count(") Sort\n")) == (1, 1)
    assert collect_rows(statements) == [(1, date(2025, 1, 1), 10, 10, 0)]


@pytest.mark.parametrize("hot_key_rows, is_hot", [("20", True), ("1000000", False)])
def test_removes_only_exact_duplicates(spark, tmp_path, hot_key_rows, is_hot):
    purchases = make_row_variants(PURCHASE_ROW) * 2
    installments = make_row_variants(INSTALLMENT_ROW) * 3
    folder = write_inputs(
        tmp_path, files=3, card_transaction=purchases, installment=installments
    )
    with settings(spark, {HOT_KEY_ROWS: hot_key_rows}):
        statements = card_monthly_statements(spark, folder)
    assert ("HashAggregate" in explain_plan(statements)) == is_hot
    assert_matches_sql(statements, folder, load_plain_sql(card_monthly_statements))


def test_empty_inputs_produce_no_statements(spark, tmp_path):
    assert collect_rows(card_monthly_statements(spark, write_inputs(tmp_path))) == []
