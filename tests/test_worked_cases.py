"""Test jobs against hand-calculated results, covering each status, tie and boundary condition.

All people, cards and amounts are synthetic test data.
"""

from collections import Counter
from datetime import date

import pytest

from cartera.catalog import discover_queries
from tests.support import at, row_multiset, write_inputs

QUERIES = discover_queries()
JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
NOW = "2026-10-07 15:00:00"
A_SECOND_LATER = "2026-10-07 15:00:01"


def rows(columns, *values):
    """Build input rows from tuples, parsing strings in `*_at` columns as timestamps."""

    def parse_field(name, value):
        return name, at(value) if value and name.endswith("_at") else value

    return [dict(map(parse_field, columns.split(), row)) for row in values]


HEALTH_PLAN_CODES = rows(
    "list_name code_id system_code",
    *(
        ("health_plan", code, system)
        for code, system in enumerate(["I", "F", "f", ""], start=1)
    ),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return row_multiset(QUERIES[name](spark, write_inputs(tmp_path, **tables)))

    return run_query


def as_multiset(*expected):
    return Counter(expected)


def test_district_rent_roll(run):
    properties = rows(
        "property_id district_id rent common_fee",
        *[(1, 7, 100, 15), (2, 7, -20, -5), (3, 7, 400, 10), (4, 7, 3_000, 10)],
        (5, None, None, 10),
    )
    leases = rows(
        "property_id started_at ended_at",
        *[(1, NOW, None)] * 2,
        (2, "2020-01-01", A_SECOND_LATER),
        (3, "2020-01-01", NOW),
        (4, A_SECOND_LATER, None),
        (5, None, None),
        (9, NOW, None),
    )
    actual = run("district_rent_roll", rental_property=properties, lease=leases)
    assert actual == as_multiset((7, 4, 2, 80, 3_400, 2 - 1), (None, 1, 0, 0, 0, 0))


def test_property_stock_groups_empty_and_null_types_together(run):
    properties = rows("property_id type_code", (1, ""), (2, None), (3, "A"))
    actual = run("property_stock", rental_property=properties)
    assert actual == as_multiset((None, None, None, 2), (None, "A", None, 1))


def test_empty_system_code_does_not_match_in_join(run):
    code_list = [
        *HEALTH_PLAN_CODES,
        {"list_name": "health_system", "code_id": 1, "system_code": ""},
    ]
    assert not run(
        "patient_cover", patient=rows("patient_id plan_id", (1, 4)), code_list=code_list
    )


def test_upcoming_sale_commitments(run):
    start, due = "2017-01-03", "2027-01-01"
    leases = rows(
        "property_id tenant_id started_at ended_at",
        (1, 1, start, None),
        (2, 1, start, "2026-12-31 23:59:59"),
        (3, 1, start, "2026-12-01"),
        (3, 1, "2026-12-02", due),
        (4, 1, start, "2026-10-01"),
        (5, 1, "2018-01-01", None),
    )
    expected = (
        (property_id, 1, at(start), at(due), property_id == 2)
        for property_id in (1, 2, 3)
    )
    assert run("upcoming_sale_commitments", lease=leases) == as_multiset(*expected)


def test_paid_vouchers_by_month(run):
    vouchers = rows(
        "voucher_id doctor_id issued_at cost",
        *[(1, 1, "2025-01-31 23:59:59", 10)] * 2,
        (None, 1, "2025-01-01", 5),
        (2, 1, "2025-02-01", None),
        (3, None, None, 7),
    )
    payments = rows("voucher_id amount", (1, 0), (1, 4), (2, None), (None, 5))
    assert run(
        "paid_vouchers_by_month", voucher=vouchers, payment=payments
    ) == as_multiset(
        (1, JANUARY, 3, 25, 2, 20), (1, FEBRUARY, 1, 0, 1, 0), (None, None, 1, 7, 0, 0)
    )


def test_visit_time_audit(run):
    times = ["17:15", "17:16", "9:00", " 19:00 ", "24:00", "12:60", "18.30", "  ", None]
    vouchers = rows("visit_time cost", *((time, 2**n) for n, time in enumerate(times)))
    vouchers += rows("visit_time issued_at", ("23:59", "2025-01-01"))
    assert run("visit_time_audit", voucher=vouchers) == as_multiset(
        (None, "regular", False, 1, 1),
        (None, "late", True, 1, 2),
        (None, "regular", True, 1, 4),
        (None, "late", False, 1, 8),
        (None, "invalid", True, 2, 16 + 64),
        (None, "invalid", False, 1, 32),
        (None, "missing", False, 2, 128 + 256),
        (2025, "late", True, 1, 0),
    )


def test_voucher_reconciliation(run):
    vouchers = rows(
        "voucher_id cost recorded_at",
        (2, None, None),
        *[(3, 9, None), (3, None, "2025-01-01")],
        *[(4, 10, "2025-01-02"), (4, 5, "2025-01-02"), (4, 99, "2025-01-01")],
        *[(5, 10, None), (6, 10, None), (6, 10, None), (None, 1, None)],
    )
    payments = rows(
        "voucher_id amount",
        (1, 8),
        (3, None),
        (4, 9),
        (4, 9),
        (5, 11),
        (6, 12),
        (6, -2),
        (None, 1),
    )
    assert run(
        "voucher_reconciliation", voucher=vouchers, payment=payments
    ) == as_multiset(
        (1, None, 1, 8, "orphan"),
        (2, None, 0, 0, "unpaid"),
        (3, None, 1, 0, "unpriced"),
        (4, 10, 1, 9, "short"),
        (5, 10, 1, 11, "over"),
        (6, 10, 2, 10, "settled"),
    )


def test_unpaid_voucher_aging(run):
    issued_at_by_age = {
        -1: "2026-10-08",
        30: "2026-09-07",
        31: "2026-09-06 23:59:59",
        90: "2026-07-09",
        91: "2026-07-08",
        365: "2025-10-07",
        366: "2025-10-06",
        645: "2024-12-31 23:59:59",
    }
    columns = "voucher_id patient_id issued_at cost"
    vouchers = rows(
        columns, *((1, 1, time, days) for days, time in issued_at_by_age.items())
    )
    vouchers += rows(columns, (2, 9, None, 5), (3, 1, None, 5), (None, 1, None, 5))
    tables = {
        "patient": rows("patient_id plan_id", (1, 77)),
        "payment": [{"voucher_id": 3}],
    }
    assert run("unpaid_voucher_aging", voucher=vouchers, **tables) == as_multiset(
        (77, "0-30", 2, 29, 29),
        (77, "31-90", 2, 121, 121),
        (77, "91-365", 2, 456, 456),
        (77, "over 365", 2, 1_011, 366),
        (None, "undated", 1, 5, 0),
    )


def test_specialty_loss_allocation(run):
    vouchers = rows(
        "voucher_id doctor_id cost",
        *[(1, 1, 50), (1, 1, 51), (2, 2, -7), (3, 3, 4), (4, None, 6), (5, 5, None)],
        *[(6, 1, 1_000), (None, 1, 1_000)],
    )
    doctor_specialties = rows(
        "doctor_id specialty_id", (1, 3), (1, 1), (1, 2), (2, 2), (2, 3), (5, 5), (6, 6)
    )
    tables = {"doctor_specialty": doctor_specialties, "payment": [{"voucher_id": 6}]}
    assert run("specialty_loss_allocation", voucher=vouchers, **tables) == as_multiset(
        (1, 101, 35), (2, 94, 33 - 4), (3, 94, 33 - 3), (5, 0, 0), (None, 10, 10)
    )


def test_unit_revenue_rollup(run):
    vouchers = rows(
        "doctor_id patient_id issued_at cost",
        *[(1, 1, "2025-01-01", 1)] * 2,
        *[(1, 1, "2025-02-01", 10), (9, None, "2025-02-01", None), (1, 2, None, 99)],
    )
    actual = run(
        "unit_revenue_rollup",
        voucher=vouchers,
        doctor=rows("doctor_id unit_id", (1, 4)),
    )
    assert actual == as_multiset(
        ("month", 2025, 4, 1, 2, 2, 1),
        ("month", 2025, 4, 2, 1, 10, 1),
        ("month", 2025, None, 2, 1, 0, 0),
        ("unit", 2025, 4, None, 3, 12, 1),
        ("unit", 2025, None, None, 1, 0, 0),
        ("year", 2025, None, None, 4, 12, 1),
        ("total", None, None, None, 4, 12, 1),
    )


def test_top_doctors_per_unit(run):
    revenues = {1: 9, 2: 9, 3: 5, 4: 5, 5: 4, 6: None, 7: 99, 8: 99, 9: 99}
    doctors = rows(
        "doctor_id unit_id position_id",
        *((n, 1, 200) for n in (1, 2, 3, 4, 5, 10)),
        *[(6, 2, 200), (7, 1, 100), (8, 1, None), (9, None, 200)],
    )
    columns = "doctor_id cost issued_at"
    vouchers = rows(
        columns, *((*item, "2025-12-31 23:59:59") for item in revenues.items())
    )
    vouchers += rows(
        columns, (1, 3, "2024-01-01"), (10, 50, "2024-01-01"), (5, 50, "2026-01-01")
    )
    assert run("top_doctors_per_unit", voucher=vouchers, doctor=doctors) == as_multiset(
        *[
            (1, 1, 1, 9, 3, 32),
            (1, 2, 1, 9, 0, 32),
            (1, 3, 3, 5, 0, 32),
            (1, 4, 3, 5, 0, 32),
        ],
        (2, 6, 1, 0, 0, 0),
    )


def test_unit_raise_budget(run):
    names = enumerate(["De ATENCIÓN", "atencion", "atencio\u0301n"])
    positions = rows(
        "code_id description list_name", *((*name, "job_position") for name in names)
    )
    doctors = rows(
        "doctor_id unit_id position_id base_salary",
        *[
            (1, 1, 0, 50),
            (2, 1, 0, None),
            (3, 1, 1, 100),
            (4, 1, 2, 100),
            (5, None, 0, -10),
        ],
    )
    vouchers = rows(
        "doctor_id cost issued_at", *[(3, 7, "2025-01-01")] * 2, (1, 9, "2024-12-31")
    )
    actual = run(
        "unit_raise_budget", doctor=doctors, voucher=vouchers, code_list=positions
    )
    assert actual == as_multiset((1, 4, 250, 2, 8, 14), (None, 1, -10, 1, -2, 0))


def test_after_hours_impact(run):
    vouchers = rows(
        "patient_id cost issued_at visit_time",
        *((1, cost, "2025-01-01", "9:00") for cost in (None, 14_999, 15_010, 25_000)),
        (2, 25_003, "2025-03-01", "17:16"),
        (2, 30_000, "2026-01-01", "18:00"),
        *[(2, 30_000, "2025-03-01", "17:15"), (3, 30_000, "2025-03-01", "18:00")],
        (2, 30_000, None, "18:00"),
    )
    patients = rows("patient_id plan_id", (1, 1), (2, 2), (3, 3))
    assert run(
        "after_hours_impact",
        voucher=vouchers,
        patient=patients,
        code_list=HEALTH_PLAN_CODES,
    ) == as_multiset(
        (JANUARY, 4, 2_252 + 3_750, 0, 0, 6_002),
        (MARCH, 0, 0, 1, 5_001, 11_003),
        (date(2026, 1, 1), 0, 0, 1, 6_000, 6_000),
    )


def test_usage_by_age_band(run):
    patients = rows(
        "patient_id plan_id born_at",
        *[(1, 1, "2016-10-07 23:00"), (2, 1, "2006-10-08"), (3, 1, "2016-10-08")],
        *[(4, 4, "2026-10-08"), (5, 99, None)],
    )
    vouchers = rows(
        "patient_id cost issued_at",
        *[(1, 5, "2025-01-01"), (1, None, "2025-01-01")],
        *[(2, 9, "2026-01-01"), (9, 9, "2025-01-01")],
    )
    assert run(
        "usage_by_age_band",
        patient=patients,
        voucher=vouchers,
        code_list=HEALTH_PLAN_CODES,
    ) == as_multiset(
        ("I", 10, 2, 1, 2, 5, 2.5), ("I", 0, 1, 0, 0, 0, 0), (None, None, 2, 0, 0, 0, 0)
    )


def test_patient_return_visits(run):
    vouchers = rows(
        "patient_id doctor_id issued_at",
        *[(1, 1, "2025-01-01"), (1, 1, "2025-01-01 10:00"), (1, 2, "2025-01-02")],
        *[(1, 1, "2025-01-31 23:00"), (1, 1, "2025-03-03")],
        *[(2, 2, "2025-01-01"), (2, 3, "2025-01-01 09:00"), (2, None, "2025-01-02")],
    )
    actual = run("patient_return_visits", voucher=vouchers)
    assert actual == as_multiset((1, 3, 1, 1), (2, 2, 1, 0), (3, 1, 0, 0))


def test_payment_delay_by_month(run):
    vouchers = rows(
        "voucher_id issued_at", *((n, "2025-01-01 12:00") for n in (1, *range(1, 7)))
    )
    payments = rows(
        "voucher_id paid_at",
        *[
            (1, "2025-01-01 23:59"),
            (1, "2025-06-01"),
            (2, "2024-12-01"),
            (3, "2025-01-02"),
        ],
        *[(4, "2025-01-31 23:59"), (5, "2025-02-01"), (6, None)],
    )
    actual = run("payment_delay_by_month", voucher=vouchers, payment=payments)
    assert actual == as_multiset((JANUARY, 6, 2, 2, 1))


def test_split_usage_people(run):
    names = enumerate(["Ana", "Ana", "Eva", "Eva", "Luz"], start=1)
    patients = rows(
        "patient_id given_name surname born_at", *((*n, "Soto", NOW) for n in names)
    )
    visits = (
        (*visit, 10, "2025-01-01")
        for visit in enumerate([1, 1, 2, 3, 4, 5, 5, 5, 5, 5])
    )
    vouchers = rows("voucher_id patient_id cost issued_at", *visits)
    actual = run("split_usage_people", patient=patients, voucher=vouchers)
    assert actual == as_multiset((1, 2, 1, 3, 30, 2))


CARDS = rows(
    "card_id debtor_id credit_limit",
    (1, 1, 100),
    (2, 1, 100),
    (3, 2, None),
    (4, None, 5),
)
INSTALLMENTS = rows(
    "card_id amount due_at",
    *[(1, 150, A_SECOND_LATER)] * 2,
    *[
        (1, 50, "2027-01-01"),
        (2, 9, NOW),
        (2, 9, None),
        (3, 1, "2027-01-01"),
        (9, 9, "2027-01-01"),
    ],
)


def test_card_available_credit(run):
    assert run(
        "card_available_credit", card=CARDS, installment=INSTALLMENTS
    ) == as_multiset(
        (1, 1, 100, 200, at(A_SECOND_LATER), -100, 200),
        (2, 1, 100, 0, None, 100, 200),
        (3, 2, None, 1, at("2027-01-01"), None, 1),
        (4, None, 5, 0, None, 5, None),
    )


def test_occupation_exposure(run):
    debtors = rows("debtor_id occupation_id", (1, 7), (2, None), (3, 7))
    actual = run(
        "occupation_exposure", debtor=debtors, card=CARDS, installment=INSTALLMENTS
    )
    assert actual == as_multiset((7, 2, 2, 200, 200, 0), (None, 1, 1, 0, 1, 1))


def test_merged_limit_audit_includes_only_debtors_in_view(run):
    names = enumerate(["Ingeniera", "bioingeniero", ""])
    actual = run(
        "merged_limit_audit",
        code_list=rows(
            "code_id description list_name", *((*name, "occupation") for name in names)
        ),
        debtor=rows("debtor_id occupation_id", *((n, n) for n in range(4))),
        card=rows(
            "card_id debtor_id credit_limit", *((n, n // 4, 100) for n in range(20))
        ),
        installment=[{"card_id": n} for n in range(20) if n % 4] * 2,
    )
    assert actual == as_multiset((0, 100, 3, 200))


def test_installment_reconciliation(run):
    purchases = rows(
        "transaction_id installment_count amount",
        *[
            (2, 1, 10),
            (3, 2, 99),
            (4, 1, 11),
            (5, 1, 9),
            (5, 0, 10),
            (6, 0, -5),
            (7, None, None),
        ],
        *[(8, 0, 10), (None, 1, 10)],
    )
    installments = rows(
        "transaction_id amount", *((n, 10) for n in (1, 3, 4, 5, 5, 7, 8, None))
    )
    assert run(
        "installment_reconciliation",
        card_transaction=purchases,
        installment=installments,
    ) == as_multiset(
        (1, None, 1, None, 10, "orphan"),
        (2, 1, 0, 10, 0, "missing"),
        (3, 2, 1, 99, 10, "count"),
        (4, 1, 1, 11, 10, "amount"),
        (8, 0, 1, 10, 10, "count"),
    )


def test_installment_due_calendar(run):
    purchases = rows(
        "transaction_id transacted_at",
        (1, "2025-01-31"),
        (1, "2025-02-01"),
        (2, None),
        (None, NOW),
    )
    installments = rows(
        "transaction_id due_at amount",
        *[(1, "2025-02-05", 10), (1, "2025-02-05", 10), (1, "2025-02-06", None)],
        *[
            (1, "2025-03-05", 7),
            (1, None, 9),
            (2, "2025-03-05", 9),
            (None, "2025-03-05", 9),
        ],
    )
    actual = run(
        "installment_due_calendar", card_transaction=purchases, installment=installments
    )
    assert actual == as_multiset(
        (JANUARY, FEBRUARY, 2, 10, 7), (JANUARY, MARCH, 1, 7, 0)
    )


def test_card_monthly_statements(run):
    purchases = rows(
        "card_id amount transacted_at",
        *[(1, 100, "2025-01-01"), (1, 100, "2025-01-01"), (1, -30, "2025-01-31")],
        *[(1, None, "2025-02-01"), (1, 9, "2026-10-01"), (None, 9, "2025-01-01")],
    )
    installments = rows(
        "card_id amount due_at",
        *[(1, 80, "2025-03-01")] * 2,
        (2, 5, "2026-09-30 23:59"),
    )
    assert run(
        "card_monthly_statements", card_transaction=purchases, installment=installments
    ) == as_multiset(
        (1, JANUARY, 70, 0, 70), (1, MARCH, 0, 80, -10), (2, date(2026, 9, 1), 0, 5, -5)
    )


def test_branch_adjustment_summary(run):
    purchases = rows(
        "branch_id card_id amount",
        *[(1, 1, 199_999), (1, 1, 200_010), (1, 1, 200_010), (1, None, 300_000)],
        *[(None, 1, 300_001), (None, 2, 500_000), (1, 1, 500_001)],
    )
    assert run("branch_adjustment_summary", card_transaction=purchases) == as_multiset(
        (1, 5, 3, 1, 700_020, 35_002, 35_002 / 91_002),
        (None, 7, 2, 2, 800_001, 56_000, 56_000 / 91_002),
        (1, 0, 1, 1, 500_001, 0, 0),
    )


def test_relationship_audit(run):
    actual = run(
        "relationship_audit",
        voucher=rows("voucher_id", (1,), (1,), (None,)),
        payment=rows("voucher_id", (1,), (2,), (2,), (3,), (None,)),
        doctor=rows("doctor_id unit_id position_id", (1, 1, 1)),
        code_list=rows("list_name code_id", ("unit", 1)),
    )
    assert actual.total() == 15
    assert {row for row in actual if row[1]} == {
        ("payment.voucher_id", 5, 1, 3, 2),
        ("voucher.doctor_id", 3, 3, 0, 0),
        ("voucher.patient_id", 3, 3, 0, 0),
        ("doctor.unit_id", 1, 0, 0, 0),
        ("doctor.position_id", 1, 0, 1, 1),
    }
