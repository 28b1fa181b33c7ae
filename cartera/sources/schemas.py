"""Declared schemas of the input tables.

Amounts are in whole currency units and timestamps have no time zone. The primary key is the first
column of ``rental_property``, ``doctor``, ``patient``, ``debtor`` and ``card``, and the first two
columns of ``code_list`` and ``doctor_specialty``. Any other column may be null or hold an orphaned
foreign key, and the remaining tables may contain duplicate rows.
"""

_NAME_FIELDS = (
    "check_digit STRING, given_name STRING, surname STRING, second_surname STRING"
)

SCHEMAS = {
    "code_list": "list_name STRING, code_id BIGINT, description STRING, system_code STRING",
    "rental_property": (
        "property_id BIGINT, address STRING, rent BIGINT, common_fee BIGINT, district_id BIGINT, "
        "bedrooms BIGINT, type_code STRING"
    ),
    "lease": (
        "property_id BIGINT, tenant_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ"
    ),
    "doctor": f"doctor_id BIGINT, {_NAME_FIELDS}, unit_id BIGINT, position_id BIGINT, base_salary BIGINT",
    "doctor_specialty": "doctor_id BIGINT, specialty_id BIGINT",
    "patient": f"patient_id BIGINT, {_NAME_FIELDS}, born_at TIMESTAMP_NTZ, plan_id BIGINT",
    "voucher": (
        "voucher_id BIGINT, doctor_id BIGINT, patient_id BIGINT, cost BIGINT, "
        "issued_at TIMESTAMP_NTZ, visit_time STRING, recorded_at TIMESTAMP_NTZ"
    ),
    "payment": "voucher_id BIGINT, amount BIGINT, paid_at TIMESTAMP_NTZ, bank_date STRING",
    "debtor": f"debtor_id BIGINT, {_NAME_FIELDS}, occupation_id BIGINT",
    "card": "card_id BIGINT, debtor_id BIGINT, credit_limit BIGINT",
    "card_transaction": (
        "card_id BIGINT, installment_count BIGINT, amount BIGINT, transacted_at TIMESTAMP_NTZ, "
        "branch_id BIGINT, transaction_id BIGINT"
    ),
    "installment": (
        "card_id BIGINT, installment_no BIGINT, amount BIGINT, due_at TIMESTAMP_NTZ, "
        "transaction_id BIGINT"
    ),
}
