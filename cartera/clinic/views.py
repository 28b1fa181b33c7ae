"""The clinic's published views and the shared table aliases they read from.

They are written in SQL because only views defined by SQL text persist across sessions.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from cartera.clinic.terms import (
    CARE_KEYWORD,
    AFTER_HOURS_CUTOFF,
    AFTER_HOURS_BANDS,
    REPRICED_SYSTEMS,
    SALARY_RAISE,
)
from cartera.functions.amounts import Band, apply_uplift_sql, apply_tiered_uplift_sql
from cartera.functions.columns import sql_string
from cartera.functions.dates import in_year_sql
from cartera.functions.formats import (
    DEFAULT_SEPARATOR,
    format_national_id_sql,
    format_numeric_date_sql,
    format_prefixed_money_sql,
)
from cartera.functions.text import FULL_NAME_SQL
from cartera.sources.inputs import code_list_sql
from cartera.storage.warehouse import Warehouse

REPRICED_YEAR = 2025

# Source tables and code lists for each view.
RAISE_SOURCES = ("doctor", "job_position")
REPRICING_SOURCES = ("patient", "voucher", "health_plan", "health_system")


def doctor_raise_query(
    sources: Mapping[str, str],
    *,
    keyword: str = CARE_KEYWORD,
    rate: Decimal = SALARY_RAISE,
    separator: str = DEFAULT_SEPARATOR,
) -> str:
    """Build the query for the raised salaries of doctors whose position contains ``keyword``.

    Rows are sorted by raised salary, descending. The keyword match is case-insensitive but
    accent-sensitive.
    """
    return f"""
        SELECT {format_national_id_sql("doctor_id", separator)} AS national_id,
               description AS position_name,
               {format_prefixed_money_sql("base_salary", 8, separator)} AS salary,
               {format_prefixed_money_sql(apply_uplift_sql("base_salary", rate), 8, separator)} AS raised_salary
        FROM {sources["doctor"]}
        JOIN {sources["job_position"]} ON code_id = position_id
        WHERE contains(lower(description), lower({sql_string(keyword)}))
        ORDER BY raised_salary DESC, national_id
    """


def publish_doctor_raise(
    warehouse: Warehouse, doctor_table: str, code_list_table: str, **query_kwargs
) -> str:
    """Publish :func:`doctor_raise_query` over two catalog tables and return the view name."""
    sources = {
        "doctor": doctor_table,
        "job_position": f"({code_list_sql(code_list_table, 'job_position')})",
    }
    return warehouse.publish_view(
        "doctor_raise", doctor_raise_query(sources, **query_kwargs)
    )


def publish_aliases(
    warehouse: Warehouse, patient_table: str, voucher_table: str, code_list_table: str
) -> dict[str, str]:
    """Publish aliases for the source tables and code lists, and return their catalog names."""
    return {
        "patient": warehouse.publish_alias("patient", patient_table),
        "voucher": warehouse.publish_alias("voucher", voucher_table),
        **{
            name: warehouse.publish_view(name, code_list_sql(code_list_table, name))
            for name in ("health_plan", "health_system")
        },
    }


def after_hours_repricing_query(
    sources: Mapping[str, str],
    *,
    year: int = REPRICED_YEAR,
    after: str = AFTER_HOURS_CUTOFF,
    systems: Sequence[str] = REPRICED_SYSTEMS,
    bands: Sequence[Band] = AFTER_HOURS_BANDS,
    separator: str = DEFAULT_SEPARATOR,
) -> str:
    """Build the query for a year's after-hours consultations with a tiered cost uplift.

    Visit times are compared as strings, so an unpadded ``9:00`` counts as after hours; the visit
    time audit measures the impact. ``health_system`` holds the name of the patient's plan.

    Both sides of the voucher-patient join read directly from a shuffle, so adaptive query
    execution can split partitions skewed by patients with many vouchers.
    """
    return f"""
        WITH late_visit AS (
            SELECT * FROM {sources["voucher"]}
            WHERE visit_time > {sql_string(after)} AND {in_year_sql("issued_at", year)}
        ),
        repriced_patient AS (
            SELECT patient.*, nullif(plan.description, '') AS plan_name
            FROM {sources["patient"]} AS patient
            JOIN {sources["health_plan"]} AS plan ON plan.code_id = plan_id
            JOIN {sources["health_system"]} USING (system_code)
            WHERE system_code IN ({", ".join(map(sql_string, systems)) or "NULL"})
        )
        SELECT {format_national_id_sql("patient_id", separator)} AS national_id,
               {FULL_NAME_SQL} AS patient_name,
               plan_name AS health_system,
               {format_prefixed_money_sql("cost", 8, separator)} AS cost,
               visit_time,
               {format_numeric_date_sql("issued_at", "MM-yyyy")} AS visit_month,
               {format_prefixed_money_sql(apply_tiered_uplift_sql("cost", bands), 8, separator)} AS adjusted_cost
        FROM repriced_patient
        JOIN late_visit USING (patient_id)
    """


def publish_after_hours_repricing(
    warehouse: Warehouse, aliases: Mapping[str, str], **query_kwargs
) -> str:
    """Publish :func:`after_hours_repricing_query` over the aliases; returns the view's name."""
    query = after_hours_repricing_query(aliases, **query_kwargs)
    return warehouse.publish_view("after_hours_repricing", query)


def publish_monthly_billing(warehouse: Warehouse, voucher_table: str) -> str:
    """Publish a view of row count and total cost per issue month over the given table or alias."""
    query = f"""
        SELECT trunc(issued_at, 'month') AS month_start,
               count(*) AS voucher_rows,
               coalesce(sum(cost), 0) AS total_cost
        FROM {voucher_table}
        GROUP BY month_start
    """
    return warehouse.publish_view("monthly_billing", query)
