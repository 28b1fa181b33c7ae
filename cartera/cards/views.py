"""The debtor exposure view and the session-scoped aliases it reads from."""

from collections.abc import Mapping

from cartera.functions.amounts import exact_mean_sql
from cartera.functions.columns import sql_string
from cartera.functions.formats import (
    DEFAULT_SEPARATOR,
    format_national_id_sql,
    format_numeric_date_sql,
)
from cartera.functions.text import FULL_NAME_SQL
from cartera.storage.warehouse import Warehouse

# The occupation keyword excluded from the view, and the placeholder for missing phone numbers.
EXCLUDED_KEYWORD = "INGENIERO"
MISSING_PHONE_LABEL = "SIN INFORMACION"

# The source tables and code list that the view reads.
EXPOSURE_SOURCES = ("debtor", "card", "installment", "occupation")


def is_included_occupation_sql(excluded_keyword: str) -> str:
    """Return a SQL predicate on ``description`` that matches occupations included in the view."""
    is_excluded = f"contains(upper(description), upper({sql_string(excluded_keyword)}))"
    return f"description <> '' AND NOT {is_excluded}"


def publish_session_aliases(
    warehouse: Warehouse, sources: Mapping[str, str]
) -> dict[str, str]:
    """Create a session-scoped view for each source and return the view names by source."""
    return {
        name: warehouse.publish_private(name, f"SELECT * FROM {source}")
        for name, source in sources.items()
    }


def debtor_exposure_query(
    sources: Mapping[str, str],
    *,
    excluded_keyword: str = EXCLUDED_KEYWORD,
    separator: str = DEFAULT_SEPARATOR,
) -> str:
    """Build the query for each debtor's installments and available credit, lowest credit first.

    Occupations containing the keyword (case-insensitive) are excluded. There is one row per
    debtor and credit limit: cards with equal limits are merged, and the limit is counted once.

    Installments are pre-aggregated by card before any join, so a card with a large share of the
    rows does not cause join skew.
    """
    return f"""
        WITH per_card AS (
            SELECT card_id,
                   count(installment_no) AS numbered,
                   count(amount) AS priced,
                   sum(amount) AS owed,
                   min(due_at) AS oldest
            FROM {sources["installment"]}
            GROUP BY card_id
        ),
        per_limit AS (
            SELECT debtor_id,
                   sum(numbered) AS installment_count,
                   {exact_mean_sql("sum(owed)", "sum(priced)")} AS mean_amount,
                   min(oldest) AS oldest,
                   credit_limit - sum(owed) AS available_credit
            FROM per_card
            JOIN {sources["card"]} USING (card_id)
            GROUP BY debtor_id, credit_limit
        )
        SELECT {format_national_id_sql("debtor_id", separator, trimmed=True)} AS national_id,
               upper({FULL_NAME_SQL}) AS debtor_name,
               installment_count,
               CAST(round(mean_amount) AS BIGINT) AS avg_installment,
               {format_numeric_date_sql("oldest")} AS oldest_due_date,
               {sql_string(MISSING_PHONE_LABEL)} AS phone,
               upper(description) AS occupation,
               available_credit
        FROM {sources["debtor"]}
        JOIN {sources["occupation"]} ON code_id = occupation_id
        JOIN per_limit USING (debtor_id)
        WHERE {is_included_occupation_sql(excluded_keyword)}
        ORDER BY available_credit NULLS LAST, national_id
    """
