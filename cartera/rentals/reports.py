"""The four rental reports, formatted and sorted for display."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    lpad,
    upper,
)

from cartera.functions.amounts import exact_mean, apply_uplift
from cartera.functions.dates import (
    calendar_years_between,
    days_between,
    timestamp_ntz_literal,
    now,
)
from cartera.functions.formats import (
    DEFAULT_SEPARATOR,
    format_thousands,
    format_money,
    format_named_month_date,
)
from cartera.functions.text import empty_to_null, concat_ignore_nulls
from cartera.operators.ordering import sort_rows
from cartera.rentals.terms import FEE_INCREASE_RATE, tenure_status, type_description

LISTED_DISTRICTS = (82, 84, 87)
CUTOFF = "07-10-2026"

# Report labels. Downstream consumers match on them, so the truncated label must not change.
LOCATION_LABEL = "Propiedad ubicada en comuna "
OPEN_LEASE_LABEL = "PROPIEDAD ACTUALMENTE ARRENDADA"
TRUNCATED_OPEN_LEASE_LABEL = "PROPIEDAD ACTUALMENTE ARRENDAD"


def property_listing(
    properties: DataFrame,
    *,
    max_rent: int,
    districts: Sequence[int] = LISTED_DISTRICTS,
    rate: Decimal = FEE_INCREASE_RATE,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """List homes in ``districts`` below ``max_rent``, with the common fee increased by ``rate``.

    Rows are sorted by formatted fee (nulls last), then by formatted rent descending.
    """
    affordable = properties.filter(
        col("district_id").isin(list(districts))
        & col("bedrooms").isNotNull()
        & (col("rent") < max_rent)
    )
    listing = affordable.withColumn(
        "adjusted_fee", apply_uplift("common_fee", rate)
    ).select(
        "property_id",
        upper(empty_to_null("address")).alias("address"),
        *(
            format_money(name, 9, separator).alias(name)
            for name in ("rent", "common_fee", "adjusted_fee")
        ),
        concat_ignore_nulls(lit(LOCATION_LABEL), "district_id").alias("location"),
    )
    return listing.orderBy(asc_nulls_last("common_fee"), desc("rent"), "property_id")


def lease_tenure(
    leases: DataFrame,
    *,
    min_days: int,
    as_of: datetime | None = None,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Return leases lasting at least ``min_days``, longest first, with their tenure class.

    Open leases are measured up to ``as_of``, which defaults to now. ``years`` is rounded but the
    class uses the exact duration, so a 9.6-year lease shows 10 years without qualifying for a
    sale commitment.
    """
    eligible_leases = _filter_by_min_duration(leases, min_days, as_of or now())
    sorted_leases = sort_rows(eligible_leases, desc("span"), "property_id")
    return _tenure_report(
        sorted_leases.withColumn(
            "days", format_thousands("rounded_span", 5, separator)
        ),
        years=calendar_years_between("until", "started_at"),
        date_separator=". ",
        open_label=TRUNCATED_OPEN_LEASE_LABEL,
    )


def lease_tenure_at_cutoff(
    leases: DataFrame,
    *,
    min_days: int,
    cutoff: str = CUTOFF,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Like :func:`lease_tenure`, but with 365-day years and open leases ending at ``cutoff``.

    ``cutoff`` is a ``DD-MM-YYYY`` string, interpreted as the start of that day. Rows are sorted by
    the formatted ``days`` string, so durations that overflow the field come first.
    """
    eligible_leases = _filter_by_min_duration(leases, min_days, parse_cutoff(cutoff))
    formatted = eligible_leases.withColumn(
        "days", format_thousands("rounded_span", 4, separator)
    )
    return _tenure_report(
        sort_rows(formatted, desc("days"), "property_id"),
        years=col("span") / 365,
        date_separator=".",
        open_label=OPEN_LEASE_LABEL,
    )


def property_type_summary(
    properties: DataFrame, *, min_avg_rent: int, separator: str = DEFAULT_SEPARATOR
) -> DataFrame:
    """Return average fee and rent for property types whose average rent reaches ``min_avg_rent``.

    ``property_count`` counts non-null type codes, so it is 0 for the null-type group.
    """
    normalized = properties.withColumn("type_code", empty_to_null("type_code"))
    averages = normalized.groupBy("type_code").agg(
        exact_mean("common_fee").alias("mean_fee"),
        count("type_code").alias("property_count"),
        exact_mean("rent").alias("mean_rent"),
    )
    summary = averages.filter(col("mean_rent") >= min_avg_rent).select(
        "type_code",
        type_description().alias("description"),
        lpad(format_money("mean_fee", 9, separator), 20, " ").alias("avg_common_fee"),
        "property_count",
        lpad(format_money("mean_rent", 9, separator), 23, " ").alias("avg_rent"),
    )
    return summary.orderBy(asc_nulls_last("type_code"))


def parse_cutoff(text: str) -> datetime:
    try:
        return datetime.strptime(text, "%d-%m-%Y")
    except (TypeError, ValueError):
        raise ValueError(
            f"cutoff must be a valid day-month-year date, got {text!r}"
        ) from None


def _filter_by_min_duration(
    leases: DataFrame, min_days: int, default_end: datetime
) -> DataFrame:
    with_end = leases.withColumn(
        "until", coalesce("ended_at", timestamp_ntz_literal(default_end))
    )
    with_duration = with_end.withColumn("span", days_between("until", "started_at"))
    eligible_leases = with_duration.filter(col("span") >= min_days)
    return eligible_leases.withColumn("rounded_span", F.round("span").cast("long"))


def _tenure_report(
    leases: DataFrame, *, years: Column, date_separator: str, open_label: str
) -> DataFrame:
    end_date = format_named_month_date("ended_at", date_separator)
    return leases.select(
        "property_id",
        "tenant_id",
        format_named_month_date("started_at", date_separator).alias("start_date"),
        coalesce(end_date, lit(open_label)).alias("end_date"),
        "days",
        F.round(years).cast("long").alias("years"),
        tenure_status("span").alias("status"),
    )
