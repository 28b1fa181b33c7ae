"""Occupancy metrics: rent roll, annual vacancy and monthly active leases."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from cartera.functions.amounts import or_zero, apply_uplift, total
from cartera.functions.dates import (
    timestamp_ntz_literal,
    epoch_month_to_date,
    epoch_month,
)
from cartera.rentals.terms import FEE_INCREASE_RATE, TENURE_CLASSES, is_lease_active


def district_rent_roll(
    properties: DataFrame,
    leases: DataFrame,
    *,
    as_of: datetime,
    rate: Decimal = FEE_INCREASE_RATE,
) -> DataFrame:
    """Summarize occupancy, leased rent, vacancy loss and fee increase revenue per district."""
    leased_ids = leases.filter(is_lease_active(as_of)).select("property_id").distinct()
    flagged = properties.join(
        leased_ids.withColumn("is_let", lit(True)), "property_id", "left"
    )
    is_leased = col("is_let").isNotNull()
    return flagged.groupBy("district_id").agg(
        count("*").alias("property_count"),
        count_if(is_leased).alias("leased_count"),
        total("rent", is_leased).alias("leased_rent"),
        total("rent", ~is_leased).alias("vacant_rent"),
        total(apply_uplift("common_fee", rate) - col("common_fee"), is_leased).alias(
            "fee_increase"
        ),
    )


def property_vacancy(
    properties: DataFrame, leases: DataFrame, *, year: int
) -> DataFrame:
    """Return each property's vacant days, vacancy count and longest vacancy in ``year``.

    A lease covers calendar days up to but excluding its end date. Leases with the same start day
    are aggregated first, so each window partition holds at most one row per day of the year.
    """
    year_start = date(year, 1, 1)
    days_in_year = (date(year + 1, 1, 1) - year_start).days
    leased_intervals = (
        leases.dropna(subset=["property_id", "started_at"])
        .select(
            "property_id",
            greatest(datediff("started_at", lit(year_start)), lit(0)).alias(
                "first_day"
            ),
            least(datediff("ended_at", lit(year_start)), lit(days_in_year)).alias(
                "end_day"
            ),
        )
        .filter("first_day < end_day")
        .groupBy("property_id", "first_day")
        .agg(F.max("end_day").alias("end_day"))
    )

    property_window = Window.partitionBy("property_id").orderBy("first_day")
    prev_max_end = F.max("end_day").over(
        property_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = greatest(col("first_day") - or_zero(prev_max_end), lit(0))
    gap_stats = (
        leased_intervals.withColumn("gap", gap)
        .groupBy("property_id")
        .agg(
            F.sum("gap").alias("gap_days"),
            count_if(col("gap") > 0).alias("gap_count"),
            F.max("gap").alias("longest_gap"),
            F.max("end_day").alias("last_end_day"),
        )
    )

    trailing_gap = (days_in_year - or_zero("last_end_day")).cast("long")
    return properties.join(gap_stats, "property_id", "left").select(
        "property_id",
        (or_zero("gap_days") + trailing_gap).alias("vacant_days"),
        (or_zero("gap_count") + (trailing_gap > 0).cast("long")).alias("vacant_spells"),
        greatest("longest_gap", trailing_gap).alias("longest_vacancy"),
    )


def monthly_active_leases(leases: DataFrame, *, as_of: datetime) -> DataFrame:
    """Count distinct active leases per tenure class on the first of each month up to ``as_of``.

    To avoid exploding leases into one row per month, each lease emits +1 in the month it enters
    a class and -1 in the month it leaves. The count is the running sum of these deltas.
    """
    monthly_deltas = (
        _tenure_class_intervals(leases.dropna(subset="started_at").distinct(), as_of)
        .select("status", posexplode(array("enters", "leaves")).alias("side", "month"))
        .groupBy("status", "month")
        .agg(F.sum(when(col("side") == 0, 1).otherwise(-1)).alias("change"))
    )
    status_window = Window.partitionBy("status").orderBy("month")
    running_counts = monthly_deltas.withColumns(
        {
            "lease_count": F.sum("change").over(status_window),
            "last_month": lead("month").over(status_window) - 1,
        }
    )
    monthly_counts = running_counts.filter("lease_count > 0").withColumn(
        "month", explode(sequence("month", "last_month"))
    )
    return monthly_counts.select(
        epoch_month_to_date("month").alias("month_start"), "status", "lease_count"
    )


def _tenure_class_intervals(leases: DataFrame, as_of: datetime) -> DataFrame:
    """Return the half-open month interval ``[enters, leaves)`` per lease and tenure class."""
    entry_months = {
        f"entry_{index}": _next_month_start(
            col("started_at") + lit(timedelta(days=days))
        )
        for index, days in enumerate(TENURE_CLASSES.values())
    }
    stop_month = least(
        _next_month_start(col("ended_at")),
        epoch_month(timestamp_ntz_literal(as_of)) + 1,
    )
    intervals = [
        struct(
            lit(status).alias("status"),
            col(start_col).alias("enters"),
            least(end_col, "stop").alias("leaves"),
        )
        for status, (start_col, end_col) in zip(
            TENURE_CLASSES, pairwise([*entry_months, "stop"])
        )
    ]
    with_bounds = leases.withColumns({**entry_months, "stop": stop_month})
    return with_bounds.select(inline(array(*intervals))).filter("enters < leaves")


def _next_month_start(timestamp: Column) -> Column:
    """Return the first epoch month that starts at or after ``timestamp``."""
    return epoch_month(timestamp - lit(timedelta(microseconds=1))) + 1
