"""Tenancy analysis: lease renewals, overlapping leases and survival curves."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    product,
    year,
)

from cartera.functions.dates import is_before, timestamp_ntz_literal, whole_days_between
from cartera.functions.text import empty_to_null
from cartera.operators.intervals import (
    merge_intervals,
    overlapping_intervals,
    drop_isolated_intervals,
)
from cartera.operators.skew import distinct_by, salted_join
from cartera.rentals.terms import TENURE_CLASSES, tenure_status

RENEWAL_GAP = timedelta(hours=24)

_TENANCY_KEYS = ["property_id", "tenant_id"]


def lease_renewal_tenure(
    leases: DataFrame, *, as_of: datetime, max_gap: timedelta = RENEWAL_GAP
) -> DataFrame:
    """Return one row per continuous tenancy, classified by its duration up to ``as_of``.

    A lease extends a tenancy of the same tenant and property if it starts at most ``max_gap``
    after the latest preceding end time.
    """
    lease_intervals = (
        distinct_by(leases.dropna(subset=[*_TENANCY_KEYS, "started_at"]), _TENANCY_KEYS)
        .select(
            *_TENANCY_KEYS,
            col("started_at").alias("tenancy_start"),
            least("ended_at", timestamp_ntz_literal(as_of)).alias("tenancy_end"),
            lit(1).alias("lease_count"),
        )
        .filter("tenancy_end > tenancy_start")
    )
    tenancies = merge_intervals(
        lease_intervals,
        _TENANCY_KEYS,
        "tenancy_start",
        "tenancy_end",
        gap=max_gap,
        totals=["lease_count"],
    )
    tenure_days = whole_days_between("tenancy_end", "tenancy_start")
    with_tenure = tenancies.withColumn("tenure_days", tenure_days)
    return with_tenure.withColumn("status", tenure_status("tenure_days"))


def upcoming_sale_commitments(
    leases: DataFrame,
    *,
    as_of: datetime,
    notice_period: timedelta = timedelta(days=365)
) -> DataFrame:
    """Return active tenancies that reach the sale commitment threshold within ``notice_period``.

    ``needs_renewal`` flags tenancies that qualify only if another lease is signed, because their
    existing leases, including future-dated ones, end before the due date.
    """
    commitment_tenure = lit(timedelta(days=max(TENURE_CLASSES.values())))
    tenancies = lease_renewal_tenure(leases, as_of=as_of + notice_period)
    is_active = (col("tenancy_start") < timestamp_ntz_literal(as_of)) & (
        col("tenancy_end") >= timestamp_ntz_literal(as_of)
    )
    with_due_date = tenancies.filter(is_active).withColumn(
        "due_at", col("tenancy_start") + commitment_tenure
    )
    upcoming = with_due_date.filter(
        (col("due_at") > timestamp_ntz_literal(as_of))
        & is_before("due_at", as_of + notice_period)
    )
    needs_renewal = (col("tenancy_end") < col("due_at")).alias("needs_renewal")
    return upcoming.select(*_TENANCY_KEYS, "tenancy_start", "due_at", needs_renewal)


def lease_overlaps(leases: DataFrame) -> DataFrame:
    """Return tenant pairs with overlapping leases on a property, and their first overlap time.

    Open leases are treated as unbounded, and adjacent leases do not overlap. Each tenant's leases
    are first merged per start year to avoid the cost of pairing them with each other.
    """
    valid_leases = (
        leases.dropna(subset=[*_TENANCY_KEYS, "started_at"])
        .withColumn(
            "ended_at", coalesce("ended_at", timestamp_ntz_literal(datetime.max))
        )
        .withColumn("year", year("started_at"))
        .filter("ended_at > started_at")
    )
    candidates = drop_isolated_intervals(
        valid_leases, ["property_id"], "started_at", "ended_at"
    )
    tenancies = merge_intervals(
        candidates, [*_TENANCY_KEYS, "year"], "started_at", "ended_at"
    ).drop("year")
    pairs = overlapping_intervals(tenancies, ["property_id"], "started_at", "ended_at")
    tenant_cols = "earlier.tenant_id", "later.tenant_id"
    return (
        pairs.filter("earlier.tenant_id <> later.tenant_id")
        .withColumns(
            {"tenant_a": least(*tenant_cols), "tenant_b": greatest(*tenant_cols)}
        )
        .groupBy("property_id", "tenant_a", "tenant_b")
        .agg(F.min("later.started_at").alias("first_overlap_at"))
    )


def lease_survival(
    leases: DataFrame, properties: DataFrame, *, as_of: datetime
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of lease duration per property type.

    Leases still active at ``as_of`` are right-censored: at risk up to their current duration but
    not counted as ended. The windows run over one row per type and duration in days.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    ended_at = col("ended_at")
    started_leases = leases.filter(
        (col("started_at") <= as_of_ts)
        & (ended_at.isNull() | (ended_at > col("started_at")))
    )
    property_types = properties.select(
        "property_id", empty_to_null("type_code").alias("type_code")
    )
    duration_counts = (
        salted_join(started_leases, property_types, ["property_id"])
        .distinct()
        .withColumn(
            "tenure_days", whole_days_between(least(ended_at, as_of_ts), "started_at")
        )
        .groupBy("type_code", "tenure_days")
        .agg(
            count("*").alias("leases"),
            count_if(ended_at <= as_of_ts).alias("ended_count"),
        )
    )

    type_window = Window.partitionBy("type_code")
    at_risk = F.sum("leases").over(type_window.orderBy(desc("tenure_days")))
    risk_table = duration_counts.select(
        "type_code", "tenure_days", at_risk.alias("at_risk"), "ended_count"
    )
    conditional_survival = 1 - col("ended_count") / col("at_risk")
    return risk_table.filter("ended_count > 0").withColumn(
        "survival",
        product(conditional_survival).over(type_window.orderBy("tenure_days")),
    )
