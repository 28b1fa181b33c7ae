"""Tests for the rental jobs, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from cartera.functions.dates import now
from cartera.rentals import occupancy, pricing, reports, tenancies
from cartera.standing import AS_OF
from tests.support import at, collect_rows, collect_values


def lease(start, end, tenant=1, property_id=1):
    timestamps = {"started_at": start and at(start), "ended_at": end and at(end)}
    return {"property_id": property_id, "tenant_id": tenant, **timestamps}


def lasting(days):
    return {
        "started_at": at("1990-08-05"),
        "ended_at": at("1990-08-05") + timedelta(days=days),
    }


def test_property_listing_applies_parameters_and_sorts_null_fees_last(table):
    base_row = {"district_id": 5, "bedrooms": 1, "rent": 99}
    properties = table(
        "rental_property",
        base_row | {"property_id": 1},
        base_row | {"property_id": 2, "common_fee": 1_001},
        base_row | {"property_id": 3, "rent": 100},
        base_row | {"property_id": 4, "bedrooms": None},
        base_row | {"property_id": 5, "district_id": 82},
    )
    listing = reports.property_listing(
        properties, max_rent=100, districts=[5], rate=Decimal("0.5")
    )
    assert collect_rows(listing, "property_id", "adjusted_fee", "location") == [
        (2, "       $1.502", "Propiedad ubicada en comuna 5"),
        (1, None, "Propiedad ubicada en comuna 5"),
    ]


def test_lease_tenure_rounds_years_but_derives_status_from_unrounded_duration(table):
    leases = table("lease", *map(lasting, [364.9, 1_824.9, 1_825, 3_649, 3_650]))
    report = reports.lease_tenure(leases, min_days=365, as_of=AS_OF)
    assert collect_rows(report, "days", "years", "status") == [
        ("  3.650", 10, "COMPROMISO DE VENTA"),
        ("  3.649", 10, "CLIENTE ANTIGUO"),
        ("  1.825", 5, "CLIENTE ANTIGUO"),
        ("  1.825", 5, "CLIENTE NUEVO"),
    ]


def test_open_lease_tenure_is_measured_to_current_time_by_default(table):
    leases = table("lease", {"started_at": now() - timedelta(days=400)})
    assert collect_rows(
        reports.lease_tenure(leases, min_days=1), "end_date", "days"
    ) == [("PROPIEDAD ACTUALMENTE ARRENDAD", "    400")]


def test_tenure_at_cutoff_sorts_overflowing_day_counts_first(table):
    leases = table("lease", lasting(9_999), lasting(10_000), lease("2020-01-01", None))
    report = reports.lease_tenure_at_cutoff(leases, min_days=1, cutoff="1-2-2020")
    assert collect_rows(report, "start_date", "end_date", "days") == [
        ("05.ago.1990", "21.dic.2017", "######"),
        ("05.ago.1990", "20.dic.2017", " 9.999"),
        ("01.ene.2020", "PROPIEDAD ACTUALMENTE ARRENDADA", "    31"),
    ]


@pytest.mark.parametrize("cutoff", ["31-04-2025", "2026-10-07", "", None])
def test_invalid_cutoff_date_is_rejected(table, cutoff):
    with pytest.raises(ValueError, match="day-month-year"):
        reports.lease_tenure_at_cutoff(table("lease"), min_days=1, cutoff=cutoff)


def test_null_and_empty_property_types_form_one_group_with_zero_count(table):
    properties = table("rental_property", {"rent": 10}, {"rent": 11, "type_code": ""})
    summary = reports.property_type_summary(properties, min_avg_rent=10)
    assert collect_rows(summary) == [(None, None, None, 0, "$11".rjust(23))]
    assert (
        collect_rows(reports.property_type_summary(properties, min_avg_rent=11)) == []
    )


def test_vacancy_counts_gaps_before_between_and_after_leases(table):
    properties = table("rental_property", {"property_id": 1}, {"property_id": 2})
    leases = table(
        "lease",
        lease("2024-01-11", "2024-03-01 18:00"),
        lease("2024-02-01", "2024-02-05"),
        lease("2024-03-21", "2024-12-27"),
        lease(None, None, property_id=2),
    )
    vacancy = occupancy.property_vacancy(properties, leases, year=2024)
    assert sorted(collect_rows(vacancy)) == [(1, 10 + 20 + 5, 3, 20), (2, 366, 1, 366)]


def test_monthly_active_leases_uses_inclusive_start_and_exclusive_end(table):
    leases = table(
        "lease", lease("2025-01-01", "2025-03-01"), lease("2025-01-01 00:00:01", None)
    )
    monthly_counts = occupancy.monthly_active_leases(leases, as_of=at("2025-03-15"))
    assert sorted(collect_rows(monthly_counts, "month_start", "lease_count")) == [
        (date(2025, 1, 1), 1),
        (date(2025, 2, 1), 2),
        (date(2025, 3, 1), 1),
    ]


def test_renewals_within_one_day_merge_into_one_tenancy(table):
    leases = table(
        "lease",
        lease("2010-01-01", "2013-01-01"),
        lease("2013-01-02", "2016-01-01"),
        lease("2016-01-02 00:00:01", "2017-01-01"),
    )
    tenure = tenancies.lease_renewal_tenure(leases, as_of=AS_OF).orderBy(
        "tenancy_start"
    )
    assert collect_rows(tenure, "lease_count", "status") == [
        (2, "CLIENTE ANTIGUO"),
        (1, "CLIENTE NUEVO"),
    ]


def test_upcoming_sale_commitments_include_only_active_tenancies_nearing_ten_years(
    table,
):
    leases = table(
        "lease",
        lease("2017-01-01", "2020-01-01", tenant=1),
        lease("2020-01-01", None, tenant=1),
        lease("2017-01-01", "2026-10-01", tenant=2),
        lease("2016-01-01", None, tenant=3),
        lease("2018-01-01", None, tenant=4),
    )
    upcoming = tenancies.upcoming_sale_commitments(leases, as_of=AS_OF)
    assert collect_rows(upcoming, "tenant_id", "due_at") == [(1, at("2026-12-30"))]


def test_lease_overlaps_ignores_adjacent_leases_and_treats_null_end_as_unbounded(table):
    leases = table(
        "lease",
        lease("2020-01-01", "2021-01-01", tenant=3),
        lease("2021-01-01", None, tenant=2),
        lease("2090-01-01", "2091-01-01", tenant=1),
        lease("2080-01-01", "2081-01-01", tenant=1),
    )
    assert collect_rows(tenancies.lease_overlaps(leases)) == [
        (1, 1, 2, at("2080-01-01"))
    ]


def test_lease_survival_treats_active_leases_as_censored(table):
    leases = table(
        "lease",
        lease("2025-01-01", "2025-01-11"),
        lease("2025-01-01", "2025-01-31"),
        lease("2025-02-09", "2030-01-01"),
    )
    properties = table("rental_property", {"property_id": 1, "type_code": "A"})
    curve = tenancies.lease_survival(leases, properties, as_of=at("2025-03-01"))
    assert sorted(collect_rows(curve)) == [
        ("A", 10, 3, 1, pytest.approx(2 / 3)),
        ("A", 30, 1, 1, 0),
    ]


def test_rent_exactly_at_threshold_is_not_underpriced(table):
    base_row = {"district_id": 1, "bedrooms": 1, "type_code": "A"}
    rents = [79, 80, 99, 101, 500, 500]
    properties = table(
        "rental_property", *(base_row | {"property_id": r, "rent": r} for r in rents)
    )
    assert collect_values(pricing.underpriced_properties(properties), "rent") == [79]
