"""Test sketch estimates against exact results and evaluate models on held-out data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when, xxhash64

from cartera.cards import queries as cards
from cartera.cards.segments import segment_debtors
from cartera.cards.unusual import detect_unusual_transactions
from cartera.clinic import queries as clinic
from cartera.clinic.forecasts import forecast_patient_usage, predict_nonpayment_risk
from cartera.rentals.pricing import rent_estimate
from cartera.sources.inputs import read_table, read_tables
from tests.support import assert_matches_sql, at, collect_rows, run_sql, collect_values

NEW_YEAR = at("2026-01-01")


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_patients_per_unit_is_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT unit_id, year(issued_at), count(*), count(DISTINCT patient_id)
        FROM voucher JOIN doctor USING (doctor_id)
        WHERE patient_id IS NOT NULL AND issued_at IS NOT NULL AND unit_id IS NOT NULL
        GROUP BY unit_id, ROLLUP (year(issued_at))
        """,
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(clinic.approx_patients_per_unit(spark, folder))
    }
    assert estimates == {row[:3]: approx_count(row[3]) for row in collect_rows(exact)}


def test_approx_active_cards_is_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        """
        WITH used AS (
            SELECT branch_id, date_trunc('month', transacted_at)::DATE AS used_in, card_id
            FROM card_transaction WHERE card_id IS NOT NULL
        )
        SELECT branch_id, shown, count(DISTINCT card_id) FILTER (used_in = shown),
               count(DISTINCT card_id)
        FROM (SELECT DISTINCT branch_id, used_in AS shown FROM used) JOIN used USING (branch_id)
        WHERE date_diff('month', used_in, shown) BETWEEN 0 AND 11
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(cards.approx_active_cards(spark, folder))
    }
    assert estimates == {
        row[:2]: (approx_count(row[2]), approx_count(row[3]))
        for row in collect_rows(exact)
    }


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    query = "SELECT branch_id, list(amount ORDER BY amount) FROM card_transaction WHERE amount > 0"
    amounts = dict(collect_rows(run_sql(folder, f"{query} GROUP BY ALL")))
    result = collect_rows(cards.approx_amount_percentiles(spark, folder))
    assert {row[:2] for row in result} == {
        (branch, len(values)) for branch, values in amounts.items()
    }
    for branch, count, *percentiles in result:
        for quantile, percentile in zip((0.5, 0.9, 0.99), percentiles):
            ranks = np.flatnonzero(np.array(amounts[branch]) == percentile) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_heavy_hitters_include_all_frequent_cards_and_exclude_rare_cards(spark, folder):
    query = "SELECT card_id, count(*) FROM installment WHERE card_id IS NOT NULL GROUP BY ALL"
    exact = dict(collect_rows(run_sql(folder, query)))
    total = sum(exact.values())
    heavy_hitters = collect_rows(cards.approx_heavy_cards(spark, folder))
    assert {row[0] for row in heavy_hitters} >= {
        card for card in exact if exact[card] * 1_000 >= total
    }
    for card, estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert abs(estimate - exact[card]) <= total / 2_000 <= exact[card]


def test_rent_estimate_beats_median_baseline_on_holdout(spark, sample_folder):
    properties = read_table(spark, sample_folder, "rental_property")
    is_holdout = xxhash64("property_id") % 4 == 0
    estimates = rent_estimate(
        properties.withColumn("rent", when(~is_holdout, col("rent")))
    )
    holdout = properties.where(is_holdout & (col("rent") > 0))
    result = holdout.join(estimates.drop("rent"), "property_id").toPandas()
    mae = (result.rent - result.estimated_rent).abs().mean()
    assert mae <= 0.7 * (result.rent - result.rent.median()).abs().mean()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_rent_estimate_fits_high_cardinality_districts(table):
    rng = random.Random(0)
    rents = list(enumerate(rng.sample(range(100_000, 900_000), 5_000))) * 3
    rows = (
        {"district_id": n, "rent": rent, "bedrooms": rng.randrange(4)}
        for n, rent in rents
    )
    result = rent_estimate(table("rental_property", *rows)).toPandas()
    mae = (result.rent - result.estimated_rent).abs().mean()
    assert mae <= 0.01 * (result.rent - result.rent.median()).abs().mean()


def test_every_property_gets_a_positive_estimate_from_features_only(table):
    priced = [{"district_id": 1, "rent": 100}, {"district_id": 2, "rent": 400}]
    unpriced = [
        {"district_id": 1, "rent": -5},
        {"district_id": 9, "type_code": "Z"},
        {},
    ]
    properties = table("rental_property", *priced, *unpriced)
    estimates = collect_values(rent_estimate(properties), "estimated_rent")
    assert estimates == pytest.approx([100, 400, 100, 200, 200], rel=0.01)
    unlabelled = rent_estimate(table("rental_property", *unpriced))
    assert collect_values(unlabelled, "estimated_rent") == [None] * 3


def test_nonpayment_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_folder
):
    scored = clinic.voucher_nonpayment_risk(spark, sample_folder).toPandas()
    unpaid = scored.unpaid.sum()
    paid = (~scored.unpaid).sum()
    auc = (scored.risk.rank()[scored.unpaid].sum() - unpaid * (unpaid + 1) / 2) / (
        unpaid * paid
    )
    assert auc >= 0.6
    assert abs(scored.risk.mean() - scored.unpaid.mean()) <= 0.07


def test_scores_every_holdout_voucher_without_label_leakage(spark, awkward_folder):
    vouchers, payments, patients = read_tables(
        spark, awkward_folder, "voucher", "payment", "patient"
    )
    scored = predict_nonpayment_risk(vouchers, payments, patients, score_from=NEW_YEAR)
    assert_matches_sql(
        scored.drop("risk"),
        awkward_folder,
        """
        SELECT voucher_id, min(issued_at) AS issued_at, count(payment.voucher_id) = 0 AS unpaid
        FROM voucher LEFT JOIN payment USING (voucher_id)
        WHERE voucher_id IS NOT NULL GROUP BY voucher_id HAVING year(min(issued_at)) >= 2026
        """,
    )
    risks = dict(collect_rows(scored, "voucher_id", "risk"))
    assert all(0 <= risk <= 1 for risk in risks.values())

    training_payments = payments.join(scored, "voucher_id", "left_anti")
    rescored = predict_nonpayment_risk(
        vouchers, training_payments, patients, score_from=NEW_YEAR
    )
    assert dict(collect_rows(rescored, "voucher_id", "risk")) == pytest.approx(risks)


@pytest.mark.parametrize("years", [(2026,), (2025, 2026)])
def test_risk_falls_back_to_constant_with_insufficient_training_data(table, years):
    vouchers = table(
        "voucher", *({"voucher_id": y, "issued_at": at(f"{y}-01-01")} for y in years)
    )
    inputs = vouchers, table("payment"), table("patient")
    scored = predict_nonpayment_risk(*inputs, score_from=NEW_YEAR)
    (risk,) = collect_values(scored, "risk")
    assert 0 <= risk <= 1


def test_usage_forecast_beats_previous_year_mean_baseline(spark, sample_folder):
    result = clinic.patient_usage_forecast(spark, sample_folder).toPandas()
    mse = ((result.forecast_count - result.actual_count) ** 2).mean()
    assert (
        mse <= 0.8 * ((result.previous_count.mean() - result.actual_count) ** 2).mean()
    )


def test_forecasts_every_patient_without_budget_year_leakage(spark, awkward_folder):
    patients, vouchers = read_tables(spark, awkward_folder, "patient", "voucher")
    result = forecast_patient_usage(patients, vouchers, budget_year=2025)
    assert_matches_sql(
        result.drop("forecast_count"),
        awkward_folder,
        """
        SELECT patient_id,
               count(DISTINCT voucher_id) FILTER (year(issued_at) = 2024) AS previous_count,
               count(DISTINCT voucher_id) FILTER (year(issued_at) = 2025) AS actual_count
        FROM patient LEFT JOIN voucher USING (patient_id) GROUP BY patient_id
        """,
    )
    forecasts = dict(collect_rows(result, "patient_id", "forecast_count"))
    assert all(0 <= forecast < np.inf for forecast in forecasts.values())

    history = vouchers.where("year(issued_at) < 2025")
    history_result = forecast_patient_usage(patients, history, budget_year=2025)
    assert dict(
        collect_rows(history_result, "patient_id", "forecast_count")
    ) == pytest.approx(forecasts)


def test_forecast_falls_back_to_previous_count_with_one_year_of_history(table):
    vouchers = table(
        "voucher", {"voucher_id": 1, "patient_id": 1, "issued_at": at("2024-01-01")}
    )
    patients = table("patient", {"patient_id": 1}, {"patient_id": 2})
    result = forecast_patient_usage(patients, vouchers, budget_year=2025)
    assert sorted(collect_rows(result)) == [(1, 1, 0, 1.0), (2, 0, 0, 0.0)]


def test_segment_features_match_sql_for_every_debtor_with_purchases(spark, folder):
    assert_matches_sql(
        cards.debtor_segments(spark, folder)
        .where("segment IN (0, 1, 2, 3)")
        .drop("segment"),
        folder,
        """
        SELECT debtor_id, count(*) AS purchase_count, avg(amount) AS mean_amount,
               avg(installment_count) AS mean_installments
        FROM (SELECT DISTINCT * FROM card_transaction) JOIN card USING (card_id)
        WHERE amount > 0 AND installment_count > 0 AND debtor_id IS NOT NULL GROUP BY debtor_id
        """,
    )


def test_segments_have_low_within_cluster_variance(spark, sample_folder):
    result = cards.debtor_segments(spark, sample_folder).toPandas()
    log_features = np.log(
        result[["purchase_count", "mean_amount", "mean_installments"]].to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = result.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_identical_debtors_share_a_segment_on_small_inputs(table, amounts):
    cards_df = table(
        "card", *({"card_id": n, "debtor_id": n} for n in range(len(amounts)))
    )
    purchases = (
        {"card_id": n, "amount": a, "installment_count": 1}
        for n, a in enumerate(amounts)
    )
    result = segment_debtors(cards_df, table("card_transaction", *purchases))
    assert len(set(collect_rows(result, "mean_amount", "segment"))) == len(set(amounts))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_detects_anomalies_against_per_card_baselines(table):
    rng = random.Random(5)
    baselines = {1: (5_000, 10), 2: (900_000, 3), 3: (40_000, 19)}

    def purchase(transaction_id, card_id, amount=None, branch_id=None, hour=None):
        baseline_amount, baseline_hour = baselines.get(card_id, (40_000, 10))
        offset = timedelta(days=rng.randrange(300), hours=hour or baseline_hour)
        return {
            "transaction_id": transaction_id,
            "card_id": card_id,
            "amount": amount or round(baseline_amount * rng.uniform(0.7, 1.4)),
            "branch_id": branch_id or card_id,
            "transacted_at": at("2025-01-01") + offset,
        }

    normal_rows = [purchase(100 + n, 1 + n % 3) for n in range(450)]
    anomalies = [
        purchase(1, card_id=1, amount=900_000),
        purchase(2, card_id=1, hour=3),
        purchase(3, card_id=3, branch_id=2),
    ]
    edge_cases = [
        purchase(4, card_id=4),
        purchase(5, card_id=3) | {"branch_id": None},
        {},
    ]
    transactions = table(
        "card_transaction", *normal_rows, *anomalies, *anomalies, *edge_cases
    )

    result = detect_unusual_transactions(
        transactions, table("card", {"card_id": 1}), min_score=2.5
    )
    assert collect_rows(result, "unusual_rank", "transaction_id", "main_reason") == [
        (1, 1, "amount"),
        (2, 3, "branch"),
        (3, 2, "hour"),
    ]
