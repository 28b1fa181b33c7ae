"""Nonpayment risk scoring for collections and patient usage forecasts for budgeting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    left,
    lit,
    log1p,
    struct,
)

from cartera.functions.amounts import or_zero
from cartera.functions.dates import age_years, timestamp_ntz_literal, parse_clock_time
from cartera.operators.regression import fit_regression
from cartera.operators.skew import distinct_by, salted_join
from cartera.storage.scratch import stage

# Smoothing weight: at this many vouchers, a patient's history and the clinic average count equally.
_PRIOR_WEIGHT = 10


def predict_nonpayment_risk(
    vouchers: DataFrame,
    payments: DataFrame,
    patients: DataFrame,
    *,
    score_from: datetime
) -> DataFrame:
    """Predict the nonpayment probability of each voucher issued at or after ``score_from``.

    Trains a logistic regression on earlier vouchers, using plan, visit hour, cost and the
    patient's payment history as features. Payments for scored vouchers only populate ``unpaid``,
    the outcome to date, and do not affect ``risk``. With no training data, ``risk`` is 0.5.
    """
    is_training = col("issued_at") < timestamp_ntz_literal(score_from)
    labeled = stage(
        _get_first_issues(vouchers, payments).withColumn("is_example", is_training)
    )
    features = _with_patient_features(labeled, patients)
    model = fit_regression(
        features.filter("is_example").withColumn("outcome", col("unpaid").cast("int")),
        "outcome",
        categories=["plan_id", "visit_hour"],
        numbers=["log_cost", "unpaid_share"],
        family="binomial",
    )
    scored = model.predict(features.filter("NOT is_example"), "risk")
    return scored.select("voucher_id", "issued_at", "unpaid", "risk").fillna(
        0.5, "risk"
    )


def forecast_patient_usage(
    patients: DataFrame, vouchers: DataFrame, *, budget_year: int
) -> DataFrame:
    """Forecast each patient's budget-year voucher count, alongside previous and actual counts.

    Fits a regression of the previous year's count on its one-year lag, age and plan, then shifts
    the features forward a year to predict. With only one year of history there is no lag to train
    on, so the forecast falls back to the previous count.
    """
    year_by_column = {
        "earlier_count": budget_year - 2,
        "previous_count": budget_year - 1,
        "actual_count": budget_year,
    }
    yearly_ids = vouchers.select(
        "patient_id", "voucher_id", F.year("issued_at").alias("year")
    )
    ids_in_range = yearly_ids.filter(
        col("year").isin(*year_by_column.values())
    ).dropna()
    counts = (
        distinct_by(ids_in_range, ["patient_id"])
        .groupBy("patient_id")
        .agg(
            *(
                count_if(col("year") == year).alias(n)
                for n, year in year_by_column.items()
            )
        )
    )
    attributes = patients.select("patient_id", "born_at", "plan_id")
    history = stage(
        attributes.join(counts, "patient_id", "left").fillna(0, list(year_by_column))
    )

    def build_features(year: int, lag_column: str) -> DataFrame:
        age_decade = floor(age_years("born_at", datetime(year, 1, 1)) / 10)
        return history.withColumns(
            {"last_count": col(lag_column), "decade": age_decade}
        )

    if history.filter("earlier_count > 0").isEmpty():
        predictions = history.withColumn("expected", col("previous_count"))
    else:
        model = fit_regression(
            build_features(budget_year - 1, "earlier_count"),
            "previous_count",
            categories=["plan_id", "decade"],
            numbers=["last_count"],
        )
        predictions = model.predict(
            build_features(budget_year, "previous_count"), "expected"
        )
    forecast = greatest("expected", lit(0.0)).alias("forecast_count")
    return predictions.select("patient_id", "previous_count", "actual_count", forecast)


def _get_first_issues(vouchers: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each voucher's earliest issue. Costs are binned so training rows can be grouped."""
    earliest = F.min(struct("issued_at", "patient_id", "cost", "visit_time"))
    paid_ids = payments.select("voucher_id").distinct().withColumn("is_paid", lit(True))
    return (
        vouchers.dropna(subset=["voucher_id", "issued_at"])
        .groupBy("voucher_id")
        .agg(earliest.alias("first"))
        .join(paid_ids, "voucher_id", "left")
        .select(
            "voucher_id",
            col("is_paid").isNull().alias("unpaid"),
            "first.issued_at",
            "first.patient_id",
            left(parse_clock_time("first.visit_time"), lit(2)).alias("visit_hour"),
            (floor(log1p(greatest("first.cost", lit(0))) * 4) / 4).alias("log_cost"),
        )
    )


def _with_patient_features(labeled: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's plan and smoothed historical nonpayment rate.

    The rate is leave-one-out: each training row's own label is excluded to avoid target leakage.
    """
    training = labeled.filter("is_example")
    prior_rate = training.agg(avg(col("unpaid").cast("int"))).first()[0] or 0.0
    counts = training.groupBy("patient_id").agg(
        count("*").alias("past_count"), count_if("unpaid").alias("past_unpaid")
    )
    patient_features = counts.join(
        patients.select("patient_id", "plan_id"), "patient_id", "full"
    )

    def leave_one_out(count_column: str, is_counted: Column) -> Column:
        return or_zero(col(count_column) - (col("is_example") & is_counted).cast("int"))

    smoothed_unpaid = (
        leave_one_out("past_unpaid", col("unpaid")) + prior_rate * _PRIOR_WEIGHT
    )
    smoothed_total = leave_one_out("past_count", lit(True)) + _PRIOR_WEIGHT
    joined = salted_join(labeled, patient_features, ["patient_id"], "left")
    return joined.withColumn(
        "unpaid_share", floor(smoothed_unpaid / smoothed_total * 50) / 50
    )
