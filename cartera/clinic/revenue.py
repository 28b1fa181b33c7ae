"""Revenue by unit and doctor, and the impact of the salary raise and after-hours repricing."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lower,
    month,
    when,
)

from cartera.clinic.terms import (
    CARE_KEYWORD,
    AFTER_HOURS_CUTOFF,
    AFTER_HOURS_BANDS,
    REPRICED_SYSTEMS,
    SALARY_RAISE,
    filter_billing_doctors,
)
from cartera.functions.amounts import Band, apply_uplift, apply_tiered_uplift, total
from cartera.functions.dates import in_year, month_start, year_of
from cartera.operators.skew import salted_join
from cartera.sources.inputs import codes
from cartera.storage.scratch import stage


def unit_revenue_rollup(vouchers: DataFrame, doctors: DataFrame) -> DataFrame:
    """Roll up revenue and distinct patients by year, unit and month, including a grand total.

    ``grain`` distinguishes subtotal rows from groups whose ``unit_id`` is null in the data.
    """
    dated_vouchers = vouchers.dropna(subset="issued_at").select(
        "doctor_id",
        "patient_id",
        "cost",
        year_of("issued_at").alias("issue_year"),
        month("issued_at").cast("long").alias("issue_month"),
    )
    with_units = salted_join(
        dated_vouchers, doctors.select("doctor_id", "unit_id"), ["doctor_id"], "left"
    )
    grain = (
        when(grouping("issue_month") == 0, "month")
        .when(grouping("unit_id") == 0, "unit")
        .when(grouping("issue_year") == 0, "year")
        .otherwise("total")
    )
    rollup_columns = ["issue_year", "unit_id", "issue_month"]
    totals = with_units.rollup(*rollup_columns).agg(
        grain.alias("grain"),
        count("*").alias("voucher_rows"),
        total("cost").alias("revenue"),
        count_distinct("patient_id").alias("patient_count"),
    )
    return totals.select(
        "grain", *rollup_columns, "voucher_rows", "revenue", "patient_count"
    )


def top_doctors_per_unit(
    vouchers: DataFrame, doctors: DataFrame, *, year: int, top_n: int = 3
) -> DataFrame:
    """Return each unit's top doctors by revenue in ``year``, with their prior-year revenue.

    Ties are included. Spark applies the rank filter within each task before the shuffle, so no
    single task processes all rows of a large unit. Unit totals come from a join rather than the
    window to preserve that optimization.
    """
    in_target_year = in_year("issued_at", year)
    in_prior_year = in_year("issued_at", year - 1)
    revenue_by_doctor = (
        vouchers.filter(in_target_year | in_prior_year)
        .groupBy("doctor_id")
        .agg(
            bool_or(in_target_year).alias("is_active"),
            total("cost", in_target_year).alias("revenue"),
            total("cost", in_prior_year).alias("previous_revenue"),
        )
    )
    doctor_units = (
        filter_billing_doctors(doctors).select("doctor_id", "unit_id").dropna()
    )
    active_doctors = stage(
        revenue_by_doctor.filter("is_active").join(doctor_units, "doctor_id")
    )

    rank = F.rank().over(Window.partitionBy("unit_id").orderBy(desc("revenue")))
    top_doctors = active_doctors.withColumn("revenue_rank", rank).filter(
        col("revenue_rank") <= top_n
    )
    unit_totals = active_doctors.groupBy("unit_id").agg(
        F.sum("revenue").alias("unit_revenue")
    )
    return top_doctors.join(unit_totals, "unit_id").select(
        "unit_id",
        "doctor_id",
        col("revenue_rank").cast("long"),
        "revenue",
        "previous_revenue",
        "unit_revenue",
    )


def unit_raise_budget(
    doctors: DataFrame,
    vouchers: DataFrame,
    code_list: DataFrame,
    *,
    year: int,
    keyword: str = CARE_KEYWORD,
    rate: Decimal = SALARY_RAISE,
) -> DataFrame:
    """Compute each unit's salary raise cost for care positions, payroll and revenue in ``year``."""
    positions = codes(code_list, "job_position", "position_id").select(
        "position_id", lower("description").contains(keyword.lower()).alias("is_raised")
    )
    year_vouchers = vouchers.filter(in_year("issued_at", year))
    revenue_by_doctor = year_vouchers.groupBy("doctor_id").agg(
        F.sum("cost").alias("billed")
    )
    enriched_doctors = doctors.join(positions, "position_id", "left").join(
        revenue_by_doctor, "doctor_id", "left"
    )
    salary_increase = apply_uplift("base_salary", rate) - col("base_salary")
    return enriched_doctors.groupBy("unit_id").agg(
        count("*").alias("doctor_count"),
        total("base_salary").alias("payroll"),
        count_if("is_raised").alias("raised_count"),
        total(salary_increase, col("is_raised")).alias("raise_cost"),
        total("billed").alias("revenue"),
    )


def get_repriced_patients(
    patients: DataFrame, code_list: DataFrame, systems: Sequence[str] = REPRICED_SYSTEMS
) -> DataFrame:
    """Return ``patient_id`` and ``system_code`` for patients whose plan is in ``systems``."""
    plans = codes(code_list, "health_plan", "plan_id")
    repriced_plans = plans.filter(col("system_code").isin(list(systems)))
    return patients.join(repriced_plans, "plan_id").select("patient_id", "system_code")


def after_hours_impact(
    vouchers: DataFrame,
    patients: DataFrame,
    code_list: DataFrame,
    *,
    after: str = AFTER_HOURS_CUTOFF,
    systems: Sequence[str] = REPRICED_SYSTEMS,
    bands: Sequence[Band] = AFTER_HOURS_BANDS,
) -> DataFrame:
    """Compute the additional monthly revenue from repricing after-hours consultations.

    The result is pivoted by health system and includes a year-to-date running total.
    """
    after_hours = vouchers.filter(
        col("issued_at").isNotNull() & (col("visit_time") > after)
    )
    per_patient = after_hours.groupBy(
        "patient_id", month_start("issued_at").alias("month_start")
    ).agg(
        count("*").alias("vouchers"),
        total(apply_tiered_uplift("cost", bands) - col("cost")).alias("extra"),
    )
    pivot_exprs = (
        total(measure, col("system_code") == system).alias(
            f"{measure}_{system.lower()}"
        )
        for system in systems
        for measure in ("vouchers", "extra")
    )
    monthly = (
        per_patient.join(
            get_repriced_patients(patients, code_list, systems), "patient_id"
        )
        .groupBy("month_start")
        .agg(*pivot_exprs, F.sum("extra").alias("extra"))
    )
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    return monthly.withColumn(
        "extra_year_to_date", F.sum("extra").over(ytd_window)
    ).drop("extra")
