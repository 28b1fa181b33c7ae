"""Run the pipelines in scratch storage and return row counts and control totals of their output."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, translate

from cartera.functions.amounts import total
from cartera.plans.card_analysis import run_card_analysis
from cartera.plans.clinic_billing import run_clinic_billing
from cartera.plans.clinic_views import run_clinic_views
from cartera.plans.layout_reports import export_reports_from_layouts, refresh_layouts
from cartera.plans.rental_reports import RentalParameters, run_rental_reports
from cartera.plans.single_report import ReportRequest
from cartera.standing import AS_OF, one_year_before
from cartera.storage.scratch import Scratch
from cartera.storage.warehouse import Warehouse

# Single-report requests, each paired with the output column that its parameters affect.
_REQUESTS = (
    (
        ReportRequest("property_listing", {"max_rent": 350_000, "separator": ","}),
        "rent",
    ),
    (ReportRequest("lease_tenure", {"min_days": 3_650}), "days"),
    (
        ReportRequest("lease_tenure_at_cutoff", {"min_days": 730, "separator": ","}),
        "days",
    ),
    (ReportRequest("property_type_summary", {"min_avg_rent": 400_000}), "avg_rent"),
    (ReportRequest("doctor_revenue", {"separator": ","}), "national_id"),
    (ReportRequest("doctor_raise", {"separator": ","}), "raised_salary"),
)

# The column summed as the control total for each report served from the layouts.
_CONTROL_COLUMNS = {
    "doctor_raise": "raised_salary",
    "after_hours_repricing": "adjusted_cost",
    "debtor_exposure": "available_credit",
}


def rental_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four rental reports using the January run's thresholds."""
    parameters = RentalParameters(
        max_rent=450_000,
        min_days=1_825,
        min_avg_rent=700_000,
        as_of=datetime(2026, 1, 15, 9, 30),
    )
    return run_rental_reports(spark, folder, Scratch(spark).folder.location, parameters)


def clinic_billing_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run last year's billing close and then this year's against the same targets."""
    warehouse = Warehouse.temporary(spark)
    prior_year_counts = run_clinic_billing(folder, warehouse, one_year_before(as_of))
    return prior_year_counts.union(run_clinic_billing(folder, warehouse, as_of))


def clinic_views_run(spark: SparkSession, folder: str) -> DataFrame:
    """Set up the clinic's reporting layer twice in one warehouse to exercise idempotency."""
    warehouse = Warehouse.temporary(spark)
    run_clinic_views(folder, warehouse)
    return run_clinic_views(folder, warehouse)


def card_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the card analysis twice in one warehouse to exercise idempotency."""
    warehouse = Warehouse.temporary(spark)
    run_card_analysis(folder, warehouse)
    return run_card_analysis(folder, warehouse).objects


def single_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Export six reports individually with their own parameters and count rows per output value."""
    output_folder = Scratch(spark).folder.location
    value_counts = []
    for request_no, (request, column) in enumerate(_REQUESTS, start=1):
        grouped = request.deliver(spark, folder, output_folder).groupBy(
            lit(request_no).cast("long").alias("request_no"),
            lit(request.report).alias("report"),
            col(column).alias("printed"),
        )
        value_counts.append(grouped.agg(count("*").alias("row_count")))
    return reduce(DataFrame.union, value_counts)


def layout_served_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the layouts, export three reports from them and return their control totals."""
    warehouse = Warehouse.temporary(spark)
    refresh_layouts(folder, warehouse)
    exported = export_reports_from_layouts(
        folder, warehouse, Scratch(spark).folder.location
    )
    return reduce(
        DataFrame.union, (_control_totals(*report) for report in exported.items())
    )


def _control_totals(name: str, report: DataFrame) -> DataFrame:
    unformatted_amount = translate(
        col(_CONTROL_COLUMNS[name]).cast("string"), "$. ", ""
    )
    return report.agg(
        lit(name).alias("report"),
        count("*").alias("row_count"),
        count_distinct("national_id").alias("id_count"),
        total(unformatted_amount.try_cast("long")).alias("control_total"),
    )
