"""Commands that process the full input: scheduled jobs and named queries."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from cartera.catalog import discover_queries
from cartera.cli.options import (
    EXIT_LOAD_REJECTED,
    CommandRegistry,
    add_report_parameters,
    day_month_year,
    get_supplied_parameters,
    local_time,
    show,
    warehouse,
)
from cartera.clinic.views import REPRICED_YEAR
from cartera.functions.dates import now
from cartera.plans.card_analysis import run_card_analysis
from cartera.plans.clinic_billing import run_clinic_billing
from cartera.plans.clinic_views import run_clinic_views
from cartera.plans.layout_reports import export_reports_from_layouts, refresh_layouts
from cartera.plans.readback import report_counts
from cartera.plans.rental_reports import RentalParameters, run_rental_reports
from cartera.plans.single_report import REPORTS, ReportRequest
from cartera.rentals.reports import CUTOFF
from cartera.storage.delivery import deliver_delimited, deliver_parquet

OUTPUT_WRITERS = {"parquet": deliver_parquet, "csv": deliver_delimited}


def register(commands: CommandRegistry) -> None:
    as_of_kwargs = {
        "type": local_time,
        "default": now(),
        "help": "ISO date and time (default: now)",
    }

    rentals = commands.add("rental-reports", _rental_reports)
    rentals.add_argument(
        "--output", required=True, help="folder that receives the reports"
    )
    for threshold_flag in ("--max-rent", "--min-days", "--min-avg-rent"):
        rentals.add_argument(threshold_flag, type=int, required=True)
    rentals.add_argument("--as-of", **as_of_kwargs)
    rentals.add_argument(
        "--cutoff", type=day_month_year, default=CUTOFF, help="day-month-year"
    )

    billing = commands.add("clinic-billing", _clinic_billing, "clinic")
    billing.add_argument("--as-of", **as_of_kwargs)

    views = commands.add("clinic-views", _clinic_views, "clinic")
    views.add_argument(
        "--year", type=int, default=REPRICED_YEAR, help="the year to reprice"
    )

    commands.add("card-analysis", _card_analysis, "cards")

    report = commands.add("report", _report)
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--output", required=True, help="folder that receives the report"
    )
    add_report_parameters(report)

    layouts = commands.add("layout-reports", _layout_reports, "layouts")
    layouts.add_argument(
        "--reports", required=True, help="folder that receives the reports"
    )
    layouts.add_argument(
        "--refresh", action="store_true", help="first store the copies anew"
    )

    query = commands.add("query", _query)
    query_names = sorted(discover_queries())
    query.add_argument("name", choices=query_names, metavar="name", help="%(choices)s")
    add_report_parameters(query)
    query.add_argument(
        "--output", help="folder that receives the result, under the query's name"
    )
    query.add_argument("--format", choices=OUTPUT_WRITERS, default="parquet")


def _rental_reports(spark: SparkSession, options: Namespace) -> None:
    """Export the four rental reports, each to its own directory."""
    parameters = RentalParameters(
        options.max_rent,
        options.min_days,
        options.min_avg_rent,
        options.as_of,
        options.cutoff,
    )
    show(run_rental_reports(spark, options.input, options.output, parameters))


def _clinic_billing(spark: SparkSession, options: Namespace) -> None:
    """Run the clinic's billing close for the previous year."""
    show(run_clinic_billing(options.input, warehouse(spark, options), options.as_of))


def _clinic_views(spark: SparkSession, options: Namespace) -> None:
    """Publish the clinic's clustered tables, aliases and views."""
    show(run_clinic_views(options.input, warehouse(spark, options), year=options.year))


def _card_analysis(spark: SparkSession, options: Namespace) -> int | None:
    """Publish the card analysis."""
    release = run_card_analysis(options.input, warehouse(spark, options))
    show(release.objects)
    return None if release.load.accepted else EXIT_LOAD_REJECTED


def _report(spark: SparkSession, options: Namespace) -> None:
    """Export a single report. Omitted parameters use their default values."""
    try:
        request = ReportRequest(options.name, get_supplied_parameters(options))
    except ValueError as exc:
        options.refuse(str(exc))
    show(request.deliver(spark, options.input, options.output))


def _layout_reports(spark: SparkSession, options: Namespace) -> None:
    """Export the raise, repricing and exposure reports from tables organized by join key."""
    layouts = warehouse(spark, options)
    if options.refresh:
        refresh_layouts(options.input, layouts)
    show(
        report_counts(
            spark, export_reports_from_layouts(options.input, layouts, options.reports)
        )
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query, optionally export the result, and show its first rows."""
    query = discover_queries()[options.name]
    parameters = get_supplied_parameters(options)
    for name in parameters.keys() - inspect.signature(query).parameters.keys():
        options.refuse(f"{options.name} has no parameter {name}")
    result = query(spark, options.input, **parameters)
    if options.output:
        result = OUTPUT_WRITERS[options.format](result, options.output, options.name)
    show(result)
