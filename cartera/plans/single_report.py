"""Run any one of the eleven reports with optional parameter overrides."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartera.cards import adjustment, analysis
from cartera.cards import views as card_views
from cartera.clinic import billing
from cartera.clinic import views as clinic_views
from cartera.functions.formats import thousands_separator
from cartera.rentals import reports as rentals
from cartera.sources.inputs import read_tables
from cartera.standing import AS_OF, MAX_RENT, MIN_AVG_RENT, MIN_DAYS
from cartera.storage.delivery import deliver_parquet
from cartera.storage.warehouse import Warehouse

# Parameters a request may override, with their types. Each report accepts only those it declares.
PARAMETERS = {
    "max_rent": int,
    "min_days": int,
    "min_avg_rent": int,
    "min_amount": int,
    "year": int,
    "as_of": datetime,
    "cutoff": str,
    "separator": str,
    "prefix": str,
    "keyword": str,
    "excluded_keyword": str,
}
_TEXT_VALIDATORS = {"cutoff": rentals.parse_cutoff, "separator": thousands_separator}
_DEFAULT_PARAMETERS = {
    "max_rent": MAX_RENT,
    "min_days": MIN_DAYS,
    "min_avg_rent": MIN_AVG_RENT,
    "as_of": AS_OF,
}


@dataclass(frozen=True)
class _FromTables:
    """A report defined by a function that takes input DataFrames and keyword parameters."""

    define: Callable
    inputs: tuple[str, ...]

    def takes(self, parameter: str) -> bool:
        return (
            parameter in PARAMETERS
            and parameter in inspect.signature(self.define).parameters
        )

    def rows(self, spark: SparkSession, folder: str, **parameters) -> DataFrame:
        return self.define(*read_tables(spark, folder, *self.inputs), **parameters)


class _QueryReport(_FromTables):
    """A report defined by a view's SQL query."""

    def rows(self, spark: SparkSession, folder: str, **parameters) -> DataFrame:
        sources = Warehouse.temporary(spark).attach_sources(folder, *self.inputs)
        return spark.sql(self.define(sources, **parameters))


class _ValidatedLoadReport(_FromTables):
    """A report read back from the analysis table after a validated, all-or-nothing load."""

    def rows(self, spark: SparkSession, folder: str, **parameters) -> DataFrame:
        candidates = super().rows(spark, folder, **parameters)
        alias, _ = analysis.rebuild_analysis(Warehouse.temporary(spark), candidates)
        return spark.table(alias).orderBy("analysis_id")


REPORTS = {
    "property_listing": _FromTables(rentals.property_listing, ("rental_property",)),
    "lease_tenure": _FromTables(rentals.lease_tenure, ("lease",)),
    "lease_tenure_at_cutoff": _FromTables(rentals.lease_tenure_at_cutoff, ("lease",)),
    "property_type_summary": _FromTables(
        rentals.property_type_summary, ("rental_property",)
    ),
    "doctor_revenue": _FromTables(
        billing.doctor_revenue, ("doctor", "voucher", "code_list")
    ),
    "specialty_losses": _FromTables(
        billing.specialty_losses,
        ("voucher", "payment", "doctor_specialty", "code_list"),
    ),
    "low_usage_patients": _FromTables(
        billing.low_usage_patients, ("patient", "voucher", "code_list")
    ),
    "doctor_raise": _QueryReport(
        clinic_views.doctor_raise_query, clinic_views.RAISE_SOURCES
    ),
    "after_hours_repricing": _QueryReport(
        clinic_views.after_hours_repricing_query, clinic_views.REPRICING_SOURCES
    ),
    "debtor_exposure": _QueryReport(
        card_views.debtor_exposure_query, card_views.EXPOSURE_SOURCES
    ),
    "transaction_adjustment": _ValidatedLoadReport(
        adjustment.adjusted_transactions, ("card_transaction", "code_list")
    ),
}


@dataclass(frozen=True)
class ReportRequest:
    """A report name and overrides for its default parameters, validated on creation."""

    report: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.report not in REPORTS:
            raise ValueError(f"there is no report called {self.report!r}")
        for name, value in self.parameters.items():
            if not REPORTS[self.report].takes(name):
                raise ValueError(f"{self.report} has no parameter {name}")
            if type(value) is not PARAMETERS[name] or getattr(value, "tzinfo", None):
                raise ValueError(
                    f"{name} must be a plain {PARAMETERS[name].__name__}: {value!r}"
                )
            if name in _TEXT_VALIDATORS:
                _TEXT_VALIDATORS[name](value)

    def rows(self, spark: SparkSession, input_folder: str) -> DataFrame:
        """Return the sorted report, reading only the tables it depends on."""
        report = REPORTS[self.report]
        defaults = {
            name: value
            for name, value in _DEFAULT_PARAMETERS.items()
            if report.takes(name)
        }
        return report.rows(spark, input_folder, **{**defaults, **self.parameters})

    def deliver(
        self, spark: SparkSession, input_folder: str, output_folder: str
    ) -> DataFrame:
        """Write the report to ``<output_folder>/<report name>`` and read it back."""
        return deliver_parquet(
            self.rows(spark, input_folder), output_folder, self.report
        )
