"""Generate and write the four rental reports."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartera.functions.dates import now
from cartera.plans.readback import report_counts
from cartera.plans.steps import run_concurrently
from cartera.rentals import reports
from cartera.sources.inputs import read_tables
from cartera.storage.delivery import deliver_parquet


@dataclass(frozen=True)
class RentalParameters:
    """Thresholds and reference dates for a run, validated on creation to fail fast."""

    max_rent: int
    min_days: int
    min_avg_rent: int
    as_of: datetime = field(default_factory=now)
    cutoff: str = reports.CUTOFF

    def __post_init__(self) -> None:
        for name in ("max_rent", "min_days", "min_avg_rent"):
            value = getattr(self, name)
            if not isinstance(value, int) or isinstance(value, bool):
                raise ValueError(f"{name} must be a whole number, got {value!r}")
        if not isinstance(self.as_of, datetime) or self.as_of.tzinfo is not None:
            raise ValueError(f"as_of must be a time without a zone, got {self.as_of!r}")
        reports.parse_cutoff(self.cutoff)


def run_rental_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    parameters: RentalParameters,
) -> DataFrame:
    """Write each sorted report to ``<output_folder>/<report name>`` and return the row counts."""
    properties, leases = read_tables(spark, input_folder, "rental_property", "lease")
    report_dfs = {
        "property_listing": reports.property_listing(
            properties, max_rent=parameters.max_rent
        ),
        "lease_tenure": reports.lease_tenure(
            leases, min_days=parameters.min_days, as_of=parameters.as_of
        ),
        "lease_tenure_at_cutoff": reports.lease_tenure_at_cutoff(
            leases, min_days=parameters.min_days, cutoff=parameters.cutoff
        ),
        "property_type_summary": reports.property_type_summary(
            properties, min_avg_rent=parameters.min_avg_rent
        ),
    }
    write_steps = (
        partial(deliver_parquet, report_dfs[name], output_folder, name)
        for name in report_dfs
    )
    return report_counts(
        spark, dict(zip(report_dfs, run_concurrently(spark, *write_steps)))
    )
