"""Entry points that run the rental jobs on a folder of input tables with default parameters."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartera.rentals import occupancy, pricing, reports, tenancies
from cartera.sources.inputs import read_table, read_tables
from cartera.standing import AS_OF, MAX_RENT, MIN_AVG_RENT, MIN_DAYS


def property_listing(
    spark: SparkSession, folder: str, max_rent: int = MAX_RENT
) -> DataFrame:
    """List homes below ``max_rent`` in the listed districts, with the adjusted common fee."""
    return reports.property_listing(
        read_table(spark, folder, "rental_property"), max_rent=max_rent
    )


def lease_tenure(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return leases lasting at least ``min_days``, with their tenure class."""
    return reports.lease_tenure(
        read_table(spark, folder, "lease"), min_days=min_days, as_of=as_of
    )


def lease_tenure_at_cutoff(
    spark: SparkSession, folder: str, min_days: int = MIN_DAYS
) -> DataFrame:
    """Return lease tenure in 365-day years, measuring open leases up to the cutoff date."""
    return reports.lease_tenure_at_cutoff(
        read_table(spark, folder, "lease"), min_days=min_days
    )


def property_type_summary(
    spark: SparkSession, folder: str, min_avg_rent: int = MIN_AVG_RENT
) -> DataFrame:
    """Return average rent and fee for property types averaging at least ``min_avg_rent``."""
    properties = read_table(spark, folder, "rental_property")
    return reports.property_type_summary(properties, min_avg_rent=min_avg_rent)


def district_rent_roll(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return rent earned and rent lost to vacancy per district."""
    tables = read_tables(spark, folder, "rental_property", "lease")
    return occupancy.district_rent_roll(*tables, as_of=as_of)


def property_vacancy(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each property's vacant days in the calendar year before ``as_of``."""
    tables = read_tables(spark, folder, "rental_property", "lease")
    return occupancy.property_vacancy(*tables, year=as_of.year - 1)


def monthly_active_leases(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count active leases per month and tenure class."""
    return occupancy.monthly_active_leases(
        read_table(spark, folder, "lease"), as_of=as_of
    )


def lease_renewal_tenure(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge renewed leases into continuous tenancies and classify them by tenure."""
    return tenancies.lease_renewal_tenure(
        read_table(spark, folder, "lease"), as_of=as_of
    )


def upcoming_sale_commitments(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return active tenancies that reach ten years within the next year."""
    return tenancies.upcoming_sale_commitments(
        read_table(spark, folder, "lease"), as_of=as_of
    )


def lease_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find properties leased to two tenants at the same time."""
    return tenancies.lease_overlaps(read_table(spark, folder, "lease"))


def lease_survival(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the lease survival curve for each property type."""
    tables = read_tables(spark, folder, "lease", "rental_property")
    return tenancies.lease_survival(*tables, as_of=as_of)


def underpriced_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return properties whose rent is well below their peer group's median."""
    return pricing.underpriced_properties(read_table(spark, folder, "rental_property"))


def rent_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the market rent of every property."""
    return pricing.rent_estimate(read_table(spark, folder, "rental_property"))
