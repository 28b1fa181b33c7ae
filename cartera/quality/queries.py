"""Entry points that run the data quality jobs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from cartera.plans.single_report import ReportRequest
from cartera.quality import overflows, relationships
from cartera.sources.inputs import read_table
from cartera.sources.schemas import SCHEMAS


def relationship_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys across all three business domains."""
    tables = {name: read_table(spark, folder, name) for name in SCHEMAS}
    return relationships.relationship_audit(tables)


def report_overflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count IDs and amounts that overflow their fixed-width report fields."""
    reports = {
        name: ReportRequest(name).rows(spark, folder)
        for name in overflows.FORMATTED_NUMBER_COLUMNS
    }
    return overflows.report_overflow_audit(reports)
