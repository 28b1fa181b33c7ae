"""Read back pipeline outputs and count their rows at the end of each run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartera.sources.literals import literal_rows


def report_counts(spark: SparkSession, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``report`` and ``row_count``, computed eagerly so a later run cannot change them."""
    counts = list(_row_counts(reports).items())
    return literal_rows(spark, counts, "report STRING, row_count BIGINT")


def object_counts(
    spark: SparkSession, **objects_by_kind: Mapping[str, str]
) -> DataFrame:
    """Return ``object_name``, ``object_kind`` and ``row_count`` for each catalog object."""
    kinds = {
        name: kind for kind, objects in objects_by_kind.items() for name in objects
    }
    counts = _row_counts(
        {name: spark.table(objects_by_kind[kinds[name]][name]) for name in kinds}
    )
    return literal_rows(
        spark,
        [(name, kinds[name], row_count) for name, row_count in counts.items()],
        "object_name STRING, object_kind STRING, row_count BIGINT",
    )


def _row_counts(outputs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count all outputs in a single query so that they are scanned in parallel."""
    counts = (df.agg(lit(name), count("*")) for name, df in outputs.items())
    return dict(reduce(DataFrame.union, counts).collect())
