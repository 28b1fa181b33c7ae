"""Build DataFrames from small, fixed-size results such as run summaries."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame through Arrow so that evaluating it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)
