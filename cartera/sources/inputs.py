"""Read the input tables, each a Parquet file or folder at ``<folder>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartera.functions.columns import sql_string
from cartera.sources.schemas import SCHEMAS

# Approximate input size limit per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, folder, table_name) for table_name in table_names]


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream. Its folder must exist but may be empty."""
    schema = read_table(spark, folder, table_name).schema
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(folder, f"{{{table_name}}}"))


def codes(code_list: DataFrame, list_name: str, key_col: str) -> DataFrame:
    """Return ``key_col``, ``description`` and ``system_code`` for one list in ``code_list``."""
    entries = code_list.filter(col("list_name") == list_name)
    return entries.select(col("code_id").alias(key_col), "description", "system_code")


def code_list_sql(code_list_table: str, list_name: str) -> str:
    """Return SQL that selects one list from ``code_list_table``, for use in view definitions."""
    return f"SELECT * FROM {code_list_table} WHERE list_name = {sql_string(list_name)}"
