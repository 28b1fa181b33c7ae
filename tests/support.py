"""Test helpers for building inputs, comparing results and inspecting query plans."""

import io
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from cartera.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

at = datetime.fromisoformat


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    column_types = dict(column.split() for column in SCHEMAS[name].split(", "))
    assert all(
        row.keys() <= column_types.keys() for row in rows
    ), f"unknown column in {name}"
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type]) for column, sql_type in column_types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Append rows to the input tables in ``folder``, creating other missing tables as empty."""
    for name in SCHEMAS:
        location = folder / f"{name}.parquet"
        if name in tables or not location.exists():
            location.mkdir(parents=True, exist_ok=True)
            for file_index in range(files):
                table = arrow_table(name, tables.get(name, [])[file_index::files])
                # Write, then rename atomically, so a running stream never reads a partial file.
                pq.write_table(table, location / "_arriving")
                (location / "_arriving").rename(location / f"{uuid4().hex}.parquet")
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for location in Path(folder).glob("*.parquet"):
            files = location / "*.parquet" if location.is_dir() else location
            connection.execute(
                f"CREATE VIEW {location.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[column].to_pylist() for column in columns or table.column_names))
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def row_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    return Counter(collect_rows(result, *columns))


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order.

    Only floating-point columns are compared with a tolerance.
    """
    actual, expected = df.toArrow(), run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = row_multiset(actual, *exact_cols)
    expected_rows = row_multiset(expected, *exact_cols)
    assert (
        (actual_rows - expected_rows).most_common(3),
        (expected_rows - actual_rows).most_common(3),
    ) == ([], [])
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null())
        assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-12
        )


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = Counter(
        collect_values(df.withColumn("part", spark_partition_id()), "part")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def data_files(location: str) -> list[Path]:
    """List the data files under ``location``, sorted by path."""
    return sorted(Path(location.removeprefix("file:")).rglob("part-*"))


def read_stored_rows(location: str, *columns: str) -> list[tuple]:
    """Read the rows of the Parquet files under ``location``, in file path order."""
    tables = (pq.ParquetFile(file).read() for file in data_files(location))
    return [row for table in tables for row in collect_rows(table, *columns)]


@contextmanager
def written_under(location: str) -> Iterator[list[int]]:
    """Assert that the block removes no existing data files under ``location``.

    Yields a list that is populated on exit with the row count of each new file.
    """
    files_before = set(data_files(location))
    new_row_counts = []
    yield new_row_counts
    files_after = set(data_files(location))
    assert files_before <= files_after
    new_row_counts += (
        pq.read_metadata(file).num_rows for file in files_after - files_before
    )


@contextmanager
def unreadable(location: str) -> Iterator[None]:
    """Temporarily corrupt the data files under ``location`` so that reading them fails."""
    original_contents = {file: file.read_bytes() for file in data_files(location)}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_after_write(number: int) -> Iterator[None]:
    """Inject a failure right after the ``number``-th table write and assert the block raises it."""
    original_insert = DataFrameWriter.insertInto
    write_counter = count(1)

    def insert_then_fail(*args, **kwargs):
        original_insert(*args, **kwargs)
        if next(write_counter) == number:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(DataFrameWriter, "insertInto", insert_then_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
