"""A catalog namespace with its tables, views and aliases."""

import atexit
import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

from cartera.functions.columns import sql_string
from cartera.sources.inputs import code_list_sql, table_path
from cartera.sources.schemas import SCHEMAS
from cartera.storage.files import absolute_location, existing_location
from cartera.storage.scratch import Scratch
from cartera.storage.tables import Table


def identifier(name: str) -> str:
    """Validate and return ``name``, rejecting any that need SQL quoting or path escaping."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


_temporary_warehouses: list["Warehouse"] = []


@atexit.register
def drop_temporary_warehouses() -> None:
    """Drop this application's temporary namespaces from the catalog.

    Runs automatically at interpreter exit. Call it before stopping a session that uses a metastore.
    """
    while _temporary_warehouses and SparkSession.getActiveSession():
        warehouse = _temporary_warehouses.pop()
        SparkSession.active().sql(
            f"DROP DATABASE IF EXISTS {warehouse.namespace} CASCADE"
        )


class Warehouse:
    """The namespace that a job publishes to, and the directory that holds its files.

    ``folder`` defaults to the namespace's location in the catalog. All methods are idempotent:
    publishing again replaces the previous definition.
    """

    def __init__(self, spark: SparkSession, namespace: str, folder: str | None = None):
        self.spark = spark
        self.namespace = identifier(namespace)
        folder = folder and absolute_location(spark, folder)
        location_clause = f" LOCATION {sql_string(folder)}" if folder else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{location_clause}")
        self.folder = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if folder and folder != self.folder:
            raise ValueError(
                f"namespace {namespace} already keeps its files in {self.folder}"
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a namespace in scratch space that lasts for the lifetime of the application."""
        folder = Scratch(spark).folder
        warehouse = cls(spark, folder.name, folder.location)
        _temporary_warehouses.append(warehouse)
        return warehouse

    def qualified(self, name: str) -> str:
        return f"{self.namespace}.{identifier(name)}"

    def table(self, name: str, *partition_cols: str) -> Table:
        return Table(
            self.spark, self.qualified(name), f"{self.folder}/{name}", partition_cols
        )

    def attach_inputs(self, input_folder: str, *names: str) -> list[str]:
        """Register inputs as external tables with their declared schemas, without copying data."""
        return [self._attach(input_folder, name) for name in names]

    def attach_sources(self, input_folder: str, *names: str) -> dict[str, str]:
        """Register input tables or ``code_list`` lists and map each to a ``FROM`` expression."""
        sources = {
            name: self._attach(input_folder, name) for name in names if name in SCHEMAS
        }
        if list_names := [name for name in names if name not in sources]:
            code_list_table = self._attach(input_folder, "code_list")
            sources |= {
                name: f"({code_list_sql(code_list_table, name)})" for name in list_names
            }
        return sources

    def publish_view(self, name: str, query: str) -> str:
        """Create or replace a read-only, non-materialized view visible to all sessions."""
        view = self.qualified(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS {query}"
        )
        return view

    def publish_alias(self, name: str, target: str) -> str:
        """Create a table alias for all sessions that tracks the target's data and schema."""
        return self.publish_view(name, f"SELECT * FROM {target}")

    def publish_private(self, name: str, query: str) -> str:
        """Create or replace a session-scoped temporary view or alias."""
        view = f"{self.namespace}_{identifier(name)}"
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
        return view

    def _attach(self, input_folder: str, name: str) -> str:
        table_name = self.qualified(f"input_{name}")
        location = sql_string(
            existing_location(self.spark, table_path(input_folder, name))
        )
        if self.spark.catalog.tableExists(table_name):
            self.spark.sql(f"ALTER TABLE {table_name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({SCHEMAS[name]}) USING parquet LOCATION {location}"
            )
        return table_name
