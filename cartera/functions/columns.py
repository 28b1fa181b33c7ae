"""Conversions between column names, Column objects and SQL strings."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sql_string(text: str) -> str:
    """Quote a string literal for statements that cannot bind parameters, such as ``CREATE VIEW``.

    Dollar signs are Unicode-escaped to prevent Spark's ``${...}`` variable substitution.
    """
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
