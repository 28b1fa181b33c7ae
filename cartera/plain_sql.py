"""Reference implementations of the queries in plain DuckDB SQL.

The statements read the input tables as views of the same name. They are written for clarity
rather than scale, and the tests compare the Spark jobs' results against them.
"""

from collections.abc import Callable
from importlib.resources import files


def load_plain_sql(query: Callable) -> str | None:
    """Read ``sql/<query name>.sql`` from the query's package, or return None if it is missing."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
