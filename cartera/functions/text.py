"""String functions for cases where the reports need different behavior from Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    expr,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substr,
    transform,
    upper,
)

from cartera.functions.columns import ColumnOrName

FULL_NAME_SQL = "concat_ws('', given_name, ' ', surname, ' ', second_surname)"

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def concat_ignore_nulls(*cols: ColumnOrName) -> Column:
    """Concatenate columns, treating nulls as empty strings instead of propagating them.

    Return null only if the concatenated string is empty.
    """
    return empty_to_null(concat_ws("", *cols))


def full_name() -> Column:
    """Concatenate the given name and both surnames. Spaces are kept even if a part is null."""
    return expr(FULL_NAME_SQL)


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each alphanumeric token: ``o'higgins-sur`` becomes ``O'Higgins-Sur``.

    Spark's ``initcap`` only treats spaces as word boundaries.
    """
    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return array_join(transform(tokens, _capitalise), "")


def _capitalise(word: Column) -> Column:
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))
