"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct

from cartera.operators.skew import HotKeys, num_shuffle_partitions
from cartera.storage.scratch import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_HOT_KEY_ROWS = 100

TEXT_BATCH_SIZES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Matches runs of ASCII whitespace except single spaces, which avoids most replacements.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


class Workspace(Scratch):
    """Scratch space for multi-pass jobs that limits shuffle disk usage to that of the largest pass."""

    def stage(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Stage the DataFrame and have Spark clean up its upstream shuffle files."""
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().stage(df, *partition_cols)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def configure_text_batch_sizes(spark: SparkSession) -> None:
    """Limit Parquet reader and Arrow batches to a few megabytes of text.

    Spark's defaults suit short rows. A task holds several copies of each batch, partly in off-heap
    memory that cannot spill. Values already set on the session are not overridden.
    """
    for conf_key, size in TEXT_BATCH_SIZES.items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, size)


def detect_skewed_keys(staged_df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys with more rows than an average shuffle partition. The input is scanned twice."""
    rows_per_partition = staged_df.count() // num_shuffle_partitions(staged_df)
    return HotKeys.of(
        staged_df, keys, min_rows=max(rows_per_partition, _MIN_HOT_KEY_ROWS)
    )


def skew_aware_join(
    staged_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Join on ``join_key``, preventing hot keys from overloading a single task."""
    return detect_skewed_keys(staged_df, [join_key]).join(staged_df, lookup_df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and replacing null text with an empty string."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, null_to_empty("text").alias("text")).filter(
        "doc_id IS NOT NULL"
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def text_fingerprint(text: Column | str) -> Column:
    """Return a short hash used to distinguish different texts that share an id."""
    return F.hash(null_to_empty(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    return regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``doc_id`` to avoid column name collisions."""
    return docs.select(struct("*").alias("row"), "doc_id")


def unpack_rows(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct. ``new_columns`` replace fields of the same name or are appended."""
    columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *columns, *(value.alias(name) for name, value in new_columns.items())
    )
