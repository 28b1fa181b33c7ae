"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import Column, DataFrame

from cartera.functions.amounts import or_zero
from cartera.functions.dates import epoch_month
from cartera.storage.journal import Journal
from cartera.storage.warehouse import Warehouse


def month_partition(time_col: str) -> Column:
    """Return the segment expression for a monthly journal. Null times map to January 1970."""
    return or_zero(epoch_month(time_col))


class DeduplicationStore(Journal):
    """Stores the distinct rows of a stream, partitioned and sorted by a timestamp column.

    Duplicates share a timestamp, so a batch is only compared with stored rows in its time range.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema_ddl: str, time_col: str):
        super().__init__(
            warehouse,
            name,
            schema_ddl,
            segment=month_partition(time_col),
            order=time_col,
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the distinct rows not seen in any earlier batch."""
        incoming_df = batch_df.select(*self._columns)
        self.write(incoming_df.subtract(self.lookup(incoming_df, batch_id)), batch_id)
        return self.written(batch_id)
