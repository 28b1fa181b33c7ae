"""Base class for streaming feeds."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartera.sources.inputs import read_table, stream_table
from cartera.storage.journal import BATCHES_PER_COMPACTION, Journal
from cartera.storage.warehouse import Warehouse


class Feed(ABC):
    """A streaming job that reads a directory of input tables and writes to warehouse tables.

    The checkpoint is stored next to the output tables because their batch ids are tied to it.
    """

    name: str
    # The output journal first, followed by any journals that hold intermediate state.
    journals: Sequence[Journal]
    output_mode = "append"

    def __init__(self, input_folder: str, warehouse: Warehouse):
        self._input_folder = input_folder
        self._spark = warehouse.spark
        self.checkpoint = f"{warehouse.folder}/{self.name}.checkpoint"

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame. Apply filters here so they are pushed down to the scan."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent when retried after a failure at any point."""

    def read(self) -> DataFrame:
        """Return the current contents of the output journal."""
        return self.journals[0].read()

    def start(
        self,
        interval: str | None = None,
        *,
        compact_every: int = BATCHES_PER_COMPACTION,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or else available-now.

        A journal that holds ``compact_every`` batches is compacted before the next one is written.
        By then Spark has committed those batches and will not replay them.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for journal in self.journals:
                if len(journal.batches()) >= compact_every:
                    journal.compact(before=batch_id)
            self.absorb(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source().writeStream.outputMode(self.output_mode).trigger(**trigger)
        )
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=self.checkpoint
        )

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.read()

    def _stream(self, table_name: str) -> DataFrame:
        return stream_table(self._spark, self._input_folder, table_name)

    def _static(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._input_folder, table_name)
