"""Base class for streaming jobs that incrementally maintain a table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from talkgauge.sources.stores import AppendTable, MergeOnReadTable
from talkgauge.streaming.runs import Run


class LiveTable(ABC):
    """A persistent table that is incrementally updated from one or more streams."""

    table: AppendTable | MergeOnReadTable

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into one stream with only the data that :meth:`update` needs."""

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        """Apply one micro-batch. This is idempotent, even when retried after a partial failure."""
        self.table.add(batch_df, load_id)

    def start(self, run: Run, *streams: DataFrame) -> StreamingQuery:
        """Start the streaming query that updates the table from the input streams."""
        return run.start_batches(self.prepare(*streams), self.update)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()
