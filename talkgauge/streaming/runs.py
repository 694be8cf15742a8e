"""Checkpoint, trigger and sink configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from talkgauge.sources.stores import AppendTable, Storage

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Run:
    """A streaming job's checkpoint location (``progress``) and trigger interval (``every``).

    If ``every`` is set, e.g. to '10 seconds', the job runs until it is stopped. Otherwise it
    processes all available rows and terminates; the next run resumes from the checkpoint.
    """

    progress: str
    every: str | None = None

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one of several jobs."""
        return replace(self, progress=f"{self.progress}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the writer with this run's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.progress)
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``write_batch(batch, load_id)`` for each micro-batch. A replayed batch keeps its load ID."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            write_batch(batch, f"{query_id}-{batch_id}")

        return self.start(stream.writeStream.foreachBatch(process_batch))


@dataclass(frozen=True)
class Sink:
    """The output table that a service appends to, in any storage format."""

    target: str
    storage: Storage = Storage()

    def append(
        self, stream: DataFrame, enrich: Callable[[DataFrame], DataFrame], run: Run
    ) -> StreamingQuery:
        """Append ``enrich(batch)`` for each micro-batch as a single load.

        The model is applied per micro-batch, so it can use joins and can be replaced on restart.
        """

        def write_batch(batch: DataFrame, load_id: str) -> None:
            enriched_df = enrich(batch)
            table = AppendTable(
                batch.sparkSession,
                self.target,
                enriched_df.schema.toDDL(),
                self.storage,
            )
            table.append(enriched_df, load_id)

        return run.start_batches(stream, write_batch)
