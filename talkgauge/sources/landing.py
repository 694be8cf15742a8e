"""Read and write the landing folder, which holds JSON Lines events awaiting ingestion."""

from collections import Counter
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge import schemas
from talkgauge.functions.payloads import json_integer, parse_json_object
from talkgauge.sources import files
from talkgauge.sources.tables import MAX_BATCH_BYTES
from talkgauge.workers import register_modules_by_value


def land_events(events: DataFrame, folder: str, delivery_id: str) -> None:
    """Write one delivery of events to the landing folder. The write is atomic and idempotent."""
    writer = events.write.option("ignoreNullFields", True)
    delivery_path = f"{folder}/delivery-{quote(delivery_id, safe='')}"
    files.publish(events.sparkSession, delivery_path, writer.json)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed events with their declared schema."""
    return spark.read.json(folder, schemas.LANDED_EVENTS, recursiveFileLookup=True)


def _assign_event_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign sequential ``event_id`` values within each file split.

    This relies on a task reading the lines of a split in order.
    """
    lines_seen = Counter()
    for batch in batches:
        split_ids = batch["event_id"].to_numpy()
        event_ids = split_ids.copy()
        for split_id, start, count in zip(
            *np.unique(split_ids, return_index=True, return_counts=True), strict=True
        ):
            event_ids[start : start + count] += lines_seen[split_id] + np.arange(count)
            lines_seen[split_id] += count
        yield batch.set_column(0, "event_id", pa.array(event_ids))


def stream_intake_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing folder as a stream of intake calls, one per line.

    ``received_at`` is the file's modification time. ``event_id`` is a hash of the file path plus the
    line's position, so identical lines get distinct IDs, IDs increase within a file, and a replay
    produces the same IDs.
    """
    register_modules_by_value(__name__)
    files.make_folder(spark, folder)
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # A split has fewer lines than twice its size in bytes, so the ID ranges of two splits cannot overlap.
    file_id = F.shiftrightunsigned(F.xxhash64("_metadata.file_path"), 2)
    split_base_id = file_id + 2 * F.col("_metadata.file_block_start")
    lines = reader.text(folder, recursiveFileLookup=True).select(
        split_base_id.alias("event_id"),
        json_integer(
            parse_json_object(F.col("value"), "doc_id VARIANT")["doc_id"], "bigint"
        ).alias("doc_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )
    return lines.mapInArrow(_assign_event_ids, schemas.INGEST_EVENTS)
