"""Live tables that are incrementally updated from the intake and the message log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkgauge.functions.times import to_microseconds, period_index
from talkgauge.operators import delivery
from talkgauge.operators.frames import VIDEO_KEYS, union_by_name
from talkgauge.operators.groups import (
    BLOCK_SIZE,
    lookup_join,
    merge_spans,
    split_spans_by_block,
)
from talkgauge.schemas import TOPIC_RECORDS
from talkgauge.sources.stores import (
    AppendTable,
    UpsertTable,
    MergeOnReadTable,
    id_range_bucket,
)
from talkgauge.sources.topics import FolderTopics
from talkgauge.sources.workspace import checkpoint
from talkgauge.streaming.live import LiveTable
from talkgauge.streaming.runs import Run


def start_archive(
    records: DataFrame, archive: FolderTopics, run: Run
) -> StreamingQuery:
    """Archive topic records to folders, unchanged and exactly once, to keep them beyond the log's retention."""
    return run.start(archive.writer(records))


class FirstDeliveries(LiveTable):
    """A log with one record per event, deduplicated no matter how late a redelivery arrives.

    Duplicates share a video and payload, and therefore the payload's timestamp. Hashes of seen events
    are bucketed by video and time, so a micro-batch is checked only against its own ten-minute windows.
    The log has all the columns of a topic, so the services can consume its stream in place of one.
    """

    EVENT = ("topic", "doc_id", "payload_sha256")
    PASSED = "topic STRING, doc_id BIGINT, payload_sha256 STRING, ten_minutes STRING"

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{TOPIC_RECORDS}, payload_sha256 STRING, ten_minutes STRING"
        bucket_exprs = F.col("ten_minutes"), id_range_bucket("doc_id")
        self.table = AppendTable(spark, f"{folder}/log", schema)
        self.passed = MergeOnReadTable(
            spark, f"{folder}/passed", self.PASSED, cells=bucket_exprs
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        payload = F.col("payload")
        time_bucket = F.regexp_extract(
            payload.cast("string"), r'"@timestamp": ?"([-\dT:]{15})', 1
        )
        dedup_columns = {
            "payload_sha256": F.sha2(payload, 256),
            "ten_minutes": time_bucket,
        }
        return records.filter(payload.isNotNull()).withColumns(dedup_columns)

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        min_aggs = (F.min(name).alias(name) for name in ("log_offset", "appended_at"))
        events = batch_df.groupBy(*self.EVENT, "ten_minutes").agg(
            *min_aggs, F.first("payload").alias("payload")
        )
        seen_keys = self.passed.read_matching(batch_df, self.EVENT).select(*self.EVENT)
        self.table.append(
            lookup_join(events, seen_keys, self.EVENT, "left_anti"), load_id
        )
        self.passed.add(self.table.read_load(load_id), load_id)


class IngestSessions(LiveTable):
    """Intake calls sessionized per video. A late call can extend a stored session or merge two."""

    SCHEMA = "doc_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, n_events BIGINT, n_chars BIGINT"
    AMOUNTS = ("n_events", "n_chars")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(seconds=30),
    ):
        self.table = MergeOnReadTable(spark, folder, self.SCHEMA, self._unite)
        self.max_pause = max_gap

    def prepare(self, calls: DataFrame) -> DataFrame:
        n_chars = F.coalesce(F.length("body"), F.lit(0)).alias("n_chars")
        return calls.filter(F.col("doc_id").isNotNull()).select(
            "doc_id", "received_at", n_chars
        )

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        # Pre-aggregate by tumbling windows as long as the session gap: calls in one always share a session.
        windows = batch_df.groupBy(
            "doc_id", period_index(F.col("received_at"), self.max_pause)
        )
        partial_sessions = windows.agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            F.count("*").alias("n_events"),
            F.sum("n_chars").alias("n_chars"),
        )
        self.table.add(partial_sessions, load_id)

    def _unite(self, sessions: DataFrame) -> DataFrame:
        gap_micros = to_microseconds(self.max_pause)
        spans = sessions.withColumns(
            {"first": F.unix_micros("started_at"), "last": F.unix_micros("ended_at")}
        )
        split_spans = split_spans_by_block(spans, self.AMOUNTS, gap_micros * BLOCK_SIZE)
        merged = merge_spans(
            split_spans, ["doc_id"], gap_micros, self.AMOUNTS, gap_micros * BLOCK_SIZE
        )
        return merged.withColumns(
            {
                "started_at": F.timestamp_micros("first"),
                "ended_at": F.timestamp_micros("last"),
            }
        )


class VideoCompletion(LiveTable):
    """Tracks per video whether all chunks expected from its full transcript have reached both topics."""

    SCHEMA = "doc_id BIGINT, n_expected BIGINT, n_sentiment BIGINT, n_entities BIGINT, status STRING"
    MARKS = (
        "doc_id BIGINT, word_no BIGINT, sentiment BIGINT, entities BIGINT, "
        "announced STRUCT<log_offset: BIGINT, n_expected: BIGINT>"
    )
    WORD = ("doc_id", "word_no")

    def __init__(self, spark: SparkSession, folder: str):
        video_bucket = id_range_bucket("doc_id")
        word_bucket = id_range_bucket("word_no", 16)
        self.table = UpsertTable(
            spark, f"{folder}/status", self.SCHEMA, VIDEO_KEYS, [video_bucket]
        )
        self.marks = MergeOnReadTable(
            spark,
            f"{folder}/marks",
            self.MARKS,
            delivery.unite_marks,
            [video_bucket, word_bucket],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return delivery.build_arrival_bitmaps(records)

    def update(self, batch_df: DataFrame, load_id: str) -> None:
        """Recount videos with a known chunk total; for unbounded live broadcasts, add only the new chunks."""
        self.marks.add(batch_df, load_id)
        new_bitmaps = self.marks.read_latest()
        lookup_df = union_by_name(
            new_bitmaps, new_bitmaps.withColumn("word_no", F.lit(0))
        )
        previous = self.marks.read_matching(lookup_df, self.WORD, with_latest=False)
        current = checkpoint(delivery.unite_marks(union_by_name(previous, new_bitmaps)))
        expected = delivery.expected_bitmap_words(current)
        recounted = delivery.completion_status(
            self.marks.read_matching(expected, self.WORD)
        )
        running = delivery.update_running_status(
            self.table.read_matching(new_bitmaps, VIDEO_KEYS), previous, current
        )
        self.table.add(
            union_by_name(recounted, running.join(expected, "doc_id", "left_anti")),
            load_id,
        )
