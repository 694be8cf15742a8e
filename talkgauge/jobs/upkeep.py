"""Maintenance jobs for stored results: upserts of re-analyses, retention purges, exports and audits."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.functions.times import utc_day
from talkgauge.operators import reports, sketches
from talkgauge.operators.events import DROPPED_OUTCOMES, with_intake_outcome
from talkgauge.operators.frames import (
    CHUNK_KEYS,
    filter_valid_chunk_keys,
    union_by_name,
)
from talkgauge.operators.groups import greatest_row, lookup_join
from talkgauge.sources.result_store import INDEX_TABLES, ResultTables, ResultStore
from talkgauge.sources.stores import AppendTable, MergeOnReadTable
from talkgauge.sources.workspace import checkpoint

QUARANTINE_SCHEMA = (
    "event_id BIGINT, doc_id BIGINT, received_at TIMESTAMP, body STRING, reason STRING"
)


def _chunk_table(
    spark: SparkSession, folder: str, value_schema: str, merge_fn: Callable
) -> MergeOnReadTable:
    return MergeOnReadTable(
        spark,
        folder,
        f"doc_id BIGINT, chunk_no INT, ts TIMESTAMP, {value_schema}",
        merge_fn,
    )


def merge_sentiment(sentiment: DataFrame, folder: str, load_id: str) -> DataFrame:
    """Upsert a load into the sentiment table and return the latest row for each chunk.

    Rows are deduplicated by latest ``ts``, with ties broken by greatest ``label`` and then ``text``,
    so the merge is idempotent and independent of load order.
    """
    deduplicate = partial(greatest_row, keys=CHUNK_KEYS, order=["ts", "label", "text"])
    table = _chunk_table(
        sentiment.sparkSession, folder, "text STRING, label STRING", deduplicate
    )
    table.add(
        filter_valid_chunk_keys(sentiment).withColumn("label", F.get("result", 0)),
        load_id,
    )
    return table.read()


def merge_mentions(mentions: DataFrame, folder: str, load_id: str) -> DataFrame:
    """Merge a load into the mentions table and return the latest mentions for each chunk.

    All rows from a chunk's latest analysis are kept, because duplicate rows may be genuine repeat
    mentions of an entity. They are stored as counts per load, so replaying a load is idempotent.
    """

    def filter_latest_analysis(df: DataFrame) -> DataFrame:
        latest_ts = df.groupBy(*CHUNK_KEYS).agg(F.max("ts").alias("ts"))
        return lookup_join(df, latest_ts, [*CHUNK_KEYS, "ts"]).distinct()

    table = _chunk_table(
        mentions.sparkSession,
        folder,
        "entities STRING, count INT, load STRING",
        filter_latest_analysis,
    )
    mention_counts = (
        filter_valid_chunk_keys(mentions).groupBy(*CHUNK_KEYS, "ts", "entities").count()
    )
    table.add(mention_counts.withColumn("load", F.lit(load_id)), load_id)
    return table.read().select(
        *CHUNK_KEYS,
        "ts",
        F.explode(F.array_repeat("entities", "count")).alias("entities"),
    )


def purge_videos(
    results: ResultTables,
    requests: DataFrame,
    requested_before: datetime,
    store: ResultStore,
) -> DataFrame:
    """Overwrite ``store`` with ``results``, excluding videos requested before the cut-off.

    Returns the removed and retained counts per table. Rows with no matching request are retained.
    ``results`` may be read from ``store`` itself; its source files are never modified.
    """
    expired_ids = requests.filter(F.col("requested_at") < requested_before).select(
        "doc_id"
    )
    store.replace(
        ResultTables(*(df.join(expired_ids, "doc_id", "left_anti") for df in results))
    )

    def compute_purge_stats(
        table_name: str, before_df: DataFrame, after_df: DataFrame
    ) -> DataFrame:
        n_kept = F.col("n_kept")
        has_doc_id = F.col("doc_id").isNotNull()
        combined = union_by_name(
            before_df.select("doc_id"),
            after_df.select("doc_id", F.lit(1).alias("kept")),
        )
        return (
            combined.groupBy("doc_id")
            .agg(
                F.count("kept").alias("n_kept"),
                F.count_if(F.col("kept").isNull()).alias("n_before"),
            )
            .agg(
                F.lit(table_name).alias("index_name"),
                F.sum(F.col("n_before") - n_kept).alias("n_removed"),
                F.sum(n_kept).alias("n_kept"),
                F.count_if(has_doc_id & (n_kept == 0)).alias("videos_removed"),
                F.count_if(has_doc_id & (n_kept > 0)).alias("videos_kept"),
            )
        )

    return union_by_name(
        *map(compute_purge_stats, INDEX_TABLES, results, store.read())
    ).fillna(0)


def export_reports(results: ResultTables, output_folder: str) -> DataFrame:
    """Write one JSON record per video to a new folder, then read the records back and return them."""
    reports.build_video_reports(*results).write.json(output_folder)
    return results.sentiment.sparkSession.read.json(
        output_folder, reports.VIDEO_REPORT_SCHEMA
    )


def audit_intake(calls: DataFrame, quarantine_folder: str, load_id: str) -> DataFrame:
    """Count calls per day and outcome, and quarantine the dropped calls with their raw body.

    Bodies are parsed only once. Accepted calls are aggregated to counts immediately, so only the
    few dropped calls carry their full payload through the shuffle.
    """
    outcome = F.col("outcome")
    dropped_payload = F.when(
        outcome.isin(*DROPPED_OUTCOMES), F.struct("event_id", "received_at", "body")
    )
    ingest_day = utc_day(F.col("received_at")).alias("ingest_day")
    outcome_counts = checkpoint(
        with_intake_outcome(calls)
        .groupBy(ingest_day, outcome, "doc_id", dropped_payload.alias("dropped"))
        .count()
    )
    quarantined = outcome_counts.dropna(subset="dropped").select(
        "dropped.*", "doc_id", outcome.alias("reason")
    )
    AppendTable(calls.sparkSession, quarantine_folder, QUARANTINE_SCHEMA).append(
        quarantined, load_id
    )
    return outcome_counts.groupBy("ingest_day", outcome).agg(
        F.sum("count").alias("n_events"), F.count_distinct("doc_id").alias("n_videos")
    )


def store_distinct_count_sketches(mentions: DataFrame, output_folder: str) -> DataFrame:
    """Store one sketch per day and return the approximate distinct counts per day and overall."""
    table = AppendTable(
        mentions.sparkSession, output_folder, sketches.DAILY_SKETCH_SCHEMA
    )
    table.replace(sketches.daily_sketches(mentions))
    stored_sketches = table.read()
    return sketches.unique_counts_per_day(stored_sketches).union(
        sketches.unique_counts_between(stored_sketches)
    )
