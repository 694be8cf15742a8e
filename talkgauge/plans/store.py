"""Queries that load, upsert, purge and export stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.jobs import upkeep
from talkgauge.operators import reports
from talkgauge.operators.frames import union_by_name
from talkgauge.operators.panels import DASHBOARD_START
from talkgauge.operators.passages import paginate_transcripts
from talkgauge.sources.result_store import ResultStore, read_indexes
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import new_work_folder_path
from talkgauge.streaming.replay import split_into_batches

_VIEW_CONTENT = {"sentiment": "text", "entities": "entities", "summary": "summary"}


def load_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all results into a new store, and return daily statistics for its three views."""
    store = ResultStore(spark, new_work_folder_path(spark, "result-store"))
    store.create()
    store.append(read_indexes(spark, data_dir), "indexes")
    store.register_views()
    stats_dfs = (
        reports.daily_table_stats(spark.table(view), content_col).select(
            F.lit(view).alias("view_name"), "*"
        )
        for view, content_col in _VIEW_CONTENT.items()
    )
    return union_by_name(*stats_dfs)


def upsert_sentiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sentiment results in batches into a table with one current row per chunk."""
    table_dir = new_work_folder_path(spark, "current-sentiment")
    for batch_no, batch_df in enumerate(
        split_into_batches(read_table(spark, data_dir, "sentiment_index"))
    ):
        current_df = upkeep.merge_sentiment(batch_df, table_dir, f"part-{batch_no}")
    return current_df


def replace_reanalysed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the mentions in batches into a table that keeps each chunk's latest analysis."""
    table_dir = new_work_folder_path(spark, "current-mentions")
    for batch_no, batch_df in enumerate(
        split_into_batches(read_table(spark, data_dir, "entity_index").drop("text"))
    ):
        current_df = upkeep.merge_mentions(batch_df, table_dir, f"part-{batch_no}")
    return current_df


def purge_expired_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the videos requested before ``DASHBOARD_START`` from all three result tables."""
    requests_df = read_table(spark, data_dir, "video_requests")
    store = ResultStore(spark, new_work_folder_path(spark, "purged"))
    return upkeep.purge_videos(
        read_indexes(spark, data_dir), requests_df, DASHBOARD_START, store
    )


def export_video_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON report per video: sentiment counts, tag counts, top tags and summary."""
    return upkeep.export_reports(
        read_indexes(spark, data_dir), new_work_folder_path(spark, "reports")
    )


def rebuild_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct readable transcripts from the stored chunks, since the store keeps no full text."""
    return paginate_transcripts(read_table(spark, data_dir, "sentiment_index"))
