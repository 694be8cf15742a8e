"""Queries for validating and tracking video requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkgauge.functions.media import report_title
from talkgauge.operators import requests
from talkgauge.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's link and model size, and map duplicates to the first request."""
    return requests.validate_video_requests(
        read_table(spark, data_dir, "video_requests")
    )


def video_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct video with its request count and latest stored analysis."""
    sentiment_df = read_table(spark, data_dir, "sentiment_index")
    return requests.build_request_history(
        read_table(spark, data_dir, "video_requests"), sentiment_df
    )


def request_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day and furthest pipeline stage reached, to show where videos get stuck."""
    service_log_df = read_table(spark, data_dir, "service_log")
    return requests.build_request_funnel(
        read_table(spark, data_dir, "video_requests"), service_log_df
    )


def request_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each request to the first and last chunk of its video."""
    sentiment_df = read_table(spark, data_dir, "sentiment_index")
    return requests.compute_turnaround(
        read_table(spark, data_dir, "video_requests"), sentiment_df
    )


def media_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each request's report title from the path of its downloaded audio."""
    title = report_title(F.col("audio_path")).alias("title")
    return read_table(spark, data_dir, "video_requests").select("doc_id", title)
