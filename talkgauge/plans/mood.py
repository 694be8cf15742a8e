"""Queries for sentiment trends within videos."""

from pyspark.sql import DataFrame, SparkSession

from talkgauge.operators import mood
from talkgauge.sources.tables import read_table


def video_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average and cumulative sum of net sentiment per video."""
    return mood.mood_curve(read_table(spark, data_dir, "sentiment_index"))


def sentiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive positive or negative chunks in each video."""
    return mood.sustained_passages(read_table(spark, data_dir, "sentiment_index"))


def sentiment_arc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sentiment across videos by relative position, normalizing for video length."""
    return mood.average_sentiment_arc(read_table(spark, data_dir, "sentiment_index"))


def sentiment_by_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and sentiment by speech model size and request day, with subtotals."""
    requests_df = read_table(spark, data_dir, "video_requests")
    return mood.rollup_by_model_size(
        read_table(spark, data_dir, "sentiment_index"), requests_df
    )
