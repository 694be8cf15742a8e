"""Dashboard panel queries, both global and per video, and their drill-down filters."""

from pyspark.sql import DataFrame, SparkSession

from talkgauge.functions.results import NEGATIVE, tag
from talkgauge.operators import panels, passages, reports
from talkgauge.operators.frames import VIDEO_KEYS
from talkgauge.sources.result_store import read_indexes
from talkgauge.sources.tables import read_table

SEARCH_WORDS = ("great", "camera", "price")


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight panels across all videos, within the dashboard's time range."""
    return panels.build_dashboard(*read_indexes(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of positive, neutral and negative chunks across all videos."""
    return panels.sentiment_distribution(read_table(spark, data_dir, "sentiment_index"))


def sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels per chunk position bucket across all videos, including empty buckets."""
    sentiment_df = read_table(spark, data_dir, "sentiment_index")
    return panels.sentiment_timeline(sentiment_df).drop("bucket_width")


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags across all videos."""
    return panels.top_tags(read_table(spark, data_dir, "entity_index"))


def tag_first_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first chunk position of each of the five most frequent tags."""
    return panels.tag_first_positions(read_table(spark, data_dir, "entity_index")).drop(
        "tag_rank"
    )


def tag_median_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median chunk position of each of the five most frequent tags."""
    mentions_df = read_table(spark, data_dir, "entity_index")
    return panels.tag_positions(mentions_df).select("tag", "n", "median_chunk")


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's two tag counters, plus the actual distinct tag count."""
    return panels.tag_counts(read_table(spark, data_dir, "entity_index"))


def tag_mention_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity mentions per video."""
    mentions_df = read_table(spark, data_dir, "entity_index")
    return panels.tag_counts(mentions_df, VIDEO_KEYS).select("doc_id", "n_mentions")


def tagged_chunk_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tags and chunks with at least one mention, per video."""
    mentions_df = read_table(spark, data_dir, "entity_index")
    return panels.tag_counts(mentions_df, VIDEO_KEYS).drop("n_mentions")


def top_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent stored summary, plus one row aggregating all the others."""
    return panels.top_summary(read_table(spark, data_dir, "summary_index"))


def video_sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of positive, neutral and negative chunks per video."""
    return panels.sentiment_distribution(
        read_table(spark, data_dir, "sentiment_index"), VIDEO_KEYS
    )


def video_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment timeline per video, with the bucket width scaled to the video's length."""
    return panels.sentiment_timeline(
        read_table(spark, data_dir, "sentiment_index"), VIDEO_KEYS
    )


def video_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's ten most frequent tags, with their first and median positions."""
    mentions_df = read_table(spark, data_dir, "entity_index")
    return panels.tag_positions(mentions_df, VIDEO_KEYS, panels.TOP_TAGS)


def label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored chunks labelled negative, without a time range filter."""
    return panels.filter_by_label(
        read_table(spark, data_dir, "sentiment_index"), NEGATIVE
    ).drop("result")


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored mentions within the dashboard's time range."""
    return panels.filter_time_range(read_table(spark, data_dir, "entity_index"))


def filter_sentiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored negative chunks within the dashboard's time range."""
    return panels.filter_time_range(label_filter(spark, data_dir))


def keyword_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored mention with its grouping tag, which is null if over the length limit."""
    return read_table(spark, data_dir, "entity_index").select(
        "doc_id", "chunk_no", "entities", tag()
    )


def keyword_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report videos with tags or summaries that the panels exclude for exceeding the length limit."""
    results = read_indexes(spark, data_dir)
    return reports.count_oversized_values(results.entities, results.summary)


def search_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 stored passages most relevant to ``SEARCH_WORDS``."""
    return passages.search_passages(
        read_table(spark, data_dir, "sentiment_index", spread_by="text"), SEARCH_WORDS
    )
