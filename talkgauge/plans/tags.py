"""Queries for tag statistics and tag co-occurrence across videos."""

from pyspark.sql import DataFrame, SparkSession

from talkgauge.jobs.upkeep import store_distinct_count_sketches
from talkgauge.operators import sketches, tag_network, tags
from talkgauge.sources.tables import read_table
from talkgauge.sources.workspace import new_work_folder_path


def _read_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "entity_index")


def tag_discussion_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk ranges in which each tag is discussed in a video."""
    return tags.discussion_spans(_read_entity_mentions(spark, data_dir))


def video_distinctive_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top five tags by TF-IDF."""
    return tags.top_tags_by_tfidf(_read_entity_mentions(spark, data_dir))


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of the chunks that mention each tag."""
    return tags.sentiment_by_tag(
        _read_entity_mentions(spark, data_dir),
        read_table(spark, data_dir, "sentiment_index"),
    )


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same tag, which the dashboard counts separately."""
    return tags.spelling_variants(_read_entity_mentions(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and lift for pairs of tags that co-occur in a chunk."""
    return tag_network.cooccurrence(_read_entity_mentions(spark, data_dir))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the co-occurrence graph."""
    return tag_network.centrality(_read_entity_mentions(spark, data_dir))


def tag_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags into themes: connected components of tags that rank highly in the same videos."""
    return tag_network.cluster_tags_into_themes(_read_entity_mentions(spark, data_dir))


def related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five related videos for each video, based on shared top tags."""
    return tag_network.related_videos(_read_entity_mentions(spark, data_dir))


def approx_tag_median_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's median chunk position."""
    return sketches.approx_median_positions(_read_entity_mentions(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags in the corpus, with approximate counts."""
    return sketches.approx_frequent_tags(_read_entity_mentions(spark, data_dir))


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct positions, videos and tags per day and overall, using daily sketches."""
    return store_distinct_count_sketches(
        _read_entity_mentions(spark, data_dir),
        new_work_folder_path(spark, "daily-sketches"),
    )
