"""Per-video reports and audits that span the three result tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import results as R
from talkgauge.functions.times import utc_day
from talkgauge.operators import panels
from talkgauge.operators.frames import VIDEO_KEYS, union_by_name

VIDEO_REPORT_SCHEMA = (
    "doc_id BIGINT, n_positive BIGINT, n_neutral BIGINT, n_negative BIGINT, n_mentions BIGINT, "
    "n_positions BIGINT, top_tags ARRAY<STRING>, summary STRING"
)


def outer_join_by_video(*dfs: DataFrame) -> DataFrame:
    """Full outer join the inputs on ``doc_id``, which must be unique within each input.

    The join is null-safe. Missing values in count columns (``n_...``) are filled with 0.
    """
    union_df = union_by_name(*dfs)
    value_cols = [name for name in union_df.columns if name != "doc_id"]
    merged_df = union_df.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
    return merged_df.fillna(0, [name for name in value_cols if name.startswith("n_")])


def sentiment_counts(sentiment: DataFrame) -> DataFrame:
    """Count each video's sentiment rows, in total (``n_chunks``) and for each of the three labels."""
    return sentiment.groupBy("doc_id").agg(
        F.count("*").alias("n_chunks"), *R.label_counts()
    )


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Count each video's entity rows as ``n_mentions``."""
    return mentions.groupBy("doc_id").agg(F.count("*").alias("n_mentions"))


def build_video_reports(
    sentiment: DataFrame, mentions: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return label counts, mention counts, top tags and the summary for each video in any result table."""
    ranked_tags = F.sort_array(F.collect_list(F.struct("tag_rank", "tag")))
    reports_df = outer_join_by_video(
        sentiment_counts(sentiment).drop("n_chunks"),
        mentions.groupBy("doc_id").agg(*panels.mention_count_aggregates()),
        panels.top_tags(mentions, VIDEO_KEYS)
        .groupBy("doc_id")
        .agg(ranked_tags["tag"].alias("top_tags")),
        panels.most_frequent_summary(summaries, VIDEO_KEYS).select("doc_id", "summary"),
        summaries.select("doc_id").distinct(),
    )
    empty_tags = F.array().cast("array<string>")
    valid_df = reports_df.filter(F.col("doc_id").isNotNull())
    return valid_df.withColumn("top_tags", F.coalesce("top_tags", empty_tags))


def count_oversized_values(mentions: DataFrame, summaries: DataFrame) -> DataFrame:
    """Count hidden and visible values for each field and video with values over the length limit."""

    def compute_length_stats(df: DataFrame, field: str, max_length: int) -> DataFrame:
        length = F.length(field)
        return df.groupBy(F.lit(field).alias("field_name"), "doc_id").agg(
            F.count_if(length > max_length).alias("n_hidden"),
            F.count_if(length <= max_length).alias("n_visible"),
            F.max(length).alias("longest"),
        )

    stats_df = compute_length_stats(mentions, "entities", R.MAX_TAG_LENGTH).union(
        compute_length_stats(summaries, "summary", R.MAX_SUMMARY_LENGTH)
    )
    return stats_df.filter(F.col("n_hidden") > 0)


def daily_table_stats(results: DataFrame, content_col: str) -> DataFrame:
    """Return a result table's row count, video count and total ``content_col`` length per ingest day."""
    return results.groupBy(utc_day(F.col("ts")).alias("ingest_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("doc_id").alias("n_videos"),
        F.sum(F.coalesce(F.length(content_col), F.lit(0))).alias("n_chars"),
    )
