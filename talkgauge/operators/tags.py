"""Tag analytics over stored mentions: discussion spans, rankings, sentiment and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import results as R
from talkgauge.operators.frames import CHUNK_KEYS, filter_valid_tags
from talkgauge.operators.groups import BLOCK_SIZE, lookup_join, merge_spans, top_k
from talkgauge.operators.mood import chunk_labels
from talkgauge.operators.panels import TOP_TAGS

_EDGE_PUNCTUATION_PATTERN = r"\A[^\p{L}\p{N}]+|[^\p{L}\p{N}]+\z"


def distinct_chunk_tags(mentions: DataFrame) -> DataFrame:
    """Return the distinct (chunk, tag) pairs."""
    return (
        filter_valid_tags(mentions, *CHUNK_KEYS).select(*CHUNK_KEYS, "tag").distinct()
    )


def discussion_spans(
    mentions: DataFrame, max_gap: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Merge mentions at most ``max_gap`` chunks apart into spans, per video and tag."""
    chunk_counts_df = (
        filter_valid_tags(mentions, *CHUNK_KEYS)
        .groupBy(*CHUNK_KEYS, "tag")
        .agg(F.count("*").alias("n_mentions"))
        .withColumns(
            {
                "first": F.col("chunk_no"),
                "last": F.col("chunk_no"),
                "n_chunks": F.lit(1),
            }
        )
    )
    spans_df = merge_spans(
        chunk_counts_df,
        ["doc_id", "tag"],
        max_gap,
        ["n_mentions", "n_chunks"],
        block_size,
    )
    return spans_df.withColumnsRenamed({"first": "first_chunk", "last": "last_chunk"})


def top_tags_by_tfidf(mentions: DataFrame, k: int = 5) -> DataFrame:
    """Return each video's top ``k`` tags by TF-IDF, which downweights tags common across videos."""
    term_freq_df = (
        filter_valid_tags(mentions, "doc_id")
        .groupBy("doc_id", "tag")
        .agg(F.count("*").alias("n"))
    )
    doc_freq_df = term_freq_df.groupBy("tag").agg(
        F.count_if(F.col("n") > 0).alias("n_videos")
    )
    corpus_size_df = filter_valid_tags(mentions, "doc_id").agg(
        F.count_distinct("doc_id").alias("all_videos")
    )
    tfidf = F.col("n") * F.log(F.col("all_videos") / F.col("n_videos"))
    weighted_df = lookup_join(
        lookup_join(term_freq_df, doc_freq_df, ["tag"]), corpus_size_df, []
    ).withColumn("weight", tfidf)
    ranked_df = top_k(
        weighted_df, ["doc_id"], [-F.round("weight", 9), F.col("tag")], k, "tag_rank"
    )
    return ranked_df.select("doc_id", "tag", "tag_rank", "n", "n_videos", "weight")


def sentiment_by_tag(mentions: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Return label counts and net sentiment (``net_mood``) over the distinct chunks that mention each tag."""
    is_labelled = F.coalesce(F.greatest(*R.LABELS), F.lit(False))
    return (
        distinct_chunk_tags(mentions)
        .join(chunk_labels(sentiment), CHUNK_KEYS, "left")
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_chunks"),
            *(F.count_if(label).alias(f"n_{label}") for label in R.LABELS),
            F.count_if(~is_labelled).alias("n_unlabelled"),
        )
        .withColumn(
            "net_mood", (F.col("n_positive") - F.col("n_negative")) / F.col("n_chunks")
        )
    )


def spelling_variants(mentions: DataFrame) -> DataFrame:
    """Group tags that differ only in case or surrounding punctuation, and report the most frequent spelling."""
    normalised_tag = F.lower(
        F.regexp_replace("tag", _EDGE_PUNCTUATION_PATTERN, "")
    ).alias("plain_form")
    most_frequent = F.min(F.struct((-F.col("count")).alias("minus_n"), "tag"))
    return (
        filter_valid_tags(mentions)
        .groupBy("tag")
        .count()
        .groupBy(normalised_tag)
        .agg(
            most_frequent["tag"].alias("main_tag"),
            F.count("*").alias("n_spellings"),
            F.sum("count").alias("n_mentions"),
            F.max("count").alias("n_main"),
        )
        .filter(F.when(F.col("plain_form") != "", F.col("n_spellings")) > 1)
    )


def top_tags_by_type(typed_mentions: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """Return the ``k`` most mentioned tags of each ``entity_type``, with their video counts."""
    tag_counts_df = (
        typed_mentions.filter(F.length("tag") <= R.MAX_TAG_LENGTH)
        .groupBy("entity_type", "tag")
        .agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("n_videos"))
    )
    ranked_df = top_k(
        tag_counts_df, ["entity_type"], [-F.col("n"), F.col("tag")], k, "tag_rank"
    )
    return ranked_df.select("entity_type", "tag", "tag_rank", "n", "n_videos")
