"""Sentiment trends over the course of a video, computed from stored sentiment rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkgauge.functions import results as R
from talkgauge.functions.media import is_model_size
from talkgauge.functions.numbers import floor_div, percent
from talkgauge.functions.times import utc_day
from talkgauge.operators.frames import CHUNK_KEYS, filter_valid_chunk_keys
from talkgauge.operators.groups import (
    BLOCK_SIZE,
    block_offsets,
    lookup_join,
    merge_spans,
)


def _polarity(is_positive: Column, is_negative: Column) -> Column:
    return is_positive.cast("int") - is_negative.cast("int")


def chunk_labels(sentiment: DataFrame) -> DataFrame:
    """Return one row per chunk, with a boolean column per label that is true if any of its rows has it."""
    flags = (F.bool_or(R.holds(label)).alias(label) for label in R.LABELS)
    return filter_valid_chunk_keys(sentiment).groupBy(*CHUNK_KEYS).agg(*flags)


def mood_curve(
    sentiment: DataFrame, span: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the moving average (``mood``) and running total (``balance``) of polarity for each chunk.

    A row's polarity is 1 if it is only positive, -1 if it is only negative, and 0 otherwise. The
    moving average covers the last ``span`` positions. Windows are partitioned by blocks of positions,
    so each block's trailing positions are replicated into the next block for the moving average,
    and the total of all earlier blocks is added to the balance.
    """
    position = F.col("chunk_no").cast("long")
    value = F.col("value")
    polarity = _polarity(R.holds(R.POSITIVE), R.holds(R.NEGATIVE))
    polarities = filter_valid_chunk_keys(sentiment).select(
        *CHUNK_KEYS, polarity.alias("value")
    )
    source_block = floor_div(position, block_size)
    target_blocks = F.sequence(
        source_block, floor_div(position + (span - 1), block_size)
    )
    is_source_block = F.col("block") == source_block

    block_window = Window.partitionBy("doc_id", "block").orderBy("position")
    moving_window = block_window.rangeBetween(1 - span, 0)
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    curve = (
        polarities.groupBy(*CHUNK_KEYS)
        .agg(F.sum(value).alias("value"), F.count("*").alias("n"))
        .select(
            "*", position.alias("position"), F.explode(target_blocks).alias("block")
        )
        .select(
            *CHUNK_KEYS,
            "block",
            (F.sum(value).over(moving_window) / F.sum("n").over(moving_window)).alias(
                "mood"
            ),
            F.sum(F.when(is_source_block, value))
            .over(cumulative_window)
            .alias("in_block"),
        )
        .filter(is_source_block)
    )
    offsets = block_offsets(
        polarities.withColumn("block", source_block), ["doc_id"], "value"
    )
    balance = F.col("in_block") + F.coalesce("earlier", F.lit(0))
    return curve.join(offsets, ["doc_id", "block"], "left").select(
        *CHUNK_KEYS, "mood", balance.alias("balance")
    )


def sustained_passages(
    sentiment: DataFrame, min_chunks: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find runs of at least ``min_chunks`` consecutive chunks that are all positive or all negative."""
    chunks = chunk_labels(sentiment).select(
        "doc_id",
        _polarity(F.col(R.POSITIVE), F.col(R.NEGATIVE)).alias("polarity"),
        F.col("chunk_no").alias("first"),
        F.col("chunk_no").alias("last"),
        F.lit(1).alias("n_chunks"),
    )
    non_neutral_chunks = chunks.filter(F.col("polarity") != 0)
    runs = merge_spans(
        non_neutral_chunks, ["doc_id", "polarity"], 1, ["n_chunks"], block_size
    )
    return runs.filter(F.col("n_chunks") >= min_chunks).select(
        "doc_id",
        F.col("first").alias("first_chunk"),
        F.col("last").alias("last_chunk"),
        R.score_to_label(F.col("polarity")).alias("label"),
        "n_chunks",
    )


def average_sentiment_arc(sentiment: DataFrame) -> DataFrame:
    """Compute each label's mean percentage per decile of video length, weighting all videos equally."""
    valid_rows = filter_valid_chunk_keys(sentiment).filter(F.col("chunk_no") >= 0)
    flags = valid_rows.select(
        *CHUNK_KEYS, *(R.holds(label).alias(label) for label in R.LABELS)
    )
    video_lengths = valid_rows.groupBy("doc_id").agg(
        (F.max("chunk_no").cast("long") + 1).alias("length")
    )
    decile = floor_div(F.col("chunk_no").cast("long") * 10, F.col("length")).cast("int")
    return (
        lookup_join(flags, video_lengths, ["doc_id"])
        .groupBy("doc_id", decile.alias("tenth"))
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(label).alias(label) for label in R.LABELS),
        )
        .select("tenth", "n_rows", R.explode_by_label(n=F.col))
        .groupBy("tenth", "label")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_videos"),
            F.avg(percent(F.col("n"), F.col("n_rows"))).alias("mean_pct"),
        )
    )


def rollup_by_model_size(sentiment: DataFrame, requests: DataFrame) -> DataFrame:
    """Count videos, rows and labels by speech model size and request day, with subtotals and a grand total."""
    video_counts = sentiment.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), *R.label_counts()
    )
    model_size = F.col("model_size")
    dimensions = requests.select(
        "doc_id",
        F.when(is_model_size(model_size), model_size)
        .otherwise("other")
        .alias("model_size"),
        utc_day(F.col("requested_at")).alias("request_day"),
    )
    sums = (F.sum(name).alias(name) for name in ("n_rows", *R.LABEL_COUNT_COLUMNS))
    return (
        video_counts.join(dimensions, "doc_id")
        .rollup("model_size", "request_day")
        .agg(F.count("*").alias("n_videos"), *sums)
    )
