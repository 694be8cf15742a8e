"""Approximate tag statistics from mergeable, bounded-size sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.results import tag
from talkgauge.functions.times import utc_day
from talkgauge.operators.frames import filter_valid_tags

DAILY_SKETCH_SCHEMA = (
    "day DATE, n_rows BIGINT, positions BINARY, videos BINARY, tags BINARY"
)

_SKETCH_COLUMNS = ("positions", "videos", "tags")
# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_median_positions(
    mentions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return each tag's exact mention count and approximate median position, ignoring null positions."""
    median = F.percentile_approx("chunk_no", 0.5, int(1 / rank_error)).cast("double")
    aggregates = F.count("*").alias("n"), median.alias("median_chunk")
    return filter_valid_tags(mentions, "chunk_no").groupBy("tag").agg(*aggregates)


def approx_frequent_tags(mentions: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the tags whose estimated share of all mentions is at least ``min_share``.

    Each task emits one frequent-items sketch instead of shuffling the long tail of rare tags. The
    error in each count is at most ``min_share / 8`` of the total mention count.
    """
    max_tags = int(2 / min_share)
    sketch = F.call_function(
        "approx_top_k", F.col("tag"), F.lit(max_tags), F.lit(16 * max_tags)
    )
    return (
        filter_valid_tags(mentions)
        .agg(sketch.alias("frequent"), F.count("*").alias("n_total"))
        .select(F.inline("frequent").alias("tag", "n_estimate"), "n_total")
        .filter(F.col("n_estimate") >= min_share * F.col("n_total"))
    )


def daily_sketches(mentions: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of positions, videos and tags for each UTC day."""

    def build_sketch(value: Column) -> Column:
        # Hash the values first, because hll_sketch_agg ignores empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
        )

    return (
        mentions.filter(F.col("ts").isNotNull())
        .groupBy(utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            build_sketch(F.col("chunk_no")).alias("positions"),
            build_sketch(F.col("doc_id")).alias("videos"),
            build_sketch(tag()).alias("tags"),
        )
    )


def unique_counts_per_day(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each day, with the date as ``period``."""
    estimates = (
        F.hll_sketch_estimate(name).alias(f"n_{name}") for name in _SKETCH_COLUMNS
    )
    return sketches.select(
        F.col("day").cast("string").alias("period"), "n_rows", *estimates
    )


def unique_counts_between(
    sketches: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    period: str = "all",
) -> DataFrame:
    """Estimate distinct counts over an inclusive date range by merging the daily sketches."""
    if start_date:
        sketches = sketches.filter(F.col("day") >= start_date)
    if end_date:
        sketches = sketches.filter(F.col("day") <= end_date)
    return sketches.agg(
        F.lit(period).alias("period"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}")
            for name in _SKETCH_COLUMNS
        ),
    )
