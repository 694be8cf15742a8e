"""Aggregations for the eight dashboard panels.

Every panel takes the grouping columns ``by``: leave it empty to aggregate across all videos, or pass
``["doc_id"]`` for per-video results. Rows with a null grouping key are dropped. A count of 0 is
returned as null, like an empty cell.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions import results as R
from talkgauge.functions.numbers import floor_to, null_if_zero, percent
from talkgauge.operators.frames import union_by_name, filter_valid_tags, drop_nulls
from talkgauge.operators.groups import lookup_join, position_statistics, top_k
from talkgauge.sources.workspace import checkpoint
from talkgauge.workers import run_concurrently

# Dashboard settings: time range start, top-k list sizes and maximum timeline span in bucket widths.
DASHBOARD_START = datetime(2024, 6, 15, 13, 25, 43, 231000, tzinfo=UTC)
TOP_TAGS = 10
POSITION_TAGS = 5
MAX_TIMELINE_WIDTHS = 833

_BUCKET_WIDTHS = [digit * 10**power for power in range(10) for digit in (1, 2, 5)]


def filter_time_range(
    results: DataFrame, start: datetime = DASHBOARD_START, end: datetime | None = None
) -> DataFrame:
    """Keep rows whose ``ts`` is between ``start`` and ``end``, inclusive. ``end`` defaults to now."""
    return results.filter(F.col("ts").between(start, end or F.current_timestamp()))


def filter_by_label(sentiment: DataFrame, label: str) -> DataFrame:
    """Keep rows whose ``result`` contains ``label``."""
    return sentiment.filter(F.array_contains("result", label))


def sum_by_group(df: DataFrame, by: Sequence[str], amounts: Sequence[str]) -> DataFrame:
    """Sum each of the ``amounts`` columns per group, returning 0 if it has no non-null values."""
    return df.groupBy(*by).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amounts)
    )


def _label_count(label: str) -> Column:
    return null_if_zero(F.col(f"n_{label}"))


def _label_share(label: str) -> Column:
    return percent(
        _label_count(label), sum(F.col(name) for name in R.LABEL_COUNT_COLUMNS)
    )


def sentiment_distribution(sentiment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each label's row count ``n`` and its percentage ``pct`` of the three labels' combined count."""
    counts = drop_nulls(sentiment, *by).groupBy(*by).agg(*R.label_counts())
    return counts.select(*by, R.explode_by_label(n=_label_count, pct=_label_share))


def choose_bucket_width(span: Column) -> Column:
    """Return the smallest width in 1, 2, 5, 10, 20, ... that covers ``span`` in :data:`MAX_TIMELINE_WIDTHS` buckets."""
    widths = F.lit(_BUCKET_WIDTHS).cast("array<bigint>")
    return F.array_min(
        F.filter(widths, lambda width: span <= width * MAX_TIMELINE_WIDTHS)
    )


def _position_bounds(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.min("chunk_no").alias("first"), F.max("chunk_no").alias("last")
    )


def build_timeline(
    label_counts: DataFrame,
    bounds: DataFrame,
    by: Sequence[str],
    bucket_width: int | None = None,
) -> DataFrame:
    """Bucket label counts by ``chunk_no``, covering each group's ``first`` to ``last`` position."""
    width = F.col("bucket_width")
    first = F.col("first")
    last = F.col("last")
    resolved_width = (
        F.lit(bucket_width)
        if bucket_width
        else choose_bucket_width(last.cast("long") - first)
    )
    bounds = bounds.withColumn("bucket_width", resolved_width.cast("long"))
    bucket_starts = F.sequence(floor_to(first, width), floor_to(last, width), width)
    empty_buckets = bounds.select(
        *by, width, F.explode(bucket_starts).alias("bucket_start")
    )
    # Nearly all videos have a bucket width of 1, so the lookup table only needs the few long ones.
    width_lookup = bounds.filter(width > 1).select(*by, width)
    bucketed_counts = (
        lookup_join(label_counts, width_lookup, by, "left")
        .withColumn("bucket_width", F.coalesce(width, F.lit(1)))
        .withColumn("bucket_start", floor_to(F.col("chunk_no"), width))
    )
    return (
        bucketed_counts.unionByName(empty_buckets, allowMissingColumns=True)
        .groupBy(*by, "bucket_start", width)
        .agg(*(F.sum(name).alias(name) for name in R.LABEL_COUNT_COLUMNS))
        .select("*", R.explode_by_label(n=_label_count))
        .select(*by, "bucket_start", "label", width, "n")
    )


def sentiment_timeline(
    sentiment: DataFrame, by: Sequence[str] = (), bucket_width: int | None = None
) -> DataFrame:
    """Return the row count ``n`` per label and bucket of chunk positions, including empty buckets.

    By default, :func:`choose_bucket_width` derives ``bucket_width`` from the range of positions.
    """
    flags = drop_nulls(sentiment, *by, "chunk_no").select(
        *by, "chunk_no", *R.label_flags()
    )
    return build_timeline(flags, _position_bounds(flags, by), by, bucket_width)


def top_k_by_count(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each group's ``k`` rows with the highest ``n``, with ``tag_rank``. Ties are broken by ``tag``."""
    return top_k(counts, by, [-F.col("n"), F.col("tag")], k, "tag_rank")


def top_tags(
    mentions: DataFrame, by: Sequence[str] = (), k: int = TOP_TAGS
) -> DataFrame:
    """Return the top ``k`` tags by row count ``n``, with ``tag_rank``. Ties are broken in code point order."""
    counts = (
        filter_valid_tags(mentions, *by)
        .groupBy(*by, "tag")
        .agg(F.count("*").alias("n"))
    )
    return top_k_by_count(counts, by, k)


def tag_first_positions(
    mentions: DataFrame, by: Sequence[str] = (), k: int = POSITION_TAGS
) -> DataFrame:
    """Return the top tags with ``first_chunk``, the position of their first mention."""
    aggregates = F.count("*").alias("n"), F.min("chunk_no").alias("first_chunk")
    return top_k_by_count(
        filter_valid_tags(mentions, *by).groupBy(*by, "tag").agg(*aggregates), by, k
    )


def _rank_tags_with_positions(
    histogram: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Return the top tags and their first and median positions from ``tag``, ``chunk_no`` and ``count`` rows.

    Tags are ranked first so that medians are computed only for the top ``k``.
    """
    keys = [*by, "tag"]
    ranked_tags = top_k_by_count(
        histogram.groupBy(*keys).agg(F.sum("count").alias("n")), by, k
    ).drop("n")
    top_tag_rows = (
        lookup_join(histogram, ranked_tags, keys)
        if by
        else histogram.join(F.broadcast(ranked_tags), keys)
    )
    statistics = position_statistics(
        top_tag_rows, [*keys, "tag_rank"], "chunk_no", count="count"
    )
    return statistics.withColumnsRenamed(
        {"first": "first_chunk", "median": "median_chunk"}
    )


def tag_positions(
    mentions: DataFrame, by: Sequence[str] = (), k: int = POSITION_TAGS
) -> DataFrame:
    """Return the top tags with the ``first_chunk`` and exact ``median_chunk`` of their mentions."""
    return _rank_tags_with_positions(
        filter_valid_tags(mentions, *by).select(
            *by, "tag", "chunk_no", F.lit(1).alias("count")
        ),
        by,
        k,
    )


def mention_count_aggregates() -> list[Column]:
    """Return aggregates that count non-null (``n_mentions``) and distinct (``n_positions``) chunk positions."""
    return [
        F.count("chunk_no").alias("n_mentions"),
        F.count_distinct("chunk_no").alias("n_positions"),
    ]


def tag_counts(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_mentions``, ``n_positions`` and ``n_tags``, the actual number of distinct tags.

    The dashboard's "unique count" is ``n_positions``, the number of chunk positions with a mention.
    """
    aggregates = [
        *mention_count_aggregates(),
        F.count_distinct(R.tag()).alias("n_tags"),
    ]
    counts = drop_nulls(mentions, *by).groupBy(*by).agg(*aggregates)
    return counts.withColumns(
        {name: null_if_zero(F.col(name)) for name in counts.columns[-3:]}
    )


def most_frequent_summary(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent ``summary``, its row count ``n`` and the remaining row count ``n_other``.

    Summaries longer than ``MAX_SUMMARY_LENGTH`` are ignored.
    """
    valid_summaries = drop_nulls(summaries, *by).filter(
        F.length("summary") <= R.MAX_SUMMARY_LENGTH
    )
    most_frequent = F.min(F.struct((-F.col("count")).alias("minus_n"), "summary"))
    return (
        valid_summaries.groupBy(*by, "summary")
        .count()
        .groupBy(*by)
        .agg(
            most_frequent["summary"].alias("summary"),
            F.max("count").alias("n"),
            (F.sum("count") - F.max("count")).alias("n_other"),
        )
        .filter(F.col("n") > 0)
    )


def _with_other_row(top_summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    def build_row(is_other: bool, summary: Column, n: str) -> Column:
        return F.struct(
            F.lit(is_other).alias("is_other"),
            summary.alias("summary"),
            F.col(n).alias("n"),
        )

    rows = F.array(
        build_row(False, F.col("summary"), "n"), build_row(True, F.lit(None), "n_other")
    )
    return top_summaries.select(*by, F.inline(rows)).filter(F.col("n") > 0)


def top_summary(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent summary, plus one ``is_other`` row that counts the rest, if any."""
    return _with_other_row(most_frequent_summary(summaries, by), by)


def _panel_row(
    panel: str,
    item: Column,
    n: Column,
    measure: Column | None = None,
    bucket_start: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        item.alias("item"),
        F.lit(bucket_start).cast("long").alias("bucket_start"),
        n.alias("n"),
        F.lit(measure).cast("double").alias("measure"),
    )


def _counter_panels(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the rows for the sentiment pie chart and the two tag count panels."""
    distribution_rows = [
        _panel_row(
            "sentiment_distribution",
            F.lit(label),
            _label_count(label),
            _label_share(label),
        )
        for label in R.LABELS
    ]
    tag_count_rows = [
        _panel_row("tag_counts", F.lit(name), null_if_zero(F.col(name)))
        for name in ("n_mentions", "n_positions")
    ]
    return counts.select(
        *by, F.explode(F.array(*distribution_rows, *tag_count_rows)).alias("row")
    )


def _tag_panels(tag_ranking: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the rows for the three tag list panels from a single ranking."""

    def build_top_k_row(panel: str, measure_col: str, k: int) -> Column:
        row = _panel_row(panel, F.col("tag"), F.col("n"), F.col(measure_col))
        return F.when(F.col("tag_rank") <= k, row)

    rows = F.array(
        build_top_k_row("top_tags", "tag_rank", TOP_TAGS),
        build_top_k_row("tag_first_position", "first_chunk", POSITION_TAGS),
        build_top_k_row("tag_median_position", "median_chunk", POSITION_TAGS),
    )
    return tag_ranking.select(*by, F.explode(F.array_compact(rows)).alias("row"))


def panel_rows(
    counts: DataFrame,
    timeline: DataFrame,
    tag_ranking: DataFrame,
    top_summaries: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Union the label and tag counts, timeline, top tags and top summaries into one table of panel rows."""
    timeline_row = _panel_row(
        "sentiment_timeline",
        F.col("label"),
        F.col("n"),
        bucket_start=F.col("bucket_start"),
    )
    summary_row = _panel_row("top_summary", F.col("summary"), F.col("n"))
    return union_by_name(
        _counter_panels(counts, by),
        timeline.select(*by, timeline_row.alias("row")),
        _tag_panels(tag_ranking, by),
        _with_other_row(top_summaries, by).select(*by, summary_row.alias("row")),
    ).select(*by, "row.*")


def label_histogram(sentiment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count labels per position, which is all the panels need from the sentiment table."""
    return drop_nulls(sentiment, *by).groupBy(*by, "chunk_no").agg(*R.label_counts())


def tag_histogram(mentions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` per tag and position, which is all the panels need from the entity table."""
    return drop_nulls(mentions, *by).groupBy(*by, R.tag(), "chunk_no").count()


def build_dashboard(
    sentiment: DataFrame,
    mentions: DataFrame,
    summaries: DataFrame,
    start: datetime = DASHBOARD_START,
    end: datetime | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build all panels as one table of ``panel``, ``item``, ``bucket_start``, ``n`` and ``measure``.

    The time range filters sentiment and entity rows, but not summaries. The two large tables are
    scanned once and pre-aggregated into histograms. A video that appears in any input table gets
    sentiment distribution and tag count rows.
    """
    label_hist, tag_hist = run_concurrently(
        sentiment.sparkSession,
        partial(
            checkpoint, label_histogram(filter_time_range(sentiment, start, end), by)
        ),
        partial(checkpoint, tag_histogram(filter_time_range(mentions, start, end), by)),
    )
    n_mentions = F.sum("count").alias("n_mentions")
    position_counts = (
        drop_nulls(tag_hist, "chunk_no").groupBy(*by, "chunk_no").agg(n_mentions)
    )
    summary_keys = drop_nulls(summaries, *by).select(*by)
    partial_counts = union_by_name(
        label_hist,
        position_counts.withColumn("n_positions", F.lit(1)),
        summary_keys if by else summary_keys.limit(0),
    )
    counts = sum_by_group(
        partial_counts, by, [*R.LABEL_COUNT_COLUMNS, "n_mentions", "n_positions"]
    )
    timeline_counts = drop_nulls(label_hist, "chunk_no")
    timeline = build_timeline(
        timeline_counts, _position_bounds(timeline_counts, by), by
    )
    tag_ranking = _rank_tags_with_positions(
        drop_nulls(tag_hist, "tag"), by, max(TOP_TAGS, POSITION_TAGS)
    )
    return panel_rows(
        counts, timeline, tag_ranking, most_frequent_summary(summaries, by), by
    )
