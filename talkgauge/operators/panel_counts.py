"""Incremental dashboard refresh from running counts, reading little beyond the keys a batch affects.

Results are pre-aggregated into *counters*: for each video, ``kind`` and ``item``, a total plus counts
per block of positions at several block sizes (``unit``). Counters are additive across batches, and:

- a timeline reads only the block size that fits its bucket width, which bounds the number of blocks;
- counts never decrease, so only items in the current batch can enter a top-k list;
- a median is found by drilling down from coarse blocks to the fine block that contains it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkgauge.functions import results as R
from talkgauge.functions.numbers import floor_div
from talkgauge.operators import panels
from talkgauge.operators.frames import VIDEO_KEYS, union_by_name
from talkgauge.sources.workspace import checkpoint

COUNTER_SCHEMA = (
    "doc_id BIGINT, kind STRING, item STRING, unit BIGINT, parent BIGINT, block BIGINT, "
    "n BIGINT, n_placed BIGINT, first INT, last INT"
)
# Blocks are read in groups: the 1,000 that share a ``parent``, or all blocks of the coarsest size.
COUNTER_GROUP_KEYS = ["doc_id", "kind", "item", "unit", "parent"]
COUNTER_KEYS = [*COUNTER_GROUP_KEYS, "block"]
# Each refresh step reads only the totals or the blocks of one kind, so those are co-located in storage.
SECTION_KEYS = ["unit", "kind"]

_BLOCKS_PER_PARENT = 1000
_TOTAL, _COARSEST = 0, _BLOCKS_PER_PARENT**2
_BLOCK_SIZES_BY_KIND = {
    "label": [10**power for power in range(7)],
    "tag": [_COARSEST, _BLOCKS_PER_PARENT, 1],
    "entities": [1],
}

# Reads the stored counters that match a DataFrame on the given key columns.
CounterFetcher = Callable[[DataFrame, Sequence[str]], DataFrame]


def _kind_item_struct(kind: Column | str, item: Column | str = "") -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.lit(item).alias("item"))


def _parent_block(position: Column, unit: Column) -> Column:
    has_parent = unit.between(1, _COARSEST - 1)
    return F.when(has_parent, floor_div(position, unit * _BLOCKS_PER_PARENT)).otherwise(
        0
    )


def build_counters(results: DataFrame) -> DataFrame:
    """Explode each result row into one row per counter it increments. The input ``kind`` is its source table."""
    position = F.col("chunk_no")
    unit = F.col("unit")
    summary = R.null_if_too_long(F.col("summary"), R.MAX_SUMMARY_LENGTH)
    kind_items = F.array(
        _kind_item_struct(F.col("kind")),
        *(
            F.when(R.holds(label), _kind_item_struct("label", label))
            for label in R.LABELS
        ),
        F.when(R.tag().isNotNull(), _kind_item_struct("tag", R.tag())),
        F.when(summary.isNotNull(), _kind_item_struct("extract", summary)),
        F.when(summary.isNotNull(), _kind_item_struct("extracts")),
    )
    block_sizes = F.coalesce(
        *(
            F.when((F.col("kind") == kind) & position.isNotNull(), F.lit(sizes))
            for kind, sizes in _BLOCK_SIZES_BY_KIND.items()
        ),
        F.array(),
    )
    return (
        results.select("doc_id", position, F.inline(F.array_compact(kind_items)))
        .withColumn(
            "unit", F.explode(F.array_append(block_sizes, _TOTAL).cast("array<long>"))
        )
        .select(
            *COUNTER_GROUP_KEYS[:-1],
            _parent_block(position, unit).alias("parent"),
            F.when(unit > 0, floor_div(position, unit)).otherwise(0).alias("block"),
            F.lit(1).alias("n"),
            position.isNotNull().cast("int").alias("n_placed"),
            position.alias("first"),
            position.alias("last"),
        )
    )


def add_up(rows: DataFrame) -> DataFrame:
    """Aggregate counter rows into one row per counter key."""
    agg_funcs = {"n": F.sum, "n_placed": F.sum, "first": F.min, "last": F.max}
    return rows.groupBy(*COUNTER_KEYS).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _filter_by_kind(rows: DataFrame, kind: str) -> DataFrame:
    return rows.filter(F.col("kind") == kind)


def counter_video_ids(rows: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of every video with counters, possibly with a few duplicates.

    Every such video has at least one total with an empty ``item``, so only those rows are read.
    """
    return rows.filter((F.col("unit") == _TOTAL) & (F.col("item") == "")).select(
        "doc_id"
    )


def _reusable_panel_rows(previous_panels: DataFrame) -> DataFrame:
    """Checkpoint the few existing panel rows that a refresh needs, so they are read once for all steps."""
    panel, item = F.col("panel"), F.col("item")
    is_needed = panel.isin("top_tags", "top_summary") | (
        (panel == "tag_counts") & (item == "n_positions")
    )
    return checkpoint(
        previous_panels.filter(is_needed).select("doc_id", panel, item, "n")
    )


def _totals(
    batch_counters: DataFrame,
    previous_panels: DataFrame,
    fetch_previous: CounterFetcher,
) -> DataFrame:
    """Compute updated totals for the batch's items, the previous top-k items and the fixed per-video counters."""
    fixed_items = (
        *map(_kind_item_struct, ("sentiment", "entities", "extracts")),
        *(_kind_item_struct("label", name) for name in R.LABELS),
    )
    panel_kind = F.when(F.col("panel") == "top_tags", "tag").when(
        F.col("panel") == "top_summary", "extract"
    )
    batch_totals = batch_counters.filter(F.col("unit") == _TOTAL)
    kind_item = _kind_item_struct(F.col("kind"), F.col("item"))
    kind_items = F.when(
        F.col("item") == "", F.array(kind_item, *fixed_items)
    ).otherwise(F.array(kind_item))
    lookup_keys = union_by_name(
        batch_totals.select("doc_id", F.inline(kind_items)),
        previous_panels.select("doc_id", panel_kind.alias("kind"), "item").dropna(),
    )
    previous_totals = fetch_previous(
        lookup_keys.withColumns(
            dict.fromkeys(COUNTER_GROUP_KEYS[-2:], F.lit(0).cast("long"))
        ),
        COUNTER_GROUP_KEYS,
    )
    return checkpoint(add_up(union_by_name(batch_totals, previous_totals)))


def _refresh_counts(
    totals: DataFrame,
    batch_counters: DataFrame,
    previous_panels: DataFrame,
    fetch_previous: CounterFetcher,
) -> DataFrame:
    """Update the label counts, ``n_mentions`` and ``n_positions``. Only new positions increment ``n_positions``."""
    kind, item = F.col("kind"), F.col("item")
    batch_positions = (
        _filter_by_kind(batch_counters, "entities")
        .filter(F.col("unit") == 1)
        .select(COUNTER_KEYS)
    )
    existing_positions = fetch_previous(batch_positions, COUNTER_KEYS)
    previous_counts = previous_panels.filter(
        (F.col("panel") == "tag_counts") & (item == "n_positions")
    )
    label_counts = (
        F.when((kind == "label") & (item == name), F.col("n")).alias(f"n_{name}")
        for name in R.LABELS
    )
    partial_counts = union_by_name(
        totals.select(
            "doc_id",
            *label_counts,
            F.when(kind == "entities", F.col("n_placed")).alias("n_mentions"),
        ),
        batch_positions.select("doc_id", F.lit(1).alias("n_positions")),
        existing_positions.select("doc_id", F.lit(-1).alias("n_positions")),
        previous_counts.select("doc_id", F.col("n").alias("n_positions")),
    )
    return panels.sum_by_group(partial_counts, VIDEO_KEYS, partial_counts.columns[1:])


def _refresh_timeline(totals: DataFrame, fetch_current: CounterFetcher) -> DataFrame:
    """Rebuild the timeline from block counts. No block spans two buckets, so each is bucketed by its first position."""
    first = F.col("first")
    last = F.col("last")
    unit = F.col("unit")
    bounds = _filter_by_kind(totals, "sentiment").filter(first.isNotNull())
    width = panels.choose_bucket_width(last.cast("long") - first)
    lookup_keys = (
        bounds.withColumn("width", width)
        .withColumn(
            "unit",
            F.array_max(
                F.filter(
                    F.lit(_BLOCK_SIZES_BY_KIND["label"]),
                    lambda size: size <= F.col("width"),
                )
            ),
        )
        .withColumns({"kind": F.lit("label"), "unit": unit.cast("long")})
        .withColumn(
            "parent",
            F.explode(
                F.sequence(_parent_block(first, unit), _parent_block(last, unit))
            ),
        )
        .withColumn("item", F.explode(F.lit(list(R.LABELS))))
    )
    label_counts = (
        F.when(F.col("item") == name, F.col("n")).alias(f"n_{name}")
        for name in R.LABELS
    )
    blocks = fetch_current(lookup_keys, COUNTER_GROUP_KEYS).select(
        "doc_id", first.alias("chunk_no"), *label_counts
    )
    return panels.build_timeline(
        blocks, bounds.select("doc_id", first, last), VIDEO_KEYS
    )


def _compute_median_positions(
    tag_totals: DataFrame, fetch_current: CounterFetcher
) -> DataFrame:
    """Compute ``median_chunk`` per video and tag as the mean of the positions at the two middle ranks."""
    n = F.col("n_placed")
    rank = F.col("rank")
    block = F.col("block")
    min_position, max_position = (
        position or 0
        for position in tag_totals.agg(F.min("first"), F.max("last")).first()
    )
    middle_ranks = F.explode(F.array(floor_div(n - 1, 2), floor_div(n, 2))).alias(
        "rank"
    )
    targets = tag_totals.filter(n > 0).select(
        "doc_id", "kind", "item", middle_ranks, F.lit(0).cast("long").alias("parent")
    )
    for unit in _BLOCK_SIZES_BY_KIND["tag"]:
        if unit > 1 and 0 <= min_position and max_position < unit:
            continue
        targets = targets.withColumn("unit", F.lit(unit).cast("long"))
        preceding_count = (
            F.sum(n).over(Window.partitionBy(*COUNTER_GROUP_KEYS).orderBy(block)) - n
        )
        blocks = fetch_current(targets, COUNTER_GROUP_KEYS).withColumn(
            "before", preceding_count
        )
        candidate_blocks = blocks.join(targets, COUNTER_GROUP_KEYS).withColumn(
            "rank", rank - F.col("before")
        )
        matching_blocks = candidate_blocks.filter((rank >= 0) & (rank < n))
        targets = matching_blocks.select(
            "doc_id", "kind", "item", rank, block.alias("parent")
        )
        if unit > 1:
            targets = checkpoint(targets)
    return targets.groupBy("doc_id", "item").agg(F.avg("parent").alias("median_chunk"))


def _refresh_tag_ranking(totals: DataFrame, fetch_current: CounterFetcher) -> DataFrame:
    tag_totals = _filter_by_kind(totals, "tag").withColumns(
        {"tag": F.col("item"), "first_chunk": F.col("first")}
    )
    ranked_tags = checkpoint(
        panels.top_k_by_count(tag_totals, VIDEO_KEYS, panels.TOP_TAGS)
    )
    medians = _compute_median_positions(
        ranked_tags.filter(F.col("tag_rank") <= panels.POSITION_TAGS), fetch_current
    )
    return ranked_tags.join(medians, ["doc_id", "item"], "left")


def _refresh_top_summary(totals: DataFrame) -> DataFrame:
    summary_count = F.when(F.col("kind") == "extract", F.col("n"))
    most_frequent = F.col("best")
    return (
        totals.filter(F.col("kind").isin("extract", "extracts"))
        .groupBy("doc_id")
        .agg(
            F.min(
                F.when(summary_count > 0, F.struct(-summary_count, "item", "n"))
            ).alias("best"),
            F.max("n").alias("all"),
        )
        .select(
            "doc_id",
            most_frequent["item"].alias("summary"),
            "best.n",
            (F.col("all") - most_frequent["n"]).alias("n_other"),
        )
    )


def refresh_panels(
    batch_counters: DataFrame,
    previous_panels: DataFrame,
    fetch_current: CounterFetcher,
    fetch_previous: CounterFetcher,
) -> DataFrame:
    """Recompute all panel rows for the videos in ``batch_counters``, given their ``previous_panels`` rows.

    ``fetch_current`` reads the stored counters including this batch; ``fetch_previous`` excludes it.
    """
    previous_panels = _reusable_panel_rows(previous_panels)
    totals = _totals(batch_counters, previous_panels, fetch_previous)
    counts = _refresh_counts(totals, batch_counters, previous_panels, fetch_previous)
    return panels.panel_rows(
        counts,
        _refresh_timeline(totals, fetch_current),
        _refresh_tag_ranking(totals, fetch_current),
        _refresh_top_summary(totals),
        VIDEO_KEYS,
    )
