"""Skew-resistant per-group operations that stay parallel when one group holds a large share of the rows.

A continuous live stream has millions of chunks and a popular tag appears in most videos, so a window
partitioned by video or tag would send all of those rows to one task. Ordered operations therefore run
in two stages: first within *blocks* of adjacent positions, then over a few summary rows per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talkgauge.functions.numbers import floor_div

# With 32-bit positions, this caps both the positions per block and the blocks per group at 2**16.
BLOCK_SIZE = 2**16


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which has one row per key, to ``rows`` with a null-safe join.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle, which is not true of an aggregate on the join keys. Packing the keys into a
    struct forces a separate shuffle on each side. Spark broadcasts ``lookup_df`` instead if it is small.

    If ``keys`` is empty, ``lookup_df`` must be a single row of totals and is read as a scalar subquery.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    if not keys:
        with_totals = rows.withColumn(
            "_totals", lookup_df.select(F.struct(*value_cols)).scalar()
        )
        return with_totals.select(*rows.columns, "_totals.*")
    # Put the hash first because a sort-merge join sorts much faster on a numeric key.
    join_keys = F.xxhash64(*keys).alias("_hash"), F.struct(*keys).alias("_keys")
    joined = rows.select("*", *join_keys).join(
        lookup_df.select(*join_keys, *value_cols), ["_hash", "_keys"], how
    )
    return joined.drop("_hash", "_keys")


def top_k(
    rows: DataFrame,
    by: Sequence[str],
    sort_keys: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``k`` rows in ascending ``sort_keys`` order, numbered from 1 in ``rank_col``.

    Each task keeps only its local top ``k`` per group before the shuffle.
    """
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
        return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
    sortable_row = F.struct(
        F.struct(*sort_keys).alias("order"), F.struct("*").alias("row")
    )
    top_rows = (
        rows.orderBy(*sort_keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("best"))
    )
    return top_rows.select(F.posexplode("best.row")).select(
        "col.*", (F.col("pos") + 1).alias(rank_col)
    )


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order`` columns for each key. Nulls sort lowest."""
    greatest = F.max(F.struct(*order)).alias("greatest")
    return rows.groupBy(*keys).agg(greatest).select(*keys, "greatest.*")


def block_offsets(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """For each group and ``block``, sum ``value_col`` over the ``earlier`` blocks and the ``later`` blocks.

    Blocks where both sums are 0 are omitted. Only groups that span several blocks remain, so the
    result is usually small enough for Spark to broadcast.
    """
    block_totals = rows.groupBy(*keys, "block").agg(F.sum(value_col).alias("own"))
    window = Window.partitionBy(*keys).orderBy("block")
    running_total = F.sum("own").over(window.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("own").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = block_totals.select(
        *keys,
        "block",
        (running_total - F.col("own")).alias("earlier"),
        (total - running_total).alias("later"),
    )
    return offsets.filter((F.col("earlier") != 0) | (F.col("later") != 0))


def position_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_size: int = BLOCK_SIZE,
    count: str | None = None,
) -> DataFrame:
    """Compute each group's row count ``n`` and its ``first`` and exact ``median`` position.

    Keys must be non-null. Null positions count only towards ``n``. For an even count, the median is
    the mean of the two middle positions. If ``count`` names a column, rows are weighted by it.
    """
    position = F.col(position_col)
    weight = F.col("weight")
    block = F.coalesce(floor_div(position, block_size), F.lit(0)).alias("block")
    n = F.col(count) if count else F.lit(1)
    non_null_count = F.when(position.isNotNull(), n).otherwise(0)
    weighted = rows.select(
        *keys, position, block, n.alias("n"), non_null_count.alias("weight")
    )
    histogram = weighted.groupBy(*keys, "block", position).agg(
        F.sum("n").alias("n"), F.sum(weight).alias("weight")
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(position_col)
    cumulative_weight = F.sum(weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    block_weight = F.sum(weight).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weight_below = F.coalesce("earlier", F.lit(0)) + cumulative_weight - weight
    weight_above = F.coalesce("later", F.lit(0)) + block_weight - cumulative_weight
    return (
        histogram.join(
            block_offsets(weighted, keys, "weight"), [*keys, "block"], "left"
        )
        .withColumn("is_middle", F.abs(weight_below - weight_above) <= weight)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.min(position).alias("first"),
            F.avg(F.when(F.col("is_middle"), position)).alias("median"),
        )
    )


def split_spans_by_block(
    spans: DataFrame, sum_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Split [``first``, ``last``] spans at block boundaries. ``sum_cols`` are 0 in all but the first part."""
    first = F.col("first")
    last = F.col("last")
    block_start = F.col("block") * block_size
    blocks = F.sequence(floor_div(first, block_size), floor_div(last, block_size))
    part_values = {
        name: F.when(first >= block_start, F.col(name)).otherwise(0)
        for name in sum_cols
    }
    part_bounds = {
        "first": F.greatest(first, block_start),
        "last": F.least(last, block_start + (block_size - 1)),
    }
    return (
        spans.withColumn("block", F.explode(blocks))
        .withColumns(part_values | part_bounds)
        .drop("block")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    sum_cols: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Merge each group's [``first``, ``last``] spans that are at most ``max_gap`` apart.

    The ``sum_cols`` columns are summed. Each input span must lie within one block, which is always
    true of single positions; split longer spans with :func:`split_spans_by_block`.
    """
    first = F.col("first").cast("long")
    last = F.col("last").cast("long")

    def merge_per_block(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys, "block").orderBy("first", "last")
        max_previous_end = F.max(last).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span_no = F.count_if("starts").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            rows.withColumn("starts", first - max_previous_end > max_gap)
            .withColumn("span_no", span_no)
            .groupBy(*keys, "block", "span_no")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *(F.sum(name).alias(name) for name in sum_cols),
            )
        )

    within_blocks = merge_per_block(
        spans.withColumn("block", floor_div(first, block_size))
    )
    # Only a block's first and last spans can merge across blocks; group those under a null block key.
    is_interior = floor_div(first - max_gap, block_size) == floor_div(
        last + max_gap, block_size
    )
    across_blocks = merge_per_block(
        within_blocks.withColumn("block", F.when(is_interior, F.col("block")))
    )
    return across_blocks.select(*keys, "first", "last", *sum_cols)
